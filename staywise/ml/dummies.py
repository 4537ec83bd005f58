"""One-hot encoding of a whole table: each feature gets one indicator per category and one for null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.literals import array_literal, quoted, sql_literal
from staywise.operators.ranking import with_running_totals
from staywise.sources.tables import create_small_dataframe

MAX_INLINE_CATEGORIES = 1_000


def build_indicator_index(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign each indicator a zero-based index, ordered by feature, then by category ascending with nulls last."""
    unpivoted_df = df.selectExpr(_unpivot_features(features))
    null_rows = [(feature_no, None, 0) for feature_no in range(len(features))]
    counts_df = (
        unpivoted_df.withColumn("rows", F.lit(1))
        .union(
            create_small_dataframe(
                df.sparkSession, null_rows, "feature_no int, category string, rows int"
            )
        )
        .groupBy("feature_no", "category")
        .agg(F.sum("rows").alias("rows"))
    )
    feature = F.get(array_literal(features, "string"), "feature_no")
    return with_running_totals(
        counts_df, [], ["feature_no", F.asc_nulls_last("category")]
    ).select(
        (F.col("position") - 1).cast("int").alias("column_no"),
        F.coalesce(
            F.concat(feature, F.lit("="), "category"),
            F.concat(feature, F.lit(" is null")),
        ).alias("name"),
        "feature_no",
        "category",
        "rows",
    )


def feature_list(
    numeric_features: Sequence[str], indicators_df: DataFrame
) -> DataFrame:
    """Index the design matrix columns by ``position``: numeric features first, then indicators."""
    numeric_index = [
        (position, name, None) for position, name in enumerate(numeric_features)
    ]
    numeric_index = create_small_dataframe(
        indicators_df.sparkSession,
        numeric_index,
        "position int, name string, indicator_no int",
    )
    return numeric_index.union(
        indicators_df.select(
            F.col("column_no") + len(numeric_features), "name", "column_no"
        )
    )


def with_active_columns(
    df: DataFrame,
    features: Sequence[str],
    indicators_df: DataFrame,
    max_inline: int = MAX_INLINE_CATEGORIES,
) -> DataFrame:
    """Add ``active_columns`` (each row's indicator index per feature) and ``indicator_count``.

    Nulls and the most frequent categories would skew a join, so they are encoded with inline literals.
    Only values in the remaining rare categories, if any, are joined to the indicator table.
    """
    sorted_df = indicators_df.orderBy(
        F.col("category").isNotNull(), F.desc("rows"), "column_no"
    )
    inline_rows = sorted_df.limit(len(features) + max_inline).collect()
    null_indices = {
        row.feature_no: row.column_no for row in inline_rows if row.category is None
    }
    indicator_count = max(null_indices.values()) + 1

    index_exprs = []
    for feature_no, name in enumerate(features):
        category_rows = [
            row
            for row in inline_rows
            if row.feature_no == feature_no and row.category is not None
        ]
        entries = ", ".join(
            f"{sql_literal(row.category)}, {row.column_no}" for row in category_rows
        )
        lookup_sql = (
            f"try_element_at(cast(map({entries}) AS map<string, int>), {quoted(name)})"
        )
        index_exprs.append(
            F.expr(
                f"if({quoted(name)} IS NULL, {null_indices[feature_no]}, {lookup_sql})"
            )
        )
    encoded_df = df.withColumns(
        {
            "active_columns": F.array(*index_exprs),
            "indicator_count": F.lit(indicator_count),
        }
    )
    if indicator_count == len(inline_rows):
        return encoded_df

    rare_df = (
        encoded_df.selectExpr("row_id", "active_columns", _unpivot_features(features))
        .filter(F.get("active_columns", "feature_no").isNull())
        .join(indicators_df, ["feature_no", "category"])
        .groupBy("row_id")
        .agg(F.collect_list("column_no").alias("rare_columns"))
    )
    merged_indices = F.concat(
        F.array_compact("active_columns"), F.coalesce("rare_columns", F.array())
    )
    return (
        encoded_df.join(rare_df, "row_id", "left")
        .withColumn("active_columns", F.array_sort(merged_indices))
        .drop("rare_columns")
    )


def _unpivot_features(features: Sequence[str]) -> str:
    return f"posexplode(array({', '.join(map(quoted, features))})) AS (feature_no, category)"
