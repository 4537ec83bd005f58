"""Model-agnostic partial dependence, individual conditional expectation (ICE) and permutation importance.

Each row's variants are generated and scored within its partition. Only the aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.functions.literals import array_literal, quoted_col, quoted, sql_literal
from staywise.functions.parsing import parse_number
from staywise.ml.linear import LinearModel
from staywise.ml.scorers import Model, Scorer, cast_features, make_unseen_category
from staywise.operators import metrics
from staywise.operators.execution import spread
from staywise.operators.joins import lookup_join
from staywise.operators.quantiles import compute_exact_quantiles
from staywise.operators.ranking import with_running_totals, summary_rank
from staywise.operators.splits import SEED, random_sort_key
from staywise.session import run_concurrently
from staywise.sources.tables import create_small_dataframe

# ICE grid size and quantile bounds.
ICE_POINTS, ICE_RANGE = 18, (0.02, 0.98)
# Partial dependence grid size and quantile bounds, for features with at least that many distinct values.
DEPENDENCE_POINTS = 100
DEPENDENCE_RANGE = (0.05, 0.95)


def build_uniform_grids(
    rows: DataFrame,
    features: Sequence[str],
    num_points: int,
    quantiles: tuple[float, float],
) -> dict[str, list[float]]:
    """Return an evenly spaced grid between two exact quantiles for each feature that has parseable values."""
    bounds = compute_exact_quantiles(
        rows, {name: parse_number(rows, name) for name in features}, quantiles
    )
    return {
        name: [
            low + step * (high - low) / (num_points - 1) for step in range(num_points)
        ]
        for name, (low, high) in bounds.items()
    }


def ice_curves(rows: DataFrame, scorer: Scorer, features: Sequence[str]) -> DataFrame:
    """Compute each row's ICE curve for each numeric feature, along with the mean over all rows."""
    grids = build_uniform_grids(rows, features, ICE_POINTS, ICE_RANGE)
    scored_df = _with_mean_probability(
        _score_variants(rows, scorer, grids, "double")
    ).withColumnRenamed("value", "grid_value")
    return scored_df.select(
        "row_id", "feature", "grid_no", "grid_value", "probability", "mean_probability"
    )


def compute_partial_dependence(
    rows: DataFrame,
    model: Model,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute the mean predicted probability at each grid point, varying one feature at a time."""
    tasks = [partial(_compute_numeric_dependence, rows, model, numeric_cols)]
    tasks += [
        partial(_compute_categorical_dependence, rows, model, name)
        for name in categorical_cols
    ]
    return reduce(DataFrame.unionByName, run_concurrently(rows.sparkSession, tasks))


def compute_individual_dependence(
    rows: DataFrame,
    model: Model,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute each row's probability on the ``compute_partial_dependence`` grids, along with the mean over all rows."""
    columns = [
        "row_id",
        "feature",
        "grid_no",
        "grid_number",
        "grid_text",
        "probability",
        "mean_probability",
    ]

    def compute_numeric_curves() -> DataFrame:
        scored_df = _with_mean_probability(
            _score_variants(
                rows, model, _build_numeric_grids(rows, numeric_cols), "double"
            )
        )
        return scored_df.selectExpr(
            "*", "value AS grid_number", "string(NULL) AS grid_text"
        ).select(*columns)

    def compute_categorical_curves(feature: str) -> DataFrame:
        scored_df, grid_df = _score_categorical_variants(rows, model, feature)
        scored_df = _with_mean_probability(scored_df).select(
            "row_id", "variant_no", "probability", "mean_probability"
        )
        return lookup_join(scored_df, grid_df, ["variant_no"], "row_id").select(
            *columns
        )

    tasks = [
        compute_numeric_curves,
        *(partial(compute_categorical_curves, name) for name in categorical_cols),
    ]
    return reduce(DataFrame.union, run_concurrently(rows.sparkSession, tasks))


def permutation_importance(
    rows: DataFrame, scorer: Scorer, seed: int = SEED
) -> DataFrame:
    """Compute the drop in ROC-AUC when each feature in turn is permuted across all labelled rows.

    Values are circularly shifted by one position over a random row order. This is a true permutation
    and needs only one self-join for all features. The result is empty unless both classes are present.
    """
    features = list(scorer.feature_columns)
    typed_df = rows.select("row_id", "label", *cast_features(scorer, rows))
    ordered_df = with_running_totals(
        typed_df, [], [F.expr(random_sort_key("permutation", seed))]
    )
    shifted_df = ordered_df.selectExpr(
        "position % group_size + 1 AS position", "struct(*) AS _lent"
    )
    # The last variant is the unpermuted baseline.
    variant_no = F.explode(array_literal(range(len(features) + 1), "int"))
    variants_df = ordered_df.join(shifted_df, "position").withColumn(
        "variant_no", variant_no
    )
    permuted_cols = {
        name: F.expr(f"if(variant_no = {index}, _lent.{quoted(name)}, {quoted(name)})")
        for index, name in enumerate(features)
    }
    scored_df = scorer.transform(
        variants_df.withColumns(permuted_cols)
    ).withColumnRenamed("label", "outcome")
    metric_exprs = {"customers": metrics.CUSTOMERS, "auc": metrics.ROC_AUC}
    baseline_auc = F.max(
        F.when(F.col("variant_no") == len(features), F.col("auc"))
    ).over(Window.partitionBy())
    return (
        metrics.aggregate_curve(
            metrics.build_score_curve(scored_df, ["variant_no"]),
            ["variant_no"],
            metric_exprs,
        )
        .select(
            F.get(array_literal(features, "string"), "variant_no").alias("feature"),
            "customers",
            baseline_auc.alias("baseline_auc"),
            (baseline_auc - F.col("auc")).alias("auc_drop"),
        )
        .dropna()
        .withColumn("importance_rank", summary_rank(F.desc("auc_drop"), "feature"))
    )


def _with_mean_probability(scored_df: DataFrame) -> DataFrame:
    """Add each variant's ``mean_probability``. Scoring twice is cheaper than shuffling on a low-cardinality key."""
    return scored_df.withColumn(
        "mean_probability", _variant_mean_probability(scored_df)
    )


def _variant_mean_probability(scored_df: DataFrame) -> Column:
    means = dict(scored_df.groupBy("variant_no").agg(F.avg("probability")).collect())
    return F.get(
        array_literal((means[index] for index in range(len(means))), "double"),
        "variant_no",
    )


def _build_numeric_grids(
    rows: DataFrame, features: Sequence[str]
) -> dict[str, list[float]]:
    def collect_distinct_values(name: str) -> list[float]:
        distinct_df = (
            rows.selectExpr(f"{parse_number(rows, name)} AS value").dropna().distinct()
        )
        return sorted(
            row.value for row in distinct_df.limit(DEPENDENCE_POINTS).collect()
        )

    grids = dict(
        zip(
            features,
            run_concurrently(
                rows.sparkSession,
                [partial(collect_distinct_values, name) for name in features],
            ),
        )
    )
    continuous_cols = [
        name for name, values in grids.items() if len(values) == DEPENDENCE_POINTS
    ]
    return grids | build_uniform_grids(
        rows, continuous_cols, DEPENDENCE_POINTS, DEPENDENCE_RANGE
    )


def _compute_numeric_dependence(
    rows: DataFrame, model: Model, features: Sequence[str]
) -> DataFrame:
    return (
        _score_variants(rows, model, _build_numeric_grids(rows, features), "double")
        .groupBy("feature", "grid_no", F.col("value").alias("grid_number"))
        .agg(
            F.lit(None).cast("string").alias("grid_text"),
            F.avg("probability").alias("mean_probability"),
        )
    )


def _compute_categorical_dependence(
    rows: DataFrame, model: Model, feature: str
) -> DataFrame:
    scored_df, grid_df = _score_categorical_variants(rows, model, feature)
    return grid_df.withColumn(
        "mean_probability", _variant_mean_probability(scored_df)
    ).drop("variant_no")


def _score_categorical_variants(
    rows: DataFrame, model: Model, feature: str
) -> tuple[DataFrame, DataFrame]:
    """Return a categorical feature's scored variants and a grid mapping each category to its ``variant_no``.

    All unseen categories get the same score, so the scoring cost is bounded by the model's category count.
    """
    known_categories = list(model.categories(feature))
    scored_df = _score_variants(
        rows,
        model,
        {feature: [*known_categories, make_unseen_category(model, feature)]},
        "string",
    )
    distinct_df = (
        rows.select(quoted_col(feature).cast("string").alias("grid_text"))
        .dropna()
        .distinct()
    )
    lookup_df = create_small_dataframe(
        rows.sparkSession,
        enumerate(known_categories),
        "variant_no int, grid_text string",
    )
    grid_df = with_running_totals(distinct_df, [], ["grid_text"]).join(
        lookup_df, "grid_text", "left"
    )
    return scored_df, grid_df.select(
        F.lit(feature).alias("feature"),
        (F.col("position") - 1).cast("int").alias("grid_no"),
        F.lit(None).cast("double").alias("grid_number"),
        "grid_text",
        F.coalesce("variant_no", F.lit(len(known_categories))).alias("variant_no"),
    )


def _score_variants(
    rows: DataFrame, scorer: Scorer, grids: Mapping[str, Sequence], value_type: str
) -> DataFrame:
    """Predict each row's ``probability`` once per ``feature`` and grid ``value``, replacing only that feature."""
    if isinstance(scorer, LinearModel):
        rows, scorer = scorer.freeze_all_but(rows, grids.keys())
    grid_points = array_literal(
        (
            {"feature": name, "grid_no": index, "value": value}
            for name, grid in grids.items()
            for index, value in enumerate(grid)
        ),
        f"struct<feature:string,grid_no:int,value:{value_type}>",
    )
    typed_df = spread(rows.select("row_id", *cast_features(scorer, rows)), "row_id")
    variants_df = typed_df.select(
        "*", F.posexplode(grid_points).alias("variant_no", "_point")
    )
    replacement_cols = {
        name: F.expr(
            f"if(_point.feature = {sql_literal(name)}, _point.value, {quoted(name)})"
        )
        for name in grids
        if name in scorer.feature_columns
    }
    return scorer.transform(variants_df.withColumns(replacement_cols)).select(
        "row_id", "variant_no", "_point.*", "probability"
    )
