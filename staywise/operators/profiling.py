"""Data profiling: missing values, class balance, segment rates, correlations, histograms and box plots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.literals import (
    to_aliased_columns,
    array_literal,
    unpivot_expressions,
    quoted,
    sql_literal,
    struct_array,
)
from staywise.functions.parsing import trim_whitespace
from staywise.operators.joins import lookup_join
from staywise.operators.quantiles import compute_exact_quantiles
from staywise.operators.ranking import round_for_ranking, summary_rank

OUTCOME_NAMES = {0: "Stayed", 1: "Churned"}

# Whiskers extend at most this many interquartile ranges beyond the box.
_WHISKER_IQR_MULTIPLIER = 1.5


def profile_missing_values(
    rows: DataFrame, columns: Sequence[str], retained_condition: str
) -> DataFrame:
    """Rank columns with null, NaN or blank values, reporting counts for all rows and those matching a SQL condition."""
    dtypes = dict(rows.dtypes)

    def is_missing(name: str) -> str:
        column = quoted(name)
        if dtypes[name] == "string":
            # Blank strings sort before "!", so the comparison short-circuits the trim for nearly all values.
            return (
                f"{column} IS NULL OR {column} < '!' AND {trim_whitespace(column)} = ''"
            )
        return (
            f"{column} IS NULL OR isnan({column})"
            if dtypes[name] in ("float", "double")
            else f"{column} IS NULL"
        )

    counts = struct_array(
        {
            "column_name": sql_literal(name),
            "missing_before": f"count_if({quoted(name)})",
            "missing_in_retained": f"count_if({quoted(name)} AND _kept)",
            "total_rows": "count(*)",
            "retained_rows": "count_if(_kept)",
        }
        for name in columns
    )
    return (
        rows.select(
            *to_aliased_columns(
                {
                    "_kept": retained_condition,
                    **{name: is_missing(name) for name in columns},
                }
            )
        )
        .agg(counts.alias("counts"))
        .select(F.inline("counts"))
        .filter("missing_before > 0")
        .withColumn(
            "missing_rank", summary_rank(F.desc("missing_before"), "column_name")
        )
        .select(
            "column_name",
            "missing_before",
            "missing_in_retained",
            "missing_rank",
            "total_rows",
            "retained_rows",
        )
    )


def compute_class_distribution(
    rows: DataFrame, populations: Mapping[str, str]
) -> DataFrame:
    """Count each ``label`` per population, defined by a SQL condition. An absent class has a null count and share."""

    def build_class_exprs(population: str, label: int) -> dict[str, str]:
        class_count = (
            f"nullif(count_if(({populations[population]}) AND label = {label}), 0)"
        )
        return {
            "population": sql_literal(population),
            "outcome_name": sql_literal(OUTCOME_NAMES[label]),
            "customers": class_count,
            "class_share": f"try_divide({class_count}, count_if({populations[population]}))",
        }

    shares = struct_array(
        build_class_exprs(population, label)
        for population in populations
        for label in OUTCOME_NAMES
    )
    return rows.agg(shares.alias("shares")).select(F.inline("shares"))


def segment_rates(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the churn rate (mean ``label``) for every non-null value of every feature in a single scan."""
    return (
        rows.select(
            "label",
            unpivot_expressions(
                {name: quoted(name) for name in features}, "feature", "segment"
            ),
        )
        .filter(F.col("segment").isNotNull())
        .groupBy("feature", "segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("label").alias("churners"),
            F.avg("label").alias("churn_rate"),
        )
    )


def compute_correlations(
    rows: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the Pearson correlation of each column pair, or null if either column is constant.

    Nulls are excluded pairwise. Empty input produces an empty result.
    """
    variables = list(dict.fromkeys(name for pair in pairs for name in pair))
    pair_indices = array_literal(
        ([variables.index(a), variables.index(b)] for a, b in pairs), "array<int>"
    )
    points = (
        rows.select(
            F.array(*map(quoted, variables)).cast("array<double>").alias("cells")
        )
        .select("cells", F.posexplode(pair_indices).alias("pair_no", "pair"))
        .selectExpr("pair_no", "cells[pair[0]] AS x", "cells[pair[1]] AS y")
        .dropna()
    )
    # Spark's built-in corr raises an error on a constant column in ANSI mode.
    pearson = "greatest(least(try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), 1), -1)"
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    correlations = points.groupBy("pair_no").agg(
        F.expr(f"if({has_variance}, {pearson}, NULL) AS correlation")
    )
    names = F.get(array_literal(pairs, "array<string>"), "pair_no")
    correlation = F.when(names[0] == names[1], F.signum("correlation")).otherwise(
        F.col("correlation")
    )
    return correlations.select(
        names[0].alias("variable_a"),
        names[1].alias("variable_b"),
        correlation.alias("correlation"),
    )


def correlation_matrix(rows: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return the correlation matrix as one row per ordered pair. Each unordered pair is computed once."""
    correlations = compute_correlations(
        rows, list(combinations_with_replacement(sorted(variables), 2))
    )
    entries = F.collect_list(
        F.struct(F.array("variable_a", "variable_b"), "correlation")
    )
    pairs = [{"variable_a": a, "variable_b": b} for a in variables for b in variables]
    lookup = F.try_element_at(
        "known", F.array_sort(F.array("variable_a", "variable_b"))
    )
    return (
        correlations.agg(F.map_from_entries(entries).alias("known"))
        .select(
            "known",
            F.inline(
                array_literal(pairs, "struct<variable_a:string,variable_b:string>")
            ),
        )
        .select("variable_a", "variable_b", lookup.alias("correlation"))
    )


def get_top_correlations(
    rows: DataFrame, predictors: Sequence[str], target: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` predictors by absolute correlation with the target, breaking ties by ascending name."""
    abs_correlation = round_for_ranking(F.abs("correlation"))
    return (
        compute_correlations(rows, [(name, target) for name in predictors])
        .filter(F.col("correlation").isNotNull())
        .select(F.col("variable_a").alias("predictor"), "correlation")
        .withColumn("strength_rank", summary_rank(abs_correlation.desc(), "predictor"))
        .filter(F.col("strength_rank") <= top_n)
    )


def with_value_range(
    rows: DataFrame, by: Sequence[str], value: str, id_col: str
) -> DataFrame:
    """Add each group's minimum and maximum as ``low`` and ``high``, padded by 0.5 on each side if equal."""
    margin = f"if(min({value}) = max({value}), 0.5D, 0D)"
    ranges = rows.groupBy(*by).agg(
        *to_aliased_columns(
            {"low": f"min({value}) - {margin}", "high": f"max({value}) + {margin}"}
        )
    )
    return lookup_join(rows, ranges, by, id_col)


def compute_outcome_histogram(
    rows: DataFrame, by: Sequence[str], value: str, outcome: str, bins: int
) -> DataFrame:
    """Count both outcomes in equal-width bins between each group's ``low`` and ``high``, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. Besides ``customers``, each row has
    the bin's edges and ``bin_width``, and the group's ``outcome_rows``, which is 0 for an absent outcome.
    """
    keys = [*by, "low", "high"]
    bin_index = f"least(floor({bins:d} * ({value} - low) / (high - low)), {bins - 1})"
    bin_counts = rows.groupBy(
        *keys, F.expr(f"int({outcome} * {bins} + {bin_index}) AS cell")
    ).count()
    agg_exprs = {
        "counts": "map_from_entries(collect_list(struct(cell, count)))",
        "class_sizes": f"array(sum(if(cell < {bins}, count, 0)), sum(if(cell >= {bins}, count, 0)))",
    }
    return (
        bin_counts.groupBy(*keys)
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr("*", f"posexplode(class_sizes) AS ({outcome}, outcome_rows)")
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no")
        .selectExpr(
            *by,
            outcome,
            "bin_no",
            f"low + bin_no * (high - low) / {bins} AS bin_low",
            f"low + (bin_no + 1) * (high - low) / {bins} AS bin_high",
            f"coalesce(try_element_at(counts, {outcome} * {bins} + bin_no), 0) AS customers",
            f"(high - low) / {bins} AS bin_width",
            "outcome_rows",
        )
    )


def probability_histogram(
    scores: DataFrame, by: Sequence[str], bins: int = 25
) -> DataFrame:
    """Count both outcomes in equal-width probability bins from 0 to 1."""
    scores_with_range = scores.withColumns({"low": F.lit(0.0), "high": F.lit(1.0)})
    return compute_outcome_histogram(
        scores_with_range, by, "probability", "outcome", bins
    ).drop("bin_width", "outcome_rows")


def box_summary(rows: DataFrame, value: str, label: str) -> DataFrame:
    """Compute each class's exact quartiles, whiskers (extreme values within the Tukey fences) and outlier count."""
    numeric_value = F.col(value).cast("double")
    class_exprs = {
        outcome: f"if({label} = {outcome}, double({value}), NULL)"
        for outcome in OUTCOME_NAMES
    }
    quartiles = compute_exact_quantiles(rows, class_exprs, [0.25, 0.5, 0.75])
    class_quartiles = F.get(
        array_literal(
            (quartiles.get(outcome) for outcome in OUTCOME_NAMES), "array<double>"
        ),
        label,
    )
    q1 = class_quartiles[0]
    q2 = class_quartiles[1]
    q3 = class_quartiles[2]
    is_low_outlier = numeric_value < q1 - _WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_high_outlier = numeric_value > q3 + _WHISKER_IQR_MULTIPLIER * (q3 - q1)
    class_stats = rows.groupBy(label).agg(
        F.count("*").alias("customers"),
        F.min(F.when(~is_low_outlier, numeric_value)).alias("least"),
        F.max(F.when(~is_high_outlier, numeric_value)).alias("greatest"),
        F.count_if(is_low_outlier | is_high_outlier).alias("outliers"),
    )
    return class_stats.select(
        label,
        "customers",
        q1.alias("q1"),
        q2.alias("q2"),
        q3.alias("q3"),
        F.least("least", q1).alias("whisker_low"),
        F.greatest("greatest", q3).alias("whisker_high"),
        "outliers",
    )
