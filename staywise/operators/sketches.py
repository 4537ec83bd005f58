"""Approximate aggregations using sketches that are built per task and then merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.functions.literals import (
    to_aliased_columns,
    double_array,
    unpivot_expressions,
    sql_list,
    struct_array,
)
from staywise.functions.parsing import parse_number
from staywise.operators.joins import lookup_join
from staywise.operators.quantiles import MAX_SKETCHING_TASKS

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# Scores are bucketed using 2^11 - 1 quantiles of the churners' scores as cut points.
_CUT_BITS = 11


def approx_distinct_by_day_and_month(
    df: DataFrame, key: str, date_expr: str
) -> DataFrame:
    """Compute exact ``rows`` and approximate ``distinct_keys`` counts per ``grain`` and ``period_start``.

    ``date_expr`` is a SQL expression for a row's date. The input is scanned once: each monthly HyperLogLog
    sketch is the union of its daily sketches.
    """
    daily = (
        df.dropna(subset=[key])
        .selectExpr(f"xxhash64({key}) AS key", f"{date_expr} AS day")
        .dropna()
        .groupBy("day")
    )
    daily = daily.agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("key", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    periods = {"day": "day", "month": "trunc(day, 'month')"}
    return (
        daily.select(
            "rows", "sketch", unpivot_expressions(periods, "grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("rows").alias("rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"),
        )
    )


def approx_percentiles(
    df: DataFrame, measures: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of each measure's finite values in a single scan, without interpolation."""
    fractions = f"array({sql_list(percent / 100 for percent in percents)})"
    summaries = struct_array(
        {
            "measure_name": f"'{name}'",
            "value_count": f"count({name})",
            "found": f"percentile_approx({name}, {fractions}, {_QUANTILE_ACCURACY})",
        }
        for name in measures
    )
    return (
        df.coalesce(MAX_SKETCHING_TASKS)
        .select(
            *to_aliased_columns({name: parse_number(df, name) for name in measures})
        )
        .agg(summaries.alias("summaries"))
        .select(F.inline("summaries"))
        .selectExpr("*", "posexplode(found) AS (place, quantile_value)")
        .withColumn("percent_no", F.get(F.lit(list(percents)), "place"))
        .select("measure_name", "percent_no", "value_count", "quantile_value")
    )


def approx_ranking_metrics(
    scores: DataFrame, by: Sequence[str], id_col: str
) -> DataFrame:
    """Estimate ROC-AUC and average precision per group to within 0.002, without sorting the scores.

    A quantile sketch of the churners' scores provides the cut points, and a second scan counts outcomes
    per bucket. Each cut point has its own bucket, so heavily tied scores are exact. Every other bucket holds
    under 0.1% of the churners however skewed the scores are, which fixed-width bins cannot guarantee.
    """
    buckets = _count_outcomes_per_bucket(scores, by, id_col)
    running_window = (
        Window.partitionBy(*by)
        .orderBy(F.desc("cell"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    churners = F.col("churners")
    stayers = F.col("stayers")
    buckets = buckets.withColumns(
        {
            "tp": F.sum(churners).over(running_window),
            "fp": F.sum(stayers).over(running_window),
        }
    )

    # Order between cut points is unknown, so assume half of the bucket's other rows rank below each churner.
    fraction_below = F.when(F.col("cell") % 2 == 0, 0.5).otherwise(0.0)
    tp = F.col("tp") - fraction_below * (churners - 1)
    fp = F.col("fp") - fraction_below * stayers
    has_both_classes = (F.sum(churners) > 0) & (F.sum(stayers) > 0)
    concordant_pairs = F.sum(stayers * (F.col("tp") - churners / 2))
    return buckets.groupBy(*by).agg(
        F.sum(churners + stayers).alias("customers"),
        F.sum(churners).alias("churners"),
        F.try_divide(
            concordant_pairs, F.sum(churners).cast("double") * F.sum(stayers)
        ).alias("roc_auc"),
        F.when(
            has_both_classes,
            F.try_divide(F.sum(churners * tp / (tp + fp)), F.sum(churners)),
        ).alias("pr_auc"),
    )


def _count_outcomes_per_bucket(
    scores: DataFrame, by: Sequence[str], id_col: str
) -> DataFrame:
    """Count outcomes per bucket. Odd buckets are the cut points; even buckets are the intervals between them."""
    num_intervals = 1 << _CUT_BITS
    fractions = double_array(i / num_intervals for i in range(1, num_intervals))
    sketch = F.percentile_approx("probability", fractions, _QUANTILE_ACCURACY)
    cut_points = (
        scores.filter("outcome = 1")
        .coalesce(MAX_SKETCHING_TASKS)
        .groupBy(*by)
        .agg(sketch.alias("cuts"))
    )

    scores_with_cuts = lookup_join(scores, cut_points, by, id_col, "left").withColumn(
        "passed", F.lit(0)
    )
    # Unroll the binary search so that it stays in whole-stage codegen.
    for stride in (1 << bit for bit in reversed(range(_CUT_BITS))):
        next_index = f"if(get(cuts, passed + {stride - 1}) < probability, passed + {stride}, passed)"
        scores_with_cuts = scores_with_cuts.withColumn("passed", F.expr(next_index))

    buckets = scores_with_cuts.groupBy(
        *by, F.expr("2 * passed + int(get(cuts, passed) <=> probability) AS cell")
    )
    return buckets.agg(
        *to_aliased_columns(
            {"churners": "count_if(outcome = 1)", "stayers": "count_if(outcome = 0)"}
        )
    )
