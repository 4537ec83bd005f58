"""Exact ranking, probability and threshold metrics for scored rows.

Scored rows have a ``probability`` and a binary ``outcome``. They are pre-aggregated by distinct
probability, which collapses ties before any shuffle. Every metric is then an aggregate over those
counts or, if it depends on their order, over the *score curve* built from them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.functions.literals import (
    to_aliased_columns,
    array_literal,
    sql_literal,
    struct_array,
)
from staywise.functions.probability import (
    DECISION_THRESHOLD,
    safe_divide,
    negative_log_likelihood,
)
from staywise.operators.ranking import (
    with_running_totals,
    round_for_ranking,
    summary_rank,
)

# A user-defined metric: a SQL aggregate over the score curve's columns, or a function that takes scored rows and
# their grouping column names, and returns those columns and a ``metric_value`` per group.
MetricDefinition = str | Callable[[DataFrame, Sequence[str]], DataFrame]

THRESHOLD_SWEEP_PERCENTS = range(5, 96)

_EXPLODE_CHUNK_ROWS = 10_000

# Each score curve point's contribution to the sums that the metrics are computed from.
_SUMMANDS = {
    "customers": "churners + stayers",
    "churners": "churners",
    "risk": "probability * (churners + stayers)",
    "pairs": "double(stayers) * total_churners",
    "pairs_won": "stayers * (tp - churners / 2)",
    "squared_error": "churners * (1 - probability) * (1 - probability) + stayers * probability * probability",
    "surprise": f"churners * {negative_log_likelihood('probability')} + stayers * {negative_log_likelihood('1 - probability')}",
}
_SUMS = {name: f"sum({summand})" for name, summand in _SUMMANDS.items()}

# Metrics, as SQL aggregates over the score curve.
CUSTOMERS = _SUMS["customers"]
CHURN_RATE = f"sum(churners) / {CUSTOMERS}"
MEAN_PREDICTED = f"{_SUMS['risk']} / {CUSTOMERS}"
BRIER_SCORE = f"{_SUMS['squared_error']} / {CUSTOMERS}"
LOG_LOSS = f"{_SUMS['surprise']} / {CUSTOMERS}"
# Probability that a churner scores above a stayer, with ties counting half; null unless both classes are present.
ROC_AUC = f"try_divide({_SUMS['pairs_won']}, {_SUMS['pairs']})"
# Step-wise sum of precision times recall increment, unlike Spark ML's trapezoidal rule; null without churners.
AVERAGE_PRECISION = "try_divide(sum(churners * (tp / (tp + fp))), sum(churners))"
# Maximum of true positive rate minus false positive rate; null unless both classes are present.
KS_STATISTIC = "max(try_divide(tp, total_churners) - try_divide(fp, total_stayers))"

THRESHOLD_FREE_METRICS = {
    "roc_auc": ROC_AUC,
    "pr_auc": AVERAGE_PRECISION,
    "brier_score": BRIER_SCORE,
    "log_loss": LOG_LOSS,
}

# Standard metrics derived from confusion matrix counts. A zero denominator yields 0.
_RECALL = safe_divide("tp", "tp + fn")
_SPECIFICITY = safe_divide("tn", "tn + fp")
THRESHOLD_METRICS = {
    "accuracy": safe_divide("tp + tn", "tp + fp + tn + fn"),
    "balanced_accuracy": safe_divide(
        f"{_RECALL} + {_SPECIFICITY}", "sign(tp + fn) + sign(tn + fp)"
    ),
    "flagged_rate": safe_divide("tp + fp", "tp + fp + tn + fn"),
    "precision_score": safe_divide("tp", "tp + fp"),
    "recall_score": _RECALL,
    "f1_score": safe_divide("2 * tp", "2 * tp + fp + fn"),
    "specificity": _SPECIFICITY,
    "negative_predictive_value": safe_divide("tn", "tn + fn"),
}


def filter_valid_scores(scores: DataFrame, data_split: str | None = None) -> DataFrame:
    """Return rows with a probability between 0 and 1, optionally limited to one data split."""
    split_filter = f"data_split = {sql_literal(data_split)}" if data_split else "true"
    return scores.filter(f"probability BETWEEN 0 AND 1 AND {split_filter}")


def filter_labelled_scores(
    scores: DataFrame, data_split: str | None = None
) -> DataFrame:
    """Return the valid scores that have a known outcome."""
    return filter_valid_scores(scores, data_split).filter("outcome IN (0, 1)")


def as_test_scores(scored: DataFrame, model_name: str, label_col: str) -> DataFrame:
    """Project scored test customers onto the schema of the ``model_scores`` table, which the evaluation jobs read."""
    return scored.selectExpr(
        "row_id AS account_id",
        f"{sql_literal(model_name)} AS model_name",
        "'test' AS data_split",
        "probability",
        f"{label_col} AS outcome",
    )


def count_outcomes_by_score(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``churners`` and ``stayers`` per group and distinct probability."""
    count_exprs = {
        "churners": "count_if(outcome = 1)",
        "stayers": "count_if(outcome = 0)",
    }
    return aggregate_curve(scores, [*by, "probability"], count_exprs)


def build_score_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one point per group and distinct ``probability``, numbered by ``point_no`` in descending score order.

    Each point has its ``churners`` and ``stayers`` counts, the cumulative counts at or above its score
    (``tp`` and ``fp``), and the group's ``total_churners`` and ``total_stayers``.
    """
    curve = with_running_totals(
        count_outcomes_by_score(scores, by),
        by,
        [F.desc("probability")],
        ["churners", "stayers"],
    )
    renames = {
        "position": "point_no",
        "running_churners": "tp",
        "running_stayers": "fp",
    }
    return curve.withColumnsRenamed(renames).drop("group_size")


def aggregate_curve(
    curve: DataFrame, by: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate the curve to one row per group, with a column for each named SQL aggregate expression."""
    return curve.groupBy(*by).agg(*to_aliased_columns(agg_exprs))


def evaluate_metrics(
    curve: DataFrame, by: Sequence[str], metrics: Mapping[str, MetricDefinition]
) -> DataFrame:
    """Return one row per group and ``metric``, with the group's ``customers`` count and the ``metric_value``."""
    map_entries = ", ".join(
        f"{sql_literal(name)}, double({metric})"
        for name, metric in metrics.items()
        if isinstance(metric, str)
    )
    groups = aggregate_curve(
        curve,
        by,
        {
            "customers": CUSTOMERS,
            "by_name": f"cast(map({map_entries}) AS map<string, double>)",
        },
    )
    results = groups.selectExpr(
        *by, "customers", "explode(by_name) AS (metric, metric_value)"
    )
    for name, metric in metrics.items():
        if callable(metric):
            values = metric(_explode_curve(curve, by), by).select(
                *by, F.col("metric_value").cast("double")
            )
            metric_df = (
                groups.drop("by_name")
                .join(values, list(by), "left")
                .withColumn("metric", F.lit(name))
            )
            results = results.unionByName(metric_df)
    return results.select(*by, "metric", "customers", "metric_value")


def f1_expr(threshold: float) -> str:
    """Build the SQL aggregate for the F1 score at a threshold."""
    counts = confusion_matrix_exprs(threshold)
    return safe_divide(
        f"2 * {counts['tp']}", f"2 * {counts['tp']} + {counts['fp']} + {counts['fn']}"
    )


def confusion_matrix_exprs(threshold: float | str) -> dict[str, str]:
    """Build SQL aggregates for ``tp``, ``fp``, ``tn`` and ``fn`` at a threshold given as a number or SQL expression."""
    threshold_sql = threshold if isinstance(threshold, str) else sql_literal(threshold)
    return {
        "tp": f"coalesce(sum(if(probability >= {threshold_sql}, churners, 0)), 0)",
        "fp": f"coalesce(sum(if(probability >= {threshold_sql}, stayers, 0)), 0)",
        "tn": f"coalesce(sum(if(probability < {threshold_sql}, stayers, 0)), 0)",
        "fn": f"coalesce(sum(if(probability < {threshold_sql}, churners, 0)), 0)",
    }


def with_threshold_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Add all threshold metrics to rows of confusion matrix counts."""
    return confusion_counts.select("*", *to_aliased_columns(THRESHOLD_METRICS))


def evaluate_at_threshold(
    scores: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Compute each group's confusion matrix and metrics at one threshold, without sorting."""
    indicators = scores.selectExpr("*", "outcome AS churners", "1 - outcome AS stayers")
    return with_threshold_metrics(
        aggregate_curve(indicators, by, confusion_matrix_exprs(threshold))
    )


def scorecard(
    curve: DataFrame, by: Sequence[str], threshold_percents: Sequence[int]
) -> DataFrame:
    """Compute the confusion matrix, threshold metrics and threshold-free metrics per group and threshold."""
    confusion_counts = struct_array(
        {"threshold_percent": f"{percent:d}", **confusion_matrix_exprs(percent / 100)}
        for percent in threshold_percents
    )
    groups = curve.groupBy(*by).agg(
        confusion_counts.alias("matrices"), *to_aliased_columns(THRESHOLD_FREE_METRICS)
    )
    metrics_df = with_threshold_metrics(groups.select("*", F.inline("matrices")))
    return metrics_df.select(
        *by,
        "threshold_percent",
        "tp",
        "fp",
        "tn",
        "fn",
        *THRESHOLD_METRICS,
        *THRESHOLD_FREE_METRICS,
    )


def sweep_thresholds(
    scores: DataFrame,
    by: Sequence[str],
    percents: Sequence[int] = THRESHOLD_SWEEP_PERCENTS,
) -> DataFrame:
    """Compute the flagged row count, five metrics and the F1 rank per group and whole-percent threshold.

    Scores are rounded down to a whole percent and pre-aggregated, so each threshold is evaluated on at
    most 101 rows per group regardless of the number of customers.
    """
    nearest_percent = "rint(probability * 100)"
    floored_score = F.expr(
        f"if(probability >= {nearest_percent} / 100, {nearest_percent}, {nearest_percent} - 1) / 100"
    )
    counts = count_outcomes_by_score(
        scores.withColumn("probability", floored_score), by
    )
    counts = counts.withColumn(
        "threshold_percent", F.explode(array_literal(percents, "int"))
    )
    confusion_counts = aggregate_curve(
        counts,
        [*by, "threshold_percent"],
        confusion_matrix_exprs("threshold_percent / 100"),
    )
    f1_window = Window.partitionBy(*by).orderBy(F.desc("f1_score"), "threshold_percent")
    return with_threshold_metrics(confusion_counts).select(
        *by,
        "threshold_percent",
        F.expr("tp + fp AS flagged"),
        "accuracy",
        "balanced_accuracy",
        "precision_score",
        "recall_score",
        "f1_score",
        F.row_number().over(f1_window).alias("f1_rank"),
    )


def build_classification_report(
    scores: DataFrame, by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute precision, recall, F1 and support per observed or predicted class, plus macro and weighted averages."""
    one_vs_rest = "stack(2, '1', tp, fp, fn, '0', tn, fn, fp) AS (class, tp, fp, fn)"
    classes = (
        evaluate_at_threshold(scores, by, threshold)
        .selectExpr(*by, "accuracy", one_vs_rest)
        .filter("tp + fp + fn > 0")
    )
    # Each class contributes to its own row, the macro average (weight 1) and the weighted average (by support).
    report_weights = "stack(3, class, 1L, 'macro avg', 1L, 'weighted avg', tp + fn) AS (report_row, weight)"
    agg_exprs = {
        name: f"sum({THRESHOLD_METRICS[name]} * weight) / sum(weight)"
        for name in ("precision_score", "recall_score", "f1_score")
    }
    agg_exprs |= {"support": "sum(tp + fn)", "accuracy": "max(accuracy)"}
    return aggregate_curve(
        classes.selectExpr("*", report_weights), [*by, "report_row"], agg_exprs
    )


def roc_points(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return every point of the ROC curve, starting at the origin."""
    return _with_origin(curve, by).selectExpr(
        *by,
        "point_no",
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, total_churners) AS true_positive_rate",
        "try_divide(fp, total_stayers) AS false_positive_rate",
    )


def precision_recall_points(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return every point of the precision-recall curve, starting at precision 1 and recall 0."""
    return _with_origin(curve, by).selectExpr(
        *by,
        "point_no",
        "threshold",
        "tp + fp AS flagged",
        "if(point_no = 0, 1D, try_divide(tp, tp + fp)) AS precision_score",
        "if(point_no = 0, 0D, try_divide(tp, total_churners)) AS recall_score",
        "total_churners / (total_churners + total_stayers) AS prevalence",
    )


def reliability(
    curve: DataFrame, by: Sequence[str], bins: int = 10, merge_lowest: bool = False
) -> DataFrame:
    """Compute a calibration curve over quantile bins, with the group's overall metrics on every row.

    A score's bin is the number of interior quantiles strictly below it. This is derived from its rank, so
    ties share a bin. If interior quantiles equal the lowest score, that score gets its own bin;
    ``merge_lowest`` merges it into the next, which is equivalent to dropping duplicate bin edges.
    """
    max_position = "greatest(total_churners + total_stayers - 1, 1)"
    rows_below = "(total_churners + total_stayers - tp - fp)"
    lowest_score_bin = (
        f"(churners + stayers - 1) * {bins:d} div {max_position}"
        if merge_lowest
        else "0"
    )
    quantiles_below = f"if({rows_below} = 0, {lowest_score_bin}, ({rows_below} * {bins:d} - 1) div {max_position})"
    binned = curve.selectExpr(
        "*", f"int(least({quantiles_below}, {bins - 1:d})) AS bin_no"
    )
    group_totals = {name: F.sum(name).over(Window.partitionBy(*by)) for name in _SUMS}
    return aggregate_curve(binned, [*by, "bin_no"], _SUMS).select(
        *by,
        "bin_no",
        "customers",
        *to_aliased_columns(
            {
                "mean_predicted": "risk / customers",
                "observed_rate": "churners / customers",
            }
        ),
        (group_totals["squared_error"] / group_totals["customers"]).alias(
            "brier_score"
        ),
        F.try_divide(group_totals["pairs_won"], group_totals["pairs"]).alias("roc_auc"),
        (group_totals["surprise"] / group_totals["customers"]).alias("log_loss"),
    )


def rank_models_by_cv_score(out_of_fold: DataFrame) -> DataFrame:
    """Rank models by the mean of their per-fold average precision. Folds without a churner are skipped."""
    by = ["model_name", "fold"]
    fold_scores = aggregate_curve(
        build_score_curve(out_of_fold.filter("fold IS NOT NULL"), by),
        by,
        {"score": AVERAGE_PRECISION},
    )
    agg_exprs = {
        "folds": "int(count(*))",
        "validation_pr_auc_mean": "avg(score)",
        "validation_pr_auc_std": "stddev_pop(score)",
    }
    return (
        aggregate_curve(
            fold_scores.filter("score IS NOT NULL"), ["model_name"], agg_exprs
        )
        .withColumn(
            "model_rank",
            summary_rank(
                round_for_ranking("validation_pr_auc_mean").desc(), "model_name"
            ),
        )
        .selectExpr("*", "model_rank = 1 AS is_champion")
    )


def _explode_curve(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode the curve to one row per customer, in chunks to bound array size when many scores tie."""
    outcomes = curve.selectExpr(
        *by, "probability", "stack(2, 1, churners, 0, stayers) AS (outcome, rows)"
    )
    chunks = outcomes.filter("rows > 0").selectExpr(
        "*", f"explode(sequence(0, rows - 1, {_EXPLODE_CHUNK_ROWS})) AS done"
    )
    repeated_outcomes = (
        f"array_repeat(outcome, int(least(rows - done, {_EXPLODE_CHUNK_ROWS})))"
    )
    return chunks.selectExpr(
        *by, "probability", f"explode({repeated_outcomes}) AS outcome"
    )


def _with_origin(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Prepend point 0, which has no predicted positives, to each group's curve."""
    return curve.selectExpr(
        "*", "explode(if(point_no = 1, array(false, true), array(true))) AS is_real"
    ).selectExpr(
        *by,
        "if(is_real, probability, NULL) AS threshold",
        *[f"if(is_real, {name}, 0) AS {name}" for name in ("point_no", "tp", "fp")],
        "total_churners",
        "total_stayers",
    )
