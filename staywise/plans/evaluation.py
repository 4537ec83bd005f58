"""Jobs that evaluate saved scores. ``data`` is any directory with ``model_scores``, such as a training job's output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.functions.literals import to_aliased_columns, unpivot_expressions, quoted
from staywise.functions.probability import negative_log_likelihood
from staywise.ml.raw_customers import get_high_charge_threshold
from staywise.operators import (
    bootstrap,
    customers,
    metrics,
    profiling,
    sketches,
    splits,
)
from staywise.operators.metrics import MetricDefinition
from staywise.operators.splits import SEED
from staywise.plans.inputs import load_engineered_customers
from staywise.registry.runs import RunLog
from staywise.registry.store import load_model
from staywise.sources.output import JobOutput
from staywise.sources.schemas import CUSTOMERS, HOLDOUT_ROWS, MODEL_SCORES
from staywise.sources.tables import read_table, read_tables

SUBGROUP_ATTRIBUTES = ("gender", "senior_citizen", "contract")

_MODEL = ["model_name"]
_MODEL_AND_SPLIT = ["model_name", "data_split"]


def calibration_report(
    spark: SparkSession, data: str, output: str | None = None, *, bins: int = 10
) -> DataFrame:
    """Write each model's reliability curve, Brier score, ROC-AUC and log loss on the test set."""
    job = JobOutput(spark, output, "calibration_report")
    reliability_df = job.write(
        "reliability", metrics.reliability(_build_test_curve(spark, data), _MODEL, bins)
    )
    job.report_rows(
        "calibration_metrics",
        reliability_df.select(*_MODEL, "brier_score", "roc_auc", "log_loss").distinct(),
    )
    return reliability_df


def evaluation_report(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    threshold_percents: Sequence[int] = (30, 50, 60),
) -> DataFrame:
    """Write each model's full test scorecard at the given decision thresholds, and log one run per model."""
    job = JobOutput(spark, output, "evaluation_report")
    scorecard_df = job.write(
        "scorecard",
        metrics.scorecard(_build_test_curve(spark, data), _MODEL, threshold_percents),
    )
    metric_exprs = {
        name: f"double({name})"
        for name in scorecard_df.drop(*_MODEL, "threshold_percent").columns
    }
    is_threshold_free = F.col("name").isin(*metrics.THRESHOLD_FREE_METRICS)
    suffix = F.when(~is_threshold_free, F.format_string("at_%d", "threshold_percent"))
    metrics_df = scorecard_df.select(
        "*", unpivot_expressions(metric_exprs, "name", "value")
    ).select(
        *_MODEL,
        F.concat_ws("_", F.lit("test"), "name", suffix).alias("metric"),
        "value",
    )
    RunLog(spark, job.folder, job=job.name).save(metrics_df)
    return scorecard_df


def roc_curve(spark: SparkSession, data: str) -> DataFrame:
    """Return each model's full ROC curve on the test set."""
    return metrics.roc_points(_build_test_curve(spark, data), _MODEL)


def precision_recall_curve(spark: SparkSession, data: str) -> DataFrame:
    """Return each model's full precision-recall curve on the test set, with the prevalence."""
    return metrics.precision_recall_points(_build_test_curve(spark, data), _MODEL)


def class_report(
    spark: SparkSession, data: str, *, threshold: float = 0.5
) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, with macro and weighted averages."""
    return metrics.build_classification_report(
        _read_test_scores(spark, data), _MODEL, threshold
    )


def bootstrap_uncertainty(
    spark: SparkSession,
    data: str,
    *,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return each model's test ROC-AUC, average precision and Brier score with bootstrap standard deviations."""
    wide_df = bootstrap.bootstrap_metrics(
        _build_test_curve(spark, data), _MODEL, resamples, seed
    )
    stack_args = [
        arg for name in bootstrap.METRICS for arg in (F.lit(name), name, f"{name}_std")
    ]
    unpivoted_metrics = F.stack(F.lit(len(bootstrap.METRICS)), *stack_args).alias(
        "metric", "estimate", "bootstrap_std"
    )
    return wide_df.select(*_MODEL, unpivoted_metrics, "resamples_used")


def custom_metric_by_split(
    spark: SparkSession,
    data: str,
    *,
    rules: Mapping[str, MetricDefinition] | None = None,
) -> DataFrame:
    """Evaluate user-defined metrics for each model and split. Defaults to ``max_separation`` (the KS statistic).

    Each rule is an SQL aggregate over the output of ``metrics.build_score_curve``, or a function that maps scored
    rows to one value per group (see ``metrics.MetricDefinition``). Neither requires a whole group in one task.
    """
    curve_df = metrics.build_score_curve(
        metrics.filter_labelled_scores(read_table(spark, data, MODEL_SCORES)),
        _MODEL_AND_SPLIT,
    )
    return metrics.evaluate_metrics(
        curve_df, _MODEL_AND_SPLIT, rules or {"max_separation": metrics.KS_STATISTIC}
    )


def custom_metric_bootstrap(
    spark: SparkSession,
    data: str,
    *,
    rules: Mapping[str, MetricDefinition] | None = None,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate user-defined metrics for each model on the test set, with bootstrap standard deviations.

    See ``custom_metric_by_split`` for the ``rules`` format. Defaults to ``max_separation`` and F1 at threshold 0.30.
    """
    rules = rules or {
        "max_separation": metrics.KS_STATISTIC,
        "f1_at_30": metrics.f1_expr(0.30),
    }
    return bootstrap.bootstrap_rules(
        _build_test_curve(spark, data), _MODEL, rules, resamples, seed
    )


def subgroup_performance(
    spark: SparkSession,
    data: str,
    *,
    attributes: Sequence[str] = SUBGROUP_ATTRIBUTES,
    threshold: float = 0.30,
) -> DataFrame:
    """Compute each model's ranking, calibration and threshold metrics by subgroup (default: gender, age group, contract)."""
    group_cols = [*_MODEL, "attribute_name", "subgroup"]
    subgroups = unpivot_expressions(
        {name: f"string({quoted(name)})" for name in attributes}, *group_cols[1:]
    )
    scores_df = (
        _read_test_scores(spark, data)
        .select("*", subgroups)
        .filter(F.col("subgroup").isNotNull())
    )
    metric_exprs = {
        "customers": metrics.CUSTOMERS,
        "churn_rate": metrics.CHURN_RATE,
        "mean_predicted": metrics.MEAN_PREDICTED,
        "brier_score": metrics.BRIER_SCORE,
        "roc_auc": metrics.ROC_AUC,
    }
    summary_df = metrics.aggregate_curve(
        metrics.build_score_curve(scores_df, group_cols),
        group_cols,
        metric_exprs | metrics.confusion_matrix_exprs(threshold),
    )
    return metrics.with_threshold_metrics(summary_df).select(
        *group_cols, *metric_exprs, "flagged_rate", "recall_score"
    )


def approx_ranking_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Estimate ROC-AUC and average precision per model and split from mergeable sketches, without sorting."""
    scores_df = metrics.filter_labelled_scores(read_table(spark, data, MODEL_SCORES))
    return sketches.approx_ranking_metrics(scores_df, _MODEL_AND_SPLIT, "account_id")


def score_histogram(spark: SparkSession, data: str, *, bins: int = 25) -> DataFrame:
    """Compute a fixed-bin histogram of predicted probabilities per model and churn class on the test set."""
    return profiling.probability_histogram(_read_test_scores(spark, data), _MODEL, bins)


def score_density(spark: SparkSession, data: str, *, bins: int = 20) -> DataFrame:
    """Compute the test score density per churn class, using shared bins that span each model's score range."""
    with_range_df = profiling.with_value_range(
        _read_test_scores(spark, data), _MODEL, "probability", "account_id"
    )
    histogram_df = profiling.compute_outcome_histogram(
        with_range_df, _MODEL, "probability", "outcome", bins
    )
    density = F.try_divide("customers", F.col("outcome_rows") * F.col("bin_width"))
    observed_classes_df = histogram_df.filter(F.col("outcome_rows") > 0)
    return observed_classes_df.select(
        *_MODEL, "outcome", "bin_no", "bin_low", "customers", density.alias("density")
    )


def train_test_loss(
    spark: SparkSession, data: str, *, registry: str | None = None
) -> DataFrame:
    """Compare the promoted model's log loss on the training and holdout sets to check for overfitting."""
    model = load_model(spark, registry or data).model
    customers_df, holdout_df = read_tables(spark, data, CUSTOMERS, HOLDOUT_ROWS)
    if customers.needs_cleaning(model.feature_columns):
        customers_df = load_engineered_customers(
            spark, data, get_high_charge_threshold(model)
        )
    scored_df = splits.with_saved_split(
        model.transform(customers.get_labelled_rows(customers_df)), holdout_df
    )
    loss = negative_log_likelihood("if(label = 1, probability, 1 - probability)")
    metric_exprs = {
        "customers": "count(*)",
        "churn_rate": "avg(label)",
        "log_loss": f"avg({loss})",
    }
    split_metrics_df = scored_df.groupBy("data_split").agg(
        *to_aliased_columns(metric_exprs)
    )
    train_loss = F.max(F.when(F.col("data_split") == "train", F.col("log_loss"))).over(
        Window.partitionBy()
    )
    return split_metrics_df.withColumn("gap_to_train", F.col("log_loss") - train_loss)


def _read_test_scores(spark: SparkSession, data: str) -> DataFrame:
    return metrics.filter_labelled_scores(read_table(spark, data, MODEL_SCORES), "test")


def _build_test_curve(spark: SparkSession, data: str) -> DataFrame:
    return metrics.build_score_curve(_read_test_scores(spark, data), _MODEL)
