"""Incrementally update model-monitoring tables.

Both jobs are stateful aggregations in update mode. They have no watermark, because outcomes and
corrections may arrive months late and must still be included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.parsing import truncate_to_utc_month
from staywise.operators.metrics import filter_valid_scores
from staywise.registry.runs import ENTRY_KEY, current_entries
from staywise.sources.output import JobOutput
from staywise.sources.schemas import MODEL_SCORES, RUN_RECORDS
from staywise.sources.store import TableStore
from staywise.streaming.runner import read_source_stream, process_available_batches


def stream_calibration_drift(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Upsert each model's monthly predicted and observed churn as scores and outcomes arrive."""
    store = _get_job_store(JobOutput(spark, output, "stream_calibration_drift"))
    calibration_df = monthly_calibration(read_source_stream(store, data, MODEL_SCORES))
    return _upsert_updates(
        store, calibration_df, "monthly_calibration", ["model_name", "month_start"]
    )


def stream_run_log(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Upsert each run's latest parameters and metrics, handling duplicate and out-of-order records."""
    store = _get_job_store(JobOutput(spark, output, "stream_run_log"))
    return _upsert_updates(
        store,
        current_entries(read_source_stream(store, data, RUN_RECORDS)),
        "current_values",
        ENTRY_KEY,
    )


def monthly_calibration(scores: DataFrame) -> DataFrame:
    """Count scores per model and UTC month, and compute calibration metrics for those with a known outcome."""
    has_outcome = F.col("outcome").isin(0, 1)
    predicted = F.when(has_outcome, F.col("probability"))
    observed = F.when(has_outcome, F.col("outcome"))
    return (
        filter_valid_scores(scores)
        .filter(F.col("scored_at").isNotNull())
        .groupBy(
            "model_name",
            F.expr(truncate_to_utc_month("scored_at")).alias("month_start"),
        )
        .agg(
            F.count("*").alias("scored_rows"),
            F.count(observed).alias("judged_rows"),
            F.avg(predicted).alias("mean_predicted"),
            F.avg(observed).alias("observed_rate"),
            (F.avg(predicted) - F.avg(observed)).alias("calibration_gap"),
            F.avg(F.pow(predicted - observed, 2)).alias("brier_score"),
        )
    )


def _get_job_store(job: JobOutput) -> TableStore:
    return TableStore(job.spark, job.path(job.name))


def _upsert_updates(
    store: TableStore, aggregated_df: DataFrame, table: str, key: Sequence[str]
) -> DataFrame:
    process_available_batches(
        aggregated_df,
        store,
        lambda txn, batch_df: txn.upsert(table, batch_df, key),
        "update",
    )
    return store.read(table)
