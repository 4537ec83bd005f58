"""Incrementally update subscriber features as event files arrive.

State is stored as mergeable partial aggregates in the feature table rather than in a watermarked
window, so late-arriving rows are never dropped and the result matches the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywise.operators.activity import PAYMENT_ACTIVITY, USAGE_ACTIVITY, Activity
from staywise.operators.feature_table import FeatureTable
from staywise.sources.output import JobOutput
from staywise.sources.schemas import PAYMENTS, USER_LOGS, SourceTable
from staywise.sources.store import TableStore
from staywise.streaming.runner import read_source_stream, process_available_batches


def stream_transaction_features(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Upsert payment features for the subscribers in new transaction files."""
    job = JobOutput(spark, output, "stream_transaction_features")
    return _run_feature_stream(job, data, PAYMENTS, PAYMENT_ACTIVITY)


def stream_usage_features(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Upsert usage features for the subscribers in new log files."""
    job = JobOutput(spark, output, "stream_usage_features")
    return _run_feature_stream(job, data, USER_LOGS, USAGE_ACTIVITY)


def _run_feature_stream(
    job: JobOutput, data: str, source: SourceTable, activity: Activity
) -> DataFrame:
    table = FeatureTable(TableStore(job.spark, job.path(job.name)), activity)
    process_available_batches(
        read_source_stream(table.store, data, source), table.store, table.add_events
    )
    return table.features()
