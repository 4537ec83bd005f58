"""Jobs that process the listening logs, the largest source table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.parsing import day_code
from staywise.operators import deliveries, sketches
from staywise.operators.activity import (
    CHUNK_ROWS,
    USAGE_ACTIVITY,
    summarize_in_chunks,
    with_export_position,
)
from staywise.operators.feature_table import FeatureTable
from staywise.operators.joins import lookup_join
from staywise.operators.ranking import count_preceding_rows
from staywise.session import run_concurrently
from staywise.sources.output import JobOutput
from staywise.sources.schemas import (
    LOG_FILES,
    USAGE_MEASURES,
    USER_LOG_EXPORT,
    USER_LOGS,
)
from staywise.sources.scratch import stage
from staywise.sources.store import TableStore
from staywise.sources.tables import read_table


def usage_features(spark: SparkSession, data: str) -> DataFrame:
    """Compute exact usage features for every subscriber in the logs, including unlabelled subscribers."""
    return USAGE_ACTIVITY.summarize(read_table(spark, data, USER_LOGS))


def usage_feature_upsert(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    update_from: dt.date = dt.date(2017, 2, 1),
    delivery: str | None = None,
) -> DataFrame:
    """Upsert new and late-arriving listening logs into the feature table without rereading historical logs.

    The first run builds the table from logs loaded before ``update_from`` (UTC). Every run then merges any
    unprocessed loads that are from that date onward or have no load timestamp. Logs delivered as a separate table
    need no timestamps: if a ``delivery`` name is given, all of ``data`` is merged.
    Merges are idempotent and atomic, so an interrupted merge leaves the existing table unchanged.
    """
    job = JobOutput(spark, output, "usage_feature_upsert")
    logs = read_table(spark, data, USER_LOGS)
    feature_table = FeatureTable(TableStore(spark, job.path(job.name)), USAGE_ACTIVITY)
    if delivery:
        feature_table.merge(logs, f"delivery {delivery}")
    else:
        feature_table.merge_since(logs, update_from)
    return feature_table.features_with_changes()


def usage_file_ingest(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Ingest delivered listening-log CSV files into one typed table, mapping columns by each file's header.

    Within a folder, the versioned file takes precedence regardless of delivery order. Rows previously ingested from
    the unversioned file are replaced in a single commit. Files missing a required column are listed in
    ``rejected_files``, and folders with neither file in ``folders_without_logs``. Files already ingested are
    skipped, so a rerun adds no rows.
    """
    job = JobOutput(spark, output, "usage_file_ingest")
    store = TableStore(spark, job.path(job.name))
    delivered_files = read_table(spark, data, LOG_FILES)
    file_columns = ["file_id", "folder", "file_name"]
    selected_files, known_files, superseded_ids = (
        deliveries.filter_preferred_files(delivered_files),
        delivered_files.select(*file_columns),
        None,
    )
    if store.has_table("files"):
        previous_files = store.read("files")
        known_files = known_files.union(previous_files.select(*file_columns))
        preferred_ids = stage(
            deliveries.select_file_per_folder(known_files).select("file_id")
        )
        superseded_ids = stage(
            previous_files.filter("is_read")
            .select("file_id")
            .join(preferred_ids, "file_id", "left_anti")
        )
        pending_ids = preferred_ids.join(
            previous_files.filter("is_read"), "file_id", "left_anti"
        )
        selected_files = lookup_join(
            delivered_files, pending_ids, ["file_id"], "file_id", "left_semi"
        )
    selected_files = deliveries.with_header_positions(selected_files).withColumn(
        "is_read", F.size("absent_columns") == 0
    )
    folders_without_logs = (
        deliveries.select_file_per_folder(known_files)
        .filter(F.col("file_id").isNull())
        .select("folder")
    )

    def record_file_status() -> int:
        file_status = transaction.upsert(
            "files",
            selected_files.select(*file_columns, "absent_columns", "is_read"),
            ["folder"],
        )
        return job.write(
            "rejected_files", file_status.filter("NOT is_read").drop("is_read")
        ).count()

    with store.change() as transaction:
        if superseded_ids is not None and not superseded_ids.isEmpty():
            transaction.retract("rows", superseded_ids)
        num_rows_added, num_rejected_files, num_folders_without_logs = run_concurrently(
            spark,
            [
                lambda: transaction.append(
                    "rows", deliveries.parse_records(selected_files.filter("is_read"))
                ).count(),
                record_file_status,
                lambda: job.write("folders_without_logs", folders_without_logs).count(),
            ],
        )
    job.report(
        "ingest_summary",
        rows_added=num_rows_added,
        rejected_files=num_rejected_files,
        folders_without_logs=num_folders_without_logs,
    )
    return store.read("rows")


def chunked_usage_features(
    spark: SparkSession, data: str, *, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Reproduce the legacy export's chunked usage features, for models that were trained on them.

    Chunking depends on row order, so the delivered files are concatenated in ``file_id`` order.
    """
    selected_files = deliveries.with_header_positions(
        deliveries.filter_preferred_files(read_table(spark, data, LOG_FILES))
    )
    records = stage(
        deliveries.parse_records(selected_files.filter(F.size("absent_columns") == 0))
    )
    logs = records.join(
        count_preceding_rows(records, "file_id"), "file_id"
    ).withColumns(
        {
            "position": F.col("rows_before") + F.col("record_no"),
            "log_date": F.date_format("log_date", "yyyyMMdd").cast("int"),
        }
    )
    return summarize_in_chunks(USAGE_ACTIVITY, logs, chunk_rows)


def chunked_log_export_features(
    spark: SparkSession, data: str, *, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute chunked usage features from the legacy system's full log export, in its original row order."""
    logs = with_export_position(read_table(spark, data, USER_LOG_EXPORT))
    return summarize_in_chunks(USAGE_ACTIVITY, logs, chunk_rows)


def approx_active_subscribers(spark: SparkSession, data: str) -> DataFrame:
    """Compute approximate distinct counts of daily and monthly active subscribers."""
    logs = read_table(spark, data, USER_LOGS)
    period_counts = sketches.approx_distinct_by_day_and_month(
        logs, "msno", day_code("log_date")
    )
    return period_counts.withColumnsRenamed(
        {"rows": "log_rows", "distinct_keys": "active_subscribers"}
    )


def approx_usage_quantiles(
    spark: SparkSession, data: str, *, percents: Sequence[int] = (2, 25, 50, 75, 98)
) -> DataFrame:
    """Compute approximate percentiles of the usage measures across all logs, for imputation, flags and grids."""
    return sketches.approx_percentiles(
        read_table(spark, data, USER_LOGS), USAGE_MEASURES, percents
    )
