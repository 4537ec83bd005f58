"""Streaming jobs that validate, score and aggregate JSON scoring requests.

Requests are delivered at least once and can be arbitrarily late, so a watermark cannot safely expire
deduplication state. Instead, each job maintains a ``verdicts`` table, committed in the same transaction
as its other output, and processes only the requests that are not already in it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.parsing import utc_date
from staywise.functions.probability import apply_threshold
from staywise.ml.raw_customers import ensure_feature_engineering
from staywise.operators.requests import (
    explode_accepted_records,
    validate_requests,
    deduplicate_requests,
)
from staywise.operators.targeting import risk_tier
from staywise.registry.store import PromotedModel, load_model
from staywise.registry.versions import MODEL_NAME, PRODUCTION
from staywise.session import run_concurrently
from staywise.sources.output import JobOutput
from staywise.sources.schemas import SCORE_REQUESTS
from staywise.sources.scratch import checkpoint
from staywise.sources.store import Transaction, TableStore
from staywise.streaming.runner import read_source_stream, process_available_batches

_VERDICT = ["request_id", "status", "record_count", "missing_features"]


def request_validation_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    registry: str | None = None,
    model_name: str = MODEL_NAME,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Validate each request's structure, size and features against the promoted model and return its status.

    Rejected requests are written to the ``rejects`` table with their payload and rejection reason.
    """
    job = JobOutput(spark, output, "request_validation_stream")
    promoted = load_model(spark, registry or data, model_name, stage)
    return _run_scoring_stream(job, data, promoted).read("verdicts").select(*_VERDICT)


def score_request_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    registry: str | None = None,
    model_name: str = MODEL_NAME,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Score the records of accepted requests with the promoted model and append each prediction exactly once."""
    job = JobOutput(spark, output, "score_request_stream")
    promoted = load_model(spark, registry or data, model_name, stage)

    def append_predictions(
        _: TableStore, change: Transaction, scored: DataFrame
    ) -> None:
        predictions = scored.select(
            "request_id",
            "record_no",
            F.lit(promoted.name).alias("model_name"),
            F.lit(promoted.version).alias("model_version"),
            F.col("probability").alias("predicted_churn_probability"),
            apply_threshold(F.col("probability")).alias("predicted_churn"),
        )
        change.append("predictions", predictions)

    return (
        _run_scoring_stream(job, data, promoted, append_predictions)
        .read("predictions")
        .drop("model_name")
    )


def stream_daily_risk_tiers(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    registry: str | None = None,
    model_name: str = MODEL_NAME,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Maintain the record count, request count and mean churn probability per UTC day and risk tier."""
    job = JobOutput(spark, output, "stream_daily_risk_tiers")
    promoted = load_model(spark, registry or data, model_name, stage)
    tiers = _run_scoring_stream(job, data, promoted, _update_daily_tier_counts).read(
        "daily_tiers"
    )
    return tiers.withColumn(
        "mean_probability", F.col("risk") / F.col("record_count")
    ).drop("risk")


def _update_daily_tier_counts(
    store: TableStore, change: Transaction, scored: DataFrame
) -> None:
    """Add the batch's aggregates to the running totals and upsert them into ``daily_tiers``.

    Each request appears in only one batch, so distinct request counts are additive across batches.
    """
    key_columns = ["request_day", "risk_tier"]
    day = F.expr(utc_date("received_at"))
    tier = risk_tier(F.col("probability"))
    counts = (
        scored.filter(F.col("probability").isNotNull())
        .groupBy(day.alias("request_day"), tier.alias("risk_tier"), "request_id")
        .agg(F.count("*").alias("record_count"), F.sum("probability").alias("risk"))
        .select(
            *key_columns,
            "record_count",
            F.lit(1).alias("request_count"),
            "risk",
            F.lit(True).alias("is_new"),
        )
    )
    if store.has_table("daily_tiers"):
        counts = counts.unionByName(store.read("daily_tiers"), allowMissingColumns=True)
    sums = [
        F.sum(name).alias(name) for name in ("record_count", "request_count", "risk")
    ]
    merged = counts.groupBy(*key_columns).agg(*sums, F.max("is_new").alias("is_new"))
    change.upsert("daily_tiers", merged.filter("is_new").drop("is_new"), key_columns)


def _run_scoring_stream(
    job: JobOutput,
    data: str,
    promoted: PromotedModel,
    write_scores: Callable[[TableStore, Transaction, DataFrame], None] | None = None,
) -> TableStore:
    """Write verdicts and rejects for new requests, and score accepted records for ``write_scores`` if given."""
    store = TableStore(job.spark, job.path(job.name))
    model = ensure_feature_engineering(promoted.model)

    def write_batch(change: Transaction, batch: DataFrame) -> None:
        is_rejected = F.col("status") != "accepted"
        validated = validate_requests(_get_new_requests(batch, store), model)
        # Parse once for all output tables. Keep the payload for rejected requests and the records for accepted ones.
        keep_conditions = {
            "payload": is_rejected,
            "records": ~is_rejected & F.lit(write_scores is not None),
        }
        validated = checkpoint(
            validated.withColumns(
                {
                    name: F.when(condition, F.col(name))
                    for name, condition in keep_conditions.items()
                }
            )
        )
        writes = [
            lambda: change.append(
                "verdicts", validated.select(*_VERDICT, "received_at")
            ),
            lambda: change.append(
                "rejects", validated.filter(is_rejected).drop("records")
            ),
        ]
        if write_scores:
            writes.append(
                lambda: write_scores(
                    store,
                    change,
                    model.transform(explode_accepted_records(validated, model)),
                )
            )
        run_concurrently(batch.sparkSession, writes)

    process_available_batches(
        read_source_stream(store, data, SCORE_REQUESTS), store, write_batch
    )
    return store


def _get_new_requests(batch: DataFrame, store: TableStore) -> DataFrame:
    """Deduplicate the batch and drop requests that already have a verdict.

    Redelivered requests keep their original ``received_at``, so the scan can skip verdicts older than the
    batch's earliest request.
    """
    if not store.has_table("verdicts"):
        return deduplicate_requests(batch)
    (earliest_micros,) = batch.agg(F.unix_micros(F.min("received_at"))).first()
    return deduplicate_requests(
        batch,
        store.read("verdicts").filter(
            F.col("received_at") >= F.timestamp_micros(F.lit(earliest_micros))
        ),
    )
