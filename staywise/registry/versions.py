"""Queries over model versions, their promotion history and registry requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.operators.joins import lookup_join

MODEL_NAME = "churn-risk"
PRODUCTION = "production"
STAGING = "staging"
CHAMPION = "champion"

# Allowed characters in model names and versions.
VALID_NAME_PATTERN = r"[A-Za-z0-9._-]+"

VERSION_KEY = ["model_name", "model_version"]
STAGE_KEY = ["model_name", "stage"]


def explode_promotions(versions: DataFrame) -> DataFrame:
    """Explode each version's history into one row per promotion, with ``stage`` and ``promoted_at``."""
    return versions.select("*", F.inline("promotions")).drop("promotions")


def get_current_stages(promotions: DataFrame) -> DataFrame:
    """Return the most recently promoted version per model and stage, even if a newer version exists.

    Ties are broken by the lexicographically greatest version.
    """
    latest = F.max(
        F.struct("promoted_at", "model_version", "registered_at", "feature_columns")
    )
    return (
        promotions.groupBy(*STAGE_KEY)
        .agg(latest.alias("latest"), F.count("*").alias("promotion_count"))
        .select(
            *STAGE_KEY,
            *[
                f"latest.{name}"
                for name in (
                    "model_version",
                    "promoted_at",
                    "registered_at",
                    "feature_columns",
                )
            ],
            "promotion_count",
        )
    )


def get_highest_numeric_versions(versions: DataFrame) -> DataFrame:
    """Return the numerically highest all-digit version per model, supporting any number of digits."""
    digits = F.regexp_replace("model_version", r"\A0+", "")
    sort_key = F.struct(F.length(digits), digits, "model_version")
    numeric_versions = versions.filter(F.col("model_version").rlike(r"\A[0-9]+\z"))
    return numeric_versions.groupBy("model_name").agg(
        F.max(sort_key)["model_version"].alias("model_version")
    )


def with_request_status(requests: DataFrame, existing_versions: DataFrame) -> DataFrame:
    """Add each request's ``status``, as if requests were applied in order of timestamp, then ID.

    Versions are immutable, so the status depends only on when the version was created: either it already
    existed, or the first valid ``register`` created it. One aggregation and one join avoid a sequential replay.
    ``stage`` is kept for accepted promotions only, and defaults to production.
    """
    kind = F.col("request_kind")
    request_order = F.struct("requested_at", "request_id")
    is_valid = kind.isin("register", "promote")
    for name in VERSION_KEY:
        is_valid &= F.col(name).rlike(rf"\A{VALID_NAME_PATTERN}\z")

    registrations = requests.filter(is_valid & (kind == "register")).select(
        *VERSION_KEY, request_order.alias("first_turn")
    )
    existing_keys = existing_versions.select(
        *VERSION_KEY, F.lit(True).alias("was_there")
    )
    version_lookup = (
        registrations.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*VERSION_KEY)
        .agg(
            F.min("first_turn").alias("first_turn"),
            F.max("was_there").alias("was_there"),
        )
    )
    version_exists = (
        F.col("was_there") | (F.col("first_turn") < request_order)
    ).eqNullSafe(True)
    status = (
        F.when(~is_valid.eqNullSafe(True), "invalid")
        .when(
            kind == "register",
            F.when(version_exists, "duplicate").otherwise("registered"),
        )
        .otherwise(F.when(version_exists, "promoted").otherwise("unknown_version"))
    )
    return (
        lookup_join(requests, version_lookup, VERSION_KEY, "request_id", "left")
        .select(*requests.columns, status.alias("status"))
        .withColumn(
            "stage",
            F.when(
                F.col("status") == "promoted", F.coalesce("stage", F.lit(PRODUCTION))
            ),
        )
    )


def get_latest_promotions(requests_with_status: DataFrame) -> DataFrame:
    """Return the ``request_id``, version and timestamp of the latest accepted promotion per model and stage."""
    latest = F.max(F.struct("requested_at", "request_id", "model_version")).alias(
        "last"
    )
    return (
        requests_with_status.filter(F.col("status") == "promoted")
        .groupBy(*STAGE_KEY)
        .agg(latest)
        .select(
            *STAGE_KEY,
            "last.model_version",
            F.col("last.requested_at").alias("promoted_at"),
            "last.request_id",
        )
    )
