"""Model registry and experiment tracking jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.ml.model import ChurnModel
from staywise.operators import metrics
from staywise.operators.customers import get_labelled_rows
from staywise.plans.inputs import load_split_for_model
from staywise.registry import runs, versions
from staywise.registry.store import (
    ModelRegistry,
    PromotedModel,
    load_staged_models,
    read_promotions,
)
from staywise.registry.versions import CHAMPION, MODEL_NAME, PRODUCTION, STAGING
from staywise.sources.output import JobOutput
from staywise.sources.schemas import (
    MODEL_SCORES,
    MODEL_VERSIONS,
    REGISTRY_REQUESTS,
    RUN_RECORDS,
)
from staywise.sources.tables import read_table, read_tables

log = logging.getLogger("staywise")


def register_model(
    spark: SparkSession,
    data: str,
    *,
    registry: str,
    model_name: str = MODEL_NAME,
    version: str | None = None,
    promote: bool = False,
) -> DataFrame:
    """Register the model saved at ``data``, optionally promote it to production, and return the stage assignments."""
    model_registry = ModelRegistry(spark, registry)
    model_registry.register(
        ChurnModel.load(spark, data),
        model_name,
        version,
        [PRODUCTION] if promote else [],
    )
    return model_registry.stages()


def promote_model(
    spark: SparkSession,
    data: str,
    *,
    version: str,
    model_name: str = MODEL_NAME,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Promote a version to a stage in the registry at ``data``, and return the stage assignments."""
    model_registry = ModelRegistry(spark, data)
    model_registry.promote(model_name, version, stage)
    return model_registry.stages()


def register_and_promote(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Apply register and promote requests to an output copy of the registry, and return each request's outcome.

    New versions, stage assignments and processed requests are committed together. A rerun applies only
    unprocessed requests. Requests do not include a model artifact, so stages left pointing to a version
    without one are written to ``unscorable_stages`` and a warning is logged.
    """
    job = JobOutput(spark, output, "register_and_promote")
    requests_df, versions_df = read_tables(
        spark, data, REGISTRY_REQUESTS, MODEL_VERSIONS
    )
    model_registry = ModelRegistry(spark, job.path("registry"))
    model_registry.import_versions(versions_df)
    model_registry.apply(requests_df)
    if unscorable_count := job.write(
        "unscorable_stages", model_registry.unscorable_stages()
    ).count():
        log.warning(
            "%d stages point to a version without a model; see unscorable_stages in %s",
            unscorable_count,
            job.folder,
        )

    processed_df = model_registry.requests()
    current_df = versions.get_latest_promotions(processed_df).select(
        "request_id", F.lit(True).alias("is_current")
    )
    outcomes_df = processed_df.select("request_id", "status", "stage")
    return outcomes_df.join(current_df, "request_id", "left").fillna(
        False, ["is_current"]
    )


def resolve_stages(
    spark: SparkSession,
    data: str,
    *,
    model_name: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Return the current version for each stage, with the metadata needed for scoring.

    ``data`` contains a ``model_versions`` table or is a registry directory. Raises ``LookupError`` if
    ``model_name`` or ``stage`` is given and no promoted version matches.
    """
    stages_df = versions.get_current_stages(read_promotions(spark, data))
    filters = {
        name: value
        for name, value in (("model_name", model_name), ("stage", stage))
        if value is not None
    }
    for name, value in filters.items():
        stages_df = stages_df.filter(F.col(name) == value)
    if filters and stages_df.isEmpty():
        raise LookupError(f"No version is promoted for {filters} in {data}")
    return stages_df


def stage_comparison(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    registry: str | None = None,
    model_name: str = MODEL_NAME,
    stages: Sequence[str] = (PRODUCTION, STAGING, CHAMPION),
) -> DataFrame:
    """Evaluate each stage's model version on the labelled holdout, for comparison before a promotion.

    Scores are written to ``model_scores`` with the stage as the model name, so the evaluation and
    targeting jobs can also compare stages.
    """
    job = JobOutput(spark, output, "stage_comparison")

    def score_holdout(stage: str, promoted: PromotedModel) -> DataFrame:
        scored_df = promoted.model.transform(
            get_labelled_rows(load_split_for_model(promoted.model, spark, data).holdout)
        )
        return metrics.as_test_scores(scored_df, stage, "label").withColumn(
            "model_version", F.lit(promoted.version)
        )

    models_by_stage = load_staged_models(spark, registry or data, model_name, stages)
    scores_df = job.write(
        MODEL_SCORES.name,
        reduce(DataFrame.union, starmap(score_holdout, models_by_stage.items())),
    )
    group_cols = ["stage", "model_version"]
    curve_df = metrics.build_score_curve(
        scores_df.withColumnRenamed("model_name", "stage"), group_cols
    )
    return metrics.aggregate_curve(
        curve_df,
        group_cols,
        {"customers": metrics.CUSTOMERS, **metrics.THRESHOLD_FREE_METRICS},
    )


def champion_alias(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Set each model's champion stage to its highest numeric version, in an output copy of the registry."""
    job = JobOutput(spark, output, "champion_alias")
    versions_df = read_table(spark, data, MODEL_VERSIONS)
    model_registry = ModelRegistry(spark, job.path("registry"))
    model_registry.import_versions(versions_df)
    champions_df = versions.get_highest_numeric_versions(versions_df)
    model_registry.point_stages(champions_df.withColumn("stage", F.lit(CHAMPION)))

    previous_df = versions.get_current_stages(
        versions.explode_promotions(versions_df)
    ).filter(F.col("stage") == CHAMPION)
    return (
        champions_df.withColumnRenamed("model_version", "champion_version")
        .join(
            previous_df.select(
                "model_name", F.col("model_version").alias("previous_version")
            ),
            "model_name",
            "left",
        )
        .withColumn(
            "moved", ~F.col("champion_version").eqNullSafe(F.col("previous_version"))
        )
    )


def run_leaderboard(spark: SparkSession, data: str) -> DataFrame:
    """Pivot the tracking log to one row per model run, and flag each benchmark's champion."""
    return runs.leaderboard(read_table(spark, data, RUN_RECORDS))
