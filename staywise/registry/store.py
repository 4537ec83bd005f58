"""Table-backed model registry with immutable versions, one pointer per stage and a log of processed requests."""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.ml.linear import LinearModel
from staywise.ml.model import MODEL_FILE, ChurnModel
from staywise.registry import versions as queries
from staywise.registry.versions import (
    VALID_NAME_PATTERN,
    MODEL_NAME,
    PRODUCTION,
    STAGE_KEY,
    VERSION_KEY,
)
from staywise.session import run_concurrently
from staywise.sources import files
from staywise.sources.schemas import MODEL_VERSIONS
from staywise.sources.store import Transaction, TableStore
from staywise.sources.tables import read_table, create_small_dataframe

_VERSION_COLUMNS = {
    **MODEL_VERSIONS.columns,
    "artifact": "string",
    "metadata": "string",
}
_POINTER_COLUMNS = {
    "model_name": "string",
    "stage": "string",
    "model_version": "string",
    "promoted_at": "timestamp",
}


class PromotedModel(NamedTuple):
    """A model loaded for scoring, with its registry name and version."""

    name: str
    version: str
    model: LinearModel | ChurnModel

    def linear(self) -> LinearModel:
        """Return the model as named linear terms. Raises a ``TypeError`` if it has none."""
        return (
            self.model
            if isinstance(self.model, LinearModel)
            else self.model.linear_part()
        )


class ModelRegistry:
    """Model registry that commits each operation atomically, so a failure never leaves a partially registered version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = TableStore(spark, folder)

    def versions(self) -> DataFrame:
        """Return one row per name and version. Trained models have an ``artifact``; imported ones have linear terms."""
        return (
            self.store.read("versions")
            if self.store.has_table("versions")
            else self._rows(_VERSION_COLUMNS)
        )

    def stages(self) -> DataFrame:
        """Return the current version and promotion timestamp for each model name and stage."""
        return (
            self.store.read("stages")
            if self.store.has_table("stages")
            else self._rows(_POINTER_COLUMNS)
        )

    def promoted(self) -> DataFrame:
        """Return each stage pointer joined to its version record."""
        return self.stages().join(self.versions(), VERSION_KEY)

    def unscorable_stages(self) -> DataFrame:
        """Return pointers to versions that a request registered without a model. Scoring from those stages fails."""
        return (
            self.promoted()
            .filter("intercept IS NULL AND artifact IS NULL")
            .select(*_POINTER_COLUMNS)
        )

    def requests(self) -> DataFrame:
        """Return all processed requests with their ``status``, which gives the reason for any rejection."""
        return self.store.read("requests")

    def register(
        self,
        model: ChurnModel,
        name: str,
        version: str | None = None,
        stages: Sequence[str] = (),
    ) -> str:
        """Register a model under a new version (auto-incremented by default) and promote it to ``stages``."""
        _validate_name(name, "model name")
        version = (
            self._next_version(name)
            if version is None
            else _validate_name(version, "version")
        )
        if self._holds(name, version):
            raise FileExistsError(f"Version {version} of {name} is already registered")
        artifact_path = f"artifacts/{uuid.uuid4().hex}"
        model.save(self.spark, files.join(self.store.folder, artifact_path))
        record = {
            "model_name": name,
            "model_version": version,
            "registered_at": _now(),
            "feature_columns": model.feature_columns,
            "artifact": artifact_path,
            "metadata": json.dumps(dict(model.metadata)),
        }
        with self.store.change() as transaction:
            self._write(
                transaction,
                self._rows(_VERSION_COLUMNS, record),
                self._pointers(name, version, stages),
            )
        return version

    def promote(self, name: str, version: str, stage: str = PRODUCTION) -> None:
        """Promote a registered version to a stage. To roll back, promote an older version."""
        if not self._holds(name, version):
            raise LookupError(f"Version {version!r} of {name!r} is not registered")
        with self.store.change() as transaction:
            transaction.upsert(
                "stages", self._pointers(name, version, [stage]), STAGE_KEY
            )

    def load(self, name: str = MODEL_NAME, stage: str = PRODUCTION) -> PromotedModel:
        """Load the model that a stage points to. Raises a ``LookupError`` if there is none."""
        return _load_latest_promoted(self.promoted(), name, stage, self.store.folder)

    def import_versions(self, source_versions: DataFrame) -> None:
        """Import new versions from a ``model_versions`` table. Stages are imported only if the registry is empty."""
        pointers = queries.get_current_stages(
            queries.explode_promotions(source_versions)
        )
        if self.store.commit_no:
            source_versions = source_versions.join(
                self.versions(), VERSION_KEY, "left_anti"
            )
            pointers = self._rows(_POINTER_COLUMNS)
            if source_versions.isEmpty():
                return
        with self.store.change() as transaction:
            self._write(transaction, source_versions, pointers)

    def point_stages(self, pointers: DataFrame) -> None:
        """Upsert stage pointers given as name, stage and version. Unchanged pointers keep their ``promoted_at``."""
        updates = pointers.join(
            self.stages(), [*STAGE_KEY, "model_version"], "left_anti"
        )
        updates = updates.withColumn("promoted_at", F.lit(_now())).select(
            *_POINTER_COLUMNS
        )
        if not updates.isEmpty():
            with self.store.change() as transaction:
                transaction.upsert("stages", updates, STAGE_KEY)

    def apply(self, requests: DataFrame) -> None:
        """Apply register and promote requests, skipping those already processed.

        A late-arriving promotion does not overwrite a more recent one that has already been applied.
        """
        is_rerun = self.store.has_table("requests")
        if is_rerun:
            requests = requests.join(self.requests(), "request_id", "left_anti")
            if requests.isEmpty():
                return
        with self.store.change() as transaction:
            processed = transaction.append(
                "requests", queries.with_request_status(requests, self.versions())
            )
            new_versions = processed.filter(
                F.col("status") == "registered"
            ).withColumnRenamed("requested_at", "registered_at")
            pointers = queries.get_latest_promotions(
                processed.unionByName(self.requests()) if is_rerun else processed
            )
            self._write(
                transaction,
                new_versions,
                (
                    pointers.join(processed, "request_id", "left_semi")
                    if is_rerun
                    else pointers
                ),
            )

    def _write(
        self, transaction: Transaction, versions: DataFrame, pointers: DataFrame
    ) -> None:
        missing_columns = _VERSION_COLUMNS.keys() - versions.columns
        null_columns = {
            name: F.lit(None).cast(_VERSION_COLUMNS[name]) for name in missing_columns
        }
        run_concurrently(
            self.spark,
            [
                lambda: transaction.append(
                    "versions",
                    versions.withColumns(null_columns).select(*_VERSION_COLUMNS),
                ),
                lambda: transaction.upsert(
                    "stages", pointers.select(*_POINTER_COLUMNS), STAGE_KEY
                ),
            ],
        )

    def _pointers(self, name: str, version: str, stages: Sequence[str]) -> DataFrame:
        target = {"model_name": name, "model_version": version, "promoted_at": _now()}
        return self._rows(
            _POINTER_COLUMNS, *[{**target, "stage": stage} for stage in set(stages)]
        )

    def _rows(self, columns: dict[str, str], *records: dict) -> DataFrame:
        schema = ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
        return create_small_dataframe(
            self.spark,
            [[record.get(name) for name in columns] for record in records],
            schema,
        )

    def _holds(self, name: str, version: str) -> bool:
        condition = (F.col("model_name") == name) & (F.col("model_version") == version)
        return not self.versions().filter(condition).isEmpty()

    def _next_version(self, name: str) -> str:
        max_version_row = queries.get_highest_numeric_versions(
            self.versions().filter(F.col("model_name") == name)
        ).first()
        return str(int(max_version_row.model_version) + 1) if max_version_row else "1"


def read_promotions(spark: SparkSession, location: str) -> DataFrame:
    """Read one version record per promotion from a registry folder or a ``model_versions`` table."""
    if files.exists(spark, files.join(location, TableStore.COMMITS)):
        return ModelRegistry(spark, location).promoted()
    return queries.explode_promotions(read_table(spark, location, MODEL_VERSIONS))


def load_model(
    spark: SparkSession, location: str, name: str = MODEL_NAME, stage: str = PRODUCTION
) -> PromotedModel:
    """Load a model from a registry folder, a ``model_versions`` table or a saved model folder.

    Raises a ``LookupError`` if no version of that name is promoted to the stage.
    """
    if files.exists(spark, files.join(location, MODEL_FILE)):
        return PromotedModel(name, "unregistered", ChurnModel.load(spark, location))
    return _load_latest_promoted(
        read_promotions(spark, location), name, stage, location
    )


def load_staged_models(
    spark: SparkSession, location: str, name: str, stages: Sequence[str]
) -> dict[str, PromotedModel]:
    """Load the promoted model for each stage, skipping empty stages. Raises a ``LookupError`` if all are empty."""
    promoted = read_promotions(spark, location).filter(
        (F.col("model_name") == name) & F.col("stage").isin(*stages)
    )
    available_stages = sorted(
        row.stage for row in promoted.select("stage").distinct().collect()
    )
    if not available_stages:
        raise LookupError(
            f"No version of {name!r} is promoted to any of {list(stages)} in {location}"
        )
    models = run_concurrently(
        spark,
        [
            partial(_load_latest_promoted, promoted, name, stage, location)
            for stage in available_stages
        ],
    )
    return dict(zip(available_stages, models))


def _load_latest_promoted(
    promoted: DataFrame, name: str, stage: str, location: str
) -> PromotedModel:
    candidates = promoted.filter(
        (F.col("model_name") == name) & (F.col("stage") == stage)
    )
    row = candidates.orderBy(F.desc("promoted_at"), F.desc("model_version")).first()
    if row is None:
        raise LookupError(
            f"No version of {name!r} is promoted to {stage!r} in {location}"
        )
    if row.intercept is not None:
        return PromotedModel(name, row.model_version, LinearModel.from_row(row))
    if row.artifact is None:
        raise LookupError(
            f"Version {row.model_version!r} of {name!r} was registered without a model"
        )
    model = ChurnModel.load(promoted.sparkSession, files.join(location, row.artifact))
    return PromotedModel(name, row.model_version, model)


def _validate_name(value: str, field_name: str) -> str:
    if not re.fullmatch(VALID_NAME_PATTERN, value):
        raise ValueError(
            f"Illegal {field_name} {value!r}: use ASCII letters, digits, dots, underscores and hyphens"
        )
    return value


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC)
