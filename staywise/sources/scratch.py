"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from staywise.sources import files

_setup_lock = threading.RLock()
_staging_folders: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="staywise-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path in the shared staging directory, which is deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    with _setup_lock:
        if app_id not in _staging_folders:
            _staging_folders[app_id] = files.new_temporary_folder(
                spark, get_checkpoint_dir(spark)
            )
    return files.join(_staging_folders[app_id], uuid.uuid4().hex)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet, so it is computed once and later scans read only the data they need."""
    return _materialize_to_parquet(new_staging_path(rows.sparkSession), rows)


def stage_and_measure(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage a DataFrame and return it with its size in bytes. Compression is off to avoid understating the size."""
    path = new_staging_path(rows.sparkSession)
    staged_df = _materialize_to_parquet(
        path, rows, **{"compression": "none", "parquet.enable.dictionary": "false"}
    )
    return staged_df, files.get_size_bytes(rows.sparkSession, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitioning and the row order within each partition."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


class StagingWorkspace:
    """Context manager that stages DataFrames in a temporary directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_staging_path(spark)

    def __enter__(self) -> StagingWorkspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = files.get_filesystem_and_path(self.spark, self._folder)
        fs.delete(hadoop_path, True)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet in this workspace and return the staged copy."""
        return _materialize_to_parquet(files.join(self._folder, uuid.uuid4().hex), rows)


def _materialize_to_parquet(path: str, rows: DataFrame, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
