"""Write a job's tables and reports to its output directory."""

from __future__ import annotations

import logging
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from staywise.sources import files
from staywise.sources.scratch import get_checkpoint_dir, stage
from staywise.sources.tables import CSV_OPTIONS

_LOGGED_ROWS = 20

log = logging.getLogger("staywise")


class JobOutput:
    """Writer for named tables and JSON reports in a directory. Other files in it are never modified."""

    def __init__(self, spark: SparkSession, folder: str | None, job_name: str):
        self.spark = spark
        self.name = job_name
        self.folder = str(
            folder
            or files.join(
                get_checkpoint_dir(spark), "outputs", f"{job_name}-{uuid.uuid4().hex}"
            )
        )

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        return files.join(self.folder, *parts)

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table ``name.parquet`` or ``name.csv`` and return the written data."""
        path = self.path(f"{name}.{file_format}")
        if file_format == "parquet":
            df.write.parquet(path, mode="overwrite")
            written_df = self.spark.read.schema(df.schema).parquet(path)
        elif file_format == "csv":
            written_df = stage(df)
            written_df.write.options(**CSV_OPTIONS).csv(
                path,
                mode="overwrite",
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )
        else:
            raise ValueError(
                f"file_format must be 'parquet' or 'csv', not {file_format!r}"
            )
        log.info("%s wrote %s", self.name, path)
        return written_df

    def write_partitions(
        self, name: str, df: DataFrame, partition_col: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the full table."""
        path = self.path(f"{name}.parquet")
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", partitionBy=partition_col
        )
        log.info("%s wrote %s", self.name, path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def report(self, name: str, **metrics: Any) -> None:
        """Log metrics and write them to ``name.json``."""
        log.info("%s %s: %s", self.name, name, metrics)
        files.write_json(self.spark, self.path(f"{name}.json"), metrics)

    def report_rows(self, name: str, df: DataFrame) -> None:
        """Write a summary as JSON Lines to the directory ``name.jsonl`` and log its first rows."""
        df.write.json(
            self.path(f"{name}.jsonl"), mode="overwrite", ignoreNullFields=False
        )
        if log.isEnabledFor(logging.INFO):
            for row in df.take(_LOGGED_ROWS):
                log.info("%s %s: %s", self.name, name, row.asDict())
