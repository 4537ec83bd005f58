"""Transactional appends and upserts on plain Parquet, for jobs that must be safe to interrupt and rerun.

A transaction writes its rows to new directories and then publishes a JSON manifest listing the
directories of every table. Readers use the latest manifest, so commits are atomic, and published
files are immutable. A store supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staywise.sources import files

# Above this directory count, compact the newest ones until the next is much larger than their combined size.
# The remaining directory sizes grow geometrically, which keeps both their count and write amplification low.
_COMPACTION_FOLDER_THRESHOLD = 8
_COMPACTION_SIZE_RATIO = 2


class TableStore:
    """A set of tables under one directory that are committed together atomically."""

    COMMITS = "_commits"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        commit_files = files.list_names(spark, files.join(folder, self.COMMITS))
        self.commit_no = max(
            (int(name[:-5]) for name in commit_files if name.endswith(".json")),
            default=0,
        )
        self._listing = {"applied": {}, "tables": {}}
        if self.commit_no:
            self._listing = files.read_json(spark, self._commit_path(self.commit_no))

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether the given batch from ``source`` has been committed."""
        return self._listing["applied"].get(source, -1) >= batch_id

    def has_table(self, table: str) -> bool:
        """Return whether any committed transaction wrote the table."""
        return table in self._listing["tables"]

    def read(self, table: str, filter_keys: DataFrame | None = None) -> DataFrame:
        """Read a table's committed rows. For an upserted table, return the latest row per key.

        ``filter_keys`` holds the values to match on one or more key columns. Each scan is semi-joined with it.
        """
        if not self.has_table(table):
            raise FileNotFoundError(
                f"No table {table!r} has been committed to {self.folder}"
            )
        return self.read_folders(table, self._listing["tables"][table], filter_keys)

    def read_folders(
        self, table: str, entry: dict, filter_keys: DataFrame | None = None
    ) -> DataFrame:
        """Like ``read``, but for a manifest entry (``folders``, ``key`` and ``schema``) that may be uncommitted."""
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))

        def scan(*folder_names: str) -> DataFrame:
            df = reader.parquet(
                *(files.join(self.folder, table, name) for name in folder_names)
            )
            return (
                df
                if filter_keys is None
                else df.join(filter_keys, filter_keys.columns, "left_semi").select(
                    *df.columns
                )
            )

        if not entry["key"] or len(entry["folders"]) == 1:
            return scan(*entry["folders"])
        return _get_latest_per_key(list(map(scan, entry["folders"])), entry["key"])

    @contextmanager
    def change(
        self, source: str | None = None, batch_id: int = 0
    ) -> Iterator[Transaction]:
        """Open a transaction that commits on exit and marks the source batch as applied. An exception aborts it."""
        txn = Transaction(self, dict(self._listing["tables"]))
        yield txn
        applied_batches = {
            **self._listing["applied"],
            **({source: batch_id} if source else {}),
        }
        manifest = {"applied": applied_batches, "tables": txn.tables}
        files.publish_json(self.spark, self._commit_path(txn.commit_no), manifest)
        self.commit_no, self._listing = txn.commit_no, manifest

    def _commit_path(self, commit_no: int) -> str:
        return files.join(self.folder, self.COMMITS, f"{commit_no:010d}.json")


class Transaction:
    """The pending writes for a single commit."""

    def __init__(self, store: TableStore, tables: dict[str, dict]):
        self._store = store
        self.commit_no = store.commit_no + 1
        self.tables = tables

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return the written rows."""
        return self._add(table, df, key=[])

    def upsert(self, table: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert rows by ``key`` and return the written rows. ``df`` must have at most one row per key."""
        return self._add(table, df, list(key))

    def retract(self, table: str, delete_keys: DataFrame) -> None:
        """Delete rows that match ``delete_keys`` on all of its columns. Only affected directories are rewritten."""

        def apply_deletes(folder_name: str) -> str:
            df = self._read(table, [folder_name])
            if df.join(delete_keys, delete_keys.columns, "left_semi").isEmpty():
                return folder_name
            return self._write(
                table, df.join(delete_keys, delete_keys.columns, "left_anti")
            )

        self.tables[table] = self.tables[table] | {
            "folders": list(map(apply_deletes, self.tables[table]["folders"]))
        }

    def _add(self, table: str, df: DataFrame, key: list[str]) -> DataFrame:
        folders = [
            *self.tables.get(table, {}).get("folders", []),
            new_folder := self._write(table, df),
        ]
        self.tables[table] = {
            "schema": df.schema.jsonValue(),
            "key": key,
            "folders": folders,
        }
        if len(folders) > _COMPACTION_FOLDER_THRESHOLD:
            sizes = [
                files.get_size_bytes(df.sparkSession, self._path(table, name))
                for name in folders
            ]
            start_index = len(folders) - 1
            while start_index and sizes[
                start_index - 1
            ] <= _COMPACTION_SIZE_RATIO * sum(sizes[start_index:]):
                start_index -= 1
            if len(folders[start_index:]) > 1:
                folders[start_index:] = [
                    self._write(table, self._read(table, folders[start_index:]))
                ]
        return self._read(table, [new_folder])

    def _read(self, table: str, folders: Sequence[str]) -> DataFrame:
        return self._store.read_folders(
            table, self.tables[table] | {"folders": folders}
        )

    def _write(self, table: str, df: DataFrame) -> str:
        folder_name = f"{self.commit_no:010d}-{uuid.uuid4().hex}"
        df.write.parquet(self._path(table, folder_name))
        return folder_name

    def _path(self, table: str, folder_name: str) -> str:
        return files.join(self._store.folder, table, folder_name)


def _get_latest_per_key(batches: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return the latest row per key from batches ordered oldest to newest.

    Keys are unique within a batch, so no window partition has more rows than there are batches.
    """
    indexed_batches = [
        batch.withColumn("_edition", F.lit(index))
        for index, batch in enumerate(batches)
    ]
    newest_first = Window.partitionBy(*key).orderBy(F.desc("_edition"))
    return (
        reduce(DataFrame.unionByName, indexed_batches)
        .withColumn("_age", F.row_number().over(newest_first))
        .filter(F.col("_age") == 1)
        .drop("_edition", "_age")
    )
