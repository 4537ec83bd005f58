"""Helpers for adding columns to a corpus, either with Arrow UDFs over size-bounded slices or with joins."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staywise.llm.arrays import list_lengths, find_run_offsets
from staywise.operators.execution import unique_column_name
from staywise.operators.key_filter import split_by_bloom_filter
from staywise.sources.scratch import stage_and_measure

SLICE_BYTES = 2**20
MAX_BROADCAST_BYTES = 16 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_OVERHEAD_BYTES = 32
_FEW_ROWS = 256

ComputeFn = Callable[..., Mapping[str, Any]]


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def document_key() -> Column:
    """Return a join key that distinguishes documents with null or duplicate ids. The struct makes it null-safe."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def append_columns(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append columns, dropping existing ones with the same names. Expressions must not reference a dropped column."""
    return rows.drop(*columns).withColumns(dict(columns))


def pack_rows(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct that protects all input columns from being overwritten."""
    return documents.select("doc_id", "text", F.struct("*").alias("row"))


def unpack_rows(rows: DataFrame) -> DataFrame:
    """Restore the columns that ``pack_rows`` stored in the ``row`` struct."""
    return rows.select("row.*")


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit. Results are unaffected.

    Text data fills the default 64 MB batch, and each task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "8m")


def slice_batch(
    batch: pa.RecordBatch, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into row slices of about ``size`` bytes, measured on the first column (a string or list)."""
    first_column = batch.column(0)
    row_bytes = (
        4 * list_lengths(first_column)
        if pa.types.is_list(first_column.type)
        else pc.binary_length(first_column).to_numpy()
    )
    for start, end in pairwise(
        find_run_offsets(np.cumsum(row_bytes + _ROW_OVERHEAD_BYTES) // size)
    ):
        yield batch.slice(start, end - start)


def map_slices(
    rows: DataFrame, compute: ComputeFn, schema: str, size: int = SLICE_BYTES
) -> DataFrame:
    """Map each slice to any number of rows. ``compute`` takes the slice's columns and returns arrays by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches):
        for batch in batches:
            for chunk in slice_batch(batch, size):
                yield _to_record_batch(compute(*chunk.columns), arrow_schema)

    limit_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_batches, schema)


def map_rows(
    rows: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Transform each partition's row iterator, with bounded input and output batches. Intended for file I/O."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches):
        chunks = (
            batch.slice(start, _FEW_ROWS)
            for batch in batches
            for start in range(0, len(batch), _FEW_ROWS)
        )
        buffer, buffer_bytes = [], 0
        for row in transform(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(row)
            buffer_bytes += _ROW_OVERHEAD_BYTES + sum(
                len(cell) for cell in row.values() if isinstance(cell, bytes | str)
            )
            if buffer_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    limit_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_batches, schema)


def with_computed_columns(
    rows: DataFrame,
    compute: ComputeFn,
    schema: str,
    inputs: Sequence[Column | str] = (),
) -> DataFrame:
    """Add the columns in ``schema`` with a scalar Arrow UDF over slices of ``inputs`` (the text by default).

    Only the input columns are sent to Python, and a downstream filter on the result does not re-evaluate the UDF.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_batch(pa.RecordBatch.from_struct_array(batch)):
                yield _to_record_batch(
                    compute(*chunk.columns), arrow_schema
                ).to_struct_array()

    limit_batch_size(rows.sparkSession)
    result_col = unique_column_name(rows, "_found")
    # A nondeterministic UDF is still pruned when unused, but the optimizer never duplicates it into a filter.
    compute_udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    rows = rows.withColumn(
        result_col, compute_udf(F.struct(*inputs or [sanitize_text()]))
    )
    return append_columns(
        rows, {name: F.col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def join_as_struct(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    name: str,
    how: str = "left",
    sparse: bool = True,
) -> DataFrame:
    """Join ``key`` to the unique ``key`` column of ``lookup_df`` and add the matching row as the struct ``name``.

    The lookup table is staged, so its upstream data can be cleaned up. A small table is broadcast to avoid
    shuffling the corpus. Otherwise a Bloom filter on its keys limits the shuffle to rows that may match.
    Set ``sparse=False`` when most rows have a match, since the filter then saves nothing.
    """
    lookup_df, size_bytes = stage_and_measure(lookup_df)
    struct_df = lookup_df.select(F.struct("*").alias(name))
    join_key_col = unique_column_name(rows, f"{name}_key")

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            left.withColumn(join_key_col, key)
            .join(right, F.col(join_key_col) == F.col(name)["key"], how)
            .drop(join_key_col)
        )

    if size_bytes <= MAX_BROADCAST_BYTES:
        return join(rows, F.broadcast(struct_df))
    if not sparse:
        return join(rows, struct_df)
    candidate_df, unmatched_df = split_by_bloom_filter(
        rows, key, lookup_df.select("key")
    )
    return join(candidate_df, struct_df).union(join(unmatched_df, struct_df.limit(0)))


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its classes, so executors need not install them. It is deserialized once per worker."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _to_record_batch(columns: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(dict(columns)).select(schema.names).cast(schema)
