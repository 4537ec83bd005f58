"""Store token ids in ORC files sorted by document, for training jobs to read in parallel or look up by id.

A store has two tables. ``tokens`` has one row per document and is range-partitioned into files by id. ORC
stores the token ids with integer run-length encoding in stripes that tasks read independently. Each group of
1,000 rows has an index entry and a Bloom filter on ``doc_id``, so predicate pushdown skips irrelevant files,
stripes and row groups using metadata alone. ``shards`` holds each file's offset in the global token stream.
It is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.arrays import list_lengths, lengths_to_offsets
from staywise.llm.columns import broadcast, limit_batch_size, sanitize_text, slice_batch
from staywise.sources import files

STRIPE_BYTES = 32 * 2**20

_ENCODE_BATCH_BYTES = 4 * 2**20
_TOKENS_SCHEMA = (
    "doc_id long, shard long, start_in_shard long, n_tokens long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard long, shard_start long, shard_tokens long"
_ORC_OPTIONS = {
    "compression": "zstd",
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.rows.between.memory.checks": "1000",
}


class Encoder(Protocol):
    """Interface for tokenizers that encode non-null texts as lists of 32-bit token ids."""

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""


def write_token_store(
    documents: DataFrame,
    store_dir: str,
    encoder: Encoder,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Encode every text, append ``end_id`` and write a new store in ascending order of ``doc_id``.

    Null or empty texts are stored as just ``end_id``, and long texts are not truncated. Null ids sort last. Rows
    with duplicate ids are all stored, ordered by text hash. Other columns are ignored regardless of their names,
    and empty input produces an empty store. Raises an error if the store already exists.
    """
    spark = documents.sparkSession
    broadcast_encoder = broadcast(spark, encoder)
    limit_batch_size(spark)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk in (
            chunk
            for batch in batches
            for chunk in slice_batch(batch, _ENCODE_BATCH_BYTES)
        ):
            token_ids = broadcast_encoder.value.encode(chunk["text"])
            lengths = list_lengths(token_ids)
            terminated_ids = np.insert(
                token_ids.flatten().to_numpy(), np.cumsum(lengths), end_id
            )
            offsets = lengths_to_offsets(lengths + 1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(chunk), TaskContext.get().partitionId()),
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": lengths + 1,
                    "token_ids": pa.ListArray.from_arrays(offsets, terminated_ids),
                }
            )
            tokens_written += len(terminated_ids)

    # Shuffle before encoding: texts are smaller than their token ids, and range sampling would encode them twice.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = documents.select(F.col("text").cast("string"), F.col("doc_id").cast("long"))
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", sanitize_text())
    )
    writer = sorted_texts.mapInArrow(encode_shard, _TOKENS_SCHEMA).write.options(
        **_ORC_OPTIONS
    )
    writer.option("orc.stripe.size", stripe_bytes).orc(files.join(store_dir, "tokens"))

    shard_sizes = (
        _read_tokens(spark, store_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    start_expr = "sum(shard_tokens) OVER (ORDER BY shard) - shard_tokens AS shard_start"
    shard_sizes.selectExpr("shard", start_expr, "shard_tokens").write.orc(
        files.join(store_dir, "shards")
    )


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids`` without a shuffle."""
    # Safe to broadcast: at one row per file, it is smaller than the file listing needed to plan the scan.
    shards = F.broadcast(
        spark.read.schema(_SHARDS_SCHEMA).orc(files.join(store_dir, "shards"))
    )
    joined = _read_tokens(spark, store_dir).join(shards, "shard")
    return joined.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "token_ids"
    )


def _read_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(files.join(store_dir, "tokens"))
