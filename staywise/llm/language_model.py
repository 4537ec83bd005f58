"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Each text is tokenized into ASCII-lowercased words followed by an end token. Unigram probabilities use additive
smoothing with alpha = 0.1. Each higher order is then interpolated in by its relative frequency, with weight
``max_weight * c / (c + confidence)``, where c is the count of its context.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm import arrays
from staywise.llm.columns import (
    join_as_struct,
    map_slices,
    sanitize_text,
    document_key,
    with_computed_columns,
    append_columns,
)
from staywise.llm.log_frequency_filter import (
    LogFrequencyFilter,
    build_shard,
    estimate_counts,
    write_shards,
    assign_shards,
)
from staywise.llm.unigrams import SMOOTHING_ALPHA
from staywise.llm.words import Words
from staywise.operators.execution import unique_column_name
from staywise.sources import files
from staywise.sources.scratch import StagingWorkspace, stage, new_staging_path

MAX_FILTER_BYTES = 256 * 2**20
NGRAMS_PER_SHARD = 2**20

_TYPICAL_WORD_BYTES = 6
_COUNTED_AT_ONCE_BYTES = 2 * 2**20
# Shards are replicated across tasks so that each replica serves roughly this many n-gram lookups.
_PROBES_PER_COPY = 2**23
_SCORES = "log10_probability double, perplexity double"
_START, _END = arrays.seeded_hashes(1, 2)


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram language model.

    Attributes:
        shards: the Bloom filter, as a DataFrame with ``shard`` and ``bits`` columns.
        shard_count: the number of shards, including empty shards, which have no row.
        filter_bytes: the total size of the filter in bytes.
        order: the maximum n-gram length in tokens.
        tokens: the number of training tokens.
        vocabulary: the number of distinct tokens, subject to fingerprint collisions.
    """

    shards: DataFrame
    shard_count: int
    filter_bytes: int
    order: int
    tokens: int
    vocabulary: int


def fit_ngram_model(
    documents: DataFrame, order: int = 2, ngrams_per_shard: int = NGRAMS_PER_SHARD
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens, including those in duplicate rows, and build the filter.

    A null or empty text counts as a single end token. Counts are pre-aggregated before the shuffle and the shard
    count scales with the corpus, so neither a frequent n-gram nor a large corpus overloads a single task.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    texts = documents.select(sanitize_text().alias("text"))
    text_bytes, text_count = texts.agg(
        F.sum(F.octet_length("text")), F.count("*")
    ).first()
    shard_count = (
        order * (text_bytes or 0) // (_TYPICAL_WORD_BYTES * ngrams_per_shard) + 1
    )

    def count_ngrams(batch: pa.Array) -> dict:
        keys, counts = np.unique(
            _compute_ngram_keys(batch, order)[0], return_counts=True
        )
        keys, counts = keys[keys > 0], counts[keys > 0]
        shard_ids = assign_shards(keys, shard_count)
        offsets = arrays.find_run_offsets(shard_ids)
        packed = {
            "fingerprints": _pack_segments(keys, offsets),
            "counts": _pack_segments(counts, offsets),
        }
        return {"shard": shard_ids[offsets[:-1]], **packed}

    def aggregate_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fingerprints = np.zeros(0, np.uint32)
        counts = np.zeros(0, np.int64)
        for batch in batches:
            new_fingerprints = _unpack_segments(batch["fingerprints"])
            new_counts = _unpack_segments(batch["counts"])
            fingerprints, counts = arrays.sum_by_key(
                np.append(fingerprints, new_fingerprints), np.append(counts, new_counts)
            )
        unigram_counts = counts[fingerprints & 1 == 1]
        totals = {
            "tokens": [int(unigram_counts.sum())],
            "vocabulary": [len(unigram_counts)],
        }
        yield pa.record_batch(
            {
                "shard": [key[0].as_py()],
                "bits": [build_shard(fingerprints, counts)],
                **totals,
            }
        )

    partial_counts = map_slices(
        texts,
        count_ngrams,
        "shard long, fingerprints binary, counts binary",
        _COUNTED_AT_ONCE_BYTES,
    )
    schema = "shard long, bits binary, tokens long, vocabulary long"
    shards = stage(
        partial_counts.groupBy("shard").applyInArrow(aggregate_shard, schema)
    )
    totals = shards.agg(
        F.sum(F.octet_length("bits")), F.sum("tokens"), F.sum("vocabulary")
    ).first()
    filter_bytes, token_count, vocab_size = (total or 0 for total in totals)
    # Start markers are counted for use as contexts, but are excluded from the token and vocabulary totals.
    token_count = token_count - text_count
    vocab_size = max(vocab_size - 1, 0)
    return NgramModel(
        shards.select("shard", "bits"),
        shard_count,
        filter_bytes,
        order,
        token_count,
        vocab_size,
    )


def with_log_probability(
    documents: DataFrame,
    model: NgramModel,
    max_weight: float = 0.5,
    confidence: float = 20.0,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``log10_probability`` and ``perplexity`` columns.

    A null or empty text is scored as a single end token, and long texts are not truncated. Each input row yields
    one output row, including duplicates and rows without an id. Other columns are preserved, nulls included,
    unless an output column has the same name.

    A filter of at most ``max_filter_bytes`` is broadcast, so the corpus is scored without a shuffle. A larger
    filter stays sharded, and n-gram lookups are shuffled to the shards. Both strategies produce the same scores.
    A model fitted on an empty corpus assigns probability 1 to every token.
    """
    order = model.order
    normalizer = model.tokens + SMOOTHING_ALPHA * (model.vocabulary + 1)

    def score_texts(
        texts: pa.Array, get_levels: Callable[[np.ndarray], np.ndarray]
    ) -> dict:
        keys, offsets = _compute_ngram_keys(texts, order)
        codes, unique_keys = pd.factorize(keys.ravel())
        levels = np.where(unique_keys > 0, get_levels(unique_keys), 0)[codes].reshape(
            keys.shape
        )
        probs = np.minimum(
            (estimate_counts(levels[0]) + SMOOTHING_ALPHA) / normalizer, 1.0
        )
        for lower_order, higher_order in pairwise(levels):
            # An n-gram cannot be more frequent than its prefix or suffix; capping it removes most false positives.
            np.minimum(
                higher_order,
                np.minimum(lower_order, np.roll(lower_order, 1)),
                out=higher_order,
            )
            context_counts = estimate_counts(np.roll(lower_order, 1))
            probs += (
                max_weight
                * (estimate_counts(higher_order) - context_counts * probs)
                / (context_counts + confidence)
            )
        probs[offsets[:-1]] = 1.0
        log_probs = arrays.reduce_segments(np.log10(probs), offsets)
        return {
            "log10_probability": log_probs,
            "perplexity": 10 ** (-log_probs / (np.diff(offsets) - 1)),
        }

    if model.filter_bytes <= max_filter_bytes:
        broadcast = _broadcast_filter(model)
        return with_computed_columns(
            documents, lambda texts: score_texts(texts, broadcast.value.levels), _SCORES
        )

    temp_col = unique_column_name(documents, "_probed")
    with StagingWorkspace(documents.sparkSession) as workspace:
        scored = join_as_struct(
            documents,
            document_key(),
            _score_in_blocks(documents, model, score_texts, workspace),
            temp_col,
            sparse=False,
        )
    return append_columns(
        scored,
        {
            field: F.col(temp_col)[field]
            for field in ("log10_probability", "perplexity")
        },
    ).drop(temp_col)


@dataclass
class _BroadcastFilter:
    name: str
    starts: np.ndarray
    sizes: np.ndarray

    @cached_property
    def value(self) -> LogFrequencyFilter:
        words = np.memmap(SparkFiles.get(self.name), np.uint64, "r")
        return LogFrequencyFilter(np.asarray(words), self.starts, self.sizes)


def _broadcast_filter(model: NgramModel) -> _BroadcastFilter:
    """Distribute the filter once per executor, as a file that its Python workers memory-map.

    A broadcast variable would keep one copy in the executor and another in each of its Python workers.
    """
    spark = model.shards.sparkSession
    fs, path = files.get_filesystem_and_path(
        spark, files.qualify_path(spark, new_staging_path(spark))
    )
    with closing(fs.create(path)) as stream:
        layout = write_shards(
            model.shards.toLocalIterator(), model.shard_count, stream.write
        )
    spark.sparkContext.addFile(path.toUri().toString())
    return _BroadcastFilter(path.getName(), *layout)


def _score_in_blocks(
    documents: DataFrame,
    model: NgramModel,
    score: Callable,
    workspace: StagingWorkspace,
) -> DataFrame:
    """Return the scores for each document ``key`` using distributed lookups against the sharded filter.

    Rows are hash-partitioned into blocks of about 2 MB. Each block sends each shard the fingerprints of its
    distinct n-grams as one binary value, and receives one byte per fingerprint. Requests and responses are both
    ordered by n-gram key, so the n-gram keys themselves do not need to be shuffled.
    """
    order = model.order
    shard_count = model.shard_count
    row_id = F.monotonically_increasing_id().alias("row")
    texts = workspace.stage(
        documents.select(
            sanitize_text().alias("text"), document_key().alias("key"), row_id
        )
    )
    text_bytes = (
        texts.agg(F.sum(F.octet_length("text") + 2 * _TYPICAL_WORD_BYTES)).first()[0]
        or 1
    )
    replica_count = math.ceil(
        order * text_bytes / _TYPICAL_WORD_BYTES / shard_count / _PROBES_PER_COPY
    )
    block_id = F.pmod(
        F.xxhash64("row"), F.lit(math.ceil(text_bytes / _COUNTED_AT_ONCE_BYTES))
    )
    blocks = texts.select(block_id.alias("block"), "key", "text").groupBy("block")

    def build_requests(block: pa.Table) -> pa.Table:
        keys = np.sort(
            pd.unique(
                _compute_ngram_keys(block["text"].combine_chunks(), order)[0].ravel()
            )
        )
        shard_ids = assign_shards(keys, shard_count)
        offsets = arrays.find_run_offsets(shard_ids)
        requester_ids = pa.repeat(block["block"][0], len(offsets) - 1)
        return pa.table(
            {
                "shard": shard_ids[offsets[:-1]],
                "asker": requester_ids,
                "data": _pack_segments(keys, offsets),
            }
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        def get_levels(keys: np.ndarray) -> np.ndarray:
            levels = np.empty(len(keys), np.int8)
            levels[np.argsort(keys)] = _unpack_segments(
                responses.sort_by("shard")["levels"], np.int8
            )
            return levels

        return pa.table(
            {"key": block["key"], **score(block["text"].combine_chunks(), get_levels)}
        )

    requests = blocks.applyInArrow(
        build_requests, "shard long, asker long, data binary"
    )
    replicas = model.shards.selectExpr(
        "shard", "-1L", "bits", f"explode(sequence(0L, {replica_count - 1}))"
    )
    probe_input = requests.withColumn("copy", F.col("asker") % replica_count).union(
        replicas
    )
    partitioned = probe_input.repartition("shard", "copy").sortWithinPartitions(
        "shard", "asker"
    )
    responses = partitioned.mapInArrow(
        _probe_shards, "asker long, shard long, levels binary"
    ).groupBy("asker")
    scored = blocks.cogroup(responses).applyInArrow(
        score_block, f"key struct<doc_id: long, text_hash: long>, {_SCORES}"
    )
    return scored.dropDuplicates(["key"])


def _probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Process a stream of lookup requests. Each shard's bits, if any, must come first, with ``asker`` set to -1."""
    loaded_filters = {}
    empty_filter = LogFrequencyFilter.assemble([], 1)
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        is_filter_row = batch["asker"].to_numpy() < 0
        for start, end in pairwise(arrays.find_run_offsets(shard_ids, is_filter_row)):
            rows = batch.slice(start, end - start)
            if is_filter_row[start]:
                loaded_filters = {
                    shard_ids[start]: LogFrequencyFilter.assemble(
                        [(0, rows["data"][0].as_py())], 1
                    )
                }
                continue
            levels = loaded_filters.get(shard_ids[start], empty_filter).levels(
                _unpack_segments(rows["data"]).astype(np.uint64)
            )
            offsets = arrays.lengths_to_offsets(
                pc.binary_length(rows["data"]).to_numpy() // 4
            )
            yield rows.select(["asker", "shard"]).append_column(
                "levels", _pack_segments(levels, offsets, np.int8)
            )


def _compute_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram keys and per-text offsets. ``keys[n - 1, i]`` identifies the n-gram ending at token i.

    Each text is prefixed with a start marker, and n-grams that would extend before it get key 0. Only unigrams
    have odd keys, so a shard can identify and count them.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    offsets = arrays.lengths_to_offsets(word_counts + 2)
    positions = arrays.concat_ranges(0, word_counts + 2)
    tokens = np.where(positions == 0, _START, _END)
    tokens[arrays.concat_ranges(offsets[:-1] + 1, word_counts)] = words.hashes()
    keys = np.zeros((order, len(tokens)), np.uint64)
    keys[0] = tokens | 1
    for context_len in range(1, order):
        keys[context_len, context_len:] = (
            arrays.rolling_hashes(tokens, context_len + 1) << 1
        ) * (positions[context_len:] >= context_len)
    return keys, offsets


def _pack_segments(
    values: np.ndarray, offsets: np.ndarray, kind: type = np.uint32
) -> pa.Array:
    """Downcast values to dtype ``kind`` and pack each segment into one opaque binary value for Spark to shuffle."""
    downcast = values.astype(kind)
    buffers = [
        None,
        pa.py_buffer((downcast.itemsize * offsets).astype(np.int32)),
        pa.py_buffer(downcast),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_segments(values: pa.Array, kind: type = np.uint32) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), kind)
