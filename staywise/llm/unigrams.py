"""Exact unigram scoring of texts, used as the baseline for evaluating n-gram models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.arrays import lengths_to_offsets, reduce_segments
from staywise.llm.columns import (
    join_as_struct,
    broadcast,
    map_slices,
    sanitize_text,
    document_key,
    append_columns,
)
from staywise.operators.execution import unique_column_name
from staywise.sources.scratch import StagingWorkspace

SMOOTHING_ALPHA = 0.1
MAX_COMMON_WORDS = 2**22

_MAX_COMMON_WORD_BYTES = 24
_BATCH_BYTES = 2 * 2**20


def with_unigram_score(
    documents: DataFrame, training: DataFrame, max_common: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (tokens that occur in ``training``), ``train_tokens`` and ``base_score``.

    Tokens are ASCII-lowercased words followed by one end token. A null or empty text has only the end token. The
    score sums log10((c + 0.1) / (N + 0.1 (V + 1))) for a token seen c times in N training tokens, V of them distinct.

    The vocabulary stays distributed. Only short words with over N / ``max_common`` occurrences are broadcast, which
    caps the broadcast at ``max_common`` words. The rest are looked up with a join and are too rare to skew it.
    """

    def count_tokens(texts: pa.Array) -> dict:
        token_counts = _tokens(texts)[0].value_counts()
        return {
            "token": token_counts.field("values"),
            "seen": token_counts.field("counts"),
        }

    with StagingWorkspace(documents.sparkSession) as workspace:
        partial_counts = map_slices(
            training.select(sanitize_text()),
            count_tokens,
            "token string, seen long",
            _BATCH_BYTES,
        )
        vocabulary = workspace.stage(
            partial_counts.groupBy("token").agg(F.sum("seen").alias("seen"))
        )
        total_tokens, vocab_size = vocabulary.agg(
            F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")
        ).first()
        is_common = (F.col("seen") > total_tokens / max_common) & (
            F.octet_length("token") <= _MAX_COMMON_WORD_BYTES
        )

        scored = _score_common_tokens(documents, vocabulary.filter(is_common).toArrow())
        scored = workspace.stage(
            scored.withColumn("row", F.monotonically_increasing_id())
        )
        rare_matches = scored.select("row", F.explode("rare").alias("token")).join(
            vocabulary.filter(~is_common), "token"
        )
        rare_gain = F.sum(F.log10(1 + F.col("seen") / SMOOTHING_ALPHA)).alias(
            "rare_gain"
        )
        rare_scores = rare_matches.groupBy("row").agg(
            F.count("*").alias("rare_known"), rare_gain
        )

        unseen_log_prob = float(
            np.log10(
                SMOOTHING_ALPHA / (total_tokens + SMOOTHING_ALPHA * (vocab_size + 1))
            )
        )
        columns = {
            "n_tokens": F.col("n_tokens"),
            "n_known": F.col("common_known") + F.zeroifnull("rare_known"),
            "train_tokens": F.lit(total_tokens).cast("long"),
            "base_score": F.col("n_tokens") * unseen_log_prob
            + F.col("common_gain")
            + F.zeroifnull("rare_gain"),
        }
        scores = (
            scored.join(rare_scores, "row", "left")
            .withColumns(columns)
            .select("key", *columns)
        )
        scores_col = unique_column_name(documents, "_unigrams")
        joined = join_as_struct(
            documents,
            document_key(),
            scores.dropDuplicates(["key"]),
            scores_col,
            sparse=False,
        )
    return append_columns(
        joined, {column: F.col(scores_col)[column] for column in columns}
    ).drop(scores_col)


def _score_common_tokens(documents: DataFrame, common_vocab: pa.Table) -> DataFrame:
    """Sum each row's log-probability gain of common tokens over unseen ones, and list its other tokens in ``rare``."""
    broadcast_vocab = broadcast(documents.sparkSession, common_vocab.combine_chunks())

    def score_batch(texts: pa.Array, keys: pa.Array) -> dict:
        tokens, offsets = _tokens(texts)
        counts = (
            broadcast_vocab.value["seen"]
            .take(pc.index_in(tokens, broadcast_vocab.value["token"]))
            .fill_null(0)
            .to_numpy()
        )
        return {
            "key": keys,
            "n_tokens": np.diff(offsets),
            "common_known": reduce_segments(counts > 0, offsets),
            "common_gain": reduce_segments(
                np.log10(1 + counts / SMOOTHING_ALPHA), offsets
            ),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(counts == 0)[offsets], tokens.filter(counts == 0)
            ),
        }

    schema = """key struct<doc_id: long, text_hash: long>, n_tokens long, common_known long, common_gain double,
        rare array<string>"""
    return map_slices(
        documents.select(sanitize_text(), document_key()),
        score_batch,
        schema,
        _BATCH_BYTES,
    )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and per-text offsets. The end token is the empty string, so no word collides with it."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    terminated = pc.if_else(
        pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    return tokens.flatten(), tokens.offsets.to_numpy().astype(np.int64)
