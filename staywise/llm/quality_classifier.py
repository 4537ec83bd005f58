"""Train and apply a boosted-tree quality classifier using text statistics from labelled documents."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.arrays import (
    lengths_to_segment_ids,
    concat_ranges,
    reduce_segments,
    rolling_hashes,
    find_run_offsets,
    find_true_intervals,
)
from staywise.llm.boosted_trees import BoostingConfig, TreeEnsemble, fit_trees
from staywise.llm.columns import pack_rows, unpack_rows, with_computed_columns
from staywise.llm.words import Words, hash_spans
from staywise.sources.scratch import stage

MAX_TRAINING_ROWS = 50_000

# Each byte class yields one feature: its fraction of the text. Other symbols and control bytes form an extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    bytes(range(128, 256)),
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES)
                if byte in members
            ),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ]
)
# In most languages, words up to this length are a proxy for function words.
_SHORT_WORD_BYTES = 3


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one finite feature vector per text: length statistics, word and line diversity, and byte class ratios."""
    words = Words.of(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    word_counts = np.diff(words.offsets)
    byte_counts = np.diff(words.byte_offsets)
    line_starts, line_ends = find_true_intervals(words.data != ord("\n"))
    line_counts = np.diff(np.searchsorted(line_starts, words.byte_offsets))

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return reduce_segments(values, words.offsets) / np.maximum(word_counts, 1)

    def compute_ngram_diversity(n: int) -> np.ndarray:
        counts = np.maximum(word_counts - n + 1, 0)
        return _compute_diversity(
            rolling_hashes(hashes, n)[concat_ranges(words.offsets[:-1], counts)], counts
        )

    n_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        lengths_to_segment_ids(byte_counts) * n_classes
        + _BYTE_CLASS_LOOKUP[words.data],
        minlength=len(texts) * n_classes,
    )
    return np.column_stack(
        [
            word_counts,
            word_counts / np.maximum(line_counts, 1),
            average_over_words(lengths),
            reduce_segments(lengths, words.offsets, np.maximum),
            average_over_words(lengths <= _SHORT_WORD_BYTES),
            average_over_words(
                (hashes == np.roll(hashes, 1)) & (concat_ranges(0, word_counts) > 0)
            ),
            compute_ngram_diversity(1),
            compute_ngram_diversity(3),
            _compute_diversity(
                hash_spans(words.data, line_starts, line_ends), line_counts
            ),
            class_counts.reshape(-1, n_classes) / byte_counts[:, None],
        ]
    )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Fit boosted trees on the documents whose ``doc_id`` has a ``quality`` of 1 or 0 in ``labels``.

    Training uses up to ``max_training_rows`` labelled documents with the lowest ID hashes, so the model is
    independent of partitioning and row order. Null IDs and other label values are ignored, and conflicting
    labels resolve to 0. If there are no labelled documents, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    matched_labels = stage(
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    # Pre-filter to twice the required fraction: this keeps the lowest hashes and limits the input to the top-k task.
    sample_fraction = (2 * max_training_rows + 100) / max(matched_labels.count(), 1)
    sampled_labels = F.broadcast(
        matched_labels.filter(sort_keys[0] / 2.0**64 + 0.5 <= sample_fraction)
        .orderBy(*sort_keys)
        .limit(max_training_rows)
    )

    def compute_features(texts: pa.Array) -> dict:
        return {"statistics": pa.array(list(extract_text_features(texts)))}

    labelled_df = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    features_df = (
        with_computed_columns(labelled_df, compute_features, "statistics array<double>")
        .drop("text")
        .distinct()
    )
    sample = (
        features_df.orderBy(*sort_keys, "statistics").limit(max_training_rows).toArrow()
    )
    features = np.array(list(sample["statistics"].to_numpy()))
    return fit_trees(features, sample["label"].to_numpy().astype(float), config)


def with_quality_score(documents: DataFrame, classifier: TreeEnsemble) -> DataFrame:
    """Add ``quality_score``, the predicted probability of label 1, based only on the text.

    Null text is scored as an empty string, and long text is not truncated. Each input row, including duplicates, yields
    one output row. Other columns are preserved, including nulls; an existing ``quality_score`` is overwritten.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {"quality_score": classifier.probabilities(extract_text_features(texts))}

    return with_computed_columns(documents, score_batch, "quality_score double")


def drop_low_quality(
    documents: DataFrame, classifier: TreeEnsemble, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their original columns unchanged."""
    return unpack_rows(
        with_quality_score(pack_rows(documents), classifier).filter(
            F.col("quality_score") >= threshold
        )
    )


def _compute_diversity(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the distinct-item ratio and most-frequent-item ratio of each text, given ``counts`` hashes per text."""
    keys = np.sort(lengths_to_segment_ids(counts) << 40 | (hashes >> 24).view(np.int64))
    run_offsets = find_run_offsets(keys)
    text_offsets = np.searchsorted(
        keys[run_offsets[:-1]] >> 40, np.arange(len(counts) + 1)
    )
    max_frequencies = reduce_segments(np.diff(run_offsets), text_offsets, np.maximum)
    return (
        np.column_stack([np.diff(text_offsets), max_frequencies])
        / np.maximum(counts, 1)[:, None]
    )
