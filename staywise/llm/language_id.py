"""Identify a text's language by finding the model that compresses it into the fewest bits.

Each language has a byte-level context tree for prediction by partial matching (PPM; Cleary and Witten, 1984;
Moffat, 1990). A byte is encoded in the longest context in which it was observed. Each longer known context
emits an escape, whose count is the number of distinct bytes seen there, and excludes those bytes from the
shorter contexts. Counts are fixed after training, so the code length is exact and independent of other texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.arrays import (
    look_up,
    lengths_to_segment_ids,
    reduce_segments,
    find_run_offsets,
    sum_by_key,
)
from staywise.llm.columns import (
    broadcast,
    map_slices,
    sanitize_text,
    with_computed_columns,
)
from staywise.llm.words import flatten_to_bytes
from staywise.operators.joins import lookup_join

UNDETERMINED = "und"

SAMPLE_BYTES = 4 * 2**20
MAX_SEQUENCES = 4_000_000

_MAX_ORDER = 6


class _TreeLevel(NamedTuple):
    """The nodes of a context tree at one depth. A sequence packs a context and its next byte into one integer."""

    sequences: np.ndarray
    byte_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """A static PPM model for one language, with levels ordered from the empty context to the longest."""

    depths: Sequence[_TreeLevel]

    @classmethod
    def grow(cls, sequences: np.ndarray, counts: np.ndarray, order: int) -> ContextTree:
        """Build the tree from the counts of sequences of ``order`` + 1 bytes.

        Every byte observed in a context was also observed in its parent, so excluding those bytes rescales the
        parent's remaining probabilities by a single factor. That factor is included in the context's escape cost.
        """
        levels = []
        for depth in range(order + 1):
            suffixes, suffix_counts = sum_by_key(
                _last_bytes(sequences, depth + 1), counts
            )
            offsets = find_run_offsets(suffixes >> 8)
            distinct_counts = np.diff(offsets)
            escape_counts = distinct_counts % 256
            totals = reduce_segments(suffix_counts, offsets) + escape_counts
            excluded_mass = reduce_segments(
                np.exp2(-cls(levels).bits(suffixes)), offsets
            )
            escape_weights = np.divide(
                escape_counts / totals,
                1 - excluded_mass,
                out=np.ones(len(totals)),
                where=escape_counts > 0,
            )
            byte_bits = np.log2(
                totals[lengths_to_segment_ids(distinct_counts)] / suffix_counts
            )
            levels.append(
                _TreeLevel(
                    suffixes,
                    byte_bits,
                    suffixes[offsets[:-1]] >> 8,
                    -np.log2(escape_weights),
                )
            )
        return cls(levels)

    def bits(self, sequences: np.ndarray) -> np.ndarray:
        """Return the code length of each sequence's last byte, given the preceding bytes."""
        bits = np.full(len(sequences), 8.0)
        for length, level in enumerate(self.depths, start=1):
            suffixes = _last_bytes(sequences, length)
            backoff_bits = bits + look_up(
                level.contexts, level.escape_bits, suffixes >> 8, 0.0
            )
            bits = look_up(level.sequences, level.byte_bits, suffixes, backoff_bits)
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language name."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of code lengths in bits, with one row per text and one column per language."""
        sequences, offsets = _extract_sequences(texts, self.order)
        inverse, unique_sequences = pd.factorize(sequences, sort=True)
        return np.column_stack(
            [
                reduce_segments(tree.bits(unique_sequences)[inverse], offsets)
                for tree in self.trees.values()
            ]
        )


def fit_language_models(
    documents: DataFrame,
    order: int = 4,
    sample_bytes: int = SAMPLE_BYTES,
    max_sequences: int = MAX_SEQUENCES,
) -> LanguageModels:
    """Train PPM models with contexts of up to ``order`` bytes on the non-empty texts that have a ``lang`` label.

    Each language is downsampled to about ``sample_bytes`` of whole texts, or used in full if smaller, to avoid
    bias towards common languages. Sampling is hash-based and keeps at least one text per language. The models
    are broadcast to every worker, so more than ``max_sequences`` distinct sequences raises ``ValueError``.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}, not {order}")
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / 2.0**53
    labelled = documents.select(
        sanitize_text().alias("text"),
        F.col("lang").cast("string"),
        uniform_hash.alias("draw"),
    )
    labelled = labelled.where("lang IS NOT NULL AND text != ''")
    sample_fraction = F.greatest(
        sample_bytes / F.sum(F.octet_length("text")), F.min("draw")
    )
    fractions = labelled.groupBy("lang").agg(sample_fraction.alias("share"))
    sample = (
        lookup_join(labelled, fractions, ["lang"], "draw")
        .where("draw <= share")
        .select("text", "lang")
    )

    def count_sequences(texts: pa.Array, languages: pa.Array) -> dict:
        labels = languages.unique()
        sequences_by_lang = (
            _extract_sequences(texts.filter(pc.equal(languages, lang)), order)[0]
            for lang in labels
        )
        sequences, counts = zip(
            *(
                np.unique(lang_sequences, return_counts=True)
                for lang_sequences in sequences_by_lang
            )
        )
        lang_indices = lengths_to_segment_ids(list(map(len, counts)))
        return {
            "lang": labels.take(lang_indices),
            "sequence": np.concatenate(sequences),
            "seen": np.concatenate(counts),
        }

    partial_counts = map_slices(
        sample, count_sequences, "lang string, sequence long, seen long"
    )
    total_counts = (
        partial_counts.groupBy("lang", "sequence")
        .agg(F.sum("seen").alias("seen"))
        .limit(max_sequences + 1)
        .toArrow()
    )
    if len(total_counts) > max_sequences:
        raise ValueError(
            f"The models would hold over {max_sequences} sequences; lower order or sample_bytes"
        )

    def build_tree(lang: str) -> ContextTree:
        lang_counts = total_counts.filter(pc.equal(total_counts["lang"], lang))
        return ContextTree.grow(
            lang_counts["sequence"].to_numpy(), lang_counts["seen"].to_numpy(), order
        )

    return LanguageModels(
        order,
        {
            lang: build_tree(lang)
            for lang in sorted(total_counts["lang"].unique().to_pylist())
        },
    )


def with_language(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``lang_score`` under a uniform prior, and its ``code_bits``.

    Ties are broken by language name. Text that is null or has no letters, or any text if there are no models,
    gets ``und`` with a score of 0 and null bits. Long texts are not truncated. Each input row, including duplicates,
    yields one output row. Other columns are preserved, including nulls, unless an output column has the same name.
    """
    models_broadcast = broadcast(documents.sparkSession, models)
    labels = np.array([*models.trees, UNDETERMINED])

    def predict_language(texts: pa.Array) -> dict:
        is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & (len(labels) > 1)
        bits = (
            models_broadcast.value.code_lengths(texts)
            if is_classifiable.any()
            else np.zeros((len(texts), 1))
        )
        min_bits = bits.min(axis=1)
        return {
            "lang_pred": labels[np.where(is_classifiable, bits.argmin(axis=1), -1)],
            "lang_score": is_classifiable
            / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "code_bits": pa.array(min_bits, mask=~is_classifiable),
        }

    return with_computed_columns(
        documents,
        predict_language,
        "lang_pred string, lang_score double, code_bits double",
    )


def _extract_sequences(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte with its ``order`` preceding bytes, left-padding each text with line feeds."""
    data, offsets = flatten_to_bytes(texts, before="\n" * order)
    sequences = np.zeros(len(data) - order, np.int64)
    for position in range(order + 1):
        sequences <<= 8
        sequences |= data[position : position + len(sequences)]
    cross_boundary_indices = offsets[1:-1, None] - np.arange(1, order + 1)
    return np.delete(
        sequences, cross_boundary_indices.ravel()
    ), offsets - order * np.arange(len(offsets))


def _last_bytes(sequences: np.ndarray, num_bytes: int) -> np.ndarray:
    return sequences & ((1 << 8 * num_bytes) - 1)
