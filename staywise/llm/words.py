"""Vectorized word tokenization, shingling and hashing for batches of texts."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staywise.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    find_run_offsets,
    find_true_intervals,
)

SHINGLE_WORDS = 5

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def flatten_to_bytes(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each non-null text in ``before`` and ``after``, and return the concatenated UTF-8 bytes and offsets."""
    padded = pc.binary_join_element_wise(before, texts.cast(pa.string()), after, "")
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + (
        concat_ranges(0, chunk_counts) << 3
    )
    remaining_bytes = np.repeat(ends, chunk_counts) - chunk_starts
    chunks = uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return np.add.reduceat(
        mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(chunk_counts)[:-1],
    )


class Words(NamedTuple):
    """Tokenized texts, with words stored as byte spans of ``data``. Each text in ``data`` is newline-terminated."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize non-null texts on ASCII whitespace."""
        data, byte_offsets = flatten_to_bytes(texts, after="\n")
        starts, ends = find_true_intervals((data != 32) & ((data < 9) | (data > 13)))
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased words and each text's offset into them."""
    words = Words.of(pc.utf8_lower(texts))
    return words.hashes(), words.offsets


def build_shingle_sets(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A text with fewer than ``shingle_size`` words produces one shingle, or none if it has no words.
    """
    hashes, offsets = hash_lowercase_words(texts)
    word_counts = np.diff(offsets)
    padded_offsets = lengths_to_offsets(
        np.where(
            word_counts > 0, np.maximum(word_counts, shingle_size), shingle_size - 1
        )
    )
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hashes
    shingles = rolling_hashes(padded, shingle_size)
    sorted_shingles = (
        np.sort(shingles[start : end - shingle_size + 1])
        for start, end in pairwise(padded_offsets)
    )
    return [
        text_shingles[find_run_offsets(text_shingles)[:-1]]
        for text_shingles in sorted_shingles
    ]
