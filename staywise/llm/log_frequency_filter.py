"""A log-frequency Bloom filter that approximates counts to within a constant factor (Talbot and Osborne, 2007).

A key with count c has level 1 + floor(log2 c), and is inserted once for each level up to that. A lookup probes
levels in ascending order until the first miss, so it never underestimates the level and overestimates only on a
false positive. All bits of a probe fall in the same 64-bit word, so each probe costs one memory access.

The filter is split into independently built shards. The upper 32 bits of a 64-bit key select the shard, and the
lower 32 bits are its fingerprint within that shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

from staywise.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges

# Together, these settings give a false positive rate of about 1% per probe.
BITS_PER_INSERT = 12
_BITS_PER_PROBE = 5

_MAX_LEVEL = 63


def assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Return the shard id of each key. The mapping is monotonic, so sorted keys yield sorted shard ids."""
    return ((keys >> 32) * np.uint64(shard_count) >> 32).view(np.int64)


def build_shard(
    fingerprints: np.ndarray, counts: np.ndarray, bits_per_insert: int = BITS_PER_INSERT
) -> bytes:
    """Build the bit array for one shard, sized to fit the given counts."""
    levels = np.frexp(counts)[1]
    words = np.zeros(int(levels.sum()) * bits_per_insert // 64 + 1, np.uint64)
    word_indices, masks = _compute_probe_bits(
        np.repeat(fingerprints, levels),
        concat_ranges(1, levels).view(np.uint64),
        np.uint64(len(words)),
    )
    np.bitwise_or.at(words, word_indices, masks)
    return words.tobytes()


def write_shards(
    shard_data: Iterable[tuple[int, bytes]],
    shard_count: int,
    write: Callable[[bytes], object],
) -> tuple[np.ndarray, np.ndarray]:
    """Stream shards to ``write`` and return their offsets and sizes in words. Missing shards share one zero word."""
    starts = np.zeros(shard_count, np.int64)
    sizes = np.ones(shard_count, np.uint64)
    words_written = 1
    write(bytes(8))
    for shard_id, bits in shard_data:
        write(bits)
        starts[shard_id], sizes[shard_id] = words_written, len(bits) // 8
        words_written += len(bits) // 8
    return starts, sizes


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range: 0, 1, 2.5, 5.5 and so on."""
    return np.where(levels > 0, 0.75 * np.exp2(levels, dtype=float) - 0.5, 0.0)


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A sharded filter stored as one array of 64-bit words, with each shard's start offset and size in words."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def assemble(
        cls, shard_data: Iterable[tuple[int, bytes]], shard_count: int
    ) -> LogFrequencyFilter:
        """Build an in-memory filter from ``(shard_id, bits)`` pairs."""
        buffer = bytearray()
        starts, sizes = write_shards(shard_data, shard_count, buffer.extend)
        return cls(np.frombuffer(buffer, np.uint64), starts, sizes)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the frequency level of each key, or 0 if it is not in the filter."""
        shard_ids = assign_shards(keys, len(self.starts))
        starts = self.starts[shard_ids]
        sizes = self.sizes[shard_ids]
        levels = np.zeros(len(keys), np.int8)
        active = np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            word_indices, masks = _compute_probe_bits(
                keys[active].astype(np.uint32), level, sizes[active]
            )
            active = active[self.words[starts[active] + word_indices] & masks == masks]
            if not len(active):
                break
            levels[active] = level
        return levels


def _compute_probe_bits(
    fingerprints: np.ndarray, levels, word_count
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index in ``[0, word_count)`` and the bit mask for each fingerprint and level."""
    hashes = mix64((fingerprints.astype(np.uint64) << 8 | levels) * GOLDEN_GAMMA)
    masks = np.zeros(len(hashes), np.uint64)
    for bit in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * word_count >> 32).view(np.int64), masks
