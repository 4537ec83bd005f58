"""Approximate multi-pattern substring search using a q-gram index.

By the q-gram lemma, an excerpt of m characters that matches with at most k edits shares at least
m + 1 - q (k + 1) of its q-grams with the text, on k + 1 adjacent diagonals (Rasmussen, Stoye and Myers,
2006). Shared q-grams are counted in a sliding window over overlapping diagonal bands. In regions that reach
this threshold, the lemma is applied again with shorter q-grams to filter candidate start positions. The
remaining candidates are verified with banded alignment. The filters produce no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from staywise.llm.arrays import (
    count_interval_coverage,
    merge_intervals,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)

# Delimits concatenated texts and never matches a pattern character.
SEPARATOR = 0

_HITS_AT_ONCE = 2**21
_CELLS_PER_BATCH = 2**17
_INITIAL_STRIDE = 32
_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_SLOT_BITS = 22
_DIAGONAL_BITS = 36
_DIAGONAL_MASK = (1 << _DIAGONAL_BITS) - 1


class Occurrences(NamedTuple):
    """Parallel arrays holding each match's pattern ID, start and end offsets in the text, and edit distance."""

    patterns: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edits: np.ndarray


class QgramIndex:
    """Inverted q-gram index over patterns given as concatenated code points, each at least q characters long.

    An excerpt is any substring of a pattern with at least ``excerpt_chars`` characters. Shorter patterns must match
    in full, as must all patterns by default. A match allows up to ``error_rate`` edits per character, capped so
    that at least one q-gram stays intact.
    """

    def __init__(
        self,
        characters: np.ndarray,
        lengths: np.ndarray,
        q: int,
        error_rate: float,
        excerpt_chars: int | None = None,
    ):
        self.q = q
        self.characters = characters
        self.lengths = lengths
        self.firsts = lengths_to_offsets(lengths)[:-1]
        self.error_rate = error_rate
        self.min_chars = (
            lengths if excerpt_chars is None else np.minimum(lengths, excerpt_chars)
        )
        # Longer excerpts need no check: if one matches, one of its halves is also within the error rate.
        self.max_chars = np.minimum(lengths, 2 * self.min_chars - 1)
        sizes = np.arange(self.max_chars.max(initial=0) + 1)
        self.budget_by_size = np.minimum(
            (sizes * error_rate + 1e-9).astype(np.int64), sizes // q - 1
        )
        self.budgets = self.budget_by_size[self.max_chars]
        size_counts = self.max_chars - self.min_chars + 1
        thresholds = (sizes + 1 - q * (self.budget_by_size + 1))[
            concat_ranges(self.min_chars, size_counts)
        ]
        self.least_shared = np.minimum.reduceat(
            thresholds, lengths_to_offsets(size_counts)[:-1]
        )
        # Each band spans two bins of diagonals, and each bin is wider than the largest edit budget.
        self.bin_bits = int(self.budgets.max(initial=0)).bit_length()
        self.longest = int(lengths.max(initial=0))

        counts = lengths - q + 1
        self.slot_bits = min(int(counts.sum()).bit_length() + 5, _MAX_SLOT_BITS)
        slots = self._slots(characters)[concat_ranges(self.firsts, counts)]
        # Adding a text position to a posting yields the pattern ID and diagonal (offset to be positive) as a packed key.
        self.postings = (
            lengths_to_segment_ids(counts) << _DIAGONAL_BITS
            | (self.longest - concat_ranges(0, counts))
        )[np.argsort(slots)]
        self.slot_offsets = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self.slot_bits)
        ).astype(np.int32)
        self.is_used = np.diff(self.slot_offsets) > 0

    @property
    def barrier_width(self) -> int:
        """Number of separators needed between texts to prevent a match from spanning two of them."""
        return 1 << self.bin_bits

    def search(self, text: np.ndarray) -> Occurrences:
        """Return possibly overlapping matches that together cover the minimum length of every matching excerpt."""
        matches = [np.zeros((4, 0), np.int64)]
        for regions in self._dense_regions(text):
            batch_offsets = find_run_offsets(
                np.cumsum(regions[3] + 3 * self.barrier_width) // _CELLS_PER_BATCH
            )
            for batch in map(slice, batch_offsets, batch_offsets[1:]):
                matches += self._search_regions(text, *regions[:, batch])
        return Occurrences(*np.concatenate(matches, axis=1))

    def _slots(self, characters: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position. Collisions can only inflate the hit counts."""
        return _hash_qgrams(characters, self.q, self.slot_bits)

    def _dense_regions(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of candidate regions: pattern ID, first diagonal of the band, start in the pattern and size.

        The text is processed in chunks with a bounded number of hits. Chunks overlap by more than the longest match.
        """
        slots = self._slots(text)
        positions = np.flatnonzero(self.is_used.take(slots))
        posting_starts = self.slot_offsets[slots[positions]]
        posting_counts = self.slot_offsets[slots[positions] + 1] - posting_starts
        chunk_offsets = find_run_offsets(np.cumsum(posting_counts) // _HITS_AT_ONCE)
        chunk_ends = np.searchsorted(
            positions,
            positions[chunk_offsets[1:] - 1]
            + len(self.budget_by_size)
            + self.barrier_width,
        )
        for chunk in map(slice, chunk_offsets, chunk_ends):
            postings = self.postings[
                concat_ranges(posting_starts[chunk], posting_counts[chunk])
            ]
            hits = (
                postings + np.repeat(positions[chunk], posting_counts[chunk])
            ) >> self.bin_bits
            order = np.argsort(hits)
            run_offsets = find_run_offsets(hits[order])
            bins = hits[order[run_offsets[:-1]]]
            hit_counts = np.diff(run_offsets)
            hit_counts[:-1] += hit_counts[1:] * (np.diff(bins) == 1)
            dense_idx = np.flatnonzero(
                hit_counts
                >= self.least_shared[bins >> (_DIAGONAL_BITS - self.bin_bits)]
            )
            pattern_positions = self.longest - (
                postings[
                    order[concat_ranges(run_offsets[dense_idx], hit_counts[dense_idx])]
                ]
                & _DIAGONAL_MASK
            )
            yield self._slide(
                np.repeat(bins[dense_idx] << self.bin_bits, hit_counts[dense_idx]),
                pattern_positions,
            )

    def _slide(self, bands: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return regions where one excerpt can reach the hit threshold, given each hit's band and pattern position."""
        positions = positions[np.lexsort((positions, bands))]
        pattern_ids = bands >> _DIAGONAL_BITS
        last_idx = np.arange(len(positions)) + self.least_shared[pattern_ids] - 1
        max_chars = self.max_chars[pattern_ids]
        starts = np.maximum(
            positions.take(last_idx, mode="clip") + self.q - max_chars, 0
        )
        ends = np.minimum(positions + max_chars, self.lengths[pattern_ids])
        dense_idx = np.flatnonzero(
            (last_idx < len(positions))
            & (bands.take(last_idx, mode="clip") == bands)
            & (starts <= positions)
        )
        merged_idx, ends = merge_intervals(
            starts[dense_idx], ends[dense_idx], bands[dense_idx]
        )
        first_idx = dense_idx[merged_idx]
        return np.array(
            [
                pattern_ids[first_idx],
                (bands[first_idx] & _DIAGONAL_MASK) - self.longest,
                starts[first_idx],
                ends - starts[first_idx],
            ]
        )

    def _search_regions(
        self,
        text: np.ndarray,
        pattern_ids: np.ndarray,
        diagonals: np.ndarray,
        region_starts: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Align a strided subset of the candidate starts, then the rest whose excerpts are not yet fully covered."""
        region_ids, offsets = self._possible_starts(
            text, pattern_ids, diagonals, region_starts, sizes
        )
        positions = lengths_to_offsets(sizes)[region_ids] + offsets
        min_chars = self.min_chars[pattern_ids[region_ids]]
        is_uncovered = np.ones(sizes.sum(), bool)
        batch_size = max(_CELLS_PER_BATCH >> self.bin_bits, 1)
        for pass_mask in (
            offsets % _INITIAL_STRIDE == 0,
            offsets % _INITIAL_STRIDE > 0,
        ):
            uncovered_cumsum = lengths_to_offsets(is_uncovered)
            pending = np.flatnonzero(
                pass_mask
                & (
                    uncovered_cumsum[positions + min_chars]
                    > uncovered_cumsum[positions]
                )
            )
            for start in range(0, len(pending), batch_size):
                batch = pending[start : start + batch_size]
                batch_regions = region_ids[batch]
                matched_idx, lengths, *match_fields = self._align(
                    text,
                    pattern_ids[batch_regions],
                    diagonals[batch_regions],
                    region_starts[batch_regions] + offsets[batch],
                )
                is_uncovered &= (
                    count_interval_coverage(
                        positions[batch[matched_idx]],
                        positions[batch[matched_idx]] + lengths,
                        len(is_uncovered),
                    )
                    == 0
                )
                yield np.array([pattern_ids[batch_regions[matched_idx]], *match_fields])

    def _possible_starts(
        self,
        text: np.ndarray,
        pattern_ids: np.ndarray,
        diagonals: np.ndarray,
        region_starts: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the region ID and in-region offset of each start where an excerpt shares enough half-length q-grams."""
        q, width = self.q // 2, 3 << self.bin_bits
        offsets = lengths_to_offsets(sizes + width)
        pattern_seq = self.characters.take(
            concat_ranges(self.firsts[pattern_ids] + region_starts, sizes + width),
            mode="clip",
        )
        text_seq = text.take(
            concat_ranges(
                diagonals - self.barrier_width + region_starts, sizes + width
            ),
            mode="clip",
        )
        pattern_seq, text_seq = (
            _hash_qgrams(seq, q, 16).astype(np.uint16)
            for seq in (pattern_seq, text_seq)
        )
        is_shared = np.zeros(len(pattern_seq) - width, bool)
        for shift in range(width):
            is_shared |= (
                pattern_seq[: len(is_shared)]
                == text_seq[shift : shift + len(is_shared)]
            )

        # One edit affects at most q q-grams, so allow q * error_rate unmatched q-grams per character.
        max_miss_rate = q * self.error_rate
        excess = lengths_to_offsets(~is_shared) - max_miss_rate * np.arange(
            len(is_shared) + 1
        )
        counts = np.maximum(sizes - self.min_chars[pattern_ids] + 1, 0)
        region_ids = lengths_to_segment_ids(counts)
        starts = concat_ranges(offsets[:-1], counts)
        region_bias = region_ids * float(offsets[-1])
        end_excess = (
            excess[starts + (self.min_chars[pattern_ids] - q + 1)[region_ids]]
            + region_bias
        )
        min_end_excess = np.minimum.accumulate(end_excess[::-1])[::-1] - region_bias
        candidates = np.flatnonzero(
            min_end_excess - excess[starts] <= max_miss_rate * (q - 1) + 1e-3
        )
        return (
            region_ids[candidates],
            starts[candidates] - offsets[region_ids[candidates]],
        )

    def _align(
        self,
        text: np.ndarray,
        pattern_ids: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Find the shortest excerpt within its edit budget from each pattern start, using vectorized banded alignment.

        Return each match's index into ``starts``, excerpt length, start and end in the text, and edit distance.
        An alignment may extend one bin below its band, where it shares no q-grams. Each DP cell is encoded as
        ``edits * width + starting diagonal``, so a single minimum propagates both values.
        """
        width = 3 << self.bin_bits
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        text_starts = diagonals - self.barrier_width + starts
        pattern_starts = self.firsts[pattern_ids] + starts
        max_chars = self.lengths[pattern_ids] - starts
        min_chars = self.min_chars[pattern_ids]
        max_chars = np.minimum(max_chars, self.max_chars[pattern_ids])
        cells = np.repeat(band_offsets, len(pattern_ids), axis=1)
        row = 0
        active = np.arange(len(pattern_ids))
        matches = [np.zeros((5, 0), np.int64)]
        while len(active):
            is_mismatch = (
                text.take(text_starts + (row + band_offsets), mode="clip")
                != self.characters[pattern_starts[active] + row]
            )
            deletion_costs = cells[1:] + width
            cells += is_mismatch * np.int32(width)
            np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
            cells = (
                np.minimum.accumulate(cells - band_offsets * width)
                + band_offsets * width
            )
            row += 1

            edits, start_diagonals = np.divmod(cells.min(axis=0), width)
            is_match = (edits <= self.budget_by_size[row]) & (row >= min_chars[active])
            if (matched_idx := np.flatnonzero(is_match)).size:
                ends = (
                    text_starts[matched_idx]
                    + cells[:, matched_idx].argmin(axis=0)
                    + row
                )
                lengths = np.full(len(matched_idx), row)
                matches.append(
                    np.array(
                        [
                            active[matched_idx],
                            lengths,
                            text_starts[matched_idx] + start_diagonals[matched_idx],
                            ends,
                            edits[matched_idx],
                        ]
                    )
                )
            if not (
                is_active := ~is_match
                & (row < max_chars[active])
                & (edits <= self.budget_by_size[max_chars[active]])
            ).all():
                active = active[is_active]
                text_starts = text_starts[is_active]
                cells = cells.compress(is_active, axis=1)
        return np.concatenate(matches, axis=1)


def _hash_qgrams(characters: np.ndarray, q: int, bits: int) -> np.ndarray:
    hashes = np.zeros(max(len(characters) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += characters[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes >> (32 - bits)
