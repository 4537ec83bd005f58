"""NumPy helpers for the flat arrays in which a task stores the concatenated words of many documents.

``offsets`` has one more entry than there are documents: document i spans ``offsets[i]:offsets[i + 1]``.
Intervals are half-open: [start, end).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def seeded_hashes(seed: int, count: int) -> np.ndarray:
    """Generate pseudorandom unsigned 64-bit integers that are reproducible across machines."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA + np.uint64(seed)
    )


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values, indexed by the window's start position."""
    hashes = np.zeros(max(len(values) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + len(hashes)]
    return mix64(hashes)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths) -> np.ndarray:
    """Return the segment id of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts, lengths) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment with ``ufunc`` (sum by default). Empty segments yield 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros(len(is_nonempty), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each key."""
    order = np.argsort(keys)
    run_starts = find_run_offsets(keys[order])[:-1]
    return keys[order[run_starts]], np.add.reduceat(
        values[order], run_starts, dtype=np.int64
    )


def look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if it is missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.broadcast_to(default, query_keys.shape)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def count_interval_coverage(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Count the intervals that cover each position below ``size``."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1)[:size]
        - np.bincount(ends, minlength=size + 1)[:size]
    )


def find_true_intervals(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each group.

    Returns the first row index and the end position of each merged interval, sorted by group and start.
    """
    order = np.lexsort((starts, *reversed(group_keys)))
    group_shifts = (
        lengths_to_segment_ids(
            np.diff(find_run_offsets(*(key[order] for key in group_keys)))
        )
        << 33
    )
    running_max_end = np.maximum.accumulate(ends[order] + group_shifts)
    is_start = np.ones(len(order), bool)
    is_start[1:] = (starts[order] + group_shifts)[1:] > running_max_end[:-1]
    return order[is_start], np.maximum.reduceat(ends[order], np.flatnonzero(is_start))


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, or 0 for a null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def flatten_list_fields(lists: pa.Array, *field_names: str) -> list[np.ndarray]:
    """Extract the named integer fields from Arrow lists of structs as flat arrays."""
    return [
        lists.flatten().field(name).to_numpy().astype(np.int64) for name in field_names
    ]


def build_struct_lists(row_indices: np.ndarray, rows: int, **fields) -> pa.Array:
    """Build an Arrow array of ``rows`` struct lists from flat fields, which must be sorted by ``row_indices``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(rows + 1)), structs
    )
