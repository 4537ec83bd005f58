"""Compute min-hashes for all passages of a text at once, and compare aligned passages exactly.

A passage is ``width`` consecutive tokens, identified by its start position. The Cartesian tree of a text's
token hashes has the minimum hash at its root and the ranges on either side as its subtrees. Every passage that
lies within a node's span and contains the node has that node's hash as its min-hash, so one compact window
represents them all (Feng and Deng, 2021). Only about 2 n / width nodes are wide enough to contain a passage.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from staywise.llm import arrays


class CompactWindows(NamedTuple):
    """Runs of passages starting in [``firsts``, ``ends``) whose min-hash ``keys`` comes from the token at ``centres``.

    A window is ``tied`` if that token occurs again later in the window.
    """

    keys: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    centres: np.ndarray
    tied: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> CompactWindows:
    """Build the ordered compact windows for one hash function over the texts delimited by ``starts`` and ``ends``."""
    span_starts, centres, span_ends = _find_wide_subtrees(hashes, starts, ends, width)
    keys = hashes[centres]
    firsts = np.maximum(span_starts, centres - width + 1)
    lasts = np.minimum(centres, span_ends - width)
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = (keys[1:] != keys[:-1]) | (firsts[1:] > lasts[:-1])
    offsets = np.flatnonzero(is_boundary)
    first_nodes = offsets[:-1]
    last_nodes = offsets[1:] - 1
    return CompactWindows(
        keys[first_nodes],
        firsts[first_nodes],
        lasts[last_nodes] + 1,
        centres[first_nodes],
        last_nodes > first_nodes,
    )


def _find_wide_subtrees(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return the start, root and end of each subtree with at least ``width`` tokens, sorted by root position.

    All trees are split together, one level at a time. Tied minimum hashes become roots at the same level, which
    keeps the tree shallow for repetitive text.
    """
    nodes = [np.zeros((3, 0), np.int64)]
    while (is_wide := ends - starts >= width).any():
        starts, ends = starts[is_wide], ends[is_wide]
        offsets = arrays.lengths_to_offsets(ends - starts)
        positions = arrays.concat_ranges(starts, ends - starts)
        values = hashes[positions]
        min_indices = np.flatnonzero(
            values
            == np.repeat(np.minimum.reduceat(values, offsets[:-1]), ends - starts)
        )
        subtrees = np.searchsorted(offsets, min_indices, "right") - 1
        roots = positions[min_indices]
        nodes.append(np.array([starts[subtrees], roots, ends[subtrees]]))
        starts = np.sort(np.append(starts, roots + 1))
        ends = np.sort(np.append(ends, roots))
    nodes = np.concatenate(nodes, axis=1)
    return nodes[:, np.argsort(nodes[1])]


def compare_aligned(
    left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two token arrays of equal length.

    Returns the Jaccard similarity of the two passages' token sets at each position, and a mask of the tokens in
    ``left`` that also occur in ``right`` fewer than ``width`` positions away.
    """
    interleaved = np.column_stack([left, right]).ravel()
    order = np.argsort(interleaved, kind="stable")
    is_right = order % 2 == 1
    union_sizes = _rolling_distinct_counts(interleaved, order, 2 * width)[0::2]
    total_sizes = _rolling_distinct_counts(
        left, order[~is_right] // 2, width
    ) + _rolling_distinct_counts(right, order[is_right] // 2, width)

    is_shared = np.zeros(len(interleaved), bool)
    right_indices = order[is_right]
    for nearest in (np.cumsum(is_right) - 1, np.cumsum(is_right)):
        neighbours = right_indices.take(nearest, mode="clip")
        is_shared[order] |= (interleaved[neighbours] == interleaved[order]) & (
            np.abs(neighbours // 2 - order // 2) < width
        )
    return (total_sizes - union_sizes) / union_sizes, is_shared[0::2]


def compute_set_sizes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct tokens in the passage starting at each position."""
    return _rolling_distinct_counts(tokens, np.argsort(tokens, kind="stable"), width)


def _rolling_distinct_counts(
    tokens: np.ndarray, order: np.ndarray, width: int
) -> np.ndarray:
    """Count distinct tokens in the window of ``width`` starting at each position. ``order`` is their stable argsort."""
    positions = np.arange(len(tokens))
    duplicates = np.flatnonzero(tokens[order[1:]] == tokens[order[:-1]])
    counted_from = np.zeros(len(tokens), np.int64)
    counted_from[order[duplicates + 1]] = order[duplicates] + 1
    return arrays.count_interval_coverage(
        np.maximum(counted_from, positions - width + 1), positions + 1, len(tokens)
    )
