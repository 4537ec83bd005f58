"""Gradient-boosted tree scoring of hybrid samples, which mix features from an input row and a background row.

Rows with the same decision at every split of a tree reach the same leaf for each hybrid. Each tree is therefore
traversed once per distinct decision pattern in a batch instead of once per row, and hybrids are never materialized.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.ml.matrices import to_list_array, to_matrix
from staywise.ml.model import ChurnModel
from staywise.ml.scorers import Scorer
from staywise.ml.training import PipelineMember

_SCORES_PER_BATCH = 2**20
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Tree(NamedTuple):
    """A tree's nodes as parallel arrays in preorder. A leaf is its own child, and its value includes the tree weight."""

    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    values: np.ndarray
    depths: np.ndarray


def extract_boosted_trees(scorer: Scorer) -> list[Tree]:
    """Return the trees of a single uncalibrated GBT model with only numeric features, or an empty list otherwise."""
    if (
        not isinstance(scorer, ChurnModel)
        or scorer.calibrators
        or scorer.encoder.text
        or len(scorer.members) != 1
    ):
        return []
    (member,) = scorer.members
    if not isinstance(member, PipelineMember) or len(member.pipeline.stages) != 1:
        return []
    (model,) = member.pipeline.stages
    if (
        not isinstance(model, GBTClassificationModel)
        or member.score_column != model.getProbabilityCol()
    ):
        return []
    # PySpark exposes the splits only through the debug string, which prints numbers at full precision.
    tree_dumps = model.toDebugString.split("  Tree ")[1:]
    if any(" in {" in tree_dump for tree_dump in tree_dumps):
        return []
    return [
        _parse_tree(tree_dump, weight)
        for tree_dump, weight in zip(tree_dumps, model.treeWeights, strict=True)
    ]


def weighted_scores(
    trees: Sequence[Tree],
    inputs: Column,
    masks: np.ndarray,
    backgrounds: np.ndarray,
    weights: np.ndarray,
) -> Column:
    """Compute the weighted sum of a row's hybrid probabilities for each column of ``weights``.

    All three matrices have one row per hybrid. A hybrid takes features from ``inputs`` where its row of ``masks``
    is true, and from its row of ``backgrounds`` otherwise.
    """
    chunk_size = max(_SCORES_PER_BATCH // len(masks), 1)

    def score_chunk(rows: np.ndarray) -> np.ndarray:
        margins = np.zeros((len(rows), len(masks)))
        for tree in trees:
            margins += _leaf_values(tree, rows, masks, backgrounds)
        # Sum without BLAS, so identical rows get bitwise-identical results.
        return np.einsum("nh,hw->nw", 1 / (1 + np.exp(-2 * margins)), weights)

    def score_batch(batch: pa.Array) -> pa.Array:
        rows = to_matrix(batch)
        return to_list_array(
            np.vstack(
                [
                    score_chunk(rows[i : i + chunk_size])
                    for i in range(0, len(rows), chunk_size)
                ]
            )
        )

    return F.arrow_udf(score_batch, "array<double>")(inputs)


def _parse_tree(tree_dump: str, weight: float) -> Tree:
    matches = iter(_NODE_PATTERN.findall(tree_dump))
    nodes = []

    def parse_node(depth: int) -> int:
        (feature, threshold, value), index = next(matches), len(nodes)
        nodes.append((0, np.inf, index, index, weight * float(value or 0), depth))
        if feature:
            nodes[index] = (
                int(feature),
                float(threshold),
                parse_node(depth + 1),
                parse_node(depth + 1),
                0.0,
                depth,
            )
        return index

    parse_node(0)
    return Tree(*map(np.array, zip(*nodes)))


def _leaf_values(
    tree: Tree, rows: np.ndarray, masks: np.ndarray, backgrounds: np.ndarray
) -> np.ndarray:
    """Return the leaf value for each hybrid of each row."""
    input_goes_left, background_goes_left = (
        matrix[:, tree.features] <= tree.thresholds for matrix in (rows, backgrounds)
    )
    patterns = np.ascontiguousarray(np.packbits(input_goes_left, axis=1))
    _, unique_idx, inverse_idx = np.unique(
        patterns.view(f"S{patterns.shape[1]}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    nodes = np.zeros((len(unique_idx), len(masks)), int)
    hybrid_idx = np.arange(len(masks))
    for _ in range(tree.depths.max()):
        from_input = masks[hybrid_idx, tree.features[nodes]]
        goes_left = np.where(
            from_input,
            input_goes_left[unique_idx[:, None], nodes],
            background_goes_left[hybrid_idx, nodes],
        )
        nodes = np.where(goes_left, tree.lefts[nodes], tree.rights[nodes])
    return tree.values[nodes][inverse_idx]
