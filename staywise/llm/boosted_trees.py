"""Histogram-based gradient-boosted trees, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``ridge`` is the L2 penalty on leaf values; ``min_gain`` is the minimum split gain."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    ridge: float = 1.0
    min_gain: float = 0.05


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of complete binary trees, one per row of each array, whose leaf values sum to log-odds.

    The children of node i are 2i + 1 and 2i + 2, and values above the threshold go to the right child. A node
    that does not split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1. Traversal is level by level, vectorized over rows and trees."""
        num_trees, num_internal = self.features.shape
        rows = np.arange(len(x))[:, None]
        trees = np.arange(num_trees)
        nodes = np.zeros((len(x), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (x[rows, self.features[trees, nodes]] > self.thresholds[trees, nodes])
            )
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - num_internal].sum(axis=1)
        )


def fit_trees(
    x: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Fit an ensemble by Newton boosting on log loss. Empty input yields a model with no trees that predicts 0.5."""
    num_trees = config.trees if len(labels) else 0
    num_internal = 2**config.depth - 1
    features = np.zeros((num_trees, num_internal), np.int64)
    thresholds = np.zeros((num_trees, num_internal))
    leaves = np.zeros((num_trees, num_internal + 1))
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not num_trees:
        return TreeEnsemble(bias, features, thresholds, leaves)

    edges = np.array([_compute_bin_edges(column, config.bins) for column in x.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, x.T)
        ]
    )
    rows = np.arange(len(labels))
    margins = np.full(len(labels), bias)
    for tree in range(num_trees):
        probs = _sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(labels), np.int64)
        for width in 2 ** np.arange(config.depth):
            feature, split_bin = _find_best_splits(
                binned + nodes * config.bins, width, gradients, hessians, config
            )
            level = slice(width - 1, 2 * width - 1)
            features[tree, level], thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (binned[feature[nodes], rows] > split_bin[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, num_internal + 1)
            for weights in (gradients, hessians)
        )
        leaves[tree] = -config.learning_rate * grad_sum / (hess_sum + config.ridge)
        margins += leaves[tree, nodes]
    return TreeEnsemble(bias, features, thresholds, leaves)


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute upper bin edges as midpoints between each quantile and the next larger value, ending with infinity."""
    sorted_values = np.append(np.sort(column), np.inf)
    quantiles = sorted_values[np.arange(1, num_bins) * len(column) // num_bins]
    return np.append(
        (quantiles + sorted_values[np.searchsorted(sorted_values, quantiles, "right")])
        / 2,
        np.inf,
    )


def _find_best_splits(
    node_bins: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(bins, weights, num_nodes * config.bins).reshape(num_nodes, -1)
            for bins in node_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + config.ridge)

    g_left = build_cumulative_histograms(gradients)
    h_left = build_cumulative_histograms(hessians)
    g_total = g_left[..., -1:]
    h_total = h_left[..., -1:]
    gains = (
        score(g_left, h_left)
        + score(g_total - g_left, h_total - h_left)
        - score(g_total, h_total)
    )
    gains = gains.reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), config.bins)
    return feature, np.where(
        gains.max(axis=1) >= config.min_gain, split_bin, config.bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
