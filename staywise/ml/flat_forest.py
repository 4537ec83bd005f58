"""Flatten a fitted random forest into arrays for batch scoring, one tree at a time.

Spark ML serializes its model into every task as several objects per node, and evaluates all trees for one row
before moving to the next, so a deep forest never stays in the CPU cache. The flat arrays are broadcast once, and
the probabilities are bit-for-bit identical to Spark ML's.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from staywise.ml.matrices import to_matrix
from staywise.sources import files
from staywise.sources.scratch import new_staging_path


class FlatTree(NamedTuple):
    """A tree as per-node arrays, root first, including each node's (right, left) children and class probabilities.

    Leaves have feature index -1 and point to themselves as children.
    """

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray


def flatten(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Broadcast[list[FlatTree]] | None:
    """Flatten and broadcast a binary classifier's trees, or return None if it has categorical splits."""
    # PySpark only exposes the leaf class weights through the saved model.
    model_path = new_staging_path(spark)
    model.write().session(spark).save(model_path)
    nodes_df = spark.read.parquet(files.join(model_path, "data")).select(
        "treeID", "nodeData.*"
    )
    nodes = nodes_df.selectExpr(
        "treeID",
        "id",
        "split.numCategories >= 0 AS is_categorical",
        "split.featureIndex AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "if(rightChild < 0, id, rightChild) AS right_child",
        "if(leftChild < 0, id, leftChild) AS left_child",
        "coalesce(try_divide(impurityStats[0], impurityStats[0] + impurityStats[1]), 0D) AS stayers",
        "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0D) AS churners",
    ).toArrow()
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_ids, is_categorical, features, thresholds, *paired_cols = (
        column.to_numpy() for column in nodes.columns
    )
    if is_categorical.any():
        return None
    fields = (
        features,
        thresholds,
        np.column_stack(paired_cols[:2]),
        np.column_stack(paired_cols[2:]),
    )
    tree_boundaries = np.flatnonzero(node_ids == 0)[1:]
    return spark.sparkContext.broadcast(
        list(map(FlatTree, *(np.split(field, tree_boundaries) for field in fields)))
    )


def forest_probability(trees: Broadcast[list[FlatTree]]) -> Column:
    """Return a column with the forest's predicted probability of label 1 for each row's ``features``."""

    def predict_batch(features: pa.Array) -> pa.Array:
        matrix = to_matrix(features)
        votes = np.zeros((len(features), 2))
        for tree in trees.value:
            votes += tree.shares.take(_find_leaves(tree, matrix), axis=0)
        return pa.array(votes[:, 1] / votes.sum(axis=1))

    return F.arrow_udf(predict_batch, "double")(vector_to_array("features"))


def _find_leaves(tree: FlatTree, matrix: np.ndarray) -> np.ndarray:
    features = tree.features.astype(np.intp)
    children = tree.children.astype(np.intp)
    row_offsets = np.arange(0, matrix.size, matrix.shape[1])
    node_ids = np.zeros(len(matrix), np.intp)
    while (split_features := features.take(node_ids)).max() >= 0:
        goes_left = matrix.take(row_offsets + split_features) <= tree.thresholds.take(
            node_ids
        )
        node_ids = children.take(2 * node_ids + goes_left)
    return node_ids
