"""Find cliques of near-duplicate texts without pairwise comparisons.

Take any set of c shingles as a center. A set with m of them missing and e extra shingles is at distance
m + threshold * e. Two sets have an intersection of at least c - m1 - m2 and a union of at most c + e1 + e2, so
they meet the Jaccard threshold whenever their distances sum to at most (1 - threshold) * c. All sets within half
that distance therefore form a clique, and a family of n near duplicates needs n comparisons instead of n squared.

The center is a majority vote over a sample of members. A poor center shrinks the clique but adds no false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.columns import with_computed_columns
from staywise.llm.words import build_shingle_sets
from staywise.operators.joins import lookup_join
from staywise.sources.scratch import StagingWorkspace

_CENTER_SAMPLE_SIZE = 9


def find_cliques(
    members_df: DataFrame,
    threshold: float,
    shingle_size: int,
    workspace: StagingWorkspace,
) -> DataFrame:
    """Return the members near their family's center, given one row of ``family``, ``copies`` and ``text`` per node.

    Output columns are ``node``, ``clique`` (its minimum node id) and ``links`` (total copies of its other members).
    """

    def compute_centers(samples: pa.Array) -> dict:
        return {
            "centre": [
                find_majority_elements(
                    build_shingle_sets(texts.values, shingle_size)
                ).tobytes()
                for texts in samples
            ]
        }

    def flag_near_center(texts: pa.Array, centers: pa.Array) -> dict:
        pairs = zip(build_shingle_sets(texts, shingle_size), centers.to_pylist())
        return {
            "is_close": [
                is_near_center(shingles, np.frombuffer(center, np.uint64), threshold)
                for shingles, center in pairs
            ]
        }

    sample_nodes_df = members_df.groupBy(
        "family", F.pmod(F.xxhash64("node"), F.lit(_CENTER_SAMPLE_SIZE))
    ).agg(F.min("node").alias("node"))
    samples_df = lookup_join(
        members_df, sample_nodes_df.select("node"), ["node"], "node", "left_semi"
    )
    samples_df = samples_df.groupBy("family").agg(F.collect_list("text").alias("texts"))
    centers_df = with_computed_columns(
        samples_df, compute_centers, "centre binary", ["texts"]
    ).drop("texts")

    joined_df = lookup_join(members_df, centers_df, ["family"], "node")
    flagged_df = with_computed_columns(
        joined_df, flag_near_center, "is_close boolean", ["text", "centre"]
    )
    clique_df = workspace.stage(
        flagged_df.filter("is_close").select("family", "node", "copies")
    )
    totals_df = clique_df.groupBy("family").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("total")
    )
    return lookup_join(clique_df, totals_df, ["family"], "node").selectExpr(
        "node", "clique", "total - copies AS links"
    )


def find_majority_elements(sets: list[np.ndarray]) -> np.ndarray:
    """Return the sorted elements that appear in more than half of the sets."""
    elements, counts = np.unique(np.concatenate(sets), return_counts=True)
    return elements[2 * counts > len(sets)]


def is_near_center(shingles: np.ndarray, center: np.ndarray, threshold: float) -> bool:
    """Check whether a set is guaranteed to meet the threshold with every other set near the same center."""
    overlap = len(np.intersect1d(shingles, center, assume_unique=True))
    distance = len(center) - overlap + threshold * (len(shingles) - overlap)
    # The tolerance defers borderline sets to the exact comparison, regardless of floating-point rounding.
    return 2 * distance < (1 - threshold - 1e-9) * len(center)
