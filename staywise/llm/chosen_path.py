"""Chosen Path bucketing for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a signature of 128 MinHash values. A bucket is split by sampling 1 / threshold of the
hash functions on average and grouping its members by their value under each. Two sets at the threshold therefore
collide in one child bucket on average, while less similar sets are quickly separated. A bucket becomes a leaf
once it is small, or once its members are so similar that splitting would not shrink it. Runs are repeated
until the recall at the threshold, for the depth reached, meets the target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.literals import array_literal
from staywise.llm import arrays
from staywise.llm.columns import map_slices
from staywise.operators.joins import lookup_join
from staywise.sources.scratch import StagingWorkspace

SAMPLED_TOKENS = 128

# The initial run count assumes this many rounds of splitting. Deeper searches need additional runs.
_PLANNED_ROUNDS = 3
# Target growth factor of a set's path count per round. Bucket sizes are only computed at the end of a round.
_GROWTH_PER_ROUND = 2.5
_MAX_STEPS_PER_ROUND = 16
# A bucket is dense if its mean similarity is at least this fraction of the threshold.
_DENSE_SHARE = 0.9


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for a Chosen Path similarity search.

    Attributes:
        threshold: minimum Jaccard similarity of a pair.
        recall: minimum probability of finding a pair at the threshold. Recall is far higher for more similar pairs.
        bucket_limit: maximum number of sets in a bucket before it is considered for splitting.
        seed: random seed for the hash functions and paths.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_limit >= 2
        ):
            raise ValueError(
                "Needs 0 < threshold <= 1, 0 < recall < 1 and a bucket_limit of at least 2"
            )

    @property
    def steps_per_round(self) -> int:
        """Number of split steps between bucket size checks."""
        steps = math.log(_GROWTH_PER_ROUND) / max(-math.log(self.threshold), 1e-9)
        return min(max(round(steps), 2), _MAX_STEPS_PER_ROUND)

    def runs_for(self, num_rounds: int) -> int:
        """Return the number of runs needed to reach the target recall at the threshold after ``num_rounds`` rounds."""
        matches = np.arange(SAMPLED_TOKENS + 1)
        binomial_coeffs = np.array(
            [math.comb(SAMPLED_TOKENS, count) for count in matches], float
        )
        match_pmf = (
            binomial_coeffs
            * self.threshold**matches
            * (1 - self.threshold) ** matches[::-1]
        )
        num_children, extra_child_prob = divmod(1 / self.threshold, 1)
        collision_prob = np.ones(len(matches))
        for _ in range(num_rounds * self.steps_per_round):
            miss_prob = 1 - collision_prob * matches / SAMPLED_TOKENS
            collision_prob = 1 - miss_prob**num_children * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
        num_runs = 1
        while match_pmf[1:] @ (1 - collision_prob[1:]) ** num_runs > 1 - self.recall:
            num_runs += 1
        return num_runs

    def signatures(self, sets: Sequence[np.ndarray]) -> list[bytes]:
        """Compute a MinHash signature for each set of hashed tokens, keeping 16 bits per hash function."""
        tokens = np.concatenate(sets).astype(np.uint32)
        offsets = arrays.lengths_to_offsets(list(map(len, sets)))
        multipliers = (
            arrays.seeded_hashes(self.seed, SAMPLED_TOKENS).astype(np.uint32) | 1
        )
        min_hashes = [
            arrays.reduce_segments(tokens * multiplier, offsets, np.minimum)
            for multiplier in multipliers
        ]
        return [row.tobytes() for row in np.column_stack(min_hashes).astype("<u2")]

    def descend(
        self, signatures: np.ndarray, set_ids: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each path by one round. Branches derive from the path hash, so all members pick the same ones."""
        for _ in range(self.steps_per_round):
            fanout = (1 / self.threshold + (paths >> 32) / 2**32).astype(np.int64)
            set_ids = np.repeat(set_ids, fanout)
            child_ids = arrays.concat_ranges(1, fanout).view(np.uint64)
            branches = arrays.mix64(
                np.repeat(paths, fanout) + child_ids * arrays.GOLDEN_GAMMA
            )
            paths = arrays.mix64(
                branches ^ signatures[set_ids, branches % SAMPLED_TOKENS]
            )
        return set_ids, paths


def build_leaf_buckets(
    sets_df: DataFrame, config: ChosenPathConfig, workspace: StagingWorkspace
) -> DataFrame:
    """Return members of leaf buckets with at least two sets, given staged ``node``, ``weight`` and ``signature`` rows.

    Each output row has a member's ``node`` and ``weight``, plus its bucket's ``path``, ``size``, ``load`` (total
    weight) and ``leader`` (minimum node id).
    """
    leaf_dfs = []
    num_runs = 0
    num_rounds = _PLANNED_ROUNDS
    while num_runs < (required_runs := config.runs_for(num_rounds)):
        roots = arrays.seeded_hashes(config.seed + 1, required_runs)[num_runs:].view(
            np.int64
        )
        new_leaf_dfs, depth = _split_buckets(sets_df, roots.tolist(), config, workspace)
        leaf_dfs = leaf_dfs + new_leaf_dfs
        num_runs = required_runs
        num_rounds = max(num_rounds, depth)
    return reduce(DataFrame.unionByName, leaf_dfs)


def _split_buckets(
    sets_df: DataFrame,
    roots: Sequence[int],
    config: ChosenPathConfig,
    workspace: StagingWorkspace,
) -> tuple[list[DataFrame], int]:
    """Split buckets from the roots until only leaves remain. Return the leaves and the number of rounds.

    Bucket sizes use partial aggregation and are staged so that adaptive query execution can split a skewed join.
    """

    def extend_paths(
        paths: pa.Array, signatures: pa.Array, nodes: pa.Array, weights: pa.Array
    ) -> dict:
        matrix = np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
            -1, SAMPLED_TOKENS
        )
        flat_paths = paths.flatten().to_numpy().view(np.uint64)
        set_ids, new_paths = config.descend(
            matrix,
            arrays.lengths_to_segment_ids(arrays.list_lengths(paths)),
            flat_paths,
        )
        return {
            "node": nodes.take(set_ids),
            "weight": weights.take(set_ids),
            "path": new_paths.view(np.int64),
        }

    frontier_df = sets_df.withColumn("paths", array_literal(roots, "long"))
    leaf_dfs = []
    num_rounds = 0
    while True:
        num_rounds += 1
        input_df = frontier_df.select("paths", "signature", "node", "weight")
        paths_df = workspace.stage(
            map_slices(input_df, extend_paths, "node long, weight long, path long")
        )
        aggs = [
            F.count("*").alias("size"),
            F.sum("weight").alias("load"),
            F.min("node").alias("leader"),
        ]
        members_df = workspace.stage(
            paths_df.join(
                workspace.stage(paths_df.groupBy("path").agg(*aggs).filter("size > 1")),
                "path",
            )
        )
        is_small = F.col("size") <= config.bucket_limit
        oversized_df = members_df.filter(~is_small)
        if oversized_df.isEmpty():
            return [*leaf_dfs, members_df], num_rounds
        if num_rounds == 1:
            # Few sets are in oversized buckets, and later rounds only need their signatures.
            sets_df = workspace.stage(
                lookup_join(
                    sets_df,
                    oversized_df.select("node").distinct(),
                    ["node"],
                    "node",
                    "left_semi",
                )
            )
        sparse_df = workspace.stage(_find_sparse_buckets(oversized_df, sets_df, config))
        if sparse_df.isEmpty():
            return [*leaf_dfs, members_df], num_rounds
        leaf_dfs += [
            members_df.filter(is_small),
            oversized_df.join(sparse_df, "path", "left_anti"),
        ]
        pending_df = (
            oversized_df.join(sparse_df, "path", "left_semi")
            .groupBy("node")
            .agg(F.collect_list("path").alias("paths"))
        )
        frontier_df = pending_df.join(sets_df, "node")


def _find_sparse_buckets(
    members_df: DataFrame, sets_df: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return the paths of buckets whose mean similarity is below the density cutoff.

    One bit of each MinHash value is mapped to +1 or -1. The square of its mean over a bucket estimates the
    bucket's mean pairwise similarity.
    """
    signs = F.expr(
        f"transform(sequence(1, {SAMPLED_TOKENS}), i -> if(substr(signature, 2 * i, 1) < X'80', 1D, -1D))"
    )
    buckets = members_df.select("node", "path").join(sets_df, "node").groupBy("path")
    means_df = buckets.agg(
        vector_to_array(Summarizer.mean(array_to_vector(signs))).alias("means")
    )
    similarity = (
        F.aggregate("means", F.lit(0.0), lambda acc, mean: acc + mean * mean)
        / SAMPLED_TOKENS
    )
    return means_df.filter(similarity < _DENSE_SHARE * config.threshold).select("path")
