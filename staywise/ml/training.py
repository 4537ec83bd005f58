"""Encoded training data with cross-validation folds, and fitted ensemble members for scoring."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from staywise.ml.flat_forest import flatten, forest_probability
from staywise.ml.matrices import to_list_array
from staywise.ml.preprocessing import FeatureEncoder
from staywise.operators.splits import compute_balanced_weights, class_weight
from staywise.session import run_concurrently
from staywise.sources.scratch import checkpoint

_SMALL_PARTITION_ROWS = 2_000
_FULL_PARTITION_ROWS = 150_000


class FitSpec(NamedTuple):
    """The hyperparameters and held-out folds for one model fit."""

    settings: Mapping[str, Any]
    left_out: frozenset[int] = frozenset()


@dataclass(frozen=True)
class TrainingSet:
    """A checkpointed DataFrame of ``row_id``, ``label``, ``fold`` and ``features``, with counts by fold and label."""

    rows: DataFrame
    encoder: FeatureEncoder
    folds: int
    sizes: Mapping[tuple[int, int], int]
    partitions: int
    _scalers: dict[frozenset[int], StandardScalerModel] = field(
        default_factory=dict, init=False, repr=False
    )
    _scalers_lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        encoder: FeatureEncoder,
        label_col: str = "label",
        folds: int = 1,
    ) -> TrainingSet:
        """Encode a labelled DataFrame, which must have a ``fold`` column if there is more than one fold.

        Partitioning and row order depend only on the data, so seeded fits are reproducible across clusters and
        file layouts. Task overhead is paid on every iteration, so the partition count stays low until partitions
        reach their target size. Multiple folds are fitted concurrently, so each needs fewer partitions.
        """
        key_cols = [
            "row_id",
            F.col(label_col).alias("label"),
            F.col("fold") if folds > 1 else F.lit(0).alias("fold"),
        ]
        counts_df = df.select(*key_cols).groupBy("fold", "label").count()
        row_counts = {
            (fold, label): count for fold, label, count in counts_df.collect()
        }
        num_partitions = _partition_count(
            sum(row_counts.values()), small_partitions=2 if folds > 1 else 8
        )
        encoded_df = (
            encoder.transform(df, *key_cols)
            .repartition(num_partitions, "row_id")
            .sortWithinPartitions("row_id")
        )
        return cls(checkpoint(encoded_df), encoder, folds, row_counts, num_partitions)

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(self.encoder.terms)

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.sizes.values())

    @contextmanager
    def cached(self) -> Iterator[TrainingSet]:
        """Cache the data for repeated fits within the context. Lost cache blocks are reloaded from the checkpoint."""
        self.rows.persist()
        try:
            yield self
        finally:
            self.rows.unpersist()

    def scaler(self, held_out_folds: frozenset[int]) -> StandardScalerModel:
        """Return a memoized scaler from ``features`` to ``scaled``, fitted without the held-out folds."""
        with self._scalers_lock:
            if held_out_folds not in self._scalers:
                scaler = StandardScaler(
                    inputCol="features", outputCol="scaled", withMean=True
                )
                self._scalers[held_out_folds] = scaler.fit(self.without(held_out_folds))
            return self._scalers[held_out_folds]

    def size_without(self, held_out_folds: frozenset[int]) -> int:
        """Return the row count, excluding the held-out folds."""
        return sum(self.class_sizes(held_out_folds).values())

    def class_sizes(
        self, held_out_folds: frozenset[int] = frozenset()
    ) -> dict[int, int]:
        """Return the row counts for labels 0 and 1, excluding the held-out folds."""
        train_folds = [fold for fold in range(self.folds) if fold not in held_out_folds]
        return {
            label: sum(self.sizes.get((fold, label), 0) for fold in train_folds)
            for label in (0, 1)
        }

    def has_both_classes(self, held_out_folds: frozenset[int] = frozenset()) -> bool:
        """Return whether both classes are present after excluding the held-out folds."""
        return all(self.class_sizes(held_out_folds).values())

    def only(self, fold: int) -> DataFrame:
        """Return the rows in one fold."""
        return self.rows.filter(f"fold = {fold:d}")

    def without(self, held_out_folds: frozenset[int]) -> DataFrame:
        """Filter out the held-out folds and add a class-balancing ``weight`` column."""
        weight = class_weight(
            compute_balanced_weights(self.class_sizes(held_out_folds))
        )
        return self.rows.filter(~F.col("fold").isin(*held_out_folds)).withColumn(
            "weight", weight
        )


@dataclass(frozen=True)
class LinearMember:
    """A fitted ensemble member whose score is linear in the feature vector."""

    weights: Sequence[float]
    intercept: float


@dataclass(frozen=True)
class PipelineMember:
    """A fitted Spark ML pipeline and its score column, which holds a scalar or a two-class vector."""

    pipeline: PipelineModel
    score_column: str
    _flat_trees: dict[str, Broadcast | None] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _flat_trees_lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @property
    def is_forest(self) -> bool:
        """Whether the score is the probability from a single binary random forest stage applied to ``features``."""
        stages = self.pipeline.stages
        if len(stages) != 1 or not isinstance(
            model := stages[0], RandomForestClassificationModel
        ):
            return False
        columns = model.getFeaturesCol(), model.getProbabilityCol()
        return columns == ("features", self.score_column) and model.numClasses == 2

    def flat_trees(self, spark: SparkSession) -> Broadcast | None:
        """Return the result of ``flatten`` for this forest, memoized per Spark application."""
        app_id = spark.sparkContext.applicationId
        with self._flat_trees_lock:
            if app_id not in self._flat_trees:
                self._flat_trees[app_id] = flatten(spark, self.pipeline.stages[0])
            return self._flat_trees[app_id]


Member = LinearMember | PipelineMember


def with_member_scores(df: DataFrame, members: Sequence[Member]) -> DataFrame:
    """Add ``scores``, an array with each member's uncalibrated score for the row's ``features``."""
    input_cols = df.columns
    linear_members = [member for member in members if isinstance(member, LinearMember)]
    if linear_members:
        df = df.withColumn("scores", _linear_scores(linear_members))
    if len(linear_members) == len(members):
        return df

    spark = df.sparkSession
    forest_indices = [
        i
        for i, member in enumerate(members)
        if isinstance(member, PipelineMember) and member.is_forest
    ]
    flat_trees = dict(
        zip(
            forest_indices,
            run_concurrently(
                spark, [partial(members[i].flat_trees, spark) for i in forest_indices]
            ),
        )
    )
    scores = []
    linear_indices = iter(range(len(linear_members)))
    for index, member in enumerate(members):
        if isinstance(member, LinearMember):
            scores.append(F.col("scores")[next(linear_indices)])
            continue
        if trees := flat_trees.get(index):
            scores.append(forest_probability(trees))
            continue
        scored_df = member.pipeline.transform(df)
        score = F.col(member.score_column)
        if not isinstance(scored_df.schema[member.score_column].dataType, NumericType):
            score = vector_to_array(score)[1]
        df = scored_df.select(
            *df.columns, score.cast("double").alias(f"_score_{index}")
        )
        scores.append(F.col(f"_score_{index}"))
    return df.select(*input_cols, F.array(*scores).alias("scores"))


def _partition_count(num_rows: int, small_partitions: int) -> int:
    target_partitions = max(
        min(num_rows / _SMALL_PARTITION_ROWS, small_partitions),
        num_rows / _FULL_PARTITION_ROWS,
        1,
    )
    return 2 ** math.ceil(math.log2(target_partitions))


def _linear_scores(members: Sequence[LinearMember]) -> Column:
    """Compute all members' scores from the vectors' stored entries, without densifying sparse vectors."""
    weights = np.array([member.weights for member in members], dtype=float)
    intercepts = [member.intercept for member in members]

    def score_batch(vectors: pa.Array) -> pa.Array:
        lengths = vectors.field("values").value_lengths().to_numpy()
        values = vectors.field("values").flatten().to_numpy()
        row_indices = np.repeat(np.arange(len(vectors)), lengths)
        col_indices = np.arange(len(values)) - np.repeat(
            lengths.cumsum() - lengths, lengths
        )
        is_sparse = vectors.field("indices").is_valid().to_numpy(zero_copy_only=False)
        col_indices[is_sparse[row_indices]] = (
            vectors.field("indices").flatten().to_numpy()
        )
        # Sum row by row instead of using BLAS, so identical rows get bitwise-identical scores.
        sums = [
            np.bincount(row_indices, values * coefficients[col_indices], len(vectors))
            for coefficients in weights
        ]
        return to_list_array(np.column_stack(sums) + intercepts)

    return F.arrow_udf(score_batch, "array<double>")(F.unwrap_udt("features"))
