"""Class-balanced elastic-net logistic regression, fitted by Spark ML.

A model minimizes ``c * weighted log loss + l1_share * |b| + (1 - l1_share) / 2 * b^2``, with the intercept
unpenalized.
"""

from __future__ import annotations

import logging
import threading
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.ml.training import FitSpec, LinearMember, TrainingSet
from staywise.session import run_concurrently

# Relative convergence tolerances for the objective. Scores converge long before coefficients of collinear features.
SCORE_TOLERANCE = 1e-3
COEFFICIENT_TOLERANCE = 1e-10

_MAX_ITERATIONS = 2_000
_MAX_CONCURRENT_FITS = 10
# Budget of cached partitions per core, shared by all concurrent fits.
_CACHED_PARTITIONS_PER_CORE = 16

log = logging.getLogger("staywise")


@dataclass(frozen=True)
class LogisticFit:
    """Fitted coefficients for the inputs ``(features - center) * scale``, and the final objective value."""

    coefficients: np.ndarray
    intercept: float
    objective: float
    center: np.ndarray
    scale: np.ndarray

    def member(self) -> LinearMember:
        """Return a linear member that computes the same margin from unscaled features."""
        weights = self.coefficients * self.scale
        return LinearMember(
            weights.tolist(), float(self.intercept - weights @ self.center)
        )


def fit_logistic(
    training: TrainingSet,
    spec: FitSpec,
    standardize: bool,
    tolerance: float = SCORE_TOLERANCE,
) -> LogisticFit:
    """Fit one model with the hyperparameters ``c`` and ``l1_share``. The training folds must contain both classes.

    With ``standardize``, features are scaled by the mean and population standard deviation of the training
    folds only. A feature that is constant in those folds becomes 0.
    """
    return _solve(
        _ScaledInputs(training, spec.left_out, standardize), spec.settings, tolerance
    )


def fit_logistic_models(
    training: TrainingSet, specs: Sequence[FitSpec], standardize: bool
) -> list[LogisticFit]:
    """Fit several models concurrently, equivalent to calling ``fit_logistic`` for each spec.

    Fits with the same training folds are scheduled consecutively and share one scaled DataFrame. The solver
    caches another copy for each running fit, so concurrency decreases as the dataset grows.
    """
    spark = training.rows.sparkSession
    partition_budget = (
        _CACHED_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    parallelism = min(
        max(partition_budget // training.partitions, 2), _MAX_CONCURRENT_FITS
    )
    fit_counts = Counter(spec.left_out for spec in specs)
    inputs = {
        folds: _ScaledInputs(training, folds, standardize, count)
        for folds, count in fit_counts.items()
    }
    actions = {
        index: partial(_solve, inputs[spec.left_out], spec.settings, SCORE_TOLERANCE)
        for index, spec in sorted(
            enumerate(specs), key=lambda indexed_spec: sorted(indexed_spec[1].left_out)
        )
    }
    results = dict(zip(actions, run_concurrently(spark, actions.values(), parallelism)))
    return [results[index] for index in range(len(specs))]


class _ScaledInputs:
    """Scaled training data, excluding held-out folds, shared by a fixed number of fits.

    Partitioning and row order are preserved because a different summation order changes the fitted coefficients.
    """

    def __init__(
        self,
        training: TrainingSet,
        held_out_folds: frozenset[int],
        standardize: bool,
        num_fits: int = 1,
    ):
        self.size = training.size_without(held_out_folds)
        self.center = np.zeros(training.width)
        self.scale = np.ones(training.width)
        if standardize:
            scaler = training.scaler(held_out_folds)
            self.center, stddev = scaler.mean.toArray(), scaler.std.toArray() * np.sqrt(
                1 - 1 / self.size
            )
            self.scale = np.divide(
                1.0, stddev, out=np.zeros(training.width), where=stddev > 0
            )

        scaling = ElementwiseProduct(
            scalingVec=Vectors.dense(self.scale),
            inputCol="features",
            outputCol="inputs",
        )
        df = scaling.transform(training.without(held_out_folds))
        if num_fits > 1 and not training.encoder.text:
            # Every fit validates each stored value twice. VectorAssembler drops zeros, as one-hot encoding already does.
            assembler = VectorAssembler(inputCols=["dense"], outputCol="inputs")
            df = assembler.transform(df.withColumnRenamed("inputs", "dense"))
        size_metadata = {"ml_attr": {"num_attrs": training.width}}
        self._rows = df.select(
            "label", "weight", F.col("inputs").alias("inputs", metadata=size_metadata)
        )
        self._users = num_fits
        self._lock = threading.Lock()

    @contextmanager
    def use(self) -> Iterator[DataFrame]:
        """Yield the DataFrame for one fit. If shared, it is cached on first use and unpersisted after the last fit."""
        try:
            with self._lock:
                if self._users > 1 and not self._rows.is_cached:
                    self._rows.persist().count()
            yield self._rows
        finally:
            with self._lock:
                self._users -= 1
                if not self._users and self._rows.is_cached:
                    self._rows.unpersist()


def _solve(
    inputs: _ScaledInputs, settings: Mapping[str, Any], tolerance: float
) -> LogisticFit:
    # Spark ML divides the loss by the sum of the sample weights, which equals the row count.
    loss_weight = settings["c"] * inputs.size
    with inputs.use() as train_df:
        model = LogisticRegression(
            featuresCol="inputs",
            weightCol="weight",
            regParam=1 / loss_weight,
            elasticNetParam=settings.get("l1_share", 0.0),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=tolerance,
        ).fit(train_df)
    history = model.summary.objectiveHistory
    coefficients = model.coefficients.toArray()
    if len(history) > _MAX_ITERATIONS:
        log.warning(
            "The logistic regression with %s had not converged after %d passes",
            settings,
            _MAX_ITERATIONS,
        )
    # Centering would densify sparse vectors and only shifts the intercept, so adjust the intercept instead.
    intercept = float(model.intercept + (coefficients * inputs.scale) @ inputs.center)
    return LogisticFit(
        coefficients, intercept, history[-1] * loss_weight, inputs.center, inputs.scale
    )
