"""Sigmoid calibration (Platt, 1999), fitting many groups of scores in shared passes over the data."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from staywise.functions.literals import array_literal
from staywise.functions.probability import array_mean, calibrated
from staywise.operators.joins import lookup_join
from staywise.sources.scratch import stage
from staywise.sources.tables import create_small_dataframe

# Limits task size: the parameters of every calibrator being fitted are serialized with each task.
CALIBRATORS_PER_BATCH = 20_000

_MAX_ITERATIONS = 60
# Newton's method converges quadratically, so a step this small ends within about 1e-9 of the minimum.
_STEP_TOLERANCE = 3e-5

log = logging.getLogger("staywise")


class Sigmoid(NamedTuple):
    """Maps a raw score to the probability ``1 / (1 + exp(-(slope * score + shift)))``."""

    slope: float
    shift: float


def fit_sigmoids(scores_df: DataFrame) -> dict[int, Sigmoid]:
    """Fit one sigmoid per zero-based ``calibrator_no`` from the ``score`` and 0/1 ``outcome`` columns.

    Targets are smoothed to (P+1)/(P+2) for a group's P positives and 1/(N+2) for its N negatives, so
    a minimum exists even if the classes are perfectly separable or only one class is present.
    """
    train_df = scores_df.select("calibrator_no", "score", "outcome").persist()
    try:
        stats_df = train_df.groupBy("calibrator_no").agg(
            F.count("*").alias("rows"),
            F.sum("outcome").alias("churners"),
            F.avg("score").alias("center"),
            F.when(F.min("score") < F.max("score"), F.stddev_pop("score")).alias(
                "spread"
            ),
            F.covar_pop("score", "outcome").alias("covariance"),
        )
        solvers = {
            stats.calibrator_no: _NewtonSolver(stats) for stats in stats_df.collect()
        }
        for _ in range(_MAX_ITERATIONS):
            trials = {
                calibrator_no: solver.next_trial()
                for calibrator_no, solver in solvers.items()
                if not solver.finished
            }
            if not trials:
                break
            for calibrator_no, *sums in _compute_derivatives(
                train_df, trials
            ).collect():
                solvers[calibrator_no].advance(sums)
        else:
            log.warning(
                "A calibrator had not converged after %d passes", _MAX_ITERATIONS
            )
    finally:
        train_df.unpersist()
    return {
        calibrator_no: solver.sigmoid() for calibrator_no, solver in solvers.items()
    }


def fit_fold_calibrators(
    out_of_fold_df: DataFrame, at_once: int = CALIBRATORS_PER_BATCH
) -> DataFrame:
    """Fit a ``slope`` and ``shift`` per ``model_name`` and non-null ``fold`` from saved, labeled scores.

    Groups are recursively split in two by hash until each batch has at most ``at_once`` calibrators.
    """
    spark = out_of_fold_df.sparkSession
    key_cols = ["model_name", "fold"]

    def fit_batch(scores_df: DataFrame, depth: int) -> DataFrame:
        groups = scores_df.select(*key_cols).distinct().limit(at_once + 1).collect()
        if len(groups) > at_once:
            in_first_half = F.xxhash64(F.lit(depth), *key_cols) < 0
            return stage(
                fit_batch(scores_df.filter(in_first_half), depth + 1).union(
                    fit_batch(scores_df.filter(~in_first_half), depth + 1)
                )
            )
        indexed_groups = [
            (*group, calibrator_no) for calibrator_no, group in enumerate(groups)
        ]
        lookup_df = create_small_dataframe(
            spark, indexed_groups, "model_name string, fold int, calibrator_no int"
        )
        sigmoids = fit_sigmoids(scores_df.join(F.broadcast(lookup_df), key_cols))
        fitted_rows = [
            (*group, *sigmoids[calibrator_no])
            for *group, calibrator_no in indexed_groups
        ]
        return create_small_dataframe(
            spark,
            fitted_rows,
            "model_name string, fold int, slope double, shift double",
        ).coalesce(1)

    return fit_batch(
        out_of_fold_df.dropna(subset=key_cols).withColumnRenamed(
            "probability", "score"
        ),
        0,
    )


def with_mean_calibrated_probability(
    scores_df: DataFrame, calibrators_df: DataFrame
) -> DataFrame:
    """Add ``calibrated_probability``, averaged over each model's calibrators, and the ``calibrators`` count.

    Rows for models with no calibrators are dropped.
    """
    per_model_df = calibrators_df.groupBy("model_name").agg(
        F.array_sort(F.collect_list(F.struct("fold", "slope", "shift"))).alias(
            "sigmoids"
        )
    )
    fold_probabilities = F.transform(
        "sigmoids", lambda calibrator: calibrated(F.col("probability"), calibrator)
    )
    output_cols = {
        "calibrated_probability": array_mean(fold_probabilities),
        "calibrators": F.size("sigmoids"),
    }
    return (
        lookup_join(scores_df, per_model_df, ["model_name"], "account_id")
        .withColumns(output_cols)
        .drop("sigmoids")
    )


def _compute_derivatives(scores_df: DataFrame, trials: Mapping[int, dict]) -> DataFrame:
    """Compute the cross-entropy loss, gradient and Hessian on standardized scores for each group in ``trials``."""
    trials_by_calibrator = array_literal(
        (trials.get(calibrator_no) for calibrator_no in range(max(trials) + 1)),
        "struct<slope:double,shift:double,center:double,scale:double,targets:array<double>>",
    )
    return (
        scores_df.withColumn("trial", F.get(trials_by_calibrator, "calibrator_no"))
        .filter("trial IS NOT NULL")
        .selectExpr(
            "*",
            "(score - trial.center) * trial.scale AS x",
            "trial.targets[outcome] AS target",
        )
        .selectExpr("*", "trial.slope * x + trial.shift AS margin")
        .selectExpr("*", "1 / (1 + exp(-margin)) AS risk")
        .selectExpr(
            "calibrator_no",
            "x",
            "greatest(margin, 0D) + log1p(exp(-abs(margin))) - target * margin AS loss",
            "risk - target AS miss",
            "risk * (1 - risk) AS bend",
        )
        .groupBy("calibrator_no")
        .agg(
            *[
                F.expr(f"sum({term})")
                for term in (
                    "loss",
                    "miss * x",
                    "miss",
                    "bend * x * x",
                    "bend * x",
                    "bend",
                )
            ]
        )
    )


class _NewtonSolver:
    """Damped Newton solver for a single calibrator."""

    def __init__(self, stats: Row):
        negatives = stats.rows - stats.churners
        self.targets = (
            1 / (negatives + 2),
            (stats.churners + 1) / (stats.churners + 2),
        )
        self.center = stats.center
        self.scale = 1 / stats.spread if stats.spread else 0.0
        prior = (
            negatives * self.targets[0] + stats.churners * self.targets[1]
        ) / stats.rows
        # Initialize from the moments, assuming two Gaussian classes with equal variance, to save a few passes.
        mean_diff = (
            stats.covariance
            * self.scale
            * (self.targets[1] - self.targets[0])
            / (prior * (1 - prior))
        )
        slope = mean_diff / max(1 - prior * (1 - prior) * mean_diff * mean_diff, 0.1)
        self.best = np.array([0.0, math.log(prior / (1 - prior))])
        self.loss = -stats.rows * (
            prior * math.log(prior) + (1 - prior) * math.log1p(-prior)
        )
        self.trial = self.best + [slope, slope * mean_diff * (prior - 0.5)]
        self.finished = abs(slope) < _STEP_TOLERANCE

    def next_trial(self) -> dict:
        """Return the parameters needed to evaluate the trial point in the next pass."""
        slope, shift = self.trial.tolist()
        return {
            "slope": slope,
            "shift": shift,
            "center": self.center,
            "scale": self.scale,
            "targets": self.targets,
        }

    def advance(self, sums: Sequence[float]) -> None:
        """Accept the trial point and take a Newton step, or halve the previous step if the loss increased."""
        loss, *gradient, h11, h12, h22 = sums
        if loss > self.loss * (1 + 1e-12):
            self.trial = (self.best + self.trial) / 2
            return
        step = np.linalg.solve(
            np.array([[h11, h12], [h12, h22]]) + 1e-12 * np.eye(2), gradient
        )
        self.best, self.loss, self.trial = self.trial, loss, self.trial - step
        self.finished = np.abs(step).max() < _STEP_TOLERANCE

    def sigmoid(self) -> Sigmoid:
        """Return the fitted sigmoid, converted back to the raw score scale."""
        slope, shift = (self.trial if self.finished else self.best).tolist()
        return Sigmoid(slope * self.scale, shift - slope * self.scale * self.center)
