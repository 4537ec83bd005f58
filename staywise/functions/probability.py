"""Expressions for working with churn probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions.literals import sql_literal

DECISION_THRESHOLD = 0.5

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
_EPSILON = 2.0**-52


def array_mean(values: Column) -> Column:
    """Compute the mean of an array, evaluating it once and summing its elements in order."""
    return F.aggregate(
        values,
        F.expr("struct(0D AS total, 0 AS size)"),
        lambda acc, x: F.struct(
            (acc.total + x).alias("total"), (acc.size + 1).alias("size")
        ),
        lambda acc: acc.total / acc.size,
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, defaulting to 0 on a zero denominator or null input."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def calibrated(score: Column, calibrator: Column) -> Column:
    """Apply Platt scaling to a raw score, given a struct of ``slope`` and ``shift``."""
    return sigmoid(score * calibrator["slope"] + calibrator["shift"])


def apply_threshold(
    probability: Column, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if the probability is at or above the threshold, else 0."""
    return (probability >= threshold).cast("int")


def negative_log_likelihood(likelihood: str) -> str:
    """Return SQL for the negative natural log of the true label's predicted probability, clipped to stay finite."""
    return f"-ln(least(greatest({likelihood}, {sql_literal(_EPSILON)}), {sql_literal(1 - _EPSILON)}))"
