"""Jobs that train a non-linear classifier on the engineered features, save it and score the holdout set."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.probability import apply_threshold
from staywise.ml import validation
from staywise.ml.families import BOOSTED_TREES, FOREST, NEURAL_NET, RBF_KERNEL, Family
from staywise.operators.splits import SEED
from staywise.plans.inputs import load_engineered_split, build_engineered_training_set
from staywise.sources.output import JobOutput


def random_forest_scores(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    trees: int = 300,
    max_depth: int = 6,
    min_leaf_rows: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Score the holdout set with a class-balanced random forest (depth at most 30). Probabilities are uncalibrated."""
    job = JobOutput(spark, output, "random_forest_scores")
    return _train_and_score(
        job,
        data,
        FOREST,
        seed,
        trees=trees,
        max_depth=max_depth,
        min_leaf_rows=min_leaf_rows,
    )


def boosted_tree_scores(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    trees: int = 200,
    learning_rate: float = 0.02,
    max_depth: int = 3,
    min_leaf_weight: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Score the holdout set with gradient-boosted trees. Probabilities are uncalibrated."""
    job = JobOutput(spark, output, "boosted_tree_scores")
    tree_params = {"max_depth": max_depth, "min_leaf_weight": min_leaf_weight}
    return _train_and_score(
        job,
        data,
        BOOSTED_TREES,
        seed,
        trees=trees,
        learning_rate=learning_rate,
        **tree_params,
    )


def kernel_classifier_scores(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    c: float = 100.0,
    gamma: float = 3e-4,
    seed: int = SEED,
) -> DataFrame:
    """Compute decision margins for the holdout set with a class-balanced RBF-kernel support vector classifier."""
    job = JobOutput(spark, output, "kernel_classifier_scores")
    scored_df = _train_and_score(
        job, data, RBF_KERNEL, seed, c=c, gamma=gamma
    ).withColumnRenamed("probability", "margin")
    return scored_df.withColumn("predicted_churn", (F.col("margin") > 0).cast("int"))


def neural_network_scores(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    hidden_layers: Sequence[int] = (128,),
    tolerance: float = 0.05,
    seed: int = SEED,
) -> DataFrame:
    """Score the holdout set with a feed-forward neural network, trained for at most 100 iterations.

    Training stops early once the relative improvement in loss falls below ``tolerance``.
    """
    job = JobOutput(spark, output, "neural_network_scores")
    scored_df = _train_and_score(
        job,
        data,
        NEURAL_NET,
        seed,
        hidden_layers=list(hidden_layers),
        tolerance=tolerance,
    )
    return scored_df.withColumn(
        "predicted_churn", apply_threshold(F.col("probability"))
    )


def _train_and_score(
    job: JobOutput, data: str, family: Family, seed: int, **hyperparams: Any
) -> DataFrame:
    train_df, holdout_df = load_engineered_split(job.spark, data)
    model = validation.fit_on_all(
        build_engineered_training_set(train_df), family, hyperparams, seed
    )
    model.save(job.spark, job.path("model"))
    return model.transform(holdout_df).select("row_id", "churn", "probability")
