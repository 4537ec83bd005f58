"""Loaders for the input datasets shared by several jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from staywise.ml.preprocessing import FeatureEncoder
from staywise.ml.raw_customers import get_high_charge_threshold
from staywise.ml.scorers import Scorer
from staywise.ml.training import TrainingSet
from staywise.operators import customers, splits
from staywise.sources.schemas import CUSTOMERS, HOLDOUT_ROWS
from staywise.sources.scratch import stage
from staywise.sources.tables import read_table, read_tables


class TrainTestSplit(NamedTuple):
    """Training and holdout customers, as defined by the saved holdout."""

    training: DataFrame
    holdout: DataFrame


def load_raw_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Load raw customers as labelled training rows and a holdout set that may include unlabelled rows."""
    raw_df, holdout_ids_df = read_tables(spark, data_dir, CUSTOMERS, HOLDOUT_ROWS)
    return TrainTestSplit(
        splits.exclude_holdout(customers.get_labelled_rows(raw_df), holdout_ids_df),
        splits.filter_to_holdout(raw_df, holdout_ids_df),
    )


def load_engineered_customers(
    spark: SparkSession, data_dir: str, high_charge_threshold: float | None = None
) -> DataFrame:
    """Load the cleaned feature table, staged for reuse so the source table is read only once."""
    return customers.engineer_features(
        stage(customers.encode_valid_rows(read_table(spark, data_dir, CUSTOMERS))),
        high_charge_threshold,
    )


def load_engineered_split(
    spark: SparkSession, data_dir: str, high_charge_threshold: float | None = None
) -> TrainTestSplit:
    """Load the cleaned feature table, split by the saved holdout. The source table is read and joined only once."""
    raw_df, holdout_ids_df = read_tables(spark, data_dir, CUSTOMERS, HOLDOUT_ROWS)
    features_df = customers.engineer_features(
        stage(
            splits.with_saved_split(customers.encode_valid_rows(raw_df), holdout_ids_df)
        ),
        high_charge_threshold,
    )
    return TrainTestSplit(
        *(
            features_df.filter(f"data_split = '{split}'").drop("data_split")
            for split in ("train", "test")
        )
    )


def load_split_for_model(
    scorer: Scorer, spark: SparkSession, data_dir: str
) -> TrainTestSplit:
    """Load the engineered split if the model was trained on engineered features, otherwise the raw split."""
    if customers.needs_cleaning(scorer.feature_columns):
        return load_engineered_split(spark, data_dir, get_high_charge_threshold(scorer))
    return load_raw_split(spark, data_dir)


def build_engineered_training_set(
    df: DataFrame, folds: int = 1, seed: int = splits.SEED
) -> TrainingSet:
    """Build a training set from the feature table, assigning stratified folds if ``folds`` is greater than 1."""
    encoder = FeatureEncoder.plain(df, customers.get_predictor_names(df))
    if folds > 1:
        df = splits.with_folds(df, folds, seed, label="churn")
    return TrainingSet.of(df, encoder, "churn", folds)
