"""Jobs that split, weight, sample and encode customers for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.parsing import parse_number
from staywise.ml import dummies
from staywise.ml.preprocessing import Preprocessing
from staywise.operators import splits
from staywise.operators.customers import (
    FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    get_labelled_rows,
)
from staywise.operators.splits import NUM_FOLDS, SEED, TEST_FRACTION
from staywise.plans.inputs import load_raw_split
from staywise.sources.output import JobOutput
from staywise.sources.schemas import CUSTOMERS, HOLDOUT_ROWS
from staywise.sources.scratch import stage
from staywise.sources.tables import read_table


def stratified_holdout(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write a reproducible stratified train/test split that holds out exactly the same fraction of each class.

    Test row IDs are also written to ``holdout_rows``, the table that downstream jobs read the split from.
    """
    job = JobOutput(spark, output, "stratified_holdout")
    labelled_df = get_labelled_rows(
        read_table(spark, data, CUSTOMERS, required=["churn"])
    ).select("row_id", "label")
    split_df = job.write(
        "data_split",
        splits.with_split(labelled_df, test_share, folds=1, seed=seed).drop("fold"),
    )
    job.write(
        HOLDOUT_ROWS.name, split_df.filter("data_split = 'test'").select("row_id")
    )
    split_stats = (
        split_df.groupBy("data_split").agg(F.count("*"), F.avg("label")).collect()
    )
    job.report(
        "split_summary",
        **{
            split: {"rows": count, "churn_rate": rate}
            for split, count, rate in split_stats
        },
    )
    return split_df


def stratified_folds(
    spark: SparkSession, data: str, *, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign the training rows to stratified cross-validation folds."""
    return splits.with_folds(
        stage(load_raw_split(spark, data).training.select("row_id", "label")),
        folds,
        seed,
    )


def weighted_training_rows(spark: SparkSession, data: str) -> DataFrame:
    """Return the labelled rows outside the saved holdout, with balanced class weights."""
    return splits.with_class_weights(
        load_raw_split(spark, data).training.select("row_id", "label")
    )


def holdout_sample(
    spark: SparkSession, data: str, *, size: int = 300, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible, exact-size sample from the labelled holdout for expensive explainability jobs."""
    labelled_df = get_labelled_rows(load_raw_split(spark, data).holdout).select(
        "row_id", "customer_id", "label"
    )
    return splits.sample_exactly(labelled_df, size, seed)


def preprocessing_statistics(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write per-feature imputation values, scaling parameters and categories, fitted on the training rows only."""
    job = JobOutput(spark, output, "preprocessing_statistics")
    return job.write(
        "preprocessing_statistics",
        _fit_preprocessing(load_raw_split(spark, data).training).to_table(),
    )


def encoded_features(
    spark: SparkSession, data: str, *, statistics: str | None = None
) -> DataFrame:
    """Impute, standardize and one-hot encode the holdout using statistics fitted on the training rows only.

    ``statistics`` is the path to a table saved by ``preprocessing_statistics``, used instead of refitting.
    """
    train_df, holdout_df = load_raw_split(spark, data)
    preprocessor = (
        Preprocessing.from_table(spark.read.parquet(statistics))
        if statistics
        else _fit_preprocessing(train_df)
    )
    return preprocessor.encode_terms(holdout_df)


def dummy_design_matrix(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Encode raw customers as numeric features (0 if missing or invalid) and active one-hot column indices.

    The matrix's column names are written in order to ``feature_list``: numeric features, then indicators.
    """
    job = JobOutput(spark, output, "dummy_design_matrix")
    raw_df = read_table(
        spark, data, CUSTOMERS, required=[*NUMERIC_FEATURES, *TEXT_FEATURES]
    )
    indicators_df = stage(dummies.build_indicator_index(raw_df, TEXT_FEATURES))
    job.write("feature_list", dummies.feature_list(NUMERIC_FEATURES, indicators_df))
    return dummies.with_active_columns(raw_df, TEXT_FEATURES, indicators_df).selectExpr(
        "row_id",
        *[
            f"coalesce({parse_number(raw_df, name)}, 0) AS {name}"
            for name in NUMERIC_FEATURES
        ],
        "active_columns",
        "indicator_count",
    )


def _fit_preprocessing(train_df: DataFrame) -> Preprocessing:
    return Preprocessing.fit(
        stage(train_df.select(*FEATURES)), NUMERIC_FEATURES, TEXT_FEATURES
    )
