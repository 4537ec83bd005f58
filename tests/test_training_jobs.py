"""Tests for training jobs: holdout performance, model save/load round trips and downstream compatibility."""

import numpy as np
import pytest
from staywise.ml.model import ChurnModel
from staywise.ml.preprocessing import FeatureEncoder
from staywise.plans import classifiers
from staywise.plans.inputs import load_engineered_split
from staywise.sources.schemas import (
    CHURN_LABELS,
    CUSTOMERS,
    HOLDOUT_ROWS,
    PAYMENTS,
    SCORE_REQUESTS,
)
from staywise.sources.tables import read_table
from staywise.streaming.requests import score_request_stream
from tests import made_up
from tests.helpers import brier_score, read_input, roc_auc, to_pandas, write_tables


def load_and_validate_model(
    spark, data_dir, scored, model_dir, score_col="probability"
):
    """Return the saved model after checking its holdout ROC AUC and that it reproduces the job's scores."""
    assert roc_auc(scored.churn, scored[score_col]) > 0.78
    model = ChurnModel.load(spark, model_dir)
    rescored = to_pandas(
        model.transform(load_engineered_split(spark, data_dir).holdout, score_col),
        "row_id",
    )
    assert list(rescored[score_col]) == list(scored[score_col])
    return model


def test_random_forest_meets_holdout_auc_and_round_trips(spark, planted_data, tmp_path):
    scored = to_pandas(
        classifiers.random_forest_scores(spark, planted_data, tmp_path), "row_id"
    )
    (member,) = load_and_validate_model(
        spark, planted_data, scored, tmp_path / "model"
    ).members
    assert member.pipeline.stages[0].getNumTrees == 300


def test_random_forest_applies_hyperparameters_and_enforces_depth_limit(
    spark, sample_data, tmp_path
):
    params = {"trees": 1, "max_depth": 30, "min_leaf_rows": 1}
    classifiers.random_forest_scores(spark, sample_data, tmp_path, **params)
    model = ChurnModel.load(spark, tmp_path / "model")
    (forest,) = model.members[0].pipeline.stages
    assert (forest.totalNumNodes + 1) / 2 > 256
    assert model.metadata["settings"] == params
    assert [
        forest.getNumTrees,
        forest.getMaxDepth(),
        forest.getMinInstancesPerNode(),
    ] == list(params.values())
    with pytest.raises(ValueError, match="at most 30, not 31"):
        classifiers.random_forest_scores(spark, sample_data, max_depth=31)


def test_boosted_trees_outperform_constant_baseline(spark, planted_data, boosted_trees):
    scored, model_dir = boosted_trees
    assert (
        load_and_validate_model(spark, planted_data, scored, model_dir)
        .members[0]
        .pipeline.stages[0]
        .getNumTrees
        == 200
    )
    assert brier_score(scored.churn, scored.probability) < scored.churn.var(ddof=0)


def test_kernel_classifier_meets_balanced_accuracy_threshold(
    spark, planted_data, tmp_path
):
    scored = to_pandas(
        classifiers.kernel_classifier_scores(spark, planted_data, tmp_path), "row_id"
    )
    load_and_validate_model(spark, planted_data, scored, tmp_path / "model", "margin")
    assert (scored.predicted_churn == scored.churn).groupby(
        scored.churn
    ).mean().mean() > 0.67


def test_oversized_categories_are_rejected_before_collect(spark):
    long_text_df = spark.range(70).selectExpr("repeat('x', 1000000) || id AS note")
    with pytest.raises(ValueError, match="70 values of 70,000,130 bytes"):
        FeatureEncoder.plain(long_text_df, [], ["note"])


def test_scores_are_independent_of_holdout_labels_and_row_order(
    spark, awkward_data, tmp_path
):
    holdout = read_input(awkward_data, HOLDOUT_ROWS)
    flipped_labels = {"Yes": "No", "No": "Yes"}
    rows = [
        (
            {**row, "churn": flipped_labels.get(row["churn"])}
            if row["row_id"] in holdout.row_id.values
            else row
        )
        for row in reversed(made_up.customers())
    ]
    modified_dir = write_tables(
        tmp_path, {CUSTOMERS: rows, HOLDOUT_ROWS: holdout.to_dict("records")}
    )
    expected_df, actual_df = (
        classifiers.random_forest_scores(spark, path, trees=10)
        for path in (awkward_data, modified_dir)
    )
    assert sorted(expected_df.drop("churn").collect()) == sorted(
        actual_df.drop("churn").collect()
    )
