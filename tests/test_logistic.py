"""Tests that logistic regression and sigmoid calibration converge to the minimum of their objectives."""

import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from staywise.ml.calibration import fit_fold_calibrators, fit_sigmoids
from staywise.ml.logistic import COEFFICIENT_TOLERANCE, SCORE_TOLERANCE, fit_logistic
from staywise.ml.preprocessing import FeatureEncoder
from staywise.ml.training import FitSpec, TrainingSet
from staywise.operators.customers import NUMERIC_FEATURES, TEXT_FEATURES
from staywise.plans.inputs import load_engineered_split, build_engineered_training_set
from staywise.sources.schemas import CUSTOMERS, HOLDOUT_ROWS, MODEL_SCORES
from staywise.sources.tables import create_small_dataframe
from tests.helpers import sigmoid, to_pandas


def standardize(features):
    return ((features - features.mean()) / features.std(ddof=0)).fillna(0.0)


def assert_optimal(result, features, labels, c, l1_ratio):
    """Assert that the coefficients reproduce the reported objective and satisfy the optimality conditions."""
    fitted = result.set_index("term").coefficient
    assert sorted(fitted.index) == sorted(["(intercept)", *features.columns])
    coefficients = fitted[features.columns].to_numpy()
    labels = labels.to_numpy()
    features = features.to_numpy(float)
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    margins = features @ coefficients + fitted["(intercept)"]
    penalty = (
        l1_ratio * np.abs(coefficients).sum()
        + (1 - l1_ratio) / 2 * coefficients @ coefficients
    )
    np.testing.assert_allclose(
        result.objective,
        c * weights @ (np.logaddexp(0, margins) - labels * margins) + penalty,
    )

    residuals = c * weights * (sigmoid(margins) - labels)
    gradient = (
        residuals @ features
        + (1 - l1_ratio) * coefficients
        + l1_ratio * np.sign(coefficients)
    )
    tolerance = 1e-5 * c * len(labels)
    assert abs(residuals.sum()) < tolerance
    assert (np.abs(gradient) < tolerance + l1_ratio * (coefficients == 0)).all()


def assert_calibrated(slope, shift, scores, outcomes):
    """Assert that the cross-entropy against Platt-smoothed targets has zero gradient at the fitted sigmoid."""
    scores = np.asarray(scores)
    outcomes = np.asarray(outcomes)
    n_pos = outcomes.sum()
    n_neg = (1 - outcomes).sum()
    residuals = sigmoid(slope * scores + shift) - np.where(
        outcomes, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2)
    )
    assert abs(residuals.mean()) < 1e-8
    if scores.min() == scores.max():
        assert slope == 0
    else:
        assert abs((residuals * (scores - scores.mean()) / scores.std()).mean()) < 1e-8


@pytest.fixture(scope="module")
def three_folds(spark, tiny_data):
    return build_engineered_training_set(
        load_engineered_split(spark, tiny_data).training, folds=3
    )


@pytest.mark.parametrize(
    "fit",
    [
        FitSpec({"c": 0.05, "l1_share": 0.3}, frozenset({1})),
        FitSpec({"c": 0.02}, frozenset({0, 2})),
    ],
)
def test_fit_standardizes_and_optimizes_on_training_folds_only(three_folds, fit):
    rows = [row for row in three_folds.rows.collect() if row.fold not in fit.left_out]
    features = standardize(
        pd.DataFrame(
            [row.features.toArray() for row in rows], columns=three_folds.encoder.terms
        )
    )
    precise_fit = fit_logistic(three_folds, fit, True, COEFFICIENT_TOLERANCE)
    result = {
        "term": ["(intercept)", *features],
        "coefficient": [precise_fit.intercept, *precise_fit.coefficients],
    }
    result = pd.DataFrame(result).assign(objective=precise_fit.objective)
    labels = pd.Series([row.label for row in rows])
    assert_optimal(
        result, features, labels, fit.settings["c"], fit.settings.get("l1_share", 0.0)
    )
    assert fit_logistic(three_folds, fit, True).objective == pytest.approx(
        precise_fit.objective, rel=SCORE_TOLERANCE
    )


def test_calibrators_converge_on_degenerate_scores(spark):
    groups = [
        ([0.1] * 500 + [0.9] * 3, [0] * 500 + [1] * 3),
        ([0.3] * 4, [0, 1, 1, 1]),
        ([0.2, 0.4, 0.7], [0, 0, 0]),
        ([0.5], [1]),
        ([*np.linspace(-1, 1, 99).tolist(), 1e4], [0, 0, 1] * 33 + [1]),
        ([0.5 + step * 1e-7 for step in range(6)], [1, 1, 0, 1, 0, 0]),
    ]
    rows = [
        (group_id, *point)
        for group_id, group in enumerate(groups)
        for point in zip(*group, strict=True)
    ]
    calibrators = fit_sigmoids(
        create_small_dataframe(
            spark, rows, "calibrator_no int, score double, outcome int"
        )
    )
    for group_id, group in enumerate(groups):
        assert_calibrated(*calibrators[group_id], *group)


def test_calibrators_are_fitted_in_batches(spark):
    scores_df = spark.range(60).selectExpr(
        "'model' AS model_name",
        "int(id % 3) AS fold",
        "id / 60 AS probability",
        "int(id % 7 < id / 12) AS outcome",
    )
    calibrators = to_pandas(fit_fold_calibrators(scores_df, at_once=2), "fold")
    for calibrator, (_, fold) in zip(
        calibrators.itertuples(), to_pandas(scores_df).groupby("fold"), strict=True
    ):
        assert_calibrated(
            calibrator.slope, calibrator.shift, fold.probability, fold.outcome
        )


@pytest.fixture(scope="module")
def mostly_zeros(spark):
    """Return a sparse two-fold training set with one numeric feature and six one-hot indicators."""
    features = {
        "number": "sin(id)",
        **{f"is_{value}": f"double(id % 6 = {value})" for value in range(6)},
    }
    base_exprs = [
        "id AS row_id",
        "int(sin(id) + cos(7 * id) > 0.5) AS label",
        "int(id div 6 % 2) AS fold",
    ]
    df = spark.range(240).selectExpr(
        *base_exprs, *(f"{sql} AS {name}" for name, sql in features.items())
    )
    return TrainingSet.of(df, FeatureEncoder.plain(df, list(features)), folds=2)


GRID_SEARCH_FITS = [
    FitSpec({"c": c, "l1_share": 0.5}, frozenset({fold}))
    for c in (0.1, 1.0, 10.0)
    for fold in (0, 1)
]
