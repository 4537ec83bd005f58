"""Tests for metrics, targeting and batch scoring cases that have no SQL equivalent or use non-default parameters."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from staywise.operators import metrics, sketches
from staywise.operators.targeting import Economics, aggregate_risk_by_budget
from staywise.plans import evaluation, targeting
from staywise.plans.evaluation_sql import EXACT_RANKING_METRICS
from staywise.sources.schemas import CUSTOMERS, MODEL_SCORES
from tests.helpers import (
    assert_tables_equal,
    average_precision,
    brier_score,
    read_input,
    read_output,
    roc_auc,
    run_sql,
    to_pandas,
)

REFERENCE_METRICS = {
    "roc_auc": roc_auc,
    "pr_auc": average_precision,
    "brier_score": brier_score,
}


@pytest.fixture(scope="module")
def tied_scores():
    """Return calibrated probabilities rounded to two decimals, with about a quarter tied at 0.02."""
    rng = np.random.default_rng(3)
    probability = np.maximum(rng.uniform(-0.3, 1, 300), 0.02).round(2)
    return pd.DataFrame(
        {"probability": probability, "outcome": rng.binomial(1, probability)}
    )


@pytest.fixture(scope="module")
def tied_rows(spark, tied_scores):
    return spark.createDataFrame(pa.Table.from_pandas(tied_scores))


def test_bootstrap_is_deterministic_and_skips_single_class_models(spark, awkward_data):
    runs = [
        to_pandas(
            evaluation.bootstrap_uncertainty(spark, awkward_data),
            "model_name",
            "metric",
        )
        for _ in range(2)
    ]
    pd.testing.assert_frame_equal(*runs)
    assert list(runs[0].model_name) == sorted(
        ["Mixed", "all zero", "constant", "mixed"] * 3
    )


@pytest.mark.parametrize("folder", ["sample_data", "awkward_data", "empty_data"])
def test_approx_metrics_are_exact_on_small_groups(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_tables_equal(
        evaluation.approx_ranking_metrics(spark, data_dir).toArrow(),
        run_sql(data_dir, EXACT_RANKING_METRICS),
    )


def test_approx_metrics_stay_within_error_bound_on_skewed_scores(spark):
    distributions_expr = "stack(3, 'narrow', 0.2 + risk / 1e7, 'steep', pow(risk, 40), 'tied', greatest(risk, 0.6))"
    scores_df = (
        spark.range(100_000, numPartitions=4)
        .selectExpr("id", "rand(1) AS risk")
        .selectExpr("*", "int(rand(2000) < risk * risk) AS outcome")
        .selectExpr("id", "outcome", f"{distributions_expr} AS (shape, probability)")
    )
    exprs = {"roc_auc": metrics.ROC_AUC, "pr_auc": metrics.AVERAGE_PRECISION}
    exact = to_pandas(
        metrics.aggregate_curve(
            metrics.build_score_curve(scores_df, ["shape"]), ["shape"], exprs
        ),
        "shape",
    )
    approx = to_pandas(
        sketches.approx_ranking_metrics(scores_df, ["shape"], "id"), "shape"
    )
    np.testing.assert_allclose(approx[list(exprs)], exact[list(exprs)], atol=5e-4)


def test_merged_reliability_bins_match_pandas_qcut(tied_scores, tied_rows):
    expected = tied_scores.groupby(
        pd.qcut(tied_scores.probability, 10, duplicates="drop"), observed=True
    ).mean()
    actual = to_pandas(
        metrics.reliability(
            metrics.build_score_curve(tied_rows, []), [], merge_lowest=True
        ),
        "bin_no",
    )
    np.testing.assert_allclose(actual[["mean_predicted", "observed_rate"]], expected)


def test_job_accepts_custom_metric_expressions(spark, tiny_data):
    exprs = {
        "calmest churner": "min(probability) FILTER (WHERE churners > 0)",
        "distinct scores": "count(*)",
    }
    result = to_pandas(evaluation.custom_metric_by_split(spark, tiny_data, rules=exprs))
    actual = result.pivot(
        index=["model_name", "data_split"], columns="metric", values="metric_value"
    )
    valid_scores = read_input(tiny_data, MODEL_SCORES).query(
        "0 <= probability <= 1 and outcome in (0, 1)"
    )
    group_cols = ["model_name", "data_split"]
    assert list(actual["distinct scores"]) == list(
        valid_scores.groupby(group_cols).probability.nunique()
    )
    assert list(actual["calmest churner"]) == list(
        valid_scores.query("outcome == 1").groupby(group_cols).probability.min()
    )


def test_default_metric_bootstrap_matches_numpy_resampling(spark, awkward_data):
    def compute_metrics(outcomes, scores):
        predictions = scores >= np.append(np.unique(scores), 0.3)[:, None]
        tpr_minus_fpr = predictions[:-1, outcomes == 1].mean(axis=1) - predictions[
            :-1, outcomes == 0
        ].mean(axis=1)
        return [
            2 * predictions[-1] @ outcomes / (predictions[-1].sum() + outcomes.sum()),
            tpr_minus_fpr.max(),
        ]

    result = to_pandas(
        evaluation.custom_metric_bootstrap(spark, awkward_data), "metric"
    )
    valid_scores = read_input(awkward_data, MODEL_SCORES).query(
        "0 <= probability <= 1 and outcome in (0, 1)"
    )
    test_scores_by_model = valid_scores[valid_scores.data_split == "test"].groupby(
        "model_name"
    )
    assert set(result.model_name) == {
        name for name, group in test_scores_by_model if group.outcome.nunique() == 2
    }
    rows = test_scores_by_model.get_group("mixed")[
        ["outcome", "probability"]
    ].to_numpy()
    actual = result[result.model_name == "mixed"]
    replicates = [
        compute_metrics(*sample.T)
        for sample in np.random.default_rng(0).choice(rows, (2_000, len(rows)))
    ]
    assert list(actual.metric) == ["f1_at_30", "max_separation"]
    np.testing.assert_allclose(actual.estimate, compute_metrics(*rows.T))
    np.testing.assert_allclose(
        actual.bootstrap_std, np.std(replicates, axis=0), rtol=0.2
    )


def test_scorecard_is_logged_as_one_run_per_model(spark, tiny_data, tmp_path):
    scorecard = to_pandas(
        evaluation.evaluation_report(spark, tiny_data, tmp_path), "model_name"
    )
    scorecard = scorecard[scorecard.threshold_percent == 30]
    records = read_output(tmp_path, "run_records").dropna(subset="parent_run_id")
    runs = records.pivot(
        index="run_id", columns="entry_key", values="entry_value"
    ).sort_values("model")
    assert list(runs.model) == list(scorecard.model_name)
    logged_metrics = runs[["test_roc_auc", "test_f1_score_at_30"]].astype(float)
    np.testing.assert_allclose(logged_metrics, scorecard[["roc_auc", "f1_score"]])


def test_budget_cutoffs_use_exact_arithmetic(tied_scores, tied_rows):
    expected_counts = {0: 1, 0.25: 1, 12.5: 37, 29: 87, 57: 171, 90: 270, 100: 300}
    actual = to_pandas(
        aggregate_risk_by_budget(tied_rows, [], list(expected_counts)), "budget_percent"
    )
    assert list(actual.targeted) == list(expected_counts.values())
    np.testing.assert_allclose(
        actual.risk,
        [tied_scores.probability.nlargest(k).sum() for k in expected_counts.values()],
    )


@pytest.mark.parametrize("percent", [-1, 100.5, 0.001])
def test_invalid_budget_percent_is_rejected(tied_rows, percent):
    with pytest.raises(ValueError, match="A budget is a percentage"):
        aggregate_risk_by_budget(tied_rows, [], [percent])


def test_budget_policies_use_custom_campaign_economics(spark, awkward_data, tmp_path):
    economics = Economics(save_rate=0.5, customer_value=80, contact_cost=3)
    policies_df = targeting.budget_policies(
        spark, awkward_data, tmp_path, budget_percents=[50], economics=economics
    )
    assert list(policies_df.where("model_name = 'single'").first()) == pytest.approx(
        ["single", 50, 1, 0.45, 3, 36, 33]
    )
    assert read_output(
        tmp_path, "risk_concentration"
    ).risk_share.max() == pytest.approx(1)
