"""Tests comparing sampled and closed-form explanations with exact values from enumerating all coalitions."""

import math
from itertools import product
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from staywise.ml.model import ChurnModel
from staywise.ml.scorers import FunctionScorer, cast_features
from staywise.operators import attributions, what_if
from staywise.operators.customers import get_labelled_rows
from staywise.plans import classifiers, customers_sql, evaluation, explanation, report
from staywise.plans.inputs import load_engineered_split, load_raw_split
from staywise.registry.store import load_model
from tests.helpers import (
    assert_tables_equal,
    brier_score,
    get_physical_plan,
    read_output,
    roc_auc,
    run_sql,
    sigmoid,
    to_pandas,
)


def compute_exact_shapley(value_fn, num_features):
    """Compute exact Shapley values per row and feature. ``value_fn`` maps a tuple of booleans to one value per row."""
    coalition_values = {
        coalition: value_fn(coalition)
        for coalition in product((False, True), repeat=num_features)
    }
    shapley_values = []
    for index in range(num_features):
        marginal_contributions = [
            (
                coalition_values[(*coalition[:index], True, *coalition[index + 1 :])]
                - value
            )
            / math.comb(num_features - 1, sum(coalition))
            for coalition, value in coalition_values.items()
            if not coalition[index]
        ]
        shapley_values.append(sum(marginal_contributions) / num_features)
    return np.column_stack(shapley_values)


def compute_margin_contributions(model, pdf):
    """Compute each feature's contribution to a linear model's margin for every row of a pandas DataFrame."""
    contributions = pd.DataFrame(0.0, pdf.index, sorted(model.feature_columns))
    for term in model.numeric_terms:
        contributions[term.feature] += (
            term.weight
            * (pdf[term.feature].fillna(term.fill) - term.center)
            / term.spread
        )
    for term in model.category_terms:
        contributions[term.feature] += term.weight * (
            pdf[term.feature].fillna(term.fill) == term.category
        )
    return contributions.to_numpy()


def compute_probability(model, contributions):
    return sigmoid(
        model.slope * (model.intercept + contributions.sum(axis=1)) + model.shift
    )


@pytest.mark.parametrize("folder", ["sample_data", "awkward_data"])
def test_sampled_shapley_values_approximate_exact_values(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    model = load_model(spark, data_dir).model
    holdout_df = load_raw_split(spark, data_dir).holdout
    pdf = to_pandas(
        holdout_df.select("row_id", *cast_features(model, holdout_df)), "row_id"
    )
    observed = compute_margin_contributions(model, pdf)
    baseline = compute_margin_contributions(model, pdf.reindex([-1]))
    exact = compute_exact_shapley(
        lambda coalition: compute_probability(
            model, np.where(coalition, observed, baseline)
        ),
        observed.shape[1],
    )

    result = to_pandas(explanation.shapley_attributions(spark, data_dir, tmp_path))
    sampled = result.pivot(
        index="row_id", columns="feature", values="attribution"
    ).to_numpy()
    assert np.abs(sampled - exact).mean() < 0.003
    assert np.quantile(np.abs(sampled - exact), 0.99) < 0.03
    np.testing.assert_allclose(sampled.sum(axis=1), exact.sum(axis=1), atol=1e-12)
    np.testing.assert_allclose(sampled[observed == baseline], 0, atol=1e-12)
    np.testing.assert_allclose(
        result.groupby("row_id").probability.first(),
        compute_probability(model, observed),
    )
    ranking = read_output(tmp_path, "feature_importance").sort_values("feature")
    np.testing.assert_allclose(
        ranking.mean_abs_attribution, np.abs(sampled).mean(axis=0)
    )


def test_shapley_supports_function_scorer_with_multiple_backgrounds(spark):
    scorer = FunctionScorer(
        lambda df: (df.a * df.b + (df.c == "x")) / 100, ["a", "b", "c"], ["a", "b"]
    )
    input_df = spark.sql("SELECT 1L AS row_id, 4 AS a, '5' AS b, 'x' AS c")
    backgrounds = [{"a": 0.0, "b": 0.0}, {"a": 2.0, "b": 5.0, "c": "x"}]
    shapley_df = attributions.shapley_attributions(
        input_df, scorer, backgrounds
    ).select("feature", "attribution")
    assert dict(shapley_df.collect()) == pytest.approx(
        {"a": (0.10 + 0.10) / 2, "b": (0.10 + 0) / 2, "c": (0.01 + 0) / 2}
    )


def test_ice_curves_support_function_scorer(spark):
    scorer = FunctionScorer(lambda df: df.a * df.b / 1000, ["a", "b"], ["a", "b"])
    input_df = spark.range(101).selectExpr("id AS row_id", "id AS a", "id % 2 AS b")
    curves = to_pandas(what_if.ice_curves(input_df, scorer, ["a"]))
    np.testing.assert_allclose(np.unique(curves.grid_value), np.linspace(2, 98, 18))
    np.testing.assert_allclose(
        curves.probability, curves.grid_value * (curves.row_id % 2) / 1000
    )
    np.testing.assert_allclose(
        curves.mean_probability, curves.grid_value * 50 / 101 / 1000
    )


def test_explains_saved_random_forest_using_engineered_features(
    spark, tiny_data, tmp_path
):
    scored = to_pandas(
        classifiers.random_forest_scores(spark, tiny_data, tmp_path, trees=5), "row_id"
    )
    model_kwargs = {"registry": tmp_path / "model"}

    shapley_values = to_pandas(
        explanation.shapley_attributions(
            spark, tiny_data, background_rows=2, order_pairs=2, **model_kwargs
        )
    )
    per_customer = shapley_values.groupby("row_id")
    assert set(per_customer.size()) == {32}
    reconstructed = (
        per_customer.attribution.sum() + per_customer.base_probability.first()
    )
    np.testing.assert_allclose(reconstructed, scored.probability, atol=1e-9)

    dependence_df = explanation.partial_dependence(
        spark, tiny_data, features=["contract"], **model_kwargs
    )
    assert list(to_pandas(dependence_df, "grid_no").grid_number) == [0, 1, 2]
    assert to_pandas(
        evaluation.train_test_loss(spark, tiny_data, **model_kwargs), "data_split"
    ).customers[0] == len(scored)


def test_tree_attributions_explain_full_model_for_all_holdout_customers(
    spark, planted_data, boosted_trees
):
    scored, model_dir = boosted_trees
    result = to_pandas(
        explanation.tree_attributions(spark, planted_data, model=model_dir)
    )
    wide = result.pivot(index="row_id", columns="predictor")
    assert wide.attribution.shape == (len(scored), 32)
    np.testing.assert_allclose(
        wide.attribution.sum(axis=1) + wide.base_probability.tenure, scored.probability
    )
    importance = wide.attribution.abs().mean()
    ranks = wide.importance_rank.iloc[0]
    assert importance[ranks.sort_values().index].round(12).is_monotonic_decreasing
    assert set(ranks.nsmallest(2).index) <= {
        "tenure",
        "contract",
        "monthly_charges",
        "contract_x_charge",
    }


def test_boosted_tree_attributions_match_black_box_without_generating_hybrid_rows(
    spark, planted_data, boosted_trees
):
    model = ChurnModel.load(spark, boosted_trees[1])
    holdout_df = load_engineered_split(spark, planted_data).holdout
    black_box = SimpleNamespace(
        feature_columns=model.feature_columns,
        numeric_features=model.numeric_features,
        transform=model.transform,
    )
    backgrounds = [{}, *attributions.sample_backgrounds(holdout_df, model, 1)]
    actual, expected = (
        attributions.shapley_attributions(holdout_df, scorer, backgrounds, 2)
        for scorer in (model, black_box)
    )
    assert "_hybrid#" in get_physical_plan(
        expected
    ) and "_hybrid#" not in get_physical_plan(actual)
    actual, expected = (to_pandas(df, "row_id", "feature") for df in (actual, expected))
    pd.testing.assert_frame_equal(actual, expected, rtol=0, atol=1e-12)


def test_permutation_importance_approximates_mean_auc_drop(spark, planted_data):
    model = load_model(spark, planted_data).model
    holdout_df = get_labelled_rows(load_raw_split(spark, planted_data).holdout)
    pdf = to_pandas(holdout_df.select("label", *cast_features(model, holdout_df)))
    contributions = compute_margin_contributions(model, pdf)
    rng = np.random.default_rng(0)

    def compute_permuted_auc(index):
        permuted = np.where(
            np.arange(contributions.shape[1]) == index,
            rng.permutation(contributions),
            contributions,
        )
        return roc_auc(pdf.label, compute_probability(model, permuted))

    baseline_auc = roc_auc(pdf.label, compute_probability(model, contributions))
    auc_drops = [
        baseline_auc - np.mean([compute_permuted_auc(index) for _ in range(30)])
        for index in range(contributions.shape[1])
    ]
    result = to_pandas(
        explanation.permutation_importance(spark, planted_data), "feature"
    )
    np.testing.assert_allclose(result.baseline_auc, baseline_auc)
    np.testing.assert_allclose(result.auc_drop, auc_drops, atol=1 / math.sqrt(len(pdf)))
    assert result.sort_values("importance_rank").auc_drop.is_monotonic_decreasing


@pytest.mark.parametrize(
    "job",
    [
        explanation.permutation_importance,
        explanation.shapley_attributions,
        explanation.tree_attributions,
    ],
)
def test_empty_input_returns_no_explanations(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()


def test_report_index_describes_every_output_table(spark, awkward_data, tmp_path):
    index = to_pandas(report.decision_report(spark, awkward_data, tmp_path))
    assert {path.stem for path in tmp_path.glob("*.parquet")} == {
        *index.table_name,
        "report_index",
    }
    for entry in index.itertuples():
        table = read_output(tmp_path, entry.table_name)
        assert len(table) == entry.row_count > 0
        assert list(table.columns) == list(entry.column_names)
    assert (
        read_output(tmp_path, "risk_tiers").customers.sum()
        == load_raw_split(spark, awkward_data).holdout.count()
    )

    model = load_model(spark, awkward_data).model
    holdout_df = get_labelled_rows(load_raw_split(spark, awkward_data).holdout)
    pdf = to_pandas(holdout_df.select("label", *cast_features(model, holdout_df)))
    probabilities = compute_probability(model, compute_margin_contributions(model, pdf))
    scorecard = read_output(tmp_path, "scorecard")
    np.testing.assert_allclose(scorecard.roc_auc, roc_auc(pdf.label, probabilities))
    np.testing.assert_allclose(
        scorecard.brier_score, brier_score(pdf.label, probabilities)
    )
    assert list(scorecard.tp) == [
        pdf.label[probabilities >= percent / 100].sum()
        for percent in scorecard.threshold_percent
    ]
    for name in index.table_name[
        index.section.isin(["data_quality", "distributions", "correlations"])
    ]:
        expected = run_sql(awkward_data, getattr(customers_sql, name.upper()))
        assert_tables_equal(pq.read_table(tmp_path / f"{name}.parquet"), expected)
