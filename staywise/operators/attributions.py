"""Additive feature attributions: exact for linear models, and sampled Shapley values for any scorer."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.literals import (
    to_aliased_columns,
    array_literal,
    quoted,
    sql_literal,
)
from staywise.ml.linear import LinearModel
from staywise.ml.preprocessing import FeatureEncoder
from staywise.ml.scorers import Scorer, cast_features
from staywise.ml.tree_hybrids import Tree, extract_boosted_trees, weighted_scores
from staywise.operators.execution import spread
from staywise.operators.ranking import round_for_ranking, summary_rank
from staywise.operators.splits import SEED, sample_exactly

PERMUTATION_PAIRS = 8


def linear_attributions(rows: DataFrame, model: LinearModel) -> DataFrame:
    """Compute ``weight * (input - mean input)`` for each row and term, with means taken over ``rows``.

    A row's attributions sum to its ``margin`` minus ``base_margin``, the mean margin over all rows.
    """
    features_df = rows.select("row_id", *cast_features(model, rows))
    input_exprs = [term.input(features_df) for term in model.terms]
    means = _compute_means(features_df, input_exprs)
    terms = array_literal(
        (
            {"name": term.name, "weight": term.weight, "mean": mean}
            for term, mean in zip(model.terms, means)
        ),
        "struct<name:string,weight:double,mean:double>",
    )
    base_margin = model.intercept + sum(
        term.weight * mean for term, mean in zip(model.terms, means)
    )
    term = F.get(terms, "term_no")
    return (
        features_df.select(
            "row_id",
            *to_aliased_columns(
                {
                    "margin": model.margin(features_df),
                    "inputs": _double_array_sql(input_exprs),
                }
            ),
        )
        .select(
            "row_id",
            "margin",
            F.posexplode_outer("inputs").alias("term_no", "term_input"),
        )
        .filter(F.col("term_no").isNotNull())
        .select(
            "row_id",
            term["name"].alias("term"),
            "term_input",
            (term["weight"] * (F.col("term_input") - term["mean"])).alias(
                "attribution"
            ),
            "margin",
            F.lit(base_margin).alias("base_margin"),
        )
    )


def attribution_dependence(
    rows: DataFrame, model: LinearModel, feature_types: Mapping[str, str]
) -> DataFrame:
    """Return, per row, each feature's value as used by the model and the total attribution of its terms.

    ``feature_types`` maps feature names to SQL types. A feature the model does not use is null with attribution 0.
    """
    contributions = [model.contribution(rows, name) for name in feature_types]
    column_exprs = {}
    for (name, sql_type), contribution, mean in zip(
        feature_types.items(), contributions, _compute_means(rows, contributions)
    ):
        value_sql = next(
            (term.value(rows) for term in model.terms if term.feature == name), "NULL"
        )
        column_exprs[name] = f"cast({value_sql} AS {sql_type})"
        column_exprs[f"{name}_attribution"] = f"{contribution} - {sql_literal(mean)}"
    return rows.select("row_id", *to_aliased_columns(column_exprs))


def shapley_attributions(
    rows: DataFrame,
    scorer: Scorer,
    backgrounds: Sequence[Mapping[str, Any]] = (),
    order_pairs: int = PERMUTATION_PAIRS,
    seed: int = SEED,
) -> DataFrame:
    """Estimate per-feature Shapley values that sum to each row's ``probability`` minus ``base_probability``.

    Features are switched one at a time from a background customer's value to the row's value, following
    random permutations. Each permutation is also applied in reverse, which cancels the error from pairwise
    interactions. If ``backgrounds`` is empty, an all-null background is used, so the model's imputed values apply.

    All rows share the permutations, so an attribution is a fixed weighted sum of the scores of a row's
    hybrids (mixes of row and background values). Hybrids are generated, scored and summed within one task
    and never shuffled. Boosted trees score the same hybrids without materializing a row for each.
    """
    features = list(scorer.feature_columns)
    features_df = spread(rows.select("row_id", *cast_features(scorer, rows)), "row_id")
    hybrids = _build_hybrids(len(features), backgrounds or [{}], order_pairs, seed)
    if trees := extract_boosted_trees(scorer):
        scored_df, term_template = (
            _score_hybrids_with_trees(features_df, hybrids, trees, scorer.encoder),
            "get(_sums, {})",
        )
    else:
        scored_df, term_template = (
            _score_hybrids_as_rows(features_df, hybrids, scorer),
            "get(_hybrid.weights, {}) * _score",
        )
    *attribution_exprs, probability_sql, base_sql = (
        f"sum({term_template.format(index)})" for index in range(len(features) + 2)
    )
    return (
        scored_df.groupBy("row_id")
        .agg(
            *to_aliased_columns(
                {
                    "shares": _double_array_sql(attribution_exprs),
                    "probability": probability_sql,
                    "base_probability": base_sql,
                }
            )
        )
        .select("*", F.posexplode_outer("shares").alias("feature_no", "attribution"))
        .withColumn("feature", F.get(array_literal(features, "string"), "feature_no"))
        .select("row_id", "feature", "attribution", "probability", "base_probability")
    )


def sample_backgrounds(
    rows: DataFrame, scorer: Scorer, sample_size: int, seed: int = SEED
) -> list[dict[str, Any]]:
    """Collect the features of a random sample of rows to use as background data for attributions."""
    return [
        row.asDict()
        for row in sample_exactly(rows, sample_size, seed)
        .select(*cast_features(scorer, rows))
        .collect()
    ]


def rank_by_attribution(attributions: DataFrame, name: str) -> DataFrame:
    """Rank the terms or features in column ``name`` by their mean absolute attribution."""
    return (
        attributions.groupBy(name)
        .agg(
            F.count("*").alias("customers"),
            F.avg(F.abs("attribution")).alias("mean_abs_attribution"),
        )
        .withColumn(
            "importance_rank",
            summary_rank(round_for_ranking("mean_abs_attribution").desc(), name),
        )
    )


def _double_array_sql(exprs: Sequence[str]) -> str:
    return f"cast(array({', '.join(exprs)}) AS array<double>)"


def _compute_means(rows: DataFrame, exprs: Sequence[str]) -> list[float]:
    """Compute the mean of each SQL expression. Constants are returned exactly, so their attribution is zero."""
    values_df = rows.selectExpr(
        f"posexplode({_double_array_sql(exprs)}) AS (place, value)"
    )
    means_by_index = dict(
        values_df.groupBy("place")
        .agg(F.expr("if(min(value) = max(value), min(value), avg(value))"))
        .collect()
    )
    return [means_by_index.get(index, 0.0) for index in range(len(exprs))]


def _score_hybrids_as_rows(
    features_df: DataFrame, hybrids: Sequence[dict], scorer: Scorer
) -> DataFrame:
    """Explode each input row into one row per ``_hybrid`` and add its ``_score``."""
    hybrids_array = array_literal(
        hybrids,
        f"struct<own:array<boolean>,weights:array<double>,background:struct<{features_df.drop('row_id').schema.toDDL()}>>",
    )
    hybrid_columns = {
        name: F.expr(
            f"if(get(_hybrid.own, {index}), {quoted(name)}, _hybrid.background.{quoted(name)})"
        )
        for index, name in enumerate(scorer.feature_columns)
    }
    return scorer.transform(
        features_df.withColumn("_hybrid", F.explode(hybrids_array)).withColumns(
            hybrid_columns
        ),
        "_score",
    )


def _score_hybrids_with_trees(
    features_df: DataFrame,
    hybrids: Sequence[dict],
    trees: Sequence[Tree],
    encoder: FeatureEncoder,
) -> DataFrame:
    """Compute ``_sums`` for each row: one weighted sum of its hybrids' scores per weight index."""
    masks, backgrounds, weights = (
        [hybrid[name] for hybrid in hybrids]
        for name in ("own", "background", "weights")
    )
    inputs = F.expr(
        _double_array_sql(
            [numeric_input.of(features_df) for numeric_input in encoder.numeric]
        )
    )
    backgrounds_array = array_literal(
        backgrounds, f"struct<{features_df.drop('row_id').schema.toDDL()}>"
    )
    encoded_backgrounds = [
        row[0]
        for row in features_df.sparkSession.range(0, 1, 1, 1)
        .select(F.inline(backgrounds_array))
        .select(inputs)
        .collect()
    ]
    weighted_sums = weighted_scores(
        trees, inputs, np.array(masks), np.array(encoded_backgrounds), np.array(weights)
    )
    return features_df.select("row_id", weighted_sums.alias("_sums"))


def _build_hybrids(
    num_features: int,
    backgrounds: Sequence[Mapping[str, Any]],
    order_pairs: int,
    seed: int,
) -> list[dict]:
    """Build each hybrid's mask of features taken from the row, and its weight in each feature's attribution.

    Two extra weights select the row's own probability and the mean background probability.
    """
    rng = random.Random(seed)
    pairs_per_background = -(-order_pairs // len(backgrounds))
    permutation_weight = 1 / (2 * pairs_per_background * len(backgrounds))
    hybrids = []
    for background in backgrounds:
        coalition_weights = defaultdict(lambda: [0.0] * (num_features + 2))
        coalition_weights[frozenset(range(num_features))][num_features] = (
            coalition_weights[frozenset()][num_features + 1]
        ) = 1 / len(backgrounds)
        for permutation in (
            rng.sample(range(num_features), num_features)
            for _ in range(pairs_per_background)
        ):
            for order in (permutation, permutation[::-1]):
                for step, feature in enumerate(order):
                    coalition_weights[frozenset(order[:step])][
                        feature
                    ] -= permutation_weight
                    coalition_weights[frozenset(order[: step + 1])][
                        feature
                    ] += permutation_weight
        hybrids += [
            {
                "own": [index in coalition for index in range(num_features)],
                "weights": weights,
                "background": dict(background),
            }
            for coalition, weights in coalition_weights.items()
        ]
    return hybrids
