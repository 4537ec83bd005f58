"""Model explainability jobs that run on the full holdout set.

``registry`` is the model source: a registry directory, a ``model_versions`` table or a single saved
model. It defaults to ``data``. Models trained on engineered features are explained in terms of those features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.ml.model import ChurnModel
from staywise.ml.scorers import Scorer
from staywise.operators import attributions, customers, what_if
from staywise.operators.splits import SEED
from staywise.plans.classifiers import boosted_tree_scores
from staywise.plans.inputs import load_split_for_model
from staywise.registry.store import load_model
from staywise.sources.output import JobOutput
from staywise.sources.schemas import CUSTOMERS
from staywise.sources.scratch import stage
from staywise.sources.tables import read_raw_table

CURVE_FEATURES = ("tenure", "monthly_charges")
DEPENDENCE_FEATURES = (*CURVE_FEATURES, "contract")
REPORTED_TERMS = 20


def explain_model(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    registry: str | None = None,
    holdout: str | None = None,
) -> DataFrame:
    """Write the terms of a linear model, ranked by their mean absolute attribution on the holdout.

    ``holdout`` is the path to an alternative dataset to explain, such as the test set saved by a training job.
    """
    job = JobOutput(spark, output, "explain_model")
    model = load_model(spark, registry or data).linear()
    if holdout:
        holdout_df = read_raw_table(spark, holdout, CUSTOMERS, model.feature_columns)
    else:
        holdout_df = load_split_for_model(model, spark, data).holdout
    importance_df = attributions.rank_by_attribution(
        attributions.linear_attributions(holdout_df, model), "term"
    )
    importance_df = job.write("term_importance", importance_df)
    top_terms = importance_df.orderBy("importance_rank").limit(REPORTED_TERMS).collect()
    job.report(
        "leading_terms", terms={row.term: row.mean_abs_attribution for row in top_terms}
    )
    return importance_df


def linear_attributions(
    spark: SparkSession, data: str, *, registry: str | None = None
) -> DataFrame:
    """Decompose each customer's margin into additive contributions from the linear model's terms."""
    model = load_model(spark, registry or data).linear()
    return attributions.linear_attributions(
        load_split_for_model(model, spark, data).holdout, model
    )


def attribution_dependence(
    spark: SparkSession, data: str, *, registry: str | None = None
) -> DataFrame:
    """Return tenure, monthly charges and contract with their attributions, to show how each affects predicted risk."""
    feature_types = {
        "tenure": "double",
        "monthly_charges": "double",
        "contract": "string",
    }
    model = load_model(spark, registry or data).linear()
    return attributions.attribution_dependence(
        load_split_for_model(model, spark, data).holdout, model, feature_types
    )


def shapley_attributions(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    registry: str | None = None,
    scorer: Scorer | None = None,
    background_rows: int = 0,
    order_pairs: int = attributions.PERMUTATION_PAIRS,
    seed: int = SEED,
) -> DataFrame:
    """Compute model-agnostic Shapley values for each customer's predicted probability.

    The baseline is a single row of the model's imputation values, or ``background_rows`` sampled customers.
    Pass ``scorer`` to explain it instead of the promoted model. Also writes the feature importance ranking.
    """
    job = JobOutput(spark, output, "shapley_attributions")
    scorer = scorer or load_model(spark, registry or data).model
    holdout_df = load_split_for_model(scorer, spark, data).holdout
    backgrounds = (
        attributions.sample_backgrounds(holdout_df, scorer, background_rows, seed)
        if background_rows
        else []
    )
    shapley_df = attributions.shapley_attributions(
        holdout_df, scorer, backgrounds, order_pairs, seed
    )
    shapley_df = job.write("shapley_attributions", shapley_df)
    job.write(
        "feature_importance", attributions.rank_by_attribution(shapley_df, "feature")
    )
    return shapley_df


def tree_attributions(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    model: str | None = None,
    background_rows: int = attributions.PERMUTATION_PAIRS,
    seed: int = SEED,
) -> DataFrame:
    """Compute Shapley values for each customer's boosted tree probability, and rank predictors by importance.

    ``model`` is a saved model directory. If omitted, the ``boosted_tree_scores`` model is trained and saved.
    Shapley values are estimated by sampling against ``background_rows`` random training customers.
    """
    job = JobOutput(spark, output, "tree_attributions")
    if not model:
        boosted_tree_scores(spark, data, job.folder, seed=seed)
    tree_model = ChurnModel.load(spark, model or job.path("model"))
    train_df, holdout_df = load_split_for_model(tree_model, spark, data)
    backgrounds = attributions.sample_backgrounds(
        train_df, tree_model, background_rows, seed
    )
    shapley_df = attributions.shapley_attributions(
        holdout_df, tree_model, backgrounds, seed=seed
    )
    shapley_df = job.write(
        "tree_attributions", shapley_df.withColumnRenamed("feature", "predictor")
    )
    importance_df = job.write(
        "predictor_importance",
        attributions.rank_by_attribution(shapley_df, "predictor"),
    )
    # The importance table has one row per predictor, so it is small enough to broadcast.
    ranked_df = shapley_df.join(F.broadcast(importance_df), "predictor")
    return ranked_df.select(
        *shapley_df.columns, "mean_abs_attribution", "importance_rank"
    )


def ice_curves(
    spark: SparkSession,
    data: str,
    *,
    registry: str | None = None,
    features: Sequence[str] = CURVE_FEATURES,
) -> DataFrame:
    """Compute per-customer individual conditional expectation (ICE) curves and the mean curve for each feature."""
    model = load_model(spark, registry or data).model
    return what_if.ice_curves(
        stage(load_split_for_model(model, spark, data).holdout), model, features
    )


def partial_dependence(
    spark: SparkSession,
    data: str,
    *,
    registry: str | None = None,
    features: Sequence[str] = DEPENDENCE_FEATURES,
) -> DataFrame:
    """Compute the mean predicted probability at each grid value of each feature."""
    model = load_model(spark, registry or data).model
    holdout_df = stage(load_split_for_model(model, spark, data).holdout)
    return what_if.compute_partial_dependence(
        holdout_df,
        model,
        *customers.split_features_by_type(holdout_df.select(*features)),
    )


def individual_dependence(
    spark: SparkSession,
    data: str,
    *,
    registry: str | None = None,
    features: Sequence[str] = DEPENDENCE_FEATURES,
) -> DataFrame:
    """Compute per-customer probabilities over the ``partial_dependence`` grids, including categorical features."""
    model = load_model(spark, registry or data).model
    holdout_df = stage(load_split_for_model(model, spark, data).holdout)
    return what_if.compute_individual_dependence(
        holdout_df,
        model,
        *customers.split_features_by_type(holdout_df.select(*features)),
    )


def permutation_importance(
    spark: SparkSession, data: str, *, registry: str | None = None, seed: int = SEED
) -> DataFrame:
    """Measure the drop in ROC-AUC when one feature at a time is permuted."""
    model = load_model(spark, registry or data).model
    labelled_df = customers.get_labelled_rows(
        load_split_for_model(model, spark, data).holdout
    )
    return what_if.permutation_importance(labelled_df, model, seed)
