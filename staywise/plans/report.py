"""Job that writes all tables for the decision report."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.parsing import churn_label
from staywise.ml.raw_customers import get_high_charge_threshold
from staywise.ml.scorers import Model
from staywise.operators import (
    attributions,
    customers,
    metrics,
    profiling,
    splits,
    targeting,
    what_if,
)
from staywise.operators.targeting import Economics
from staywise.plans.customers import (
    CORE_VARIABLES,
    audit_of,
    balance_of,
    tenure_histogram_of,
)
from staywise.plans.explanation import CURVE_FEATURES
from staywise.registry.store import load_model
from staywise.session import run_concurrently
from staywise.sources.output import JobOutput
from staywise.sources.schemas import CUSTOMERS, HOLDOUT_ROWS
from staywise.sources.scratch import stage
from staywise.sources.tables import read_tables, create_small_dataframe

TableBuilders = dict[str, Callable[[], DataFrame]]

_MODEL = ["model_version"]


def decision_report(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    registry: str | None = None,
    economics: Economics = Economics(),
) -> DataFrame:
    """Write the report tables, from data quality to retention actions, and return an index of them.

    The customer export is read and cleaned once. The promoted model scores the holdout set once, and those
    scores are reused for all evaluation curves and retention actions.
    """
    job = JobOutput(spark, output, "decision_report")
    promoted = load_model(spark, registry or data)
    export = stage(
        splits.with_saved_split(*read_tables(spark, data, CUSTOMERS, HOLDOUT_ROWS))
    )
    recoded = stage(customers.encode_valid_rows(export))
    holdout = export.filter("data_split = 'test'").drop("data_split")
    if customers.needs_cleaning(promoted.model.feature_columns):
        holdout = splits.filter_to_holdout(
            customers.engineer_features(
                recoded, get_high_charge_threshold(promoted.model)
            ),
            holdout,
        )
    holdout = stage(holdout)
    outcome = F.expr(churn_label("churn")).alias("outcome")
    predictions = promoted.model.transform(holdout)
    scores = stage(
        predictions.select(
            "row_id",
            F.lit(promoted.version).alias("model_version"),
            "probability",
            outcome,
        )
    )

    sections = {
        "data_quality": partial(_data_quality_tables, export),
        "distributions": partial(_distribution_tables, export, recoded),
        "correlations": lambda: {
            "correlation_matrix": partial(
                profiling.correlation_matrix, recoded, CORE_VARIABLES
            )
        },
        "curves": partial(_curve_tables, scores),
        "explanations": partial(_explanation_tables, holdout, promoted.model),
        "retention_actions": partial(_targeting_tables, scores, economics),
    }
    section_indexes = run_concurrently(
        spark, [partial(_write_section, job, *section) for section in sections.items()]
    )
    schema = "section string, table_name string, row_count bigint, column_names array<string>"
    return job.write(
        "report_index",
        create_small_dataframe(
            spark, [row for rows in section_indexes for row in rows], schema
        ).coalesce(1),
    )


def _write_section(
    job: JobOutput, section: str, tables: Callable[[], TableBuilders]
) -> list[tuple]:
    def write_table(name: str, builder: Callable[[], DataFrame]) -> tuple:
        table = job.write(name, builder())
        return section, name, table.count(), table.columns

    return run_concurrently(
        job.spark,
        [partial(write_table, name, builder) for name, builder in tables().items()],
    )


def _data_quality_tables(export: DataFrame) -> TableBuilders:
    return {
        "missing_value_audit": partial(audit_of, export),
        "class_balance": partial(balance_of, export),
    }


def _distribution_tables(export: DataFrame, recoded: DataFrame) -> TableBuilders:
    return {
        "churn_rate_by_segment": partial(
            profiling.segment_rates,
            customers.get_labelled_rows(export),
            customers.TEXT_FEATURES,
        ),
        "tenure_histogram": partial(tenure_histogram_of, recoded),
        "charge_box_summary": partial(
            profiling.box_summary, recoded, "monthly_charges", "churn"
        ),
    }


def _curve_tables(scores: DataFrame) -> TableBuilders:
    labelled_scores = metrics.filter_labelled_scores(scores)
    curve = stage(metrics.build_score_curve(labelled_scores, _MODEL))
    return {
        "score_histogram": partial(
            profiling.probability_histogram, labelled_scores, _MODEL
        ),
        "roc_curve": partial(metrics.roc_points, curve, _MODEL),
        "precision_recall_curve": partial(
            metrics.precision_recall_points, curve, _MODEL
        ),
        "calibration_curve": partial(
            metrics.reliability, curve, _MODEL, merge_lowest=True
        ),
        "scorecard": partial(metrics.scorecard, curve, _MODEL, (30, 50, 60)),
    }


def _explanation_tables(holdout: DataFrame, model: Model) -> TableBuilders:
    shapley_values = stage(attributions.shapley_attributions(holdout, model))
    dependence = shapley_values.filter(F.col("feature").isin(*CURVE_FEATURES)).select(
        "row_id", "feature", "attribution"
    )
    return {
        "permutation_importance": partial(
            what_if.permutation_importance, customers.get_labelled_rows(holdout), model
        ),
        "shapley_attributions": lambda: shapley_values,
        "feature_importance": partial(
            attributions.rank_by_attribution, shapley_values, "feature"
        ),
        "attribution_dependence": lambda: dependence.join(
            holdout.select("row_id", *CURVE_FEATURES), "row_id"
        ),
        "ice_curves": partial(what_if.ice_curves, holdout, model, CURVE_FEATURES),
    }


def _targeting_tables(scores: DataFrame, economics: Economics) -> TableBuilders:
    return {
        "net_value_curve": partial(
            targeting.net_value_curve, scores, _MODEL, economics=economics
        ),
        "budget_policies": partial(
            targeting.budget_policies, scores, _MODEL, economics=economics
        ),
        "risk_tiers": partial(targeting.tier_summary, scores, _MODEL, economics),
    }
