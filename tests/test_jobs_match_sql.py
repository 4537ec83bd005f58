"""Tests that each job expressible in SQL matches its reference query on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from staywise.plans import (
    customers,
    customers_sql,
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    governance,
    governance_sql,
    preparation,
    preparation_sql,
    subscribers_sql,
    targeting,
    targeting_sql,
    usage,
    usage_sql,
)
from staywise.sources.schemas import MODEL_VERSIONS
from staywise.streaming import (
    features,
    monitoring,
    monitoring_sql,
    requests,
    requests_sql,
)
from tests.helpers import assert_tables_equal, run_sql

REFERENCE_SQL_BY_JOB = {
    usage.usage_features: usage_sql.USAGE_FEATURES,
    usage.usage_feature_upsert: usage_sql.USAGE_FEATURES_AFTER_UPSERT,
    usage.chunked_log_export_features: usage_sql.CHUNKED_LOG_EXPORT_FEATURES,
    customers.clean_customer_table: customers_sql.CLEAN_CUSTOMER_TABLE,
    customers.customer_rule_violations: customers_sql.CUSTOMER_RULE_VIOLATIONS,
    customers.missing_value_audit: customers_sql.MISSING_VALUE_AUDIT,
    customers.class_balance: customers_sql.CLASS_BALANCE,
    customers.churn_rate_by_segment: customers_sql.CHURN_RATE_BY_SEGMENT,
    customers.correlation_matrix: customers_sql.CORRELATION_MATRIX,
    customers.top_churn_correlations: customers_sql.TOP_CHURN_CORRELATIONS,
    customers.tenure_histogram: customers_sql.TENURE_HISTOGRAM,
    customers.charge_box_summary: customers_sql.CHARGE_BOX_SUMMARY,
    preparation.weighted_training_rows: preparation_sql.WEIGHTED_TRAINING_ROWS,
    preparation.preprocessing_statistics: preparation_sql.PREPROCESSING_STATISTICS,
    preparation.encoded_features: preparation_sql.ENCODED_FEATURES,
    preparation.dummy_design_matrix: preparation_sql.DUMMY_DESIGN_MATRIX,
    evaluation.calibration_report: evaluation_sql.CALIBRATION_REPORT,
    evaluation.evaluation_report: evaluation_sql.EVALUATION_REPORT,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.precision_recall_curve: evaluation_sql.PRECISION_RECALL_CURVE,
    evaluation.class_report: evaluation_sql.CLASS_REPORT,
    evaluation.custom_metric_by_split: evaluation_sql.MAX_SEPARATION_BY_SPLIT,
    evaluation.subgroup_performance: evaluation_sql.SUBGROUP_PERFORMANCE,
    evaluation.score_histogram: evaluation_sql.SCORE_HISTOGRAM,
    evaluation.score_density: evaluation_sql.SCORE_DENSITY,
    evaluation.train_test_loss: evaluation_sql.TRAIN_TEST_LOSS,
    explanation.explain_model: explanation_sql.TERM_IMPORTANCE,
    explanation.linear_attributions: explanation_sql.LINEAR_ATTRIBUTIONS,
    explanation.attribution_dependence: explanation_sql.ATTRIBUTION_DEPENDENCE,
    explanation.ice_curves: explanation_sql.ICE_CURVES,
    explanation.partial_dependence: explanation_sql.PARTIAL_DEPENDENCE,
    explanation.individual_dependence: explanation_sql.INDIVIDUAL_DEPENDENCE,
    targeting.retention_targeting: targeting_sql.RETENTION_TARGETING,
    targeting.budget_policies: targeting_sql.BUDGET_POLICIES,
    targeting.contact_list: targeting_sql.CONTACT_LIST,
    targeting.risk_concentration: targeting_sql.RISK_CONCENTRATION,
    targeting.gains_table: targeting_sql.GAINS_TABLE,
    targeting.net_value_curve: targeting_sql.NET_VALUE_CURVE,
    targeting.risk_tiers: targeting_sql.RISK_TIERS,
    targeting.economics_sensitivity: targeting_sql.ECONOMICS_SENSITIVITY,
    governance.register_and_promote: governance_sql.REQUEST_OUTCOMES,
    governance.resolve_stages: governance_sql.CURRENT_STAGES,
    governance.stage_comparison: governance_sql.STAGE_COMPARISON,
    governance.champion_alias: governance_sql.CHAMPION_VERSIONS,
    governance.run_leaderboard: governance_sql.RUN_LEADERBOARD,
    features.stream_transaction_features: subscribers_sql.TRANSACTION_FEATURES,
    features.stream_usage_features: usage_sql.USAGE_FEATURES,
    requests.request_validation_stream: requests_sql.REQUEST_VERDICTS,
    requests.score_request_stream: requests_sql.REQUEST_PREDICTIONS,
    requests.stream_daily_risk_tiers: requests_sql.DAILY_RISK_TIERS,
    monitoring.stream_calibration_drift: monitoring_sql.MONTHLY_CALIBRATION,
    monitoring.stream_run_log: monitoring_sql.CURRENT_RUN_ENTRIES,
}


@pytest.fixture(scope="module", params=["sample_data", "awkward_data", "empty_data"])
def running_jobs(request, spark):
    """Yield the data directory and a future per selected job. Jobs run concurrently because each one is small."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params.get("job")
        for item in request.session.items
        if hasattr(item, "callspec")
    }
    with ThreadPoolExecutor(6) as pool:
        jobs = [job for job in REFERENCE_SQL_BY_JOB if job in selected_jobs]
        yield data_dir, {
            job: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
            for job in jobs
        }


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(running_jobs, job):
    data_dir, futures = running_jobs
    assert_tables_equal(
        futures[job].result(), run_sql(data_dir, REFERENCE_SQL_BY_JOB[job])
    )
