"""DuckDB SQL for the results of the model registry and experiment tracking jobs."""

from staywise.plans.evaluation_sql import THRESHOLD_FREE_METRICS, ranked_scores_sql
from staywise.plans.inputs_sql import (
    SCORED_CUSTOMERS,
    expand_template,
    parse_number_sql,
)

REQUEST_OUTCOMES = """
WITH checked AS (
    SELECT r.*, v.model_name IS NOT NULL AS from_start, coalesce(
        request_kind IN ('register', 'promote') AND regexp_full_match(r.model_name, '[A-Za-z0-9._-]+')
        AND regexp_full_match(r.model_version, '[A-Za-z0-9._-]+'), false) AS is_legal
    FROM registry_requests r
    LEFT JOIN model_versions v ON r.model_name = v.model_name AND r.model_version = v.model_version
),
replayed AS (
    SELECT *, from_start OR count(*) FILTER (request_kind = 'register') OVER (
        PARTITION BY model_name, model_version ORDER BY requested_at, request_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS is_known
    FROM checked
),
decided AS (
    SELECT *, CASE WHEN NOT is_legal THEN 'invalid'
        WHEN request_kind = 'register' THEN CASE WHEN is_known THEN 'duplicate' ELSE 'registered' END
        WHEN is_known THEN 'promoted' ELSE 'unknown_version' END AS status,
        CASE WHEN status = 'promoted' THEN coalesce(stage, 'production') END AS target
    FROM replayed
)
SELECT request_id, status, target AS stage, status = 'promoted' AND row_number() OVER (
    PARTITION BY model_name, target ORDER BY requested_at DESC, request_id DESC) = 1 AS is_current
FROM decided"""

CURRENT_STAGES = """
SELECT model_name, stage, model_version, promoted_at, registered_at, feature_columns,
    count(*) OVER (PARTITION BY model_name, stage) AS promotion_count
FROM (SELECT *, unnest(promotions, recursive := true) FROM model_versions)
QUALIFY row_number() OVER (PARTITION BY model_name, stage ORDER BY promoted_at DESC, model_version DESC) = 1"""

CHAMPION_VERSIONS = f"""
WITH highest AS (
    SELECT model_name, model_version AS champion_version FROM model_versions
    WHERE regexp_full_match(model_version, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY model_version::BIGNUM DESC, model_version DESC) = 1
),
previous AS (SELECT model_name, model_version AS previous_version FROM ({CURRENT_STAGES}) WHERE stage = 'champion')
SELECT *, champion_version IS DISTINCT FROM previous_version AS moved
FROM highest LEFT JOIN previous USING (model_name)"""

_METRICS = (
    "validation_pr_auc_mean",
    "validation_pr_auc_std",
    "test_roc_auc",
    "test_roc_auc_std",
    "test_pr_auc",
    "test_brier_score",
    "test_accuracy",
)

RUN_LEADERBOARD = f"""
WITH latest AS (
    SELECT *, CASE WHEN entry_kind = 'metric' THEN {parse_number_sql("entry_value")} END AS figure
    FROM run_records WHERE parent_run_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY parent_run_id, run_id, entry_kind, entry_key ORDER BY logged_at DESC, record_id DESC) = 1
),
runs AS (
    SELECT parent_run_id, run_id, max(entry_value) FILTER (entry_kind = 'param' AND entry_key = 'model') AS model_name,
        {expand_template("max(figure) FILTER (entry_key = '@') AS @", _METRICS)}
    FROM latest GROUP BY ALL
)
SELECT *, printf('%.3f +/- %.3f', validation_pr_auc_mean, validation_pr_auc_std) AS validation_display,
    printf('%.3f +/- %.3f', test_roc_auc, test_roc_auc_std) AS roc_auc_display,
    (row_number() OVER (PARTITION BY parent_run_id ORDER BY validation_pr_auc_mean DESC NULLS LAST, run_id))::INT
        AS run_rank,
    run_rank = 1 AND validation_pr_auc_mean IS NOT NULL AS is_champion
FROM runs"""

_SCORED_BY_STAGE = SCORED_CUSTOMERS.replace("'production'", "'@'")

STAGE_COMPARISON = expand_template(
    f"""(
WITH {_SCORED_BY_STAGE},
tested AS (SELECT '@' AS stage, probability, label AS outcome FROM scored WHERE held_out AND label IS NOT NULL)
SELECT stage, (SELECT model_version FROM live) AS model_version, count(*) AS customers, {THRESHOLD_FREE_METRICS}
FROM {ranked_scores_sql("tested", "stage")} GROUP BY stage
)""",
    ("production", "staging", "champion"),
    " UNION ALL ",
)
