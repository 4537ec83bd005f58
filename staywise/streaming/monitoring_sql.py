"""DuckDB SQL for the expected output of the monitoring streams once all input has been processed."""

from staywise.plans.inputs_sql import parse_number_sql

MONTHLY_CALIBRATION = """
SELECT model_name, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start,
    count(*) AS scored_rows, count(*) FILTER (outcome IN (0, 1)) AS judged_rows,
    avg(probability) FILTER (outcome IN (0, 1)) AS mean_predicted,
    avg(outcome) FILTER (outcome IN (0, 1)) AS observed_rate,
    mean_predicted - observed_rate AS calibration_gap,
    avg((probability - outcome) ** 2) FILTER (outcome IN (0, 1)) AS brier_score
FROM model_scores WHERE scored_at IS NOT NULL AND probability BETWEEN 0 AND 1 GROUP BY model_name, month_start"""

CURRENT_RUN_ENTRIES = f"""
SELECT run_id, entry_kind, entry_key, record_id, parent_run_id, logged_at, entry_value,
    CASE WHEN entry_kind = 'metric' THEN {parse_number_sql("entry_value")} END AS metric_value
FROM run_records
QUALIFY row_number() OVER (PARTITION BY run_id, entry_kind, entry_key ORDER BY logged_at DESC, record_id DESC) = 1"""
