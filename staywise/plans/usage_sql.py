"""DuckDB SQL equivalents of the listening-log jobs."""

from staywise.plans.inputs_sql import (
    parse_date_sql,
    expand_template,
    finite_or_null_sql,
)

LISTENS = f"""
listens AS (
    SELECT * REPLACE ({parse_date_sql("log_date")} AS log_date, {finite_or_null_sql("total_secs")} AS total_secs)
    FROM user_logs WHERE msno IS NOT NULL
)"""

USAGE_AGGREGATES = f"""
    count(*) AS log_row_count,
    count(DISTINCT log_date) AS log_days,
    {expand_template("coalesce(sum(@), 0)::BIGINT AS @_sum", ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq"))},
    coalesce(sum(total_secs::DECIMAL(38, 12))::DOUBLE, 0) AS total_secs_sum,
    sum(total_secs::DECIMAL(38, 12))::DOUBLE / count(total_secs) AS total_secs_mean,
    max(log_date) AS last_log_date"""

USAGE_FEATURES = (
    f"WITH {LISTENS} SELECT msno, {USAGE_AGGREGATES} FROM listens GROUP BY msno"
)

USAGE_FEATURES_AFTER_UPSERT = f"""
WITH {LISTENS},
sided AS (SELECT *, coalesce(loaded_at < TIMESTAMPTZ '2017-02-01 00:00:00+00', false) AS is_history FROM listens)
SELECT msno,
    CASE WHEN bool_and(is_history) THEN 'unchanged' WHEN bool_or(is_history) THEN 'updated' ELSE 'inserted' END
        AS change_kind,
    {USAGE_AGGREGATES}
FROM sided GROUP BY msno"""

CHUNKED_LOG_EXPORT_FEATURES = f"""
WITH numbered AS (
    SELECT * REPLACE ({parse_date_sql("log_date")} AS log_date, {finite_or_null_sql("total_secs::DOUBLE")} AS total_secs),
        (row_number() OVER (ORDER BY row_id) - 1) // 250000 AS chunk_no
    FROM user_log_export
), per_chunk AS (SELECT msno, {USAGE_AGGREGATES} FROM numbered WHERE msno IS NOT NULL GROUP BY msno, chunk_no)
SELECT msno, count(*) AS chunks, sum(log_row_count)::BIGINT AS log_row_count, sum(log_days)::BIGINT AS log_days,
    {expand_template("sum(@_sum)::BIGINT AS @_sum", ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq"))},
    sum(total_secs_sum) AS total_secs_sum, avg(total_secs_mean) AS total_secs_mean, max(last_log_date) AS last_log_date
FROM per_chunk GROUP BY msno"""

EXACT_ACTIVE_SUBSCRIBERS = f"""
WITH {LISTENS},
periods AS (
    SELECT 'day' AS grain, log_date AS period_start, msno FROM listens
    UNION ALL SELECT 'month', date_trunc('month', log_date)::DATE, msno FROM listens
)
SELECT grain, period_start, count(*) AS log_rows, count(DISTINCT msno) AS active_subscribers
FROM periods WHERE period_start IS NOT NULL GROUP BY ALL"""
