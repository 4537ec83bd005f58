"""DuckDB SQL equivalents of the subscriber jobs."""

from staywise.plans.inputs_sql import parse_date_sql, expand_template, parse_number_sql
from staywise.plans.usage_sql import LISTENS, USAGE_AGGREGATES, USAGE_FEATURES

_MEAN_COLUMNS = (
    "payment_plan_days_mean",
    "plan_list_price_mean",
    "actual_amount_paid_mean",
    "auto_renew_rate",
    "cancel_rate",
)
_DATE_COLUMNS = (
    "first_transaction_date",
    "last_transaction_date",
    "latest_membership_expire_date",
    "last_log_date",
)

_PAYMENT_AGGREGATES = f"""
    count(*) AS transaction_count,
    count(DISTINCT {parse_number_sql("payment_method_id")}) AS payment_method_nunique,
    {expand_template(f"avg({parse_number_sql('@')}) AS @_mean", ("payment_plan_days", "plan_list_price", "actual_amount_paid"))},
    avg({parse_number_sql("is_auto_renew")}) AS auto_renew_rate,
    avg({parse_number_sql("is_cancel")}) AS cancel_rate,
    min({parse_date_sql("transaction_date")}) AS first_transaction_date,
    max({parse_date_sql("transaction_date")}) AS last_transaction_date,
    max({parse_date_sql("membership_expire_date")}) AS latest_membership_expire_date"""

TRANSACTION_FEATURES = f"""
SELECT msno, {_PAYMENT_AGGREGATES} FROM payment_transactions WHERE msno IS NOT NULL GROUP BY msno"""

MEMBER_DIMENSION = f"""
SELECT msno, row_id, {parse_number_sql("m.city")} AS city,
    CASE WHEN {parse_number_sql("m.bd")} BETWEEN 1 AND 100 THEN {parse_number_sql("m.bd")} END AS bd,
    gender, {parse_number_sql("m.registered_via")} AS registered_via, count(*) OVER (PARTITION BY msno) AS source_rows
FROM members m WHERE msno IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msno ORDER BY row_id) = 1"""

SUBSCRIBER_FEATURES = f"""
SELECT * EXCLUDE ({expand_template("@", _DATE_COLUMNS)}), {expand_template("(@ - DATE '2017-01-01')::INT AS @_ordinal", _DATE_COLUMNS)}
FROM (SELECT row_id, msno, is_churn AS churn FROM churn_labels WHERE msno IS NOT NULL AND is_churn IN (0, 1))
LEFT JOIN (SELECT * EXCLUDE (row_id, source_rows) FROM ({MEMBER_DIMENSION})) USING (msno)
LEFT JOIN ({TRANSACTION_FEATURES}) USING (msno)
LEFT JOIN ({USAGE_FEATURES}) USING (msno)"""

CHUNKED_TRANSACTION_FEATURES = f"""
WITH numbered AS (SELECT *, (row_number() OVER (ORDER BY row_id) - 1) // 1000 AS chunk FROM payment_transactions),
per_chunk AS (SELECT msno, {_PAYMENT_AGGREGATES} FROM numbered WHERE msno IS NOT NULL GROUP BY msno, chunk)
SELECT msno, count(*) AS chunks, {expand_template("sum(@)::BIGINT AS @", ("transaction_count", "payment_method_nunique"))},
    {expand_template("avg(@) AS @", _MEAN_COLUMNS)},
    min(first_transaction_date) AS first_transaction_date,
    {expand_template("max(@) AS @", ("last_transaction_date", "latest_membership_expire_date"))}
FROM per_chunk GROUP BY msno"""

CHUNKING_IMPACT = (
    f"WITH e AS ({TRANSACTION_FEATURES}), c AS ({CHUNKED_TRANSACTION_FEATURES})"
    + expand_template(
        """
SELECT '@' AS feature, count(gap) AS subscribers, count(*) FILTER (gap > 1e-9 * greatest(size, 1)) AS changed,
    avg(gap) AS mean_abs_difference, max(gap) AS max_abs_difference
FROM (SELECT abs(c.@ - e.@)::DOUBLE AS gap, abs(e.@) AS size FROM e JOIN c USING (msno))""",
        ("transaction_count", "payment_method_nunique", *_MEAN_COLUMNS),
        " UNION ALL ",
    )
)

SOURCE_COVERAGE_AUDIT = expand_template(
    """
SELECT '@' AS source_name, count(*) AS total_rows, count(*) - count(msno) AS null_key_rows,
    count(DISTINCT msno) AS distinct_keys,
    (SELECT count(*) FROM (SELECT msno FROM @ GROUP BY msno HAVING count(msno) > 1)) AS repeated_keys,
    (SELECT coalesce(max(n), 0) FROM (SELECT count(msno) AS n FROM @ GROUP BY msno)) AS max_rows_per_key,
    (SELECT count(msno) FROM (SELECT msno FROM @ EXCEPT SELECT msno FROM churn_labels)) AS keys_without_label,
    (SELECT count(msno) FROM (SELECT msno FROM churn_labels EXCEPT SELECT msno FROM @)) AS labelled_keys_absent
FROM @""",
    ("churn_labels", "members", "payment_transactions", "user_logs"),
    " UNION ALL ",
)

FEATURES_AS_OF_CUTOFF = f"""
WITH {LISTENS},
wanted AS (
    SELECT unnest([DATE '2017-01-01', DATE '2017-02-01', DATE '2017-03-01']) AS cutoff_date, msno
    FROM (SELECT DISTINCT msno FROM churn_labels WHERE msno IS NOT NULL)
),
paid AS (
    SELECT cutoff_date, msno, {_PAYMENT_AGGREGATES} FROM wanted JOIN payment_transactions USING (msno)
    WHERE {parse_date_sql("transaction_date")} < cutoff_date AND epoch_us(loaded_at) < epoch_us(cutoff_date) GROUP BY ALL
),
listened AS (
    SELECT cutoff_date, msno, {USAGE_AGGREGATES} FROM wanted JOIN listens USING (msno)
    WHERE log_date < cutoff_date AND epoch_us(loaded_at) < epoch_us(cutoff_date) GROUP BY ALL
)
SELECT cutoff_date, msno, transaction_count, actual_amount_paid_mean, cancel_rate, last_transaction_date,
    log_row_count, log_days, total_secs_sum, last_log_date
FROM wanted LEFT JOIN paid USING (cutoff_date, msno) LEFT JOIN listened USING (cutoff_date, msno)"""
