"""DuckDB SQL equivalents of the jobs that score with the production model."""

from staywise.plans.inputs_sql import (
    PRODUCTION_MODEL,
    SCORED_CUSTOMERS,
    parse_number_sql,
)
from staywise.plans.targeting_sql import RISK_TIER

BATCH_SCORES = f"""
WITH {SCORED_CUSTOMERS}
SELECT row_id, customer_id, (SELECT model_version FROM live) AS model_version,
    probability AS predicted_churn_probability, (probability >= 0.5)::INT AS predicted_churn
FROM scored"""

CAMPAIGN = f"""
WITH {SCORED_CUSTOMERS}
SELECT row_id, customer_id, probability, {RISK_TIER} AS risk_tier, probability * 0.25 * 200 - 5 AS expected_net_value,
    row_number() OVER (ORDER BY probability DESC, row_id) <= greatest(1, count(*) OVER () // 5) AS contact
FROM scored"""

# CTEs for the validation status of each request, plus one row per record and feature for accepted requests.
VALIDATED_REQUESTS = f"""{PRODUCTION_MODEL},
documents AS (
    SELECT request_id, received_at, CASE WHEN json_valid(payload) THEN payload::JSON -> '$.records' END AS listed
    FROM (SELECT DISTINCT * FROM score_requests)
),
requests AS (
    SELECT request_id, received_at, CASE
        WHEN json_type(listed) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(listed, '$[*]'))
        THEN json_extract(listed, '$[*]') END AS records
    FROM documents
),
unpacked AS (
    SELECT *, unnest((SELECT feature_columns FROM live)) AS feature
    FROM (SELECT request_id, received_at, unnest(records) AS record, unnest(range(len(records))) AS record_no
        FROM requests WHERE len(records) <= 10000)
),
request_cells AS (
    SELECT request_id, received_at, record_no, feature, json_type(record, '$.' || feature) AS kind,
        json_extract_string(record, '$.' || feature) AS raw, {parse_number_sql("raw")} AS number,
        CASE WHEN kind = 'VARCHAR' THEN raw WHEN kind <> 'NULL' THEN chr(0) END AS text
    FROM unpacked
),
findings AS (
    SELECT request_id, list(feature ORDER BY feature) FILTER (is_absent) AS absent,
        bool_or(has_junk AND feature IN (SELECT feature FROM terms WHERE category IS NULL)) AS has_bad_value
    FROM (
        SELECT request_id, feature, count(kind) = 0 AS is_absent, bool_or(kind <> 'NULL' AND number IS NULL) AS has_junk
        FROM request_cells GROUP BY ALL
    ) GROUP BY request_id
),
verdicts AS (
    SELECT request_id,
        CASE WHEN records IS NULL THEN 'malformed' WHEN len(records) NOT BETWEEN 1 AND 10000 THEN 'bad_size'
            WHEN len(absent) > 0 THEN 'missing_features' WHEN has_bad_value THEN 'bad_value' ELSE 'accepted'
        END AS status,
        len(records)::INT AS record_count, coalesce(absent, []) AS missing_features
    FROM requests LEFT JOIN findings USING (request_id)
),
accepted_cells AS (SELECT c.* FROM request_cells c JOIN verdicts USING (request_id) WHERE status = 'accepted')"""

INPUT_DRIFT = f"""
WITH {VALIDATED_REQUESTS},
features AS (
    SELECT feature, max(center) AS center, max(spread) AS spread, list(category) AS known FROM terms GROUP BY feature
)
SELECT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month_start, feature,
    count(*) AS record_count, avg((text IS NULL)::INT) AS missing_share,
    avg(number) FILTER (center IS NOT NULL) AS mean_value,
    (mean_value - max(center)) / max(spread) AS standardized_shift,
    avg((text IS NOT NULL AND NOT list_contains(known, text))::INT) FILTER (center IS NULL) AS unknown_share
FROM accepted_cells JOIN features USING (feature) GROUP BY month_start, feature"""
