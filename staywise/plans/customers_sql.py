"""DuckDB reference queries for the customer export jobs."""

from staywise.plans.inputs_sql import (
    ADD_ON_COLUMNS,
    CLEAN_CUSTOMERS,
    CUSTOMERS,
    YES_NO_COLUMNS,
    expand_template,
    trim_sql,
)

CLEAN_CUSTOMER_TABLE = f"WITH {CLEAN_CUSTOMERS} SELECT * FROM clean"

CUSTOMER_RULE_VIOLATIONS = f"""
WITH {CUSTOMERS},
checked AS (FROM cells UNION ALL BY NAME SELECT row_id, 'churn' AS feature, churn AS text FROM customers)
SELECT row_id, feature AS column_name,
    CASE WHEN number IS NULL AND text IS NULL THEN 'missing' ELSE 'invalid' END AS problem,
    (count(*) OVER (PARTITION BY row_id))::INT AS violations
FROM checked
WHERE CASE
    WHEN feature IN ({expand_template("'@'", YES_NO_COLUMNS)}) THEN text IN ('Yes', 'No')
    WHEN feature IN ({expand_template("'@'", ADD_ON_COLUMNS)}) THEN text IN ('Yes', 'No', 'No internet service', 'No phone service')
    WHEN feature = 'contract' THEN text IN ('Month-to-month', 'One year', 'Two year')
    WHEN feature = 'payment_method'
        THEN text IN ('Bank transfer (automatic)', 'Credit card (automatic)', 'Electronic check', 'Mailed check')
    WHEN feature = 'senior_citizen' THEN number IN (0, 1)
    WHEN feature = 'tenure' THEN number BETWEEN 0 AND 1000
    WHEN feature = 'monthly_charges' THEN number >= 0
    WHEN feature = 'total_charges' THEN coalesce(number, 0) >= 0
    ELSE true END IS NOT TRUE"""

MISSING_VALUE_AUDIT = f"""
WITH {CLEAN_CUSTOMERS},
as_text AS (
    SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR
    FROM (SELECT * REPLACE (if(isnan(monthly_charges), NULL, monthly_charges) AS monthly_charges)
        FROM telecom_customers)
),
gaps AS (
    SELECT column_name, count(*) AS missing_before,
        count(*) FILTER (row_id IN (SELECT row_id FROM well_formed)) AS missing_in_retained
    FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    WHERE coalesce({trim_sql("cell")}, '') = '' GROUP BY column_name
)
SELECT *, (row_number() OVER (ORDER BY missing_before DESC, column_name))::INT AS missing_rank,
    (SELECT count(*) FROM telecom_customers) AS total_rows, (SELECT count(*) FROM well_formed) AS retained_rows
FROM gaps"""

CLASS_BALANCE = f"""
WITH {CUSTOMERS},
memberships AS (
    SELECT label, unnest(['all', CASE WHEN held_out THEN 'holdout' ELSE 'train' END]) AS population FROM customers
),
wanted AS (SELECT population, unnest([0, 1]) AS label FROM (VALUES ('all'), ('holdout'), ('train')) p(population))
SELECT population, CASE label WHEN 0 THEN 'Stayed' ELSE 'Churned' END AS outcome_name, n AS customers,
    n / sum(n) OVER (PARTITION BY population) AS class_share
FROM wanted
LEFT JOIN (SELECT population, label, count(*) AS n FROM memberships GROUP BY ALL) USING (population, label)"""

CHURN_RATE_BY_SEGMENT = f"""
WITH {CUSTOMERS}
SELECT feature, text AS segment, count(*) AS customers, sum(label)::BIGINT AS churners, avg(label) AS churn_rate
FROM text_cells JOIN customers USING (row_id) WHERE label IS NOT NULL AND text IS NOT NULL GROUP BY ALL"""

_CORRELATIONS = f"""{CLEAN_CUSTOMERS},
long AS (
    UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::DOUBLE FROM clean)
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME name VALUE x
),
correlations AS (
    SELECT a.name AS variable_a, b.name AS variable_b,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM long a JOIN long b USING (row_id)
    WHERE b.name IN ('tenure', 'monthly_charges', 'total_charges', 'num_services', 'churn') GROUP BY ALL
)"""

CORRELATION_MATRIX = f"""
WITH {_CORRELATIONS},
core AS (SELECT ['tenure', 'monthly_charges', 'total_charges', 'num_services', 'churn'] AS names),
pairs AS (SELECT variable_a, unnest(names) AS variable_b FROM (SELECT unnest(names) AS variable_a, names FROM core))
SELECT * FROM pairs LEFT JOIN correlations USING (variable_a, variable_b)"""

TOP_CHURN_CORRELATIONS = f"""
WITH {_CORRELATIONS}
SELECT variable_a AS predictor, correlation,
    (row_number() OVER (ORDER BY round(abs(correlation), 12) DESC, variable_a))::INT AS strength_rank
FROM correlations WHERE variable_b = 'churn' AND variable_a <> 'churn' AND correlation IS NOT NULL
QUALIFY strength_rank <= 12"""

TENURE_HISTOGRAM = f"""
WITH {CLEAN_CUSTOMERS},
ranges AS (
    SELECT churn, min(tenure) - (min(tenure) = max(tenure))::INT / 2 AS low,
        greatest(max(tenure) - min(tenure), 1) AS span
    FROM clean GROUP BY churn
),
counts AS (
    SELECT churn, least(23, floor(24 * (tenure - low) / span))::INT AS bin_no, count(*) AS n
    FROM clean JOIN ranges USING (churn) GROUP BY ALL
)
SELECT churn, bin_no, low + bin_no * span / 24 AS bin_low, low + (bin_no + 1) * span / 24 AS bin_high,
    coalesce(n, 0) AS customers
FROM (SELECT *, unnest(range(24))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (churn, bin_no)"""

CHARGE_BOX_SUMMARY = f"""
WITH {CLEAN_CUSTOMERS},
boxes AS (
    SELECT churn, quantile_cont(monthly_charges, 0.25) AS q1, quantile_cont(monthly_charges, 0.5) AS q2,
        quantile_cont(monthly_charges, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM clean GROUP BY churn
)
SELECT churn, count(*) AS customers, q1, q2, q3,
    least(q1, min(monthly_charges) FILTER (monthly_charges >= low)) AS whisker_low,
    greatest(q3, max(monthly_charges) FILTER (monthly_charges <= high)) AS whisker_high,
    count(*) FILTER (monthly_charges NOT BETWEEN low AND high) AS outliers
FROM clean JOIN boxes USING (churn) GROUP BY churn, q1, q2, q3"""
