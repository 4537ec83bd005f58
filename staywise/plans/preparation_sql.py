"""DuckDB SQL for the results of the preparation jobs that involve no random sampling."""

from staywise.plans.inputs_sql import CUSTOMERS, TEXT_FEATURES, expand_template

_STATISTICS = f"""{CUSTOMERS},
training AS (SELECT row_id FROM customers WHERE label IS NOT NULL AND NOT held_out),
filled AS (
    SELECT feature, quantile_cont(number, 0.5) OVER (PARTITION BY feature) AS fill_number,
        coalesce(number, fill_number) AS x
    FROM numeric_cells JOIN training USING (row_id)
),
scaling AS (
    SELECT feature, fill_number, CASE WHEN min(x) = max(x) THEN min(x) ELSE avg(x) END AS center,
        CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS spread
    FROM filled WHERE x IS NOT NULL GROUP BY ALL
),
seen AS (
    SELECT feature, text, count(*) AS n FROM text_cells JOIN training USING (row_id) WHERE text IS NOT NULL GROUP BY ALL
),
modes AS (
    SELECT feature, first(text ORDER BY n DESC, text) AS fill_text, list(text ORDER BY text) AS categories
    FROM seen GROUP BY feature
)"""

_NUMERIC_FEATURES = ("senior_citizen", "tenure", "monthly_charges", "total_charges")

WEIGHTED_TRAINING_ROWS = f"""
WITH {CUSTOMERS}
SELECT row_id, label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS class_weight
FROM customers WHERE label IS NOT NULL AND NOT held_out"""

PREPROCESSING_STATISTICS = f"""
WITH {_STATISTICS},
gaps AS (
    SELECT feature, count(*) AS n FROM cells JOIN training USING (row_id)
    WHERE number IS NULL AND text IS NULL GROUP BY feature
)
SELECT feature, coalesce(n, 0) AS missing_rows, fill_number, center, spread, fill_text, categories
FROM (SELECT unnest([{expand_template("'@'", (*_NUMERIC_FEATURES, *TEXT_FEATURES))}]) AS feature)
LEFT JOIN gaps USING (feature) LEFT JOIN scaling USING (feature) LEFT JOIN modes USING (feature)"""

ENCODED_FEATURES = f"""
WITH {_STATISTICS}
SELECT row_id, feature AS term, (coalesce(number, fill_number) - center) / spread AS encoded_value
FROM numeric_cells JOIN holdout_rows USING (row_id) JOIN scaling USING (feature)
UNION ALL
SELECT row_id, feature || '=' || coalesce(text, fill_text), 1
FROM text_cells JOIN holdout_rows USING (row_id) JOIN modes USING (feature)
WHERE list_contains(categories, coalesce(text, fill_text))"""

DUMMY_DESIGN_MATRIX = f"""
WITH {CUSTOMERS},
indicators AS (
    SELECT *, row_number() OVER (
        ORDER BY list_position([{expand_template("'@'", TEXT_FEATURES)}], feature), text NULLS LAST
    )::INT - 1 AS column_no
    FROM (SELECT feature, text FROM text_cells UNION SELECT feature, NULL FROM text_cells)
),
numbers AS (
    SELECT row_id, {expand_template("coalesce(max(number) FILTER (feature = '@'), 0) AS @", _NUMERIC_FEATURES)}
    FROM numeric_cells GROUP BY row_id
),
active AS (
    SELECT row_id, list(column_no ORDER BY column_no) AS active_columns
    FROM text_cells c JOIN indicators i ON c.feature = i.feature AND c.text IS NOT DISTINCT FROM i.text GROUP BY row_id
)
SELECT *, (SELECT count(*) FROM indicators)::INT AS indicator_count FROM numbers JOIN active USING (row_id)"""
