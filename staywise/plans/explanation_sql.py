"""DuckDB SQL for the exact explanations of the production model on the holdout set."""

from staywise.plans.inputs_sql import PROBABILITY, SCORED_CUSTOMERS, TERM_INPUT

_HOLDOUT_CTES = (
    f"{SCORED_CUSTOMERS}, held_cells AS (FROM cells JOIN holdout_rows USING (row_id))"
)

_ATTRIBUTION_CTES = f"""{_HOLDOUT_CTES},
inputs AS (SELECT *, {TERM_INPUT} AS term_input FROM held_cells JOIN terms USING (feature)),
attributed AS (SELECT *, weight * (term_input - avg(term_input) OVER (PARTITION BY term)) AS attribution FROM inputs)"""

LINEAR_ATTRIBUTIONS = f"""
WITH {_ATTRIBUTION_CTES}
SELECT row_id, term, term_input, attribution, margin, (SELECT avg(margin) FROM scored WHERE held_out) AS base_margin
FROM attributed JOIN scored USING (row_id)"""

TERM_IMPORTANCE = f"""
WITH {_ATTRIBUTION_CTES}
SELECT term, count(*) AS customers, avg(abs(attribution)) AS mean_abs_attribution,
    (row_number() OVER (ORDER BY round(mean_abs_attribution, 12) DESC, term))::INT AS importance_rank
FROM attributed GROUP BY term"""


def _value_and_attribution(feature: str, value_expr: str) -> str:
    return f"""max({value_expr}) FILTER (feature = '{feature}') AS {feature},
    coalesce(sum(attribution) FILTER (feature = '{feature}'), 0) AS {feature}_attribution"""


ATTRIBUTION_DEPENDENCE = f"""
WITH {_ATTRIBUTION_CTES}
SELECT row_id,
    {_value_and_attribution("tenure", "coalesce(number, fill_number)")},
    {_value_and_attribution("monthly_charges", "coalesce(number, fill_number)")},
    {_value_and_attribution("contract", "coalesce(text, fill_text)")}
FROM attributed GROUP BY row_id"""

# Scores every holdout customer at every point of a grid.
_VARIANTS = f"""
changed_cells AS (
    SELECT row_id, feature, point,
        CASE WHEN feature = point.changed THEN point.grid_number ELSE number END AS number,
        CASE WHEN feature = point.changed THEN point.grid_text ELSE text END AS text
    FROM (SELECT *, unnest((SELECT list(grid) FROM grid)) AS point FROM held_cells SEMI JOIN terms USING (feature))
),
variants AS (
    SELECT row_id, point.changed, point.grid_no, point.grid_number, point.grid_text, {PROBABILITY} AS probability
    FROM changed_cells JOIN terms USING (feature) GROUP BY row_id, point
)"""

ICE_CURVES = f"""
WITH {_HOLDOUT_CTES},
ends AS (
    SELECT feature, quantile_cont(number, 0.02) AS low, quantile_cont(number, 0.98) AS high
    FROM held_cells WHERE feature IN ('tenure', 'monthly_charges') AND number IS NOT NULL GROUP BY feature
),
grid AS (
    SELECT feature AS changed, grid_no, low + grid_no * (high - low) / 17 AS grid_number, NULL::VARCHAR AS grid_text
    FROM (SELECT *, unnest(range(18))::INT AS grid_no FROM ends)
), {_VARIANTS}
SELECT row_id, changed AS feature, grid_no, grid_number AS grid_value, probability,
    avg(probability) OVER (PARTITION BY changed, grid_no) AS mean_probability
FROM variants"""

_DEPENDENCE_VARIANTS = f"""
WITH {_HOLDOUT_CTES},
ends AS (
    SELECT feature, quantile_cont(number, 0.05) AS low, quantile_cont(number, 0.95) AS high
    FROM held_cells WHERE feature IN ('tenure', 'monthly_charges') GROUP BY feature HAVING count(DISTINCT number) >= 100
),
listed AS (
    SELECT DISTINCT feature, number, text FROM held_cells ANTI JOIN ends USING (feature)
    WHERE feature IN ('tenure', 'monthly_charges', 'contract') AND (number IS NOT NULL OR text IS NOT NULL)
),
grid AS (
    SELECT feature AS changed, grid_no, low + grid_no * (high - low) / 99 AS grid_number, NULL::VARCHAR AS grid_text
    FROM (SELECT *, unnest(range(100))::INT AS grid_no FROM ends)
    UNION ALL
    SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY number, text) - 1)::INT, number, text FROM listed
), {_VARIANTS}"""

PARTIAL_DEPENDENCE = f"""{_DEPENDENCE_VARIANTS}
SELECT changed AS feature, grid_no, grid_number, grid_text, avg(probability) AS mean_probability
FROM variants GROUP BY ALL"""

INDIVIDUAL_DEPENDENCE = f"""{_DEPENDENCE_VARIANTS}
SELECT row_id, changed AS feature, grid_no, grid_number, grid_text, probability,
    avg(probability) OVER (PARTITION BY changed, grid_no) AS mean_probability
FROM variants"""
