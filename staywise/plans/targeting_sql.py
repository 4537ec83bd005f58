"""DuckDB SQL equivalents of the targeting jobs, using the default campaign assumptions."""

from staywise.plans.inputs_sql import SAVED_SCORES

RISK_TIER = "CASE WHEN probability >= 0.5 THEN 'immediate' WHEN probability >= 0.3 THEN 'nurture' ELSE 'monitor' END"


def _risk_ranking_sql(scores_table: str) -> str:
    return f"""{SAVED_SCORES},
ranked AS (
    SELECT *, row_number() OVER riskiest AS k, count(*) OVER whole AS n,
        sum(probability) OVER riskiest AS risk, nullif(sum(probability) OVER whole, 0) AS all_risk,
        sum(outcome) OVER riskiest AS reached, nullif(sum(outcome) OVER whole, 0) AS all_churners
    FROM {scores_table} WHERE data_split = 'test'
    WINDOW whole AS (PARTITION BY model_name),
        riskiest AS (PARTITION BY model_name ORDER BY probability DESC, account_id)
),
budgets AS (
    SELECT * FROM (SELECT *, unnest(range(1, 101))::INT AS budget_percent FROM ranked)
    WHERE k = greatest(1, n * budget_percent // 100)
)"""


_RISK_RANKING_CTES = _risk_ranking_sql("usable")

RETENTION_TARGETING = f"""
WITH {_RISK_RANKING_CTES}
SELECT model_name, n AS test_customers, k AS targeted, k / n AS coverage, risk * 0.25 AS expected_saved_customers,
    risk * 0.25 * 200 - k * 5 AS expected_net_value,
    0.25::DOUBLE AS save_rate, 200::DOUBLE AS customer_value, 5::DOUBLE AS contact_cost
FROM budgets WHERE budget_percent = 20"""

BUDGET_POLICIES = f"""
WITH {_RISK_RANKING_CTES}
SELECT model_name, budget_percent, k AS targeted_customers, risk * 0.25 AS expected_saved_customers,
    5 * k::DOUBLE AS contact_cost, 200 * expected_saved_customers AS protected_value,
    protected_value - contact_cost AS expected_net_value
FROM budgets WHERE budget_percent IN (5, 10, 20, 30, 40)"""

CONTACT_LIST = f"""
WITH {_RISK_RANKING_CTES}
SELECT model_name, account_id, k AS contact_rank, probability, probability * 0.25 * 200 - 5 AS expected_net_value
FROM ranked WHERE k <= greatest(1, n // 5)"""

RISK_CONCENTRATION = f"""
WITH {_RISK_RANKING_CTES}
SELECT model_name, account_id, k AS risk_rank, risk AS cumulative_risk, risk / all_risk AS risk_share,
    100 * k / n AS population_percent
FROM ranked"""

GAINS_TABLE = f"""
WITH {_risk_ranking_sql("judged")}
SELECT model_name, budget_percent AS population_percent, k AS contacted, risk / all_risk AS risk_share,
    reached::BIGINT AS churners_reached, reached / all_churners AS churner_share
FROM budgets"""

NET_VALUE_CURVE = f"""
WITH {_RISK_RANKING_CTES}
SELECT model_name, budget_percent, k AS targeted, 0.25 * risk AS expected_saved,
    200 * expected_saved - 5 * k AS expected_net_value, budget_percent = 20 AS is_chosen
FROM budgets WHERE budget_percent <= 80"""

RISK_TIERS = f"""
WITH {SAVED_SCORES},
tiered AS (SELECT model_name, probability, {RISK_TIER} AS risk_tier FROM usable WHERE data_split = 'test'),
wanted AS (
    SELECT *, unnest(['immediate', 'nurture', 'monitor']) AS risk_tier
    FROM (SELECT model_name, count(*) AS n FROM tiered GROUP BY model_name)
)
SELECT model_name, risk_tier, count(probability) AS customers, count(probability) / n AS customer_share,
    avg(probability) AS mean_probability, coalesce(sum(probability * 0.25 * 200 - 5), 0) AS expected_net_value
FROM wanted LEFT JOIN tiered USING (model_name, risk_tier) GROUP BY model_name, risk_tier, n"""

ECONOMICS_SENSITIVITY = f"""
WITH {_RISK_RANKING_CTES},
saves AS (SELECT *, unnest([10, 25, 40]) AS save_percent FROM budgets WHERE budget_percent IN (5, 10, 20, 30, 40)),
worths AS (SELECT *, unnest([100, 200, 400]) AS customer_value FROM saves),
costs AS (SELECT *, unnest([2, 5, 15]) AS contact_cost FROM worths)
SELECT model_name, budget_percent, save_percent, customer_value, contact_cost, k AS targeted,
    risk * save_percent / 100 * customer_value - k * contact_cost AS expected_net_value,
    k * contact_cost / nullif(risk * customer_value, 0) AS break_even_save_rate
FROM costs"""
