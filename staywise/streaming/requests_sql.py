"""DuckDB SQL for the expected output of the request streams once all requests have been processed."""

from staywise.plans.inputs_sql import PROBABILITY
from staywise.plans.scoring_sql import VALIDATED_REQUESTS
from staywise.plans.targeting_sql import RISK_TIER

_SCORED = f"""{VALIDATED_REQUESTS},
scored AS (
    SELECT request_id, received_at, record_no, {PROBABILITY} AS probability
    FROM accepted_cells JOIN terms USING (feature) GROUP BY request_id, received_at, record_no
)"""

REQUEST_VERDICTS = f"WITH {VALIDATED_REQUESTS} SELECT * FROM verdicts"

REQUEST_PREDICTIONS = f"""
WITH {_SCORED}
SELECT request_id, record_no::INT AS record_no, (SELECT model_version FROM live) AS model_version,
    probability AS predicted_churn_probability, (probability >= 0.5)::INT AS predicted_churn
FROM scored"""

DAILY_RISK_TIERS = f"""
WITH {_SCORED}
SELECT make_timestamp(epoch_us(received_at))::DATE AS request_day, {RISK_TIER} AS risk_tier, count(*) AS record_count,
    count(DISTINCT request_id) AS request_count, avg(probability) AS mean_probability
FROM scored GROUP BY ALL"""
