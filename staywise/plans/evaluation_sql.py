"""DuckDB SQL for the exact results of the evaluation jobs, computed per row with window functions."""

from staywise.plans.inputs_sql import SAVED_SCORES, SCORED_CUSTOMERS, expand_template


def ranked_scores_sql(scores_table: str, partition_by: str) -> str:
    """Build a subquery that ranks scores per group, adding total and cumulative class counts and tied churner counts."""
    return f"""(
    SELECT *, sum(outcome) OVER above AS churners_above, sum(1 - outcome) OVER above AS stayers_above,
        sum(outcome) OVER (PARTITION BY {partition_by}, probability) AS churners_tied,
        nullif(sum(outcome) OVER whole, 0) AS all_churners, nullif(sum(1 - outcome) OVER whole, 0) AS all_stayers,
        avg(outcome) OVER whole AS prevalence, dense_rank() OVER above AS point_no
    FROM {scores_table} WINDOW above AS (PARTITION BY {partition_by} ORDER BY probability DESC), whole AS (PARTITION BY {partition_by})
)"""


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


# Aggregate expressions over the output of ranked_scores_sql.
_ROC_AUC = (
    "avg((churners_above - churners_tied / 2) / all_churners) FILTER (outcome = 0)"
)
PR_AUC = "avg(churners_above / (churners_above + stayers_above)) FILTER (outcome = 1)"
_BRIER = "avg((probability - outcome) ** 2)"
_LOG_LOSS = """-avg(ln(least(greatest(
    CASE outcome WHEN 1 THEN probability ELSE 1 - probability END, pow(2, -52)), 1 - pow(2, -52))))"""

THRESHOLD_FREE_METRICS = f"{_ROC_AUC} AS roc_auc, {PR_AUC} AS pr_auc, {_BRIER} AS brier_score, {_LOG_LOSS} AS log_loss"

# Confusion matrix counts and the metrics derived from them. The scored rows need a threshold_percent column.
CONFUSION_COUNTS = """
    count(*) FILTER (probability >= threshold_percent / 100 AND outcome = 1) AS tp,
    count(*) FILTER (probability >= threshold_percent / 100 AND outcome = 0) AS fp,
    count(*) FILTER (probability < threshold_percent / 100 AND outcome = 0) AS tn,
    count(*) FILTER (probability < threshold_percent / 100 AND outcome = 1) AS fn"""
THRESHOLD_METRICS = f"""
    {_safe_divide("tp + tn", "tp + fp + tn + fn")} AS accuracy,
    coalesce(list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]), 0) AS balanced_accuracy,
    {_safe_divide("tp + fp", "tp + fp + tn + fn")} AS flagged_rate,
    {_safe_divide("tp", "tp + fp")} AS precision_score,
    {_safe_divide("tp", "tp + fn")} AS recall_score,
    {_safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1_score,
    {_safe_divide("tn", "tn + fp")} AS specificity,
    {_safe_divide("tn", "tn + fn")} AS negative_predictive_value"""

_RANKED_TEST_SCORES = (
    f"{SAVED_SCORES}, ranked AS {ranked_scores_sql('tested', 'model_name')}"
)

CALIBRATION_REPORT = f"""
WITH {_RANKED_TEST_SCORES},
models AS (
    SELECT model_name, {_BRIER} AS brier_score, {_ROC_AUC} AS roc_auc, {_LOG_LOSS} AS log_loss,
        list(probability ORDER BY probability) AS sorted
    FROM ranked GROUP BY model_name
),
edged AS (
    SELECT * EXCLUDE (sorted), [sorted[k * (len(sorted) - 1) // 10 + 1] FOR k IN range(1, 10)] AS edges FROM models
)
SELECT model_name, len([edge FOR edge IN edges IF edge < probability])::INT AS bin_no, count(*) AS customers,
    avg(probability) AS mean_predicted, avg(outcome) AS observed_rate, brier_score, roc_auc, log_loss
FROM tested JOIN edged USING (model_name) GROUP BY ALL"""

EVALUATION_REPORT = f"""
WITH {_RANKED_TEST_SCORES}
SELECT model_name, threshold_percent, {CONFUSION_COUNTS}, {THRESHOLD_METRICS}, {THRESHOLD_FREE_METRICS}
FROM (SELECT *, unnest([30, 50, 60]) AS threshold_percent FROM ranked) GROUP BY model_name, threshold_percent"""

_CURVE_POINTS = f"""{_RANKED_TEST_SCORES},
points AS (
    SELECT model_name, point_no, probability AS threshold, churners_above::BIGINT AS tp, stayers_above::BIGINT AS fp,
        all_churners, all_stayers, prevalence
    FROM ranked
    UNION SELECT model_name, 0, NULL, 0, 0, all_churners, all_stayers, prevalence FROM ranked
)"""

ROC_CURVE = f"""
WITH {_CURVE_POINTS}
SELECT model_name, point_no, threshold, tp, fp,
    tp / all_churners AS true_positive_rate, fp / all_stayers AS false_positive_rate
FROM points"""

PRECISION_RECALL_CURVE = f"""
WITH {_CURVE_POINTS}
SELECT model_name, point_no, threshold, tp + fp AS flagged,
    CASE point_no WHEN 0 THEN 1 ELSE tp / (tp + fp) END AS precision_score,
    CASE point_no WHEN 0 THEN 0 ELSE tp / all_churners END AS recall_score, prevalence
FROM points"""

_CLASS_METRICS = ("precision_score", "recall_score", "f1_score")

CLASS_REPORT = f"""
WITH {SAVED_SCORES},
predicted AS (SELECT *, (probability >= 0.5)::INT AS prediction, unnest([0, 1]) AS positive FROM tested),
counts AS (
    SELECT model_name, positive, count(*) FILTER (outcome = positive) AS support,
        count(*) FILTER (prediction = positive) AS called,
        count(*) FILTER (outcome = positive AND prediction = positive) AS hits,
        avg((outcome = prediction)::INT) AS accuracy
    FROM predicted GROUP BY ALL
),
classes AS (
    SELECT model_name, positive::VARCHAR AS report_row, {_safe_divide("hits", "called")} AS precision_score,
        {_safe_divide("hits", "support")} AS recall_score, {_safe_divide("2 * hits", "called + support")} AS f1_score,
        support, accuracy
    FROM counts WHERE support + called > 0
)
SELECT * FROM classes
UNION ALL SELECT model_name, 'macro avg', {expand_template("avg(@)", _CLASS_METRICS)}, sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted avg', {expand_template("sum(@ * support) / sum(support)", _CLASS_METRICS)},
    sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name"""

MAX_SEPARATION_BY_SPLIT = f"""
WITH {SAVED_SCORES}
SELECT model_name, data_split, 'max_separation' AS metric, count(*) AS customers,
    max(churners_above / all_churners - stayers_above / all_stayers) AS metric_value
FROM {ranked_scores_sql("judged", "model_name, data_split")} GROUP BY model_name, data_split"""

EXACT_RANKING_METRICS = f"""
WITH {SAVED_SCORES}
SELECT model_name, data_split, count(*) AS customers, sum(outcome)::BIGINT AS churners, {_ROC_AUC} AS roc_auc,
    CASE WHEN roc_auc IS NOT NULL THEN {PR_AUC} END AS pr_auc
FROM {ranked_scores_sql("judged", "model_name, data_split")} GROUP BY model_name, data_split"""

_SUBGROUPS = expand_template(
    "SELECT *, '@' AS attribute_name, @::VARCHAR AS subgroup FROM tested WHERE @ IS NOT NULL",
    ("gender", "senior_citizen", "contract"),
    " UNION ALL ",
)

SUBGROUP_PERFORMANCE = f"""
WITH {SAVED_SCORES}, subgroups AS ({_SUBGROUPS})
SELECT model_name, attribute_name, subgroup, count(*) AS customers, avg(outcome) AS churn_rate,
    avg(probability) AS mean_predicted, {_BRIER} AS brier_score, {_ROC_AUC} AS roc_auc,
    avg((probability >= 0.3)::INT) AS flagged_rate,
    coalesce(avg((probability >= 0.3)::INT) FILTER (outcome = 1), 0) AS recall_score
FROM {ranked_scores_sql("subgroups", "model_name, attribute_name, subgroup")} GROUP BY ALL"""

SCORE_HISTOGRAM = f"""
WITH {SAVED_SCORES},
classes AS (SELECT model_name, unnest([0, 1]) AS outcome FROM (SELECT DISTINCT model_name FROM tested)),
counts AS (
    SELECT model_name, outcome, least(24, floor(25 * probability))::INT AS bin_no, count(*) AS n
    FROM tested GROUP BY ALL
)
SELECT model_name, outcome, bin_no, bin_no / 25 AS bin_low, (bin_no + 1) / 25 AS bin_high, coalesce(n, 0) AS customers
FROM (SELECT *, unnest(range(25))::INT AS bin_no FROM classes) LEFT JOIN counts USING (model_name, outcome, bin_no)"""

SCORE_DENSITY = f"""
WITH {SAVED_SCORES},
ranges AS (
    SELECT model_name, (min(probability) = max(probability))::INT / 2 AS pad,
        min(probability) - pad AS low, max(probability) + pad - low AS span
    FROM tested GROUP BY model_name
),
counts AS (
    SELECT model_name, outcome, least(19, floor(20 * (probability - low) / span))::INT AS bin_no, count(*) AS n
    FROM tested JOIN ranges USING (model_name) GROUP BY ALL
),
classes AS (SELECT model_name, outcome, count(*) AS class_rows FROM tested GROUP BY ALL)
SELECT model_name, outcome, bin_no, low + bin_no * (span / 20) AS bin_low, coalesce(n, 0) AS customers,
    customers / (class_rows * (span / 20)) AS density
FROM (SELECT *, unnest(range(20))::INT AS bin_no FROM classes) JOIN ranges USING (model_name)
LEFT JOIN counts USING (model_name, outcome, bin_no)"""

TRAIN_TEST_LOSS = f"""
WITH {SCORED_CUSTOMERS},
sides AS (
    SELECT CASE WHEN held_out THEN 'test' ELSE 'train' END AS data_split, count(*) AS customers,
        avg(outcome) AS churn_rate, {_LOG_LOSS} AS log_loss
    FROM (SELECT *, label AS outcome FROM scored WHERE label IS NOT NULL) GROUP BY ALL
)
SELECT *, log_loss - (SELECT log_loss FROM sides WHERE data_split = 'train') AS gap_to_train FROM sides"""
