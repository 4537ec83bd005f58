"""DuckDB SQL equivalents of the model selection jobs that use saved scores."""

from staywise.plans.evaluation_sql import (
    CONFUSION_COUNTS,
    PR_AUC,
    THRESHOLD_METRICS,
    ranked_scores_sql,
)
from staywise.plans.inputs_sql import SAVED_SCORES

_REPORTED_METRICS = (
    "accuracy, balanced_accuracy, precision_score, recall_score, f1_score"
)

FOLD_VALIDATION_SUMMARY = f"""
WITH {SAVED_SCORES},
per_fold AS (
    SELECT model_name, {PR_AUC} AS score FROM {ranked_scores_sql("out_of_fold", "model_name, fold")}
    WHERE fold IS NOT NULL GROUP BY model_name, fold HAVING score IS NOT NULL
),
models AS (
    SELECT model_name, count(*)::INT AS folds, avg(score) AS validation_pr_auc_mean,
        stddev_pop(score) AS validation_pr_auc_std
    FROM per_fold GROUP BY model_name
)
SELECT *, (row_number() OVER (ORDER BY round(validation_pr_auc_mean, 12) DESC, model_name))::INT AS model_rank,
    model_rank = 1 AS is_champion
FROM models"""

THRESHOLD_SWEEP = f"""
WITH {SAVED_SCORES},
swept AS (
    SELECT model_name, threshold_percent, {CONFUSION_COUNTS}, {THRESHOLD_METRICS}
    FROM (SELECT *, unnest(range(5, 96))::INT AS threshold_percent FROM out_of_fold)
    GROUP BY model_name, threshold_percent
)
SELECT model_name, threshold_percent, tp + fp AS flagged, {_REPORTED_METRICS},
    (row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, threshold_percent))::INT AS f1_rank
FROM swept"""

OPERATING_THRESHOLD = f"""
WITH {SAVED_SCORES},
chosen AS (
    SELECT model_name, threshold_percent, f1_score AS train_f1
    FROM ({THRESHOLD_SWEEP}) JOIN ({FOLD_VALIDATION_SUMMARY}) USING (model_name) WHERE is_champion AND f1_rank = 1
),
applied AS (
    SELECT model_name, threshold_percent, train_f1, {CONFUSION_COUNTS}, {THRESHOLD_METRICS}
    FROM chosen LEFT JOIN tested USING (model_name) GROUP BY model_name, threshold_percent, train_f1
)
SELECT model_name, threshold_percent, train_f1, tp + fp + tn + fn AS test_rows, {_REPORTED_METRICS} FROM applied"""
