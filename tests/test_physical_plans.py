"""Regression tests for the physical plan properties that jobs need to scale to large inputs."""

import datetime as dt
import re

import pytest
from staywise.operators.targeting import within_budget_unranked
from staywise.plans import preparation, targeting
from staywise.registry.store import load_model
from staywise.sources.schemas import CUSTOMERS, USER_LOGS
from staywise.sources.tables import read_table
from tests.helpers import get_physical_plan, settings


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_score_jobs_use_predicate_pushdown_and_column_pruning(spark, tiny_data):
    plan = get_physical_plan(targeting.risk_tiers(spark, tiny_data))
    assert "EqualTo(data_split,test)" in plan
    assert "GreaterThanOrEqual(probability,0.0)" in plan
    assert (
        "ReadSchema: struct<model_name:string,data_split:string,probability:double>"
        in plan
    )


def test_stored_model_scoring_uses_only_scan_and_projection(spark, tiny_data):
    scored_df = load_model(spark, tiny_data).model.transform(
        read_table(spark, tiny_data, CUSTOMERS)
    )
    assert set(get_plan_operators(scored_df)) <= {"Scan", "ColumnarToRow", "Project"}


def test_contact_flag_is_computed_in_a_projection(spark):
    scores_df = spark.range(20).selectExpr(
        "id AS row_id", "if(id < 5, NULL, id % 3 / 2) AS probability"
    )
    flagged_df = scores_df.withColumn(
        "contact", within_budget_unranked(scores_df, "row_id", 50)
    )
    assert set(get_plan_operators(flagged_df)) == {"Range", "Project"}
    assert [row.row_id for row in flagged_df.collect() if row.contact is not False] == [
        5,
        7,
        8,
        10,
        11,
        14,
        17,
    ]


def test_folds_are_assigned_without_a_shuffle(spark, tiny_data):
    assert "Exchange" not in get_plan_operators(
        preparation.stratified_folds(spark, tiny_data)
    )
