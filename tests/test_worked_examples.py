"""Tests that run jobs on small synthetic datasets and compare against hand-calculated results."""

import datetime as dt
import math

import pytest

from staywise.plans import customers, governance, targeting
from staywise.sources import schemas
from staywise.streaming.requests import request_validation_stream
from tests import made_up
from tests.helpers import write_tables
from tests.made_up import SAMPLE_RECORD, at, payload


def write_score_requests(data_dir, payloads):
    rows = [
        {"request_id": i, "received_at": at(2017, 3, 31, 23), "payload": body}
        for i, body in enumerate(payloads)
    ]
    return write_tables(
        data_dir,
        {
            schemas.SCORE_REQUESTS: rows * 2,
            schemas.MODEL_VERSIONS: made_up.make_model_versions(),
        },
    )


def test_box_plot_whiskers_exclude_outliers(spark, tmp_path):
    rows = [
        made_up.make_customer(i, monthly_charges=charge)
        for i, charge in enumerate([1, 40, 44, 48, 52, 200])
    ]
    summary_df = customers.charge_box_summary(
        spark, write_tables(tmp_path, {schemas.CUSTOMERS: rows})
    )
    assert summary_df.collect() == [(0, 6, 41, 46, 51, 40, 52, 2)]


def test_gains_table_breaks_ties_by_account_id(spark, tmp_path):
    scores = [(4, 0.5, 1), (3, 0.2, 1), (2, 0.2, 0), (1, 0.1, 0)]
    cols = ("model_name", "data_split", "account_id", "probability", "outcome")
    data_dir = write_tables(
        tmp_path,
        {
            schemas.MODEL_SCORES: [
                dict(zip(cols, ("m", "test", *row))) for row in scores
            ]
        },
    )
    gains = {
        row.population_percent: row[2:]
        for row in targeting.gains_table(spark, data_dir).collect()
    }
    for percent, expected in {
        1: (1, 0.5, 1, 0.5),
        74: (2, 0.7, 1, 0.5),
        75: (3, 0.9, 2, 1),
        100: (4, 1, 2, 1),
    }.items():
        assert gains[percent] == pytest.approx(expected)


def test_request_validation_returns_first_matching_status(spark, tmp_path):
    payloads = [
        payload(SAMPLE_RECORD, 7),
        payload(),
        payload({"tenure": "junk", "partner": None}),
    ]
    payloads += [payload(SAMPLE_RECORD, {"tenure": "junk"}), payload(SAMPLE_RECORD, {})]
    assert sorted(
        request_validation_stream(
            spark, write_score_requests(tmp_path, payloads)
        ).collect()
    ) == [
        (0, "malformed", None, []),
        (1, "bad_size", 0, []),
        (2, "missing_features", 1, ["contract", "total_charges"]),
        (3, "bad_value", 2, []),
        (4, "accepted", 2, []),
    ]


def test_stage_comparison_uses_only_labelled_holdout_rows(spark, tmp_path):
    def make_model_version(version, stage, weight):
        term = {
            "feature": "tenure",
            "fill": 0.0,
            "center": 1.0,
            "spread": 1.0,
            "weight": weight,
        }
        terms = {
            "feature_columns": ["tenure"],
            "numeric_terms": [term],
            "category_terms": [],
        }
        link_params = {"intercept": 0.0, "slope": 1.0, "shift": 0.0}
        return (
            made_up.model_version("churn-risk", version, (stage, 1))
            | terms
            | link_params
        )

    labels = ["Yes", None, "No", "Yes"]
    tables = {
        schemas.MODEL_VERSIONS: [
            make_model_version("1", "production", -math.log(3)),
            make_model_version("2", "staging", 0.0),
        ],
        schemas.CUSTOMERS: [
            made_up.make_customer(i, tenure=i, churn=label)
            for i, label in enumerate(labels)
        ],
        schemas.HOLDOUT_ROWS: [{"row_id": row_id} for row_id in range(3)],
    }
    production, staging = sorted(
        governance.stage_comparison(spark, write_tables(tmp_path, tables)).collect()
    )
    assert list(production) == pytest.approx(
        ["production", "1", 2, 1, 1, 1 / 16, math.log(4 / 3)]
    )
    assert list(staging) == pytest.approx(
        ["staging", "2", 2, 0.5, 0.5, 1 / 4, math.log(2)]
    )
