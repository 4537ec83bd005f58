"""Tests that parsers handle malformed values as documented, without raising."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from staywise.functions import parsing
from staywise.functions.literals import to_aliased_columns, sql_list
from staywise.sources.tables import create_small_dataframe
from tests import made_up
from tests.helpers import settings


def parse_values(spark, parser, values, sql_type):
    df = create_small_dataframe(spark, enumerate(values), f"place int, raw {sql_type}")
    return [row[1] for row in sorted(df.selectExpr("place", parser("raw")).collect())]


def test_number_text_parses_only_decimal_strings(spark):
    valid = {
        "041": 41.0,
        " 41.0\t": 41.0,
        "41\n": 41.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1e2": 100.0,
        "-3": -3.0,
        "-0": 0.0,
    }
    expected = [valid.get(text) for text in made_up.EDGE_CASE_NUMERIC_STRINGS]
    assert (
        parse_values(
            spark, parsing.number_text, made_up.EDGE_CASE_NUMERIC_STRINGS, "string"
        )
        == expected
    )


def test_date_code_parsing_matches_python_datetime(spark):
    def parse_expected_date(code):
        try:
            date = dt.date(code // 10_000, code // 100 % 100, code % 100)
        except (TypeError, ValueError):
            return None
        return date if 1678 <= date.year <= 2261 else None

    years = (1677, 1678, 1900, 2000, 2016, 2017, 2261, 2262)
    codes = [
        *made_up.EDGE_CASE_DATE_CODES,
        *(year * 10_000 + month_day for year in years for month_day in range(1400)),
    ]
    assert parse_values(spark, parsing.day_code, codes, "int") == [
        parse_expected_date(code) for code in codes
    ]


def test_label_parsing_trims_whitespace_and_is_case_sensitive(spark):
    labels = {
        "Yes": 1,
        " 1\r\n": 1,
        "\tNo": 0,
        "0": 0,
        "yes": None,
        "1.0": None,
        "": None,
        None: None,
    }
    assert parse_values(spark, parsing.churn_label, labels, "string") == list(
        labels.values()
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        made_up.at(2017, 1, 31, 23, 59, 59),
        made_up.at(1969, 12, 31, 23, 59, 59, 5),
        made_up.at(2017, 2, 1),
    ]
    assert parse_values(spark, parsing.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


@pytest.mark.parametrize("escaped", ["true", "false"])
def test_sql_literals_round_trip(spark, escaped):
    strings = [
        *filter(None, made_up.EDGE_CASE_STRINGS),
        "",
        "${spark.master}",
        "a\\nb",
        "'); --",
        "/* open",
    ]
    numbers = [-0.5, 1e-300, 5e-324, 0.1 + 0.2, 1.7976931348623157e308, -math.inf]
    with settings(spark, {"spark.sql.parser.escapedStringLiterals": escaped}):
        arrays = [F.expr(f"array({sql_list(values)})") for values in (strings, numbers)]
        assert list(spark.range(1).select(*arrays).first()) == [strings, numbers]


def test_special_characters_in_column_names_are_preserved(spark):
    assert spark.range(1).select(
        *to_aliased_columns({"a.b": "id", "c` d": "id"})
    ).columns == ["a.b", "c` d"]
