"""Helpers for writing test tables, running SQL and comparing results, plus reference metric implementations."""

import io
import json
import math
import re
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staywise.sources.tables import create_small_dataframe

WHITESPACE_CHARS = " \t\r\n"

# Disable automatic broadcast joins and partition coalescing so Spark plans small tables as it would large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_parquet(path, source, rows):
    """Write dicts to a single Parquet file with the source's schema. Missing keys become nulls."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(source.schema))
        ),
        path,
    )


def write_tables(folder, tables):
    """Write a mapping of sources to rows as Parquet files and return the directory path."""
    for source, rows in tables.items():
        write_parquet(Path(folder) / f"{source.name}.parquet", source, rows)
    return str(folder)


def run_sql(folder, sql):
    """Run DuckDB SQL with the folder's tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(sql))


def read_report(folder, name):
    return json.loads((Path(folder) / f"{name}.json").read_text())


def read_output(folder, name):
    """Read a job's output table into a pandas DataFrame."""
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pandas()


def read_input(folder, source):
    """Read an input table into a pandas DataFrame."""
    return read_output(folder, source.name)


def create_source_df(spark, source, rows):
    """Create a DataFrame from dicts using the source's schema."""
    return create_small_dataframe(
        spark,
        [[row.get(name) for name in source.columns] for row in rows],
        source.schema,
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_partition_share(df):
    shares = to_pandas(df.selectExpr("spark_partition_id() AS part", "*"))[
        "part"
    ].value_counts(normalize=True)
    return shares.max()


def to_pandas(df, *sort_columns):
    pandas_df = df.toArrow().to_pandas()
    return (
        pandas_df.sort_values(list(sort_columns), ignore_index=True)
        if sort_columns
        else pandas_df
    )


def assert_tables_equal(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order and within a float tolerance."""
    assert [(x.name, _normalize_arrow_type(x.type)) for x in actual.schema] == [
        (x.name, _normalize_arrow_type(x.type)) for x in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def sort_rows(table):
        return sorted(
            table.to_pylist(),
            key=lambda row: [str(row[name]) for name in non_float_columns],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert (
            not mismatches
        ), f"(actual, expected) differ: {mismatches} in {actual_row}"


def _normalize_arrow_type(arrow_type):
    if pa.types.is_list(arrow_type):
        return f"list of {arrow_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def parse_number(text):
    text = text.strip(WHITESPACE_CHARS)
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def roc_auc(outcomes, scores):
    outcomes = np.asarray(outcomes)
    scores = np.asarray(scores)
    return (
        np.sign(scores[outcomes == 1][:, None] - scores[outcomes == 0]).mean() + 1
    ) / 2


def average_precision(outcomes, scores):
    outcomes = np.asarray(outcomes)
    scores = np.asarray(scores)
    predicted_positive = scores >= scores[outcomes == 1][:, None]
    return (predicted_positive @ outcomes / predicted_positive.sum(axis=1)).mean()


def brier_score(outcomes, scores):
    return ((np.asarray(scores) - np.asarray(outcomes)) ** 2).mean()


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))
