"""Parse listening-log CSV files stored as text in a table, using each file's own header.

Spark's CSV reader applies one header to all files. These deliveries have schema drift: columns are reordered,
padded, added and renamed between files, so the positions of the required fields are resolved per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.literals import to_aliased_columns, sql_list, sql_literal
from staywise.functions.parsing import (
    day_code,
    parse_eight_digits,
    number_text,
    trim_whitespace,
)
from staywise.operators.execution import with_column_barrier
from staywise.sources.schemas import USAGE_MEASURES

VERSIONED_FILE = "user_logs_v2.csv"
PLAIN_FILE = "user_logs.csv"
REQUIRED_HEADER = ("msno", "date", *USAGE_MEASURES)
LEGACY_COLUMN_NAMES = {"num_unq": "num_uniq"}

_LINE_END_PATTERN = r"\r?\n"
_FIRST_LINE_PATTERN = rf"\A(?:{_LINE_END_PATTERN})*+([^\n]*?)(?:{_LINE_END_PATTERN}|\z)"
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
_LEADING_QUOTED_FIELD_PATTERN = rf"\A{_QUOTED_FIELD_PATTERN}"
_FIELD_AND_COMMA_PATTERN = rf"((?:{_QUOTED_FIELD_PATTERN})?[^,]*+),"


def select_file_per_folder(deliveries_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` to read per folder: the versioned file, else the plain file, else null."""
    candidate_ids = [
        F.max(F.when(F.col("file_name") == name, F.col("file_id")))
        for name in (VERSIONED_FILE, PLAIN_FILE)
    ]
    return deliveries_df.groupBy("folder").agg(
        F.coalesce(*candidate_ids).alias("file_id")
    )


def filter_preferred_files(deliveries_df: DataFrame) -> DataFrame:
    """Keep each folder's preferred files. Versioned files are always kept, so their text is never shuffled."""
    versioned_df = deliveries_df.filter(F.col("file_name") == VERSIONED_FILE)
    plain_df = deliveries_df.filter(F.col("file_name") == PLAIN_FILE)
    return versioned_df.unionByName(
        plain_df.join(versioned_df.select("folder"), "folder", "left_anti")
    )


def with_header_positions(deliveries_df: DataFrame) -> DataFrame:
    """Add ``places``, the zero-based header position of each required field, and ``absent_columns``."""

    def build_position_sql(name: str) -> str:
        aliases = (
            [name, LEGACY_COLUMN_NAMES[name]] if name in LEGACY_COLUMN_NAMES else [name]
        )
        positions_sql = ", ".join(
            f"nullif(array_position(header, '{alias}'), 0)" for alias in aliases
        )
        return f"int(coalesce({positions_sql}) - 1)"

    first_line_sql = f"regexp_extract(csv_text, {sql_literal(_FIRST_LINE_PATTERN)}, 1)"
    header_sql = (
        f"transform({_fields(first_line_sql)}, name -> {trim_whitespace('name')})"
    )
    missing_columns_sql = f"filter(array({sql_list(REQUIRED_HEADER)}), (name, number) -> places[number] IS NULL)"
    return (
        with_column_barrier(deliveries_df, "header", F.expr(header_sql))
        .selectExpr(
            "*",
            f"array({', '.join(map(build_position_sql, REQUIRED_HEADER))}) AS places",
        )
        .selectExpr("*", f"array_sort({missing_columns_sql}) AS absent_columns")
        .drop("header")
    )


def parse_records(valid_files_df: DataFrame) -> DataFrame:
    """Parse each CSV data record into a typed row. Files must have ``places`` for all required fields."""
    lines_sql = f"posexplode_outer(array_remove(split(csv_text, {sql_literal(_LINE_END_PATTERN)}), '')) AS (record_no, line)"
    raw_exprs = {
        name: f"get(fields, places[{index}])"
        for index, name in enumerate(REQUIRED_HEADER)
    }
    typed_exprs = {"msno": "nullif(msno, '')", "date": parse_eight_digits("date")}
    typed_exprs |= {name: number_text(name) for name in USAGE_MEASURES}
    return (
        valid_files_df.selectExpr("file_id", "places", lines_sql)
        .filter("record_no > 0")
        .selectExpr("*", f"{_fields('line')} AS fields")
        .select("file_id", "record_no", *to_aliased_columns(raw_exprs))
        .select("file_id", "record_no", *to_aliased_columns(typed_exprs))
        .selectExpr(
            "file_id",
            "record_no",
            "msno",
            f"{day_code('`date`')} AS log_date",
            *USAGE_MEASURES,
        )
    )


def _fields(line_sql: str) -> str:
    """Build SQL that splits a CSV line into fields. Most lines have no quotes and use a simple comma split."""
    raw_fields_sql = f"regexp_extract_all({line_sql} || ',', {sql_literal(_FIELD_AND_COMMA_PATTERN)}, 1)"
    unescaped_field_sql = f"""replace(regexp_replace(field, {sql_literal(_LEADING_QUOTED_FIELD_PATTERN)}, '$1'), '""', '"')"""
    unquoted_fields_sql = f"""transform({raw_fields_sql}, field -> if(startswith(field, '"'), {unescaped_field_sql}, field))"""
    return f"""if(contains({line_sql}, '"'), {unquoted_fields_sql}, split({line_sql}, ','))"""
