"""Locate input tables, read them from Parquet or CSV and conform them to their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staywise.functions.literals import quoted
from staywise.functions.parsing import parse_number
from staywise.session import run_concurrently
from staywise.sources import files
from staywise.sources.schemas import SourceTable
from staywise.sources.scratch import stage

CSV_OPTIONS = {"header": "true", "escape": '"'}

# Fail if files in a directory have different headers, instead of matching columns by position.
_CSV_READ_OPTIONS = {**CSV_OPTIONS, "enforceSchema": "false"}
# By default, Spark ignores new files whose timestamp is over a week older than the latest file it has seen.
_STREAM_OPTIONS = {"maxFileAge": "100000d", "maxBytesPerTrigger": str(256 * 2**30)}

# Both are listed in order of preference.
_VERSION_SUFFIXES = ("_v3", "_v2", "")
_EXTENSIONS = (".parquet", ".csv", "")


def require_columns(df: DataFrame, required: Iterable[str], source_name: str) -> None:
    """Raise a ``ValueError`` if any required columns are missing, listing them in sorted order."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"{source_name} lacks required columns: {missing}")


def find_table(spark: SparkSession, location: str, source: SourceTable) -> str:
    """Return a table's path: ``location`` if it is a Parquet or CSV path, otherwise a matching entry under it.

    A versioned export such as ``members_v3.csv`` is preferred to the unversioned one.
    """
    location = str(location).rstrip("/")
    if location.endswith((".parquet", ".csv")):
        return location
    existing_names = set(files.list_names(spark, location))
    stems = [
        name + suffix
        for suffix in _VERSION_SUFFIXES
        for name in (source.name, *source.other_names)
    ]
    for candidate in (stem + extension for stem in stems for extension in _EXTENSIONS):
        if candidate in existing_names:
            return files.join(location, candidate)
    raise FileNotFoundError(
        f"No {source.name} table in {location}: expected Parquet or CSV named {stems}"
    )


def read_table(
    spark: SparkSession,
    location: str,
    source: SourceTable,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read a table with its declared column names and types. Undeclared columns are kept.

    ``required`` defaults to all the declared columns that are not optional.
    """
    df = read_raw_table(
        spark, location, source, source.required if required is None else required
    )
    return cast_to_declared_types(df, source)


def read_raw_table(
    spark: SparkSession, location: str, source: SourceTable, required: Iterable[str]
) -> DataFrame:
    """Read a table with its declared column names but uncast values, for jobs that pass them through.

    If an export has no ``row_id``, sequential IDs starting at 0 are assigned across its files in path order.
    """
    path = find_table(spark, location, source)
    raw_df = (
        _read_csv(spark, path, source)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    df = _with_declared_names(raw_df, source, required, path)
    return (
        _with_row_ids(df, raw_df.metadataColumn("_metadata"))
        if source.is_numbered
        else df
    )


def read_tables(
    spark: SparkSession, location: str, *sources: SourceTable
) -> list[DataFrame]:
    """Read multiple tables from one directory concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, location, source) for source in sources]
    )


def stream_table(spark: SparkSession, path: str, source: SourceTable) -> DataFrame:
    """Read a table's path as a file stream with the declared column names and types.

    All CSV files must have the same header as the files present when the stream starts.
    """
    # File stream sources accept only directories and globs, so convert a single file to a glob matching only it.
    stream_path = f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    reader = spark.readStream.options(**_STREAM_OPTIONS)
    if not path.endswith(".csv"):
        _validate_existing_file_schema(spark, path, source)
        return reader.schema(source.schema).parquet(stream_path)
    raw_df = reader.options(**_CSV_READ_OPTIONS).csv(
        stream_path, schema=_read_csv(spark, path, source).schema
    )
    return cast_to_declared_types(
        _with_declared_names(raw_df, source, source.required, path), source
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as fitted coefficients, without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _validate_existing_file_schema(
    spark: SparkSession, path: str, source: SourceTable
) -> None:
    """Check existing files for required columns, since an explicit schema silently reads missing ones as null."""
    try:
        existing_df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    require_columns(existing_df, source.required - {"row_id"}, path)


def _read_csv(spark: SparkSession, path: str, source: SourceTable) -> DataFrame:
    """Read a CSV with declared columns as strings for lenient casting, optionally inferring the other types."""
    string_df = spark.read.options(**_CSV_READ_OPTIONS).csv(path)
    is_declared = [
        name in source.columns
        for name in _resolve_column_names(string_df.columns, source)
    ]
    if all(is_declared) or not source.infer_undeclared:
        return string_df
    inferred_schema = (
        spark.read.options(**_CSV_READ_OPTIONS).csv(path, inferSchema=True).schema
    )
    fields = [
        raw if declared else inferred
        for declared, raw, inferred in zip(
            is_declared, string_df.schema, inferred_schema
        )
    ]
    return spark.read.options(**_CSV_READ_OPTIONS).csv(path, schema=StructType(fields))


def _with_declared_names(
    raw_df: DataFrame, source: SourceTable, required: Iterable[str], path: str
) -> DataFrame:
    names = _resolve_column_names(raw_df.columns, source)
    df = raw_df if names == raw_df.columns else raw_df.toDF(*names)
    require_columns(
        df, set(required) - {"row_id"} if source.is_numbered else required, path
    )
    return df


def cast_to_declared_types(df: DataFrame, source: SourceTable) -> DataFrame:
    """Cast columns to their declared types. Invalid values and missing optional columns become null."""
    actual_types = dict(df.dtypes)
    casts = {
        name: F.expr(_cast_expr(df, name, sql_type))
        for name, sql_type in source.columns.items()
        if actual_types.get(name) != sql_type
        and (name in actual_types or name in source.optional)
    }
    return df.withColumns(casts) if casts else df


def _with_row_ids(df: DataFrame, metadata: Column) -> DataFrame:
    """Ensure a bigint ``row_id`` column exists, assigning IDs in file order if it is missing.

    Spark reads the largest splits first, so rows are numbered within each split and then offset by split order.
    """
    if "row_id" in df.columns:
        return (
            df
            if ("row_id", "bigint") in df.dtypes
            else df.withColumn("row_id", F.expr("bigint(row_id)"))
        )
    split = F.struct(
        metadata["file_path"].alias("path"), metadata["file_block_start"].alias("start")
    ).alias("_split")
    staged_df = stage(
        df.select(split, F.monotonically_increasing_id().alias("_read_no"), "*")
    )
    split_stats = staged_df.groupBy("_split").agg(
        F.count("*").alias("rows"), F.min("_read_no").alias("first")
    )
    # One row per split, which is no more than Spark itself holds to plan the scan.
    offsets = stage(
        split_stats.selectExpr(
            "_split", "sum(rows) OVER (ORDER BY _split) - rows - first AS _shift"
        )
    )
    joined_df = staged_df.join(F.broadcast(offsets), "_split")
    return joined_df.selectExpr("_read_no + _shift AS row_id", *map(quoted, df.columns))


def _resolve_column_names(header: Sequence[str], source: SourceTable) -> list[str]:
    """Trim column names and map variants such as ``MonthlyCharges`` and legacy names to the declared names."""
    declared_names = {_normalize_name(name): name for name in source.columns}
    names = [name.strip() for name in header]
    for resolve in (
        lambda name: declared_names.get(_normalize_name(name)),
        source.renamed.get,
    ):
        for index, name in enumerate(names):
            resolved_name = resolve(name)
            if resolved_name and resolved_name not in names:
                names[index] = resolved_name
    return names


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()


def _cast_expr(df: DataFrame, name: str, sql_type: str) -> str:
    """Build SQL that casts a column to its declared type, yielding null for a missing column or invalid value."""
    if name not in df.columns:
        return f"cast(NULL AS {sql_type})"
    if sql_type not in ("int", "double"):
        return f"try_cast({name} AS {sql_type})"
    number = parse_number(df, name)
    return (
        number
        if sql_type == "double"
        else f"if({number} % 1 = 0, try_cast({number} AS int), NULL)"
    )
