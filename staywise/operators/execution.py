"""Helpers that tune Spark execution without changing results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition across all cores before a step that is more expensive than its input size suggests."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *partition_keys)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Skip the shuffle if it has enough partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for an expression that uses it repeatedly or inside a per-element lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_column_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column behind an optimization barrier by exploding a single-element array.

    This stops predicate pushdown from recomputing the column in later filters. It also puts its generated
    code in a separate method, rather than growing one until it is too large for the JVM to compile.
    """
    return df.withColumn(name, F.explode(F.array(value)))
