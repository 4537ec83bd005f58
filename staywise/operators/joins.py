"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.operators.key_filter import split_by_bloom_filter
from staywise.sources.scratch import stage_and_measure

MAX_BROADCAST_BYTES = 8 * 2**20
ROWS_PER_SALT = 20_000

# Any key beyond this limit holds at most 1/10,000 of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id_sql: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    sparse: bool = False,
) -> DataFrame:
    """Join a lookup table, using a broadcast join if its measured size is small and a salted join otherwise.

    Set ``sparse`` if rows are wide and few match. A Bloom filter then keeps most unmatched rows out of the shuffle.
    """
    lookup_df, size_bytes = stage_and_measure(lookup_df)
    if size_bytes <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    if not sparse:
        return salted_join(df, [lookup_df], join_keys, row_id_sql, how)
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, F.struct(*join_keys), lookup_df.select(F.struct(*join_keys))
    )
    return salted_join(candidates_df, [lookup_df], join_keys, row_id_sql, how).union(
        unmatched_df.join(lookup_df.limit(0), list(join_keys), how)
    )


def salted_join(
    df: DataFrame,
    lookup_dfs: Sequence[DataFrame],
    join_keys: Sequence[str],
    row_id_sql: str,
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join each lookup in turn, salting hot keys to distribute their rows across as many tasks as needed.

    The salt is a hash of ``row_id_sql``, so it is deterministic across task retries. Only lookup rows
    for hot keys are replicated. Adaptive query execution cannot handle this skew when a lookup is an
    aggregation, because it only splits joins where both sides come directly from a shuffle.
    """
    salt_counts_df = df.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = (
        salt_counts_df.filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    join_columns = list(join_keys)
    if hot_keys.num_rows:
        hot_keys_df = df.sparkSession.createDataFrame(hot_keys).select(
            F.struct(*join_keys).alias("_hot_key"), "_salts"
        )

        def add_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
            # Compare keys as structs for a null-safe join, since null can itself be a hot key.
            with_salt_counts_df = input_df.join(
                F.broadcast(hot_keys_df),
                F.struct(*join_keys) == F.col("_hot_key"),
                "left",
            ).fillna(1, ["_salts"])
            return with_salt_counts_df.withColumn("_salt", F.expr(salt_sql)).drop(
                "_hot_key", "_salts"
            )

        df = add_salt(df, f"pmod(xxhash64({row_id_sql}), _salts)")
        lookup_dfs = [
            add_salt(lookup_df, "explode(sequence(0, _salts - 1))")
            for lookup_df in lookup_dfs
        ]
        join_columns.append("_salt")
    for lookup_df in lookup_dfs:
        df = df.join(lookup_df, join_columns, how)
    return df.drop("_salt")
