"""A Bloom filter on join keys that keeps unmatched rows out of a join's shuffle.

At ten bits per key, the filter can be broadcast even when the table itself is far too large. It is stored as a
table of Spark's 4 kB bitmaps, with all bits for a given key in the same bitmap (a blocked Bloom filter).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.operators.execution import unique_column_name

MAX_FILTER_BYTES = 64 * 2**20

_BITS_PER_KEY = 10
# With fewer bits per key, most unmatched rows would pass the filter as false positives.
_MIN_BITS_PER_KEY = 2
_NUM_HASHES = 3
_BIT_INDEX_WIDTH = 15
_BITMAP_BITS = 2**_BIT_INDEX_WIDTH


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the single-column ``keys_df`` and definite non-matches.

    Each row appears in exactly one output. The false positive rate is about 2% and rises once the filter reaches
    ``max_bytes``. If there are too many keys for the filter to help, the second output is empty. Each output scans
    ``df`` separately, and neither shuffles it.
    """
    (probe_type,), (build_type,) = (
        [dtype for _, dtype in side_df.dtypes] for side_df in (df.select(key), keys_df)
    )
    if probe_type != build_type:
        raise ValueError(
            f"Keys of the types {probe_type} and {build_type} do not hash alike"
        )
    num_keys = keys_df.count()
    max_bitmaps = 8 * max_bytes // _BITMAP_BITS
    if num_keys * _MIN_BITS_PER_KEY >= max_bitmaps * _BITMAP_BITS:
        return df, df.limit(0)
    num_bitmaps = min(
        math.ceil((num_keys + 1) * _BITS_PER_KEY / _BITMAP_BITS), max_bitmaps
    )
    hash_col, bitmap_index_col, bitmap_col = (
        unique_column_name(df, name) for name in ("_key_hash", "_bitmap_no", "_bitmap")
    )
    bitmap_index = F.pmod(F.xxhash64(hash_col), F.lit(num_bitmaps))
    bit_positions = [
        F.shiftright(hash_col, _BIT_INDEX_WIDTH * hash_index).bitwiseAND(
            _BITMAP_BITS - 1
        )
        for hash_index in range(_NUM_HASHES)
    ]

    # Repartition the hashes before aggregating; otherwise every task would shuffle a copy of nearly the whole filter.
    hashes_df = (
        keys_df.select(F.xxhash64(keys_df[0]).alias(hash_col))
        .withColumn(bitmap_index_col, bitmap_index)
        .repartition(bitmap_index_col)
    )
    bits_df = hashes_df.select(
        bitmap_index_col, F.explode(F.array(*bit_positions)).alias("place")
    )
    bitmaps_df = bits_df.groupBy(bitmap_index_col).agg(
        F.bitmap_construct_agg("place").alias(bitmap_col)
    )

    probed_df = df.withColumn(hash_col, F.xxhash64(key)).join(
        F.broadcast(bitmaps_df), bitmap_index == F.col(bitmap_index_col), "left"
    )
    may_match = sum(
        _get_bit(F.col(bitmap_col), position) for position in bit_positions
    ).eqNullSafe(_NUM_HASHES)
    temp_columns = hash_col, bitmap_index_col, bitmap_col
    return probed_df.filter(may_match).drop(*temp_columns), probed_df.filter(
        ~may_match
    ).drop(*temp_columns)


def _get_bit(bitmap: Column, position: Column) -> Column:
    byte = F.substr(bitmap, F.shiftright(position, 3).cast("int") + 1, F.lit(1))
    return F.bit_get(
        F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")
    )
