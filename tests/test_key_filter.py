"""Tests that the Bloom filter has no false negatives and excludes nearly all unmatched rows from a join's shuffle."""

import pytest
from pyspark.sql import functions as F

from staywise.operators.joins import lookup_join
from staywise.operators.key_filter import split_by_bloom_filter
from staywise.operators.requests import deduplicate_requests
from staywise.sources.tables import create_small_dataframe
from tests.helpers import LARGE_DATA_CONF, assert_tables_equal, settings, to_pandas

SINGLE_BITMAP_SIZE = 4096


def collect_ids(dfs):
    return [list(to_pandas(df, "id")["id"]) for df in dfs]


@pytest.mark.parametrize(
    ("max_bytes", "most_let_through"), [(2**20, 0.03), (2 * SINGLE_BITMAP_SIZE, 0.3)]
)
def test_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_bytes, most_let_through
):
    keys_df = spark.range(0, 100_000, 5)
    candidate_ids, unmatched_ids = collect_ids(
        split_by_bloom_filter(spark.range(100_000), F.col("id"), keys_df, max_bytes)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(100_000))
    assert all(key % 5 for key in unmatched_ids)
    assert len(unmatched_ids) > 80_000 * (1 - most_let_through)


def test_filter_passes_all_rows_when_over_capacity_and_none_when_empty(spark):
    df = spark.range(3)
    assert collect_ids(
        split_by_bloom_filter(
            df, F.col("id"), spark.range(10, 50_000), SINGLE_BITMAP_SIZE
        )
    ) == [[0, 1, 2], []]
    assert collect_ids(split_by_bloom_filter(df, F.col("id"), spark.range(0))) == [
        [],
        [0, 1, 2],
    ]


def test_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="int and bigint"):
        split_by_bloom_filter(spark.range(3), F.col("id").cast("int"), spark.range(3))


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_sparse_join_matches_regular_join(spark, how):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 100, 7) AS key", "'mine' AS _bitmap", "1 AS _key_hash"
    )
    lookup_df = spark.range(0, 100, 7).selectExpr(
        "nullif(id, 7) AS key", "-id AS found"
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = lookup_join(
            df, lookup_df, ["key"], "id", how, max_broadcast_bytes=0, sparse=True
        )
        assert_tables_equal(
            joined_df.toArrow(), df.join(lookup_df, "key", how).toArrow()
        )


def test_removes_duplicate_and_already_processed_requests(spark):
    rows = [(key, f"payload {key}") for key in (1, 2, 2, 2, 3, 4, 4, None, None)]
    requests_df = create_small_dataframe(spark, rows, "request_id long, payload string")
    processed_df = create_small_dataframe(spark, [(3,), (4,), (5,)], "request_id long")

    def collect_payloads(df):
        assert df.columns == requests_df.columns
        return sorted(row.payload.removeprefix("payload ") for row in df.collect())

    assert collect_payloads(deduplicate_requests(requests_df)) == [
        "1",
        "2",
        "3",
        "4",
        "None",
    ]
    assert collect_payloads(deduplicate_requests(requests_df, processed_df)) == [
        "1",
        "2",
        "None",
    ]
