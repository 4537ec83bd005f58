"""Tests that ranks, quantiles and joins remain exact and keep partitions balanced under key skew."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staywise.operators.joins import lookup_join, salted_join
from staywise.operators.quantiles import (
    compute_exact_quantiles,
    compute_order_statistics,
)
from staywise.operators.ranking import with_running_totals
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_tables_equal,
    largest_partition_share,
    get_physical_plan,
    settings,
    to_pandas,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows share a key, a third have a null key and 40% of scores are tied."""
    return spark.range(6000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 6 < 3 THEN 'hot' WHEN id % 6 = 3 THEN string(id % 50) END AS key",
        "if(id % 5 < 2, 0.25D, pmod(xxhash64(id), 1000) / 1000) AS score",
    )


@pytest.fixture(scope="module")
def per_key(skewed):
    return skewed.where("key != '3'").groupBy("key").agg(F.max("id").alias("last_id"))


def test_running_totals_match_pandas(skewed):
    actual = to_pandas(
        with_running_totals(
            skewed, ["key"], [F.desc("score"), "id"], ["score"], piece_rows=37
        ),
        "id",
    )
    sorted_pdf = to_pandas(skewed, "id").sort_values(
        ["score", "id"], ascending=[False, True]
    )
    groups = sorted_pdf.groupby("key", dropna=False)["score"]
    expected = {
        "position": groups.cumcount() + 1,
        "group_size": groups.transform("size"),
        "running_score": groups.cumsum(),
        "total_score": groups.transform("sum"),
    }
    pd.testing.assert_frame_equal(
        actual[list(expected)], pd.DataFrame(expected).sort_index()
    )


def test_ranking_distributes_single_group_across_partitions(spark, skewed):
    with settings(spark, LARGE_DATA_CONF):
        ranked_df = with_running_totals(
            skewed, [], [F.desc("score"), "id"], ["score"], piece_rows=50
        )
        assert largest_partition_share(ranked_df) < 0.25


def test_order_statistics_are_exact_over_multiple_passes(spark):
    columns = {
        "smooth": "sin(id)",
        "tied": "if(id % 3 = 0, 0.5D, cos(id))",
        "steep": "pow(1.01D, id % 60000)",
        "sparse": "if(id % 1000 = 0, double(-id), NULL)",
    }
    df = spark.range(120_000, numPartitions=4)
    actual = compute_order_statistics(
        df,
        columns,
        lambda count: [0, count // 3, count * 3 // 5, count - 1],
        max_collected=20,
    )
    for name, sql in columns.items():
        values = np.sort(to_pandas(df.selectExpr(f"{sql} AS value")).value.dropna())
        assert actual[name].count == len(values)
        assert actual[name].at == {
            position: values[position] for position in actual[name].at
        }


@pytest.mark.parametrize("size", [1, 2, 7, 1001])
def test_quantile_interpolation_matches_numpy(spark, size):
    probabilities = [0, 0.02, 0.5, 0.75, 1]
    columns = {"squares": "double(id * id)", "constant": "3D", "absent": "double(NULL)"}
    assert compute_exact_quantiles(spark.range(size), columns, probabilities) == {
        "squares": pytest.approx(np.quantile(np.arange(size) ** 2, probabilities)),
        "constant": [3.0] * len(probabilities),
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_regular_join(skewed, per_key, how):
    salted_df = salted_join(skewed, [per_key], ["key"], "id", how, rows_per_salt=25)
    assert_tables_equal(salted_df.toArrow(), skewed.join(per_key, "key", how).toArrow())


def test_salted_join_distributes_hot_and_null_keys(spark, skewed, per_key):
    with settings(spark, LARGE_DATA_CONF):
        assert largest_partition_share(skewed.join(per_key, "key", "left")) >= 0.5
        assert (
            largest_partition_share(
                salted_join(skewed, [per_key], ["key"], "id", rows_per_salt=25)
            )
            < 0.25
        )


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed, per_key):
    with settings(spark, LARGE_DATA_CONF):
        broadcast_join_df = lookup_join(skewed, per_key, ["key"], "id")
        shuffle_join_df = lookup_join(
            skewed, per_key, ["key"], "id", max_broadcast_bytes=10
        )
        assert "Broadcast" in get_physical_plan(broadcast_join_df)
        assert "Broadcast" not in get_physical_plan(shuffle_join_df)
        assert_tables_equal(broadcast_join_df.toArrow(), shuffle_join_df.toArrow())
