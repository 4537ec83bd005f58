"""Ranks and running sums within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.functions.literals import to_aliased_columns, quoted
from staywise.sources.scratch import checkpoint

# Size of the ID range that monotonically_increasing_id() reserves for each partition.
_PARTITION_ID_STRIDE = 2**33


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str] = (),
    piece_rows: int = _PARTITION_ID_STRIDE,
) -> DataFrame:
    """Add a 1-based ``position``, ``group_size``, and ``running_x`` and ``total_x`` for each x in ``sum_cols``.

    A plain window would process a whole group in one task. Instead, rows are range-partitioned, sorted and split
    into one chunk per group and partition, or smaller chunks if limited by ``piece_rows``. Each chunk is
    summed independently, and only the chunk totals pass through a window over the whole group.
    ``order_by`` must be unique within a group, so that a skewed group can spread across as many tasks as needed.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    # Range boundaries are sampled, so checkpoint the row IDs to keep them consistent across both branches.
    sorted_df = checkpoint(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _seq")
    )
    # A struct join key also matches when a grouping column is null.
    sorted_df = sorted_df.withColumn(
        "_piece", F.struct(F.expr(f"_seq div {piece_rows:d} AS _no"), *by)
    )

    chunk_totals = sorted_df.groupBy("_piece").agg(
        *to_aliased_columns(
            {
                "_first": "min(_seq)",
                "_rows": "count(*)",
                **{name: f"sum({name})" for name in sum_cols},
            }
        )
    )
    partition_clause = (
        f"PARTITION BY {', '.join(f'_piece.{name}' for name in by)}" if by else ""
    )
    preceding_window = f"OVER ({partition_clause} ORDER BY _piece._no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    group_window = f"OVER ({partition_clause} ORDER BY _piece._no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    offsets = chunk_totals.selectExpr(
        "_piece",
        f"coalesce(sum(_rows) {preceding_window}, 0) - _first + 1 AS _shift",
        f"sum(_rows) {group_window} AS group_size",
        *[
            f"coalesce(sum({name}) {preceding_window}, 0) AS _before_{name}"
            for name in sum_cols
        ],
        *[f"sum({name}) {group_window} AS total_{name}" for name in sum_cols],
    )

    running_window = "OVER (PARTITION BY _piece ORDER BY _seq ROWS UNBOUNDED PRECEDING)"
    return sorted_df.join(offsets, "_piece").selectExpr(
        *map(quoted, df.columns),
        "_seq + _shift AS position",
        "group_size",
        *[
            f"_before_{name} + sum({name}) {running_window} AS running_{name}"
            for name in sum_cols
        ],
        *[f"total_{name}" for name in sum_cols],
    )


def count_preceding_rows(df: DataFrame, key: str) -> DataFrame:
    """Return each distinct key with ``rows_before``, the number of rows that have a smaller key."""
    key_counts = with_running_totals(df.groupBy(key).count(), [], [key], ["count"])
    return key_counts.selectExpr(key, "running_count - count AS rows_before")


def summary_rank(*order_by: Column | str) -> Column:
    """Return a 1-based global rank. Use only on small summaries (per feature, term or model), never per customer."""
    return F.row_number().over(Window.orderBy(*order_by))


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to 12 decimals so that floating-point summation order cannot break a tie."""
    return F.round(score, 12)
