"""Exact order statistics and quantiles without sorting or shuffling the values.

Spark's exact ``percentile`` collects every distinct value in one task. Here a quantile sketch brackets
each target position, shrinking the bracket about a hundredfold per pass, and a final pass
counts the few remaining distinct values. A billion values take four scans.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.literals import array_literal, double_array

K = TypeVar("K", bound=Hashable)

MAX_COLLECTED_VALUES = 20_000
# A single task merges all partial sketches, so the task count must not grow with the table.
MAX_SKETCHING_TASKS = 10_000

_SKETCH_QUANTILE_COUNT = 500
_SKETCH_ACCURACY = 4 * _SKETCH_QUANTILE_COUNT


class OrderStatistics(NamedTuple):
    """A column's non-null count and its values at the requested zero-based positions in ascending order."""

    count: int
    at: dict[int, float]


class _Bracket(NamedTuple):
    """A closed interval of one column's values. A bound of None means unbounded on that side."""

    column_no: int
    low: float | None
    high: float | None
    most_inside: int


def compute_order_statistics(
    df: DataFrame,
    columns: Mapping[K, str],
    get_positions: Callable[[int], Iterable[int]],
    max_collected: int = MAX_COLLECTED_VALUES,
) -> dict[K, OrderStatistics]:
    """Find each column's non-null values at the sorted positions returned by ``get_positions(count)``.

    The columns are SQL expressions, either all finite doubles or all integers. Each pass covers all columns.
    """
    if not columns:
        return {}
    unpivot_expr = (
        f"posexplode(array({', '.join(columns.values())})) AS (column_no, value)"
    )
    values = df.coalesce(MAX_SKETCHING_TASKS).selectExpr(unpivot_expr).dropna()

    counts = [0] * len(columns)
    target_brackets: dict[tuple[int, int], _Bracket] = {}
    for column_no, count, quantiles in (
        values.groupBy("column_no").agg(*_sketch_aggregates("value")).collect()
    ):
        counts[column_no] = count
        for position in get_positions(count):
            target_brackets[column_no, position] = _narrow_bracket(
                _Bracket(column_no, None, None, count), position, count, quantiles
            )

    while oversized := {
        target: bracket
        for target, bracket in target_brackets.items()
        if bracket.most_inside > max_collected
    }:
        target_brackets.update(_narrow_brackets(values, oversized))

    exact_values = _collect_exact_values(values, target_brackets)
    return {
        key: OrderStatistics(
            counts[column_no],
            {
                pos: value
                for (index, pos), value in exact_values.items()
                if index == column_no
            },
        )
        for column_no, key in enumerate(columns)
    }


def compute_exact_quantiles(
    df: DataFrame, columns: Mapping[K, str], fractions: Sequence[float]
) -> dict[K, list[float]]:
    """Compute linearly interpolated quantiles for each column, omitting columns with no non-null values."""

    def get_fractional_positions(count: int) -> list[Fraction]:
        return [Fraction(str(fraction)) * (count - 1) for fraction in fractions]

    def get_adjacent_positions(count: int) -> set[int]:
        return {
            round_fn(position)
            for position in get_fractional_positions(count)
            for round_fn in (math.floor, math.ceil)
        }

    def interpolate(values: Mapping[int, float], position: Fraction) -> float:
        lower = Fraction(values[math.floor(position)])
        upper = Fraction(values[math.ceil(position)])
        return float(lower + (upper - lower) * (position % 1))

    return {
        key: [
            interpolate(stats.at, position)
            for position in get_fractional_positions(stats.count)
        ]
        for key, stats in compute_order_statistics(
            df, columns, get_adjacent_positions
        ).items()
        if stats.count
    }


def _sketch_aggregates(value_expr: str) -> tuple[Column, Column]:
    fractions = double_array(
        i / _SKETCH_QUANTILE_COUNT for i in range(_SKETCH_QUANTILE_COUNT + 1)
    )
    return F.count(F.expr(value_expr)), F.percentile_approx(
        F.expr(value_expr), fractions, _SKETCH_ACCURACY
    )


def _narrow_bracket(
    bracket: _Bracket, position: int, count: int, quantiles: Sequence[float]
) -> _Bracket:
    """Narrow a bracket to the quantiles around a position among ``count`` values, allowing for sketch error."""
    low_index = (position - 2) * _SKETCH_QUANTILE_COUNT // count - 1
    high_index = (position + 3) * _SKETCH_QUANTILE_COUNT // count + 2
    return _Bracket(
        bracket.column_no,
        quantiles[low_index] if low_index > 0 else bracket.low,
        quantiles[high_index] if high_index < _SKETCH_QUANTILE_COUNT else bracket.high,
        (high_index - low_index + 1) * count // _SKETCH_QUANTILE_COUNT + 2,
    )


def _join_brackets(values: DataFrame, brackets: Sequence[_Bracket]) -> DataFrame:
    """Join each value to its column's brackets, dropping pairs where it exceeds the upper bound."""
    value_type = values.schema["value"].dataType.simpleString()
    brackets_by_column = [
        [] for _ in range(max(bracket.column_no for bracket in brackets) + 1)
    ]
    for bracket_no, bracket in enumerate(brackets):
        brackets_by_column[bracket.column_no].append(
            {"bracket_no": bracket_no, "low": bracket.low, "high": bracket.high}
        )
    lookup = array_literal(
        brackets_by_column,
        f"array<struct<bracket_no:int,low:{value_type},high:{value_type}>>",
    )
    joined = values.select("value", F.inline(F.get(lookup, "column_no")))
    return joined.filter("high IS NULL OR value <= high")


def _narrow_brackets(
    values: DataFrame, target_brackets: Mapping[tuple[int, int], _Bracket]
) -> dict:
    """Narrow all brackets in one pass by sketching the values strictly inside each."""
    brackets = list(set(target_brackets.values()))
    interior_value = "if(value <= low OR value = high, NULL, value)"
    summary = _join_brackets(values, brackets).groupBy("bracket_no")
    summary = summary.agg(
        F.expr("count_if(value <= low)"), *_sketch_aggregates(interior_value)
    )
    sketches = {
        brackets[bracket_no]: sketch for bracket_no, *sketch in summary.collect()
    }

    narrowed = {}
    for (column_no, position), bracket in target_brackets.items():
        offset, count, quantiles = sketches[bracket]
        if offset <= position < offset + count:
            narrowed[column_no, position] = _narrow_bracket(
                bracket, position - offset, count, quantiles
            )
        else:
            bound = bracket.low if position < offset else bracket.high
            narrowed[column_no, position] = _Bracket(column_no, bound, bound, 0)
    return narrowed


def _collect_exact_values(
    values: DataFrame, target_brackets: Mapping[tuple[int, int], _Bracket]
) -> dict:
    """Resolve each target from its bracket's value counts, skipping the scan if every bracket is a single value."""
    if all(
        bracket.low is not None and bracket.low == bracket.high
        for bracket in target_brackets.values()
    ):
        return {target: bracket.low for target, bracket in target_brackets.items()}
    brackets = list(set(target_brackets.values()))
    # Group all values below the bracket under a single null key.
    value_counts = (
        _join_brackets(values, brackets)
        .groupBy("bracket_no", F.expr("if(value < low, NULL, value)"))
        .count()
    )
    counts = defaultdict(dict)
    for bracket_no, value, count in value_counts.collect():
        counts[brackets[bracket_no]][value] = count
    return {
        target: _value_at(counts[bracket], target[1])
        for target, bracket in target_brackets.items()
    }


def _value_at(counts: Mapping[float | None, int], position: int) -> float:
    offset = counts.get(None, 0)
    for value in sorted(counts.keys() - {None}):
        if offset <= position < offset + counts[value]:
            return value
        offset += counts[value]
    raise RuntimeError(
        "The rows changed between two passes over them; stage the input first"
    )
