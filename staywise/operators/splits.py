"""Reproducible train/test splits, cross-validation folds, sampling and class weights.

Randomness comes from a seeded hash of ``row_id``, so results are independent of row order and
partitioning, and are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.operators.quantiles import compute_order_statistics

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5


def random_sort_key(salt: str, seed: int) -> str:
    """Return SQL for a pseudo-random sort key. xxHash64 is one-to-one on 64-bit integers, so there are no ties."""
    return f"xxhash64('{salt}:{seed:d}', bigint(row_id))"


def with_folds(
    rows: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED, label: str = "label"
) -> DataFrame:
    """Add a random, zero-based, stratified ``fold`` column. Within each class, fold sizes differ by at most one."""
    fold = _stratified_bucket(
        rows,
        label,
        random_sort_key("folds", seed),
        lambda size: _even_split_boundaries(0, size, folds),
    )
    return rows.withColumn("fold", fold)


def with_split(
    rows: DataFrame,
    test_share: float = TEST_FRACTION,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    label: str = "label",
) -> DataFrame:
    """Add a stratified ``data_split``: 'test' for exactly ``test_share`` of each class (rounded), else 'train'.

    Training rows also get a stratified ``fold``, computed in the same passes. It is null for test rows.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")

    def get_boundaries(size: int) -> list[int]:
        test_count = round(test_share * size)
        return [test_count, *_even_split_boundaries(test_count, size, folds)]

    bucketed_df = rows.withColumn(
        "fold",
        _stratified_bucket(rows, label, random_sort_key("split", seed), get_boundaries)
        - 1,
    )
    split_df = bucketed_df.withColumn(
        "data_split", F.expr("if(fold < 0, 'test', 'train')")
    )
    return split_df.withColumn("fold", F.expr("nullif(fold, -1)"))


def sample_exactly(rows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows uniformly, or return all if there are fewer. Each task keeps only its local top-k rows."""
    return rows.orderBy(F.expr(random_sort_key("sample", seed))).limit(size)


def filter_to_holdout(rows: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Return the rows whose ``row_id`` is in the holdout set."""
    return rows.join(holdout_df.select("row_id"), "row_id", "left_semi")


def exclude_holdout(rows: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Return the rows whose ``row_id`` is not in the holdout set."""
    return rows.join(holdout_df.select("row_id"), "row_id", "left_anti")


def with_saved_split(rows: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Add ``data_split``: 'test' for rows in the holdout set, else 'train'."""
    test_ids_df = holdout_df.select("row_id", F.lit("test").alias("data_split"))
    return rows.join(test_ids_df, "row_id", "left").withColumn(
        "data_split", F.coalesce("data_split", F.lit("train"))
    )


def compute_balanced_weights(class_counts: Mapping[int, int]) -> tuple[float, float]:
    """Return weights for labels 0 and 1 that give each non-empty class equal total weight and average 1 per row."""
    counts = [class_counts.get(label, 0) for label in (0, 1)]
    num_classes = sum(count > 0 for count in counts)
    negative_weight, positive_weight = (
        sum(counts) / (num_classes * count) if count else 0.0 for count in counts
    )
    return negative_weight, positive_weight


def class_weight(weights: tuple[float, float], label: str = "label") -> Column:
    """Return each row's class weight, given the weights for labels 0 and 1."""
    return F.when(F.col(label) == 1, weights[1]).otherwise(weights[0])


def with_class_weights(rows: DataFrame, label: str = "label") -> DataFrame:
    """Add a ``class_weight`` column that balances labels 0 and 1."""
    negatives, positives = rows.agg(
        F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1)
    ).first()
    return rows.withColumn(
        "class_weight",
        class_weight(compute_balanced_weights({0: negatives, 1: positives}), label),
    )


def _even_split_boundaries(start: int, end: int, num_splits: int) -> list[int]:
    """Divide the range from ``start`` to ``end`` evenly and return the start of each split after the first."""
    if num_splits < 1:
        raise ValueError(f"There must be at least one fold, not {num_splits}")
    return [
        start + -(-index * (end - start) // num_splits)
        for index in range(1, num_splits)
    ]


def _stratified_bucket(
    rows: DataFrame,
    label: str,
    sort_key: str,
    get_boundaries: Callable[[int], list[int]],
) -> Column:
    """Return each row's bucket index within its class, ordering by ``sort_key`` and splitting at ``get_boundaries(size)``.

    Only the sort keys at the boundaries are looked up, which avoids shuffling the rows.
    """

    def get_valid_boundaries(size: int) -> list[int]:
        return [rank for rank in get_boundaries(size) if rank < size]

    class_stats = compute_order_statistics(
        rows,
        {value: f"if({label} = {value}, {sort_key}, NULL)" for value in (0, 1)},
        get_valid_boundaries,
    )
    negative_sql, positive_sql = (
        " + ".join(
            [
                "0",
                *(
                    f"int({sort_key} >= {stats.at[rank]}L)"
                    for rank in get_valid_boundaries(stats.count)
                ),
            ]
        )
        for stats in class_stats.values()
    )
    return F.expr(f"if({label} = 1, {positive_sql}, {negative_sql})")
