"""Tests that near-duplicate classes and links match brute force and that the search meets its target recall."""

import random
from collections import Counter, defaultdict
from itertools import product
from operator import itemgetter
from pathlib import Path

import numpy as np
import pytest

from staywise.llm import jobs, near_duplicates
from staywise.llm.arrays import seeded_hashes
from staywise.llm.chosen_path import ChosenPathConfig
from staywise.llm.cliques import is_near_center, find_majority_elements
from staywise.llm.components import find_component_roots
from staywise.llm.near_duplicates import drop_near_duplicates, with_duplicate_classes
from staywise.sources.scratch import StagingWorkspace
from staywise.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_words,
    generate_text,
    collect_rows,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)


def cluster_brute_force(rows, threshold=0.8):
    """Map each document ID to the minimum ID in its duplicate class and its link count."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in rows:
        words = split_words(text.lower())
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    links = {}
    for doc_id, shingles in shingle_sets.items():
        overlap_counts = Counter(
            other_id
            for shingle in shingles
            for other_id in inverted_index[shingle]
            if other_id != doc_id
        )
        links[doc_id] = [
            other_id
            for other_id, n in overlap_counts.items()
            if n / (len(shingles) + len(shingle_sets[other_id]) - n) >= threshold
        ]
    class_ids = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in class_ids:
                class_ids[doc_id] = root_id
                stack += links[doc_id]
    return {doc_id: (class_ids[doc_id], len(links[doc_id])) for doc_id in shingle_sets}


def assert_matches_brute_force(actual, rows, threshold=0.8):
    expected, actual = cluster_brute_force(rows, threshold), actual.collect()
    class_sizes = Counter(class_id for class_id, _ in expected.values())
    assert {row.doc_id: (row.class_id, row.n_links) for row in actual} == expected
    assert all(
        (row.class_size, row.is_duplicate)
        == (class_sizes[row.class_id], row.doc_id != row.class_id)
        for row in actual
    )


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_job_matches_brute_force(spark, sample_data, threshold):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_data)]
    assert_matches_brute_force(
        jobs.near_duplicate_classes(spark, sample_data, threshold), rows, threshold
    )


def test_dense_sparse_and_chained_clusters_match_brute_force_with_small_buckets(spark):
    rng = random.Random(0)
    base_text = generate_text("base", 150)
    nine_shingle_text = generate_text("nine shingles", 13)
    texts = [
        replace_words(base_text, rng.sample(range(150), rng.randint(0, 3)), seed)
        for seed in range(120)
    ]
    texts += [
        f"{generate_text('template', 70)} {generate_text(seed, rng.randint(5, 40))}"
        for seed in range(120)
    ]
    texts += [
        " ".join(LONG_TEXT.split()[start : start + 100]) for start in range(0, 320, 8)
    ]
    texts += [base_text.upper()] * 150 + [
        nine_shingle_text,
        replace_words(nine_shingle_text, {12}),
        replace_words(nine_shingle_text, {0, 1}),
        "so short",
        "So  short",
        "so",
    ]
    rng.shuffle(texts)
    result_df = with_duplicate_classes(
        create_corpus_df(spark, enumerate(texts)),
        ChosenPathConfig(recall=0.99999, bucket_limit=16),
    )
    assert_matches_brute_force(result_df, list(enumerate(texts)))


def test_adjacent_cliques_with_outliers_match_brute_force(spark):
    rng = random.Random(1)
    base_text = generate_text("base", 400)
    variant_text = replace_words(base_text, range(0, 400, 57), "sibling")

    def generate_near_duplicates(text, n_edits, count):
        return [
            replace_words(text, rng.sample(range(400), n_edits), rng.random())
            for _ in range(count)
        ]

    texts = (
        generate_near_duplicates(base_text, 1, 150)
        + generate_near_duplicates(variant_text, 1, 100)
        + generate_near_duplicates(base_text, 8, 30)
        + generate_near_duplicates(base_text, 2, 5) * 7
    )
    rng.shuffle(texts)
    result_df = with_duplicate_classes(
        create_corpus_df(spark, enumerate(texts)),
        ChosenPathConfig(recall=1 - 1e-7, bucket_limit=32),
    )
    assert_matches_brute_force(result_df, list(enumerate(texts)))


def test_large_clique_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    base_text = generate_text("base", 300)
    compare_blocks = near_duplicates._compare_blocks
    comparison_counts = []

    def compare_blocks_spy(members_df, *args):
        comparison_counts.append(
            members_df.selectExpr("inline(seats)").groupBy().sum("reach").first()[0]
        )
        return compare_blocks(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare_blocks", compare_blocks_spy)
    clique_df = create_corpus_df(
        spark,
        [
            (doc_id, replace_words(base_text, {doc_id % 300}, doc_id))
            for doc_id in range(2_000)
        ],
    )
    assert with_duplicate_classes(clique_df).groupBy(
        "class_id", "n_links"
    ).count().collect() == [(0, 1_999, 2_000)]
    assert comparison_counts == [0]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_sets_near_same_center_meet_threshold_with_disjoint_edits(threshold):
    center = np.arange(90)
    edits = product(range(30), range(50))
    near_center_edits = [
        (removed, added)
        for removed, added in edits
        if is_near_center(np.arange(removed, 90 + added), center, threshold)
    ]
    assert bool(near_center_edits) == (threshold < 1)
    for (removed, added), (other_removed, other_added) in product(
        near_center_edits, near_center_edits
    ):
        assert (90 - removed - other_removed) / (90 + added + other_added) >= threshold


def test_disjoint_sets_are_not_near_their_center():
    sets = np.split(np.arange(30), 3)
    assert not any(
        is_near_center(elements, find_majority_elements(sets), 0.8) for elements in sets
    )


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.9), (0.8, 0.999), (0.5, 0.9)])
def test_path_collision_rate_at_threshold_meets_target_recall(threshold, recall):
    collisions = []
    n_exclusive = round(100 - 100 * threshold)
    for seed in range(400):
        config = ChosenPathConfig(threshold, recall, seed=seed)
        tokens = seeded_hashes(999 + seed, 200)
        signatures = np.frombuffer(
            b"".join(config.signatures([tokens[n_exclusive:], tokens[:-n_exclusive]])),
            "<u2",
        ).reshape(2, -1)
        roots = seeded_hashes(seed + 1, config.runs_for(2))
        set_indices = np.repeat([0, 1], len(roots))
        paths = np.tile(roots, 2)
        for _ in range(2):
            set_indices, paths = config.descend(signatures, set_indices, paths)
        collisions.append(
            bool(set(paths[set_indices == 0]) & set(paths[set_indices == 1]))
        )
    assert np.mean(collisions) >= recall - 3 * np.sqrt(
        recall * (1 - recall) / len(collisions)
    )


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (50, replace_words(LONG_TEXT, {5, 150_000})),
        (None, generate_text("one", 70)),
        (101, "X"),
    ]
    documents_df = add_conflicting_columns(
        create_corpus_df(spark, rows), "class_id", "key", "_class", "row", "set"
    )
    actual = {
        (row["doc_id"], row["text"]): row
        for row in collect_rows(with_duplicate_classes(documents_df))
    }
    get_class_fields = itemgetter("class_id", "n_links", "is_duplicate")
    assert {
        key: get_class_fields(row) for key, row in actual.items() if row["n_links"]
    } == {
        rows[-3]: (50, 1, False),
        (100, LONG_TEXT): (50, 1, True),
        (101, generate_text("one", 70)): (101, 1, False),
        rows[-2]: (101, 1, True),
        (3, "x"): (3, 1, False),
        rows[-1]: (3, 1, True),
        (102, generate_text("twice", 70)): (102, 1, False),
    }
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = Counter(key for key, row in actual.items() if not row["is_duplicate"])
    assert (
        Counter(
            (row["doc_id"], row["text"])
            for row in collect_rows(deduplicated_df.filter("class_id = 'mine'"))
        )
        == expected
    )


def test_empty_corpus_returns_no_rows(spark):
    assert with_duplicate_classes(create_corpus_df(spark, [])).count() == 0


def test_shuffled_chain_resolves_to_one_root_and_workspace_is_cleaned_up(spark):
    nodes = random.Random(0).sample(range(24), 24)
    edges = [sorted(pair, reverse=True) for pair in zip(nodes, nodes[1:])] + [
        (101, 100)
    ]
    with StagingWorkspace(spark) as workspace:
        roots_df = find_component_roots(
            create_small_dataframe(spark, edges, "node long, root long"), workspace
        )
        assert dict(roots_df.collect()) == {**dict.fromkeys(range(1, 24), 0), 101: 100}
        staged_path = Path(roots_df.inputFiles()[0].removeprefix("file:"))
        assert staged_path.exists()
    assert not staged_path.exists()
