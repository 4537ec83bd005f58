"""Tests that compact windows cover every passage's MinHash and that substring deduplication matches brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from staywise.llm import jobs, substring_dedup
from staywise.llm.compact_windows import build_compact_windows, compare_aligned
from staywise.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_repeats,
    with_deduplicated_text,
)
from tests.helpers import LARGE_DATA_CONF, settings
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

PASSAGE = generate_text("passage", 80)


def find_exact_duplicate_positions(rows, width):
    """Map each document ID to the word positions in passages that also occur verbatim in a lower-ID document."""
    first_doc_ids, positions = {}, defaultdict(set)
    for doc_id, text in sorted(rows):
        words = split_words(text.lower())
        for start in range(len(words) - width + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + width]), doc_id)
                < doc_id
            ):
                positions[doc_id].update(range(start, start + width))
    return positions


def find_near_duplicate_passages(rows):
    """Return (doc_id, start) for each passage with a near duplicate in a lower-ID document.

    A match requires a Jaccard similarity of at least 0.8 and the same first and last shingles.
    """
    passages_by_endpoints = defaultdict(list)
    duplicates = set()
    for doc_id, text in sorted(rows):
        words = split_words(text)
        shingles = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        for start in range(len(words) - 49):
            shingle_set, candidates = (
                set(shingles[start : start + 46]),
                passages_by_endpoints[shingles[start], shingles[start + 45]],
            )
            if any(
                source_id < doc_id
                and len(shingle_set & source_set) / len(shingle_set | source_set) >= 0.8
                for source_id, source_set in candidates
            ):
                duplicates.add((doc_id, start))
            candidates.append((doc_id, shingle_set))
    return duplicates


def get_removed_positions(row):
    return {
        position
        for span in row["repeats"]
        for position in range(span["start"], span["end"])
    }


@pytest.mark.parametrize("distinct", [4, 10**9])
def test_each_passage_belongs_to_one_window_keyed_by_its_minhash(distinct):
    hashes = np.random.default_rng(0).integers(distinct, size=3_000).astype(np.uint64)
    starts = np.array([0, 5, 20, 40, 900])
    ends = np.array([3, 15, 30, 900, 3_000])
    windows = build_compact_windows(hashes, starts, ends, width=10)
    actual = [
        (position, min_hash)
        for min_hash, first, end, *_ in zip(*windows)
        for position in range(first, end)
    ]
    positions = [
        position
        for start, end in zip(starts, ends)
        for position in range(start, end - 9)
    ]
    assert actual == [
        (position, hashes[position : position + 10].min()) for position in positions
    ]
    assert len(windows.keys) < 2.2 * len(hashes) / 11


def test_aligned_similarities_match_set_jaccard():
    tokens, other_tokens = np.random.default_rng(0).integers(12, size=(2, 300))
    similarity, is_shared = compare_aligned(tokens, other_tokens, 7)
    set_pairs = [
        (set(tokens[i : i + 7]), set(other_tokens[i : i + 7])) for i in range(300)
    ]
    assert similarity == pytest.approx(
        [len(left & right) / len(left | right) for left, right in set_pairs]
    )
    assert is_shared.tolist() == [
        token in other_tokens[max(i - 6, 0) : i + 7] for i, token in enumerate(tokens)
    ]


def test_removes_only_exact_and_near_duplicate_passages(spark):
    words = PASSAGE.split()
    passages = [
        PASSAGE,
        PASSAGE.upper().replace(" ", "\n "),
        replace_words(PASSAGE, {40}),
        " ".join([*words[:40], "inserted", *words[40:]]),
        " ".join(words[10:60]),
        " ".join(words[10:59]),
        replace_words(PASSAGE, range(0, 80, 12)),
        " ".join([generate_text("own", 60)] * 2),
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(f'a{doc_id}', 20)} {passage} {generate_text(f'b{doc_id}', 20)}",
        )
        for doc_id, passage in enumerate(passages)
    ]
    actual = collect_rows(
        with_deduplicated_text(create_corpus_df(spark, rows[::-1])).orderBy("doc_id")
    )
    spans = [[tuple(span.values()) for span in row["repeats"]] for row in actual]
    assert spans == [
        [],
        [(20, 100, 0)],
        [(20, 100, 0)],
        [(20, 101, 0)],
        [(20, 70, 0)],
        [],
        [],
        [],
    ]
    for (doc_id, text), row in zip(rows, actual):
        assert row["cut_text"] == (
            f"{generate_text(f'a{doc_id}', 20)} {generate_text(f'b{doc_id}', 20)}"
            if row["repeats"]
            else text
        )
        assert row["n_repeated_words"] == len(get_removed_positions(row))


def test_removes_all_exact_duplicates_among_shared_fragments(spark):
    rng = random.Random(0)
    fragments = [generate_text(seed, 7) for seed in range(5)] + [
        "la la la la la la",
        "la " * 15,
    ]
    rows = [(doc_id, " ".join(rng.choices(fragments, k=12))) for doc_id in range(60)]
    expected = find_exact_duplicate_positions(rows, 30)
    actual = collect_rows(
        with_deduplicated_text(
            create_corpus_df(spark, rows),
            SubstringDedupConfig(words=30, similarity=1.0),
        )
    )
    assert len(expected) > 10
    assert all(expected[row["doc_id"]] <= get_removed_positions(row) for row in actual)


def test_removes_near_duplicate_despite_earlier_partial_matches(spark):
    rows = []
    for base_id in range(0, 80, 4):
        words = generate_text(base_id, 60).split()
        fragments = (
            words[:35] + generate_text(f"a{base_id}", 60).split(),
            generate_text(f"b{base_id}", 60).split() + words[-35:],
        )
        rows += enumerate(
            map(" ".join, [*fragments, words, [*words[:30], "new", *words[31:]]]),
            base_id,
        )
    actual = collect_rows(
        with_deduplicated_text(create_corpus_df(spark, rows)).orderBy("doc_id")
    )
    expected = [
        [{"start": 0, "end": 60, "source_id": doc_id - 1}] if doc_id % 4 == 3 else []
        for doc_id, _ in rows
    ]
    assert [row["repeats"] for row in actual] == expected


@pytest.mark.parametrize("in_turns", [False, True])
def test_near_duplicates_among_frequent_lines_match_brute_force(
    spark, monkeypatch, in_turns
):
    if in_turns:
        monkeypatch.setattr("staywise.llm.substring_dedup._HOLDERS_PER_BLOCK", 1)
        monkeypatch.setattr("staywise.llm.substring_dedup._BLOCKS_IN_LAST_TURN", 0)
    rng = random.Random(0)
    lines = [generate_text(seed, 18) for seed in range(5)]
    texts = [
        replace_words(" ".join(rng.sample(lines, 4)), {rng.randrange(72)}, i)
        for i in range(300)
    ]
    rows = list(
        enumerate([*(f"{line} {generate_text(line, 40)}" for line in lines), *texts])
    )
    removed_positions = {
        row["doc_id"]: get_removed_positions(row)
        for row in collect_rows(with_deduplicated_text(create_corpus_df(spark, rows)))
    }
    expected = find_near_duplicate_passages(rows)
    missed = [
        (doc_id, start)
        for doc_id, start in expected
        if not removed_positions[doc_id] >= set(range(start, start + 50))
    ]
    assert len(expected) > 500
    # Expected recall is 98% for passages at the similarity threshold.
    assert len(missed) <= 0.02 * len(expected)


@pytest.fixture
def pair_counts(monkeypatch):
    """Record the candidate pair count per verification round, forcing the multi-round path used for large corpora."""
    counts = []
    verify_pairs = substring_dedup._verify_pairs

    def verify_pairs_spy(pairs_df, *args):
        counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(substring_dedup, "_verify_pairs", verify_pairs_spy)
    monkeypatch.setattr(substring_dedup, "_BLOCKS_IN_LAST_TURN", 0)
    return counts


def generate_prefixes(count):
    """Generate synthetic prefixes. Every fourth repeats a single word, which shrinks the nearby shingle sets."""
    return [
        " ".join(f"w{doc_id}x{position if doc_id % 4 else 0}" for position in range(30))
        for doc_id in range(count)
    ]


def test_frequent_passage_with_repetitive_prefixes_avoids_all_pairs_comparison(
    spark, pair_counts
):
    rows = [
        (doc_id, f"{prefix} {PASSAGE}")
        for doc_id, prefix in enumerate(generate_prefixes(400))
    ]
    actual = collect_rows(
        with_deduplicated_text(create_corpus_df(spark, rows)).orderBy("doc_id")
    )
    assert [row["repeats"] for row in actual] == [[]] + [
        [{"start": 30, "end": 110, "source_id": 0}]
    ] * 399
    # Each of the 100 documents with a repetitive prefix has one near-duplicate passage, resolved by one candidate block.
    assert sum(pair_counts) <= 100 * substring_dedup._HOLDERS_PER_BLOCK


def test_pipeline_removes_common_header_without_all_pairs_comparison(
    spark, pair_counts
):
    bodies = generate_prefixes(400)
    documents_df = create_corpus_df(
        spark, [(doc_id, f"{PASSAGE} {body}") for doc_id, body in enumerate(bodies)]
    )
    actual = collect_rows(
        corpus_pipeline.cut_repeated_passages(spark, documents_df, "").orderBy("doc_id")
    )
    assert [row["text"] for row in actual] == [f"{PASSAGE} {bodies[0]}", *bodies[1:]]
    assert sum(pair_counts) <= 100 * substring_dedup._HOLDERS_PER_BLOCK


def test_frequent_passage_is_salted_and_only_first_occurrence_is_kept(spark):
    rows = [
        (
            doc_id,
            (
                f"own{doc_id} {PASSAGE} end{doc_id}"
                if doc_id % 4
                else generate_text(doc_id, 60)
            ),
        )
        for doc_id in range(1_000)
    ]
    with settings(spark, LARGE_DATA_CONF):
        actual = collect_rows(
            with_deduplicated_text(create_corpus_df(spark, rows), windows_per_salt=100)
        )
    for row in actual:
        is_duplicate = row["doc_id"] % 4 and row["doc_id"] > 1
        assert row["repeats"] == (
            [{"start": 1, "end": 81, "source_id": 1}] if is_duplicate else []
        )


def test_job_removes_all_exact_duplicates_and_only_spans_similar_to_their_source(
    spark, sample_data
):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_data)}
    expected = find_exact_duplicate_positions(texts.items(), 50)
    actual = collect_rows(jobs.repeated_passages(spark, sample_data))
    assert len(actual) == len(texts)
    for row in actual:
        words, removed_positions = split_words(
            texts[row["doc_id"]]
        ), get_removed_positions(row)
        assert expected[row["doc_id"]] <= removed_positions
        assert split_words(row["cut_text"]) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        for span in row["repeats"]:
            source_text = " ".join(split_words(texts[span["source_id"]].lower()))
            leading_shingles = [
                " ".join(words[i : i + 5]).lower()
                for i in range(span["start"], span["start"] + 46)
            ]
            assert (
                span["source_id"] < row["doc_id"]
                and sum(shingle in source_text for shingle in leading_shingles) >= 36
            )


def test_preserves_edge_case_rows_and_drops_fully_duplicated_rows(spark):
    suffix = " ".join(LONG_TEXT.split()[-60:])
    documents_df = add_conflicting_columns(
        create_corpus_df(spark, EDGE_CASE_ROWS),
        "repeats",
        "cut_text",
        "row",
        "key",
        "_spans",
    )
    duplicates_df = create_corpus_df(
        spark,
        [
            (200, f"Kept: {suffix}"),
            (200, f"Kept: {suffix}"),
            (None, suffix),
            (201, LONG_TEXT),
        ],
    )
    actual = collect_rows(
        remove_repeats(
            documents_df.unionByName(duplicates_df, allowMissingColumns=True)
        )
    )
    assert actual[: len(EDGE_CASE_ROWS)] == collect_rows(documents_df)
    assert [(row["doc_id"], row["text"]) for row in actual[len(EDGE_CASE_ROWS) :]] == [
        (200, "Kept: ")
    ] * 2


def test_empty_corpus_returns_no_rows(spark):
    assert with_deduplicated_text(create_corpus_df(spark, [])).count() == 0
