"""Test that q-gram search finds every match a full alignment finds, and that leaks have the correct offsets."""

import random

import numpy as np
import pytest

from staywise.llm import jobs
from staywise.llm.decontamination import OverlapConfig, drop_contaminated, with_leaks
from staywise.llm.qgram_search import QgramIndex
from staywise.sources.tables import create_small_dataframe
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    collect_rows,
    read_sample_rows,
    add_conflicting_columns,
)

ITEM = generate_text("item", 45)
OTHER = generate_text("other item", 12)


def create_benchmark_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


def to_code_points(text):
    return np.array(list(map(ord, text)), np.uint32)


def compute_edit_distance(pattern, text, anywhere=True):
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for position, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[position] + (pattern_char != text_char),
                    prev_row[position + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def add_typos(text, count, rng):
    for _ in range(count):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "z", "z" + text[position]])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [2**21, 40])
def test_search_matches_full_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr("staywise.llm.qgram_search._HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    patterns = ["".join(rng.choices("abc", k=rng.randint(12, 50))) for _ in range(6)]
    index = QgramIndex(
        to_code_points("".join(patterns)),
        np.array(list(map(len, patterns))),
        q=4,
        error_rate=0.15,
    )
    padding = "\0" * index.barrier_width
    match_count = 0
    for _ in range(80):
        prefix_and_suffix = [
            "".join(rng.choices("abc", k=rng.randint(0, 20))) for _ in range(2)
        ]
        text = add_typos(rng.choice(patterns), rng.randint(0, 9), rng).join(
            prefix_and_suffix
        )
        padded, min_edits = padding + text + padding, {}
        for pattern_id, start, end, edits in zip(*index.search(to_code_points(padded))):
            assert (
                compute_edit_distance(
                    patterns[pattern_id], padded[start:end], anywhere=False
                )
                <= edits
            )
            min_edits[pattern_id] = min(edits, min_edits.get(pattern_id, edits))
        distances = [compute_edit_distance(pattern, text) for pattern in patterns]
        assert min_edits == {
            pattern_id: edits
            for pattern_id, edits in enumerate(distances)
            if edits <= index.budgets[pattern_id]
        }
        match_count += len(min_edits)
    assert 0 < match_count < 80, "The cases should fall on both sides of the budget"


@pytest.mark.parametrize("hits_at_once", [2**21, 40])
def test_excerpt_search_matches_full_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr("staywise.llm.qgram_search._HITS_AT_ONCE", hits_at_once)
    rng, match_count = random.Random(hits_at_once), 0
    for _ in range(60):
        # The patterns and typos are synthetic.
        pattern = "".join(rng.choices("abcd", k=rng.randint(20, 40)))
        index = QgramIndex(
            to_code_points(pattern),
            np.array([len(pattern)]),
            q=4,
            error_rate=0.15,
            excerpt_chars=16,
        )
        text = add_typos(
            pattern[rng.randrange(len(pattern) - 15) :][:24], rng.randint(0, 7), rng
        )
        padding = "\0" * index.barrier_width
        excerpts = [
            pattern[start:end]
            for end in range(len(pattern) + 1)
            for start in range(end - 15)
        ]
        expected = any(
            compute_edit_distance(excerpt, text) <= len(excerpt) * 15 // 100
            for excerpt in excerpts
        )
        assert (
            bool(len(index.search(to_code_points(padding + text + padding)).starts))
            == expected
        )
        match_count += expected
    assert 10 < match_count < 50, "The cases should fall on both sides of the budget"


def test_detects_minimum_length_excerpt_at_every_offset(spark):
    items = [
        (size, generate_text(size, size)[: size - 1] + "x")
        for size in (81, 100, 159, 160, 330, 20_400)
    ]
    cases = [
        (size, item[offset : offset + 80])
        for size, item in items
        for offset in range(max(size - 600, 0), size - 79)
    ]
    # Add a copy of each excerpt with synthetic typos.
    cases += [
        (size, add_typos(excerpt, 6, random.Random(excerpt))) for size, excerpt in cases
    ]
    texts = [f"{'0' * 30}{excerpt}{'0' * 30}" for _, excerpt in cases] + [
        excerpt[:60] for _, excerpt in cases
    ]
    actual = collect_rows(
        with_leaks(
            create_corpus_df(spark, enumerate(texts)), create_benchmark_df(spark, items)
        ).orderBy("doc_id")
    )
    expected = [[size] for size, _ in cases] + [[]] * len(cases)
    assert [[leak["item_id"] for leak in row["leaks"]] for row in actual] == expected


def test_detects_longer_excerpt_with_edits_clustered_in_middle(spark):
    item = ITEM.replace(" ", "")
    # Corrupt the middle so that every 80-character window of the 100-character excerpt contains all the edits.
    texts = [f"{item[7:52]}{'0' * edits}{item[52 + edits : 107]}" for edits in (10, 12)]
    actual = collect_rows(
        with_leaks(
            create_corpus_df(spark, enumerate(texts)),
            create_benchmark_df(spark, [(1, item)]),
        ).orderBy("doc_id")
    )
    assert [row["leaks"] for row in actual] == [
        [{"item_id": 1, "start": 0, "end": 100}],
        [],
    ]


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_detects_exact_fuzzy_and_partial_matches(spark, block_chars):
    texts = [
        f"Ünï 🙂 ... {ITEM}. More",
        ITEM.upper().replace(" ", ",\n  "),
        add_typos(ITEM, len(ITEM) // 10, random.Random(0)),
        f"{generate_text(3, 30)} {ITEM[60:220]} {generate_text(4, 30)}",
        f"{LONG_TEXT} {OTHER} {generate_text(5, 30)} {ITEM} {OTHER}",
        f"{generate_text(6, 30)} yes {OTHER[:35]}",
        OTHER[35:],
        " ".join(reversed(ITEM.split())),
    ]
    items = [
        (5, ITEM),
        (5, ITEM),
        (9, ITEM),
        (None, OTHER),
        (1, None),
        (2, ""),
        (3, "Yes"),
    ]
    result = with_leaks(
        create_corpus_df(spark, enumerate(texts)),
        create_benchmark_df(spark, items),
        block_chars=block_chars,
    )
    leaks = [row["leaks"] for row in collect_rows(result.orderBy("doc_id"))]
    assert [[leak["item_id"] for leak in doc_leaks] for doc_leaks in leaks] == [
        [5],
        [5],
        [5],
        [5],
        [None, None, 5],
        [],
        [],
        [],
    ]
    matched_texts = [
        texts[doc_id][leak["start"] : leak["end"]]
        for doc_id in (0, 1, 4)
        for leak in leaks[doc_id]
    ]
    assert matched_texts == [ITEM, texts[1], OTHER, OTHER, ITEM]
    assert ("Exchange" in get_physical_plan(result)) == (block_chars == 300)


def test_job_flags_only_documents_containing_benchmark_items(spark, sample_data):
    items = [row["text"].lower() for row in read_sample_rows(sample_data, "benchmark")]
    expected = {
        row["doc_id"]: any(item in row["text"].lower() for item in items)
        for row in read_sample_rows(sample_data)
    }
    assert {
        row.doc_id: row.contaminated
        for row in jobs.benchmark_leaks(spark, sample_data).collect()
    } == expected
    assert any(expected.values())


def test_drops_only_contaminated_edge_case_row_and_preserves_columns(spark):
    documents = add_conflicting_columns(
        create_corpus_df(spark, EDGE_CASE_ROWS), "leaks", "row", "item_id"
    )
    clean_rows = collect_rows(
        drop_contaminated(
            documents, create_benchmark_df(spark, [(1, ITEM), (2, "A" * 200)])
        )
    )
    assert clean_rows == [
        row for row in collect_rows(documents) if row["text"] != "a" * 3_000
    ]


def test_empty_benchmark_or_corpus_has_no_leaks(spark):
    assert drop_contaminated(
        create_corpus_df(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        with_leaks(
            create_corpus_df(spark, []), create_benchmark_df(spark, [(1, ITEM)])
        ).count()
        == 0
    )


def test_rejects_config_that_violates_qgram_lemma():
    with pytest.raises(ValueError, match="error_rate"):
        OverlapConfig(error_rate=0.2, q=8)
