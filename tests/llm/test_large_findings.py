"""Test that output is unchanged when intermediate results are too large to broadcast. All texts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from staywise.llm import columns
from staywise.llm.near_duplicates import drop_near_duplicates
from staywise.llm.substring_dedup import remove_repeats
from tests.helpers import settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_words,
    generate_text,
    collect_rows,
    add_conflicting_columns,
)

SHORT_EDGE_CASE_ROWS = [
    (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if len(text or "") < 10_000
]
FIRST_TEXT = generate_text("first", 200)


@pytest.fixture
def nothing_is_broadcast(spark, monkeypatch):
    monkeypatch.setattr(columns, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_id_text_pairs(df):
    return Counter((row["doc_id"], row["text"]) for row in collect_rows(df))


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("sparse", [True, False])
def test_join_as_struct_handles_edge_cases_and_conflicting_columns(
    spark, nothing_is_broadcast, how, sparse
):
    documents = add_conflicting_columns(
        create_corpus_df(spark, SHORT_EDGE_CASE_ROWS),
        "key",
        "_bitmap",
        "_KEY_HASH",
        "twice",
        "twice",
    )
    lookup_df = documents.filter("doc_id IS NULL OR doc_id > 100").select(
        columns.document_key().alias("key"), "text"
    )
    joined = columns.join_as_struct(
        documents,
        columns.document_key(),
        lookup_df.distinct(),
        "found",
        how,
        sparse=sparse,
    )
    assert joined.columns == [*documents.columns, "found"]

    matched_rows = [
        (doc_id, text, True, text)
        for doc_id, text in SHORT_EDGE_CASE_ROWS
        if doc_id is None or doc_id > 100
    ]
    unmatched_rows = [
        (doc_id, text, False, None)
        for doc_id, text in SHORT_EDGE_CASE_ROWS
        if doc_id is not None and doc_id <= 100
    ]
    actual = joined.select(
        "doc_id", "text", F.isnotnull("found"), "found.text"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        matched_rows + unmatched_rows if how == "left" else matched_rows
    )


def test_drops_near_duplicates(spark, nothing_is_broadcast):
    duplicates = [
        (201, FIRST_TEXT),
        (202, replace_words(FIRST_TEXT, {100})),
        (None, FIRST_TEXT),
    ]
    deduplicated = drop_near_duplicates(
        create_corpus_df(spark, [*SHORT_EDGE_CASE_ROWS, (200, FIRST_TEXT), *duplicates])
    )
    assert count_id_text_pairs(deduplicated) == Counter(
        {*SHORT_EDGE_CASE_ROWS, (200, FIRST_TEXT)}
    )


def test_removes_repeated_substrings(spark, nothing_is_broadcast):
    unique_text = generate_text("own", 80)
    text_with_repeat = " ".join([unique_text, *FIRST_TEXT.split()[20:80]])
    deduplicated = remove_repeats(
        create_corpus_df(
            spark, [*SHORT_EDGE_CASE_ROWS, (200, FIRST_TEXT), (201, text_with_repeat)]
        )
    )
    assert count_id_text_pairs(deduplicated) == Counter(
        [*SHORT_EDGE_CASE_ROWS, (200, FIRST_TEXT), (201, f"{unique_text} ")]
    )
