"""Test code lengths against a reference PPM coder with exclusions, and language predictions on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from staywise.llm import jobs
from staywise.llm.language_id import ContextTree, fit_language_models, with_language
from staywise.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_corpus_df,
    is_held_out,
    generate_text,
    collect_rows,
    read_sample_rows,
    add_conflicting_columns,
)

OTHER_SYLLABLES = "ürk öst zwi schä pfu".split()
TRAINING_ROWS = [
    (1, generate_text(1, 300), "aa"),
    (None, generate_text(2, 300), "aa"),
    (3, generate_text(3, 300, OTHER_SYLLABLES), "bb"),
    (4, "never learned", None),
    (5, None, "cc"),
    (6, "", "cc"),
]


def fit(spark, rows=TRAINING_ROWS, **options):
    return fit_language_models(
        create_small_dataframe(spark, rows, "doc_id long, text string, lang string"),
        **options
    )


def reference_code_length(training_texts, text, order):
    def get_context_byte_pairs(document):
        data = b"\n" * order + document.encode()
        return [(data[end - order : end], data[end]) for end in range(order, len(data))]

    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for context, byte in (
        pair for document in training_texts for pair in get_context_byte_pairs(document)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for byte_counts in filter(
            None, (counts_by_context.get(context[start:]) for start in range(order + 1))
        ):
            total = len(byte_counts) + sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            )
            bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
            if byte_counts[byte]:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 4])
def test_code_lengths_match_reference(spark, order):
    models = fit(spark, order=order)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(7, 50),
        generate_text(8, 50, OTHER_SYLLABLES),
        "",
    ]
    assert list(models.trees) == ["aa", "bb"]
    for model_lang, actual in zip(models.trees, models.code_lengths(pa.array(texts)).T):
        training_texts = [text for _, text, lang in TRAINING_ROWS if lang == model_lang]
        assert actual == pytest.approx(
            [reference_code_length(training_texts, text, order) for text in texts]
        )


@pytest.mark.parametrize("alphabet", [5, 256])
def test_probabilities_sum_to_one_per_context(alphabet):
    trigrams = np.random.default_rng(0).integers(alphabet, size=(40 * alphabet, 3)) @ [
        1 << 16,
        1 << 8,
        1,
    ]
    tree = ContextTree.grow(*np.unique(trigrams, return_counts=True), order=2)
    for context in (trigrams[0] >> 8, 0x0900, 0x0909):
        assert np.exp2(
            -tree.bits(context << 8 | np.arange(256))
        ).sum() == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark, sample_data):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_data)}
    rows = jobs.document_languages(spark, sample_data).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == is_held_out(row.doc_id, 5) and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_edge_case_rows_are_classified_or_undetermined(spark):
    rows = [*EDGE_CASE_ROWS, (200, "12 + 3 = 15 🙂"), (201, "漢")]
    predictions = collect_rows(
        with_language(
            add_conflicting_columns(create_corpus_df(spark, rows), "lang_pred", "lang"),
            fit(spark),
        )
    )
    assert [(row["doc_id"], row["text"]) for row in predictions] == rows
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in ("aa", "bb") and 0.5 <= row["lang_score"] <= 1
        else:
            assert (row["lang_pred"], row["lang_score"], row["code_bits"]) == (
                "und",
                0,
                None,
            )


def test_ties_break_alphabetically_and_sampling_keeps_every_language(spark):
    models = fit(
        spark, [(1, "same text", "zz"), (2, "same text", "mm")], sample_bytes=0
    )
    assert with_language(create_corpus_df(spark, [(1, "text")]), models).first()[
        2:4
    ] == ("mm", 0.5)


def test_empty_model_predicts_undetermined_and_max_sequences_is_enforced(spark):
    models = fit(spark, [])
    assert (
        with_language(create_corpus_df(spark, [(1, "text")]), models).first().lang_pred
        == "und"
    )
    assert with_language(create_corpus_df(spark, []), models).count() == 0
    with pytest.raises(ValueError, match="over 10 sequences"):
        fit(spark, max_sequences=10)
