"""Test that the log-frequency filter has one-sided error and that scores match a dictionary-based reference."""

import math
from collections import Counter

import numpy as np
import pytest

from staywise.llm import jobs, language_model
from staywise.llm.arrays import seeded_hashes
from staywise.llm.language_model import fit_ngram_model, with_log_probability
from staywise.llm.log_frequency_filter import (
    LogFrequencyFilter,
    build_shard,
    assign_shards,
)
from staywise.llm.unigrams import with_unigram_score
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    is_held_out,
    generate_text,
    collect_rows,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)

FEW_SYLLABLES = ["ba", "DE", "É"]


def tokenize(text):
    return [*(word.encode().lower() for word in split_words(text)), "end"]


def reference_unigram_score(counts, text):
    tokens, total = tokenize(text), counts.total()
    score = sum(
        math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for token in tokens
    )
    return pytest.approx(
        [len(tokens), sum(token in counts for token in tokens), total, score], rel=1e-10
    )


def reference_ngram_scores(training_texts, texts, order):
    def extract_ngrams(text):
        tokens = ("start", *tokenize(text))
        return [
            [tokens[end - n : end] for n in range(1, min(order, end) + 1)]
            for end in range(1, len(tokens) + 1)
        ]

    ngram_counts = Counter(
        ngram
        for text in training_texts
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    )
    token_counts = Counter(token for text in training_texts for token in tokenize(text))

    def quantize_count(ngram):
        return (
            0.75 * 2 ** ngram_counts[ngram].bit_length() - 0.5
            if ngram_counts[ngram]
            else 0
        )

    def interpolate_probability(unigram, *higher_order_ngrams):
        probability = (quantize_count(unigram) + 0.1) / (
            token_counts.total() + 0.1 * (len(token_counts) + 1)
        )
        for ngram in filter(
            lambda ngram: ngram_counts[ngram[:-1]], higher_order_ngrams
        ):
            weight = (
                0.5 * quantize_count(ngram[:-1]) / (quantize_count(ngram[:-1]) + 20)
            )
            probability = (1 - weight) * probability + weight * quantize_count(
                ngram
            ) / quantize_count(ngram[:-1])
        return probability

    return [
        sum(
            math.log10(interpolate_probability(*token_ngrams))
            for token_ngrams in extract_ngrams(text)[1:]
        )
        for text in texts
    ]


def test_filter_never_underestimates_and_rarely_overestimates():
    keys, absent_keys = np.split(seeded_hashes(0, 60_000), 2)
    counts = np.random.default_rng(0).zipf(1.5, len(keys))
    shard_ids = assign_shards(keys, 3)
    shards = {
        shard_id: build_shard(
            keys[shard_ids == shard_id].astype(np.uint32), counts[shard_ids == shard_id]
        )
        for shard_id in range(3)
    }
    frequency_filter = LogFrequencyFilter.assemble(reversed(shards.items()), 3)
    level_errors = frequency_filter.levels(keys) - [
        count.bit_length() for count in counts.tolist()
    ]
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.02
    assert (frequency_filter.levels(absent_keys) > 0).mean() < 0.02


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_quantized_count_reference(spark, order):
    training_texts = [generate_text(seed, 200, FEW_SYLLABLES) for seed in range(40)] + [
        None
    ]
    texts = [
        training_texts[0],
        generate_text("unseen", 400, FEW_SYLLABLES),
        generate_text("foreign", 400),
    ]
    model = fit_ngram_model(
        create_corpus_df(spark, enumerate(training_texts)),
        order,
        ngrams_per_shard=1_000,
    )
    assert model.shard_count > 5 and model.tokens == 40 * 201 + 1
    scored = with_log_probability(create_corpus_df(spark, enumerate(texts)), model)
    assert "Exchange" not in get_physical_plan(scored)
    actual = [row.log10_probability for row in scored.collect()]
    assert actual == pytest.approx(
        reference_ngram_scores(training_texts, texts, order), rel=0.01
    )


def test_reversed_word_order_increases_perplexity(spark):
    sentence = generate_text(0, 30)
    model = fit_ngram_model(create_corpus_df(spark, enumerate([sentence] * 50)))
    texts = [sentence, " ".join(reversed(sentence.split()))]
    original_row, reversed_row = with_log_probability(
        create_corpus_df(spark, enumerate(texts)), model
    ).collect()
    assert original_row.perplexity * 5 < reversed_row.perplexity


def test_broadcast_and_shuffle_scores_match_on_edge_cases(spark):
    documents = add_conflicting_columns(
        create_corpus_df(spark, EDGE_CASE_ROWS), "perplexity", "_probed", "key"
    )
    model = fit_ngram_model(documents, ngrams_per_shard=50_000)
    broadcast_rows, shuffle_rows = (
        collect_rows(with_log_probability(documents, model, max_filter_bytes=limit))
        for limit in (2**30, 0)
    )
    assert [(row["doc_id"], row["text"]) for row in broadcast_rows] == EDGE_CASE_ROWS
    assert all(
        -math.inf < row["log10_probability"] < 0 and row["_probed"] == "mine"
        for row in broadcast_rows
    )
    assert sorted(shuffle_rows, key=str) == sorted(broadcast_rows, key=str)


def test_multi_block_scores_match_with_replicated_and_missing_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_COUNTED_AT_ONCE_BYTES", 2_000)
    monkeypatch.setattr(language_model, "_PROBES_PER_COPY", 20)
    sentence = generate_text(0, 12, FEW_SYLLABLES)
    model = fit_ngram_model(
        create_corpus_df(spark, enumerate([sentence] * 50)),
        order=3,
        ngrams_per_shard=20,
    )
    assert model.shards.count() < model.shard_count
    documents = create_corpus_df(
        spark,
        [(seed, generate_text(seed, 60, FEW_SYLLABLES)) for seed in range(60)]
        + [(None, None)] * 500,
    )
    broadcast_rows, shuffle_rows = (
        collect_rows(with_log_probability(documents, model, max_filter_bytes=limit))
        for limit in (2**30, 0)
    )
    assert sorted(shuffle_rows, key=str) == sorted(broadcast_rows, key=str)
    assert (
        with_log_probability(
            create_corpus_df(spark, []), model, max_filter_bytes=0
        ).count()
        == 0
    )


@pytest.mark.parametrize("max_common", [10, 10**6])
def test_unigram_scores_match_reference_regardless_of_broadcast_size(spark, max_common):
    training_rows = [row for row in EDGE_CASE_ROWS if row[0] not in (100, 101)]
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    documents = add_conflicting_columns(
        create_corpus_df(spark, EDGE_CASE_ROWS), "n_tokens", "token", "_unigrams"
    )
    rows = collect_rows(
        with_unigram_score(
            documents, create_corpus_df(spark, training_rows), max_common
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )
    for row in rows:
        actual = [
            row[name] for name in ("n_tokens", "n_known", "train_tokens", "base_score")
        ]
        assert actual == reference_unigram_score(counts, row["text"])


def test_job_excludes_ten_percent_holdout_from_training(spark, tiny_data):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(tiny_data)}
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if not is_held_out(doc_id, 10)
        for token in tokenize(text)
    )
    rows = jobs.language_model_scores(spark, tiny_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.held_out == is_held_out(row.doc_id, 10) and row.score < 0
        assert list(row[2:6]) == reference_unigram_score(counts, texts[row.doc_id])


def test_training_and_scoring_handle_empty_corpus(spark):
    empty_df = create_corpus_df(spark, [])
    single_doc_df = create_corpus_df(spark, [(1, "some words")])
    model = fit_ngram_model(empty_df)
    assert with_unigram_score(
        with_log_probability(single_doc_df, model), empty_df
    ).first()[2:] == (0, 1, 3, 0, 0, 0)
    assert (
        with_unigram_score(with_log_probability(empty_df, model), empty_df).count() == 0
    )
