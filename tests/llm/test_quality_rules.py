"""Tests that quality rule counts match a reference implementation and that the query plan is only a projection."""

import random
from collections import Counter

import pytest

from staywise.llm import jobs, jobs_sql
from staywise.llm.quality_rules import COUNT_COLUMNS, QualityRule, with_quality_verdict
from tests.helpers import assert_tables_equal, get_physical_plan, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    collect_rows,
    add_conflicting_columns,
    split_words,
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_job_matches_reference_sql(spark, sample_data):
    expected = run_sql(sample_data, jobs_sql.QUALITY_RULE_VERDICTS)
    assert_tables_equal(
        jobs.quality_rule_verdicts(spark, sample_data).toArrow(), expected
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    rng = random.Random(0)
    random_rows = [
        (n, "".join(rng.choices(["a ", "b ", "c\n", "#", "\n", "é "], k=n % 40)))
        for n in range(200)
    ]
    documents_df = add_conflicting_columns(
        create_corpus_df(spark, EDGE_CASE_ROWS + random_rows),
        "kept",
        "n_words",
        "_counts",
    )
    rows = collect_rows(with_quality_verdict(documents_df))
    assert [
        (row["doc_id"], row["text"]) for row in rows
    ] == EDGE_CASE_ROWS + random_rows
    for row in rows:
        assert [row[name] for name in COUNT_COLUMNS] == reference_quality_counts(
            row["text"]
        )
        assert (row["kept"], row["_counts"]) == (not row["failed_rules"], "mine")


def test_each_low_quality_text_fails_only_the_expected_rule(spark):
    lines = [generate_text(seed, 10) for seed in range(8)]
    texts_by_metric = {
        "n_words": generate_text(0, 49),
        "repeat_word_ratio": " ".join([generate_text(0, 30)] * 2),
        "mean_word_length": generate_text(
            0, 60, ["unwieldy", "prolonged", "interminable", "sprawling"]
        ),
        "symbol_ratio": generate_text(0, 60).replace("a ", "a## "),
        "stop_word_ratio": generate_text(0, 60).upper(),
        "dup_line_ratio": "\n".join([generate_text(0, 60), *["menu"] * 5]),
        "bullet_line_ratio": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    actual = collect_rows(
        with_quality_verdict(
            create_corpus_df(
                spark, enumerate([generate_text(0, 50), *texts_by_metric.values()])
            )
        )
    )
    assert [row["failed_rules"] for row in actual] == [
        [],
        *([metric] for metric in texts_by_metric),
    ]


def test_applies_custom_rules_and_rejects_unknown_metric(spark):
    documents_df = create_corpus_df(
        spark, enumerate(["och", "och så", "så så", "och så så", None])
    )
    rules = [QualityRule("n_words", 2, 3), QualityRule("stop_word_ratio", at_least=0.5)]
    assert [
        row.doc_id
        for row in with_quality_verdict(documents_df, rules, ["och"])
        .filter("kept")
        .collect()
    ] == [1]
    assert with_quality_verdict(documents_df, []).filter("kept").count() == 5
    with pytest.raises(ValueError, match="beauty"):
        with_quality_verdict(documents_df, [QualityRule("beauty", 1)])


def test_plan_is_projection_only_and_filtering_stays_linear(spark, tiny_data):
    plan = get_physical_plan(
        with_quality_verdict(spark.read.parquet(f"{tiny_data}/documents.parquet"))
    )
    assert not any(
        operator in plan
        for operator in ("Exchange", "Python", "Arrow", "Generate", "Join")
    )
    assert (
        with_quality_verdict(create_corpus_df(spark, EDGE_CASE_ROWS))
        .filter("kept")
        .count()
        == 6
    )
    assert with_quality_verdict(create_corpus_df(spark, [])).count() == 0
