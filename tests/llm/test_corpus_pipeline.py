"""Test that each corpus pipeline stage removes only the content it targets. All documents are synthetic."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from staywise import cli
from staywise.llm import jobs
from staywise.llm.tables import BENCHMARK, LABELS
from staywise.sources.schemas import SourceTable
from tests.helpers import read_output, write_tables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_words,
    generate_text,
    collect_rows,
    add_conflicting_columns,
)

DOCUMENTS = SourceTable(
    "documents",
    {"doc_id": "bigint", "text": "string", "source": "string", "n_chars": "bigint"},
)
BENCHMARK_ITEM = generate_text("item", 30)


def write_data(folder, texts, low_quality_ids=()):
    tables = {
        DOCUMENTS: [
            {"doc_id": doc_id, "text": text, "source": "web", "n_chars": len(text)}
            for doc_id, text in texts.items()
        ],
        LABELS: [
            {"doc_id": doc_id, "quality": int(doc_id not in low_quality_ids)}
            for doc_id in texts
        ],
        BENCHMARK: [{"item_id": 1, "text": BENCHMARK_ITEM}] if texts else [],
    }
    return write_tables(folder, tables)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(30)}
    low_quality = {
        doc_id: generate_text(doc_id, 200).replace(" ", "$$$ ")
        for doc_id in range(30, 50)
    }
    injected = {
        50: clean[1],
        51: replace_words(clean[2], {100}),
        52: " ".join([generate_text(52, 150), *clean[3].split()[20:80]]),
        53: f"{generate_text(53, 170)} {BENCHMARK_ITEM}",
    }
    data_dir = write_data(
        tmp_path / "data", clean | low_quality | injected, low_quality
    )
    output_dir = tmp_path / "output"
    result = corpus_pipeline.run(spark, data_dir, str(output_dir)).collect()

    tables = [read_output(output_dir, name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert [set(table.doc_id) - set(clean) for table in tables] == [
        set(injected),
        {52, 53},
        {52, 53},
        {52},
    ]
    for table in tables:
        assert list(table.columns) == list(DOCUMENTS.columns)
        assert (table.n_chars == table.text.str.len()).all()
    expected_texts = clean | {52: generate_text(52, 150) + " "}
    expected_hashes = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected_texts.items()
    }
    assert {row.doc_id: row.decoded_sha256 for row in result} == expected_hashes


def test_stages_handle_edge_cases_and_conflicting_columns(spark, tmp_path):
    data_dir = write_data(tmp_path, {})
    docs = input_docs = add_conflicting_columns(
        create_corpus_df(spark, EDGE_CASE_ROWS),
        "quality_score",
        "is_duplicate",
        "repeats",
        "leaks",
        "row",
    )
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = apply_stage(spark, docs, data_dir).checkpoint()
        assert docs.dtypes == input_docs.dtypes
    assert Counter(map(str, collect_rows(docs))) == Counter(
        set(map(str, collect_rows(input_docs)))
    )
    assert (
        corpus_pipeline.encode_byte_pairs(spark, docs, data_dir)
        .filter("n_tokens = 0")
        .count()
        == 3
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data(tmp_path, {})).count() == 0


@pytest.mark.parametrize("name", cli.discover_jobs([jobs]))
def test_every_job_has_cli_command(name):
    assert cli.build_parser([jobs]).parse_args([name, "data"]).job is getattr(
        jobs, name
    )
