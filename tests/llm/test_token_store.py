"""Tests for the ORC token store: tokenizer parity, document ordering, predicate pushdown and parallel stripe reads."""

import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from staywise.llm import jobs
from staywise.llm.library_encoders import TextEncoder, WordEncoder, load_encoder
from staywise.llm.token_store import read_token_store, write_token_store
from tests.helpers import LARGE_DATA_CONF, get_physical_plan, settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_corpus_df,
    collect_rows,
    read_sample_rows,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder(spark):
    return load_encoder(spark, jobs.tokenizer_path(jobs.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_job_matches_reference_tokenizer(spark, tiny_data, library_ids):
    expected, offset = [], 0
    for document in sorted(read_sample_rows(tiny_data), key=lambda row: row["doc_id"]):
        token_ids = np.array([*library_ids(document["text"]), 2], "<u4")
        expected.append(
            (document["doc_id"], offset, len(token_ids), zlib.crc32(token_ids))
        )
        offset += len(token_ids)
    with settings(spark, LARGE_DATA_CONF):
        assert (
            sorted(map(tuple, jobs.store_token_ids(spark, tiny_data).collect()))
            == expected
        )


def test_stores_all_edge_case_rows_in_order(spark, tmp_path, encoder, library_ids):
    documents_df = add_conflicting_columns(
        create_corpus_df(spark, EDGE_CASE_ROWS[::-1]), "shard", "start", "token_ids"
    )
    write_token_store(documents_df, str(tmp_path), encoder, end_id=7)
    rows = sorted(
        collect_rows(read_token_store(spark, str(tmp_path))),
        key=lambda row: row["start"],
    )
    assert [row["doc_id"] for row in rows] == [
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
        None,
        None,
    ]
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(row["n_tokens"] for row in rows[:-1]),
    ]
    assert sorted(row["token_ids"] for row in rows) == sorted(
        [*library_ids(text), 7] for _, text in EDGE_CASE_ROWS
    )


def test_word_encoder_matches_reference_tokenizer(encoder, library_ids):
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x180)), *"eeaatts'  ..́̌Σ漢", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(20_000)
    ]
    assert isinstance(encoder, WordEncoder)
    assert WordEncoder(encoder.definition).encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_whitespace_preserving_tokenizer_uses_text_encoder(spark):
    assert (
        type(load_encoder(spark, jobs.tokenizer_path("byte_bpe_50k.json")))
        is TextEncoder
    )


def test_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, tmp_path, encoder
):
    documents_df = spark.range(12_000).selectExpr(
        "2 * id AS doc_id", "string(xxhash64(id)) AS text"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_store(
            documents_df, str(tmp_path), encoder, end_id=2, stripe_bytes=2**16
        )
    (path,) = (tmp_path / "tokens").glob("*.orc")
    assert orc.ORCFile(path).nstripes > 3

    def count_scanned_rows(predicate):
        filtered_df = spark.read.orc(str(path)).filter(predicate)
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows("doc_id = 5000") <= 1_000
    # This odd ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows("doc_id = 5001") == 0
    assert "EqualTo(doc_id,5000)" in get_physical_plan(
        read_token_store(spark, str(tmp_path)).filter("doc_id = 5000")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        assert (
            read_token_store(spark, str(tmp_path))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 3
        )


def test_empty_corpus_writes_empty_store_and_overwrite_is_rejected(
    spark, tmp_path, encoder
):
    write_token_store(create_corpus_df(spark, []), str(tmp_path), encoder, end_id=2)
    assert read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(create_corpus_df(spark, []), str(tmp_path), encoder, end_id=2)
