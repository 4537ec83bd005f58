"""Jobs that run each corpus operator on a directory of tables and return one row per document or page."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm import web_archives
from staywise.llm.byte_pairs import BytePairCodec, with_token_ids
from staywise.llm.chosen_path import ChosenPathConfig
from staywise.llm.columns import with_computed_columns
from staywise.llm.decontamination import OverlapConfig, with_leaks
from staywise.llm.language_id import SAMPLE_BYTES, fit_language_models, with_language
from staywise.llm.language_model import fit_ngram_model, with_log_probability
from staywise.llm.library_encoders import load_encoder
from staywise.llm.near_duplicates import with_duplicate_classes
from staywise.llm.quality_classifier import (
    MAX_TRAINING_ROWS,
    fit_quality_classifier,
    with_quality_score,
)
from staywise.llm.quality_rules import (
    BASE_RULES,
    COUNT_COLUMNS,
    RATIO_COLUMNS,
    with_quality_verdict,
)
from staywise.llm.substring_dedup import SubstringDedupConfig, with_deduplicated_text
from staywise.llm.tables import BENCHMARK, LABELS, PAGES, read_documents
from staywise.llm.token_store import read_token_store, write_token_store
from staywise.llm.unigrams import with_unigram_score
from staywise.sources.output import JobOutput
from staywise.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"


def held_out(num_buckets: int = 5) -> Column:
    """Flag one in ``num_buckets`` documents as held out from training, by CRC-32 of the id. Null ids are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_buckets == 0, F.lit(True)
    ).alias("held_out")


def tokenizer_path(name: str) -> str:
    """Return the URI of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return (
        f"{tokenizer_dir}/{name}"
        if ":" in tokenizer_dir
        else f"file:{Path(tokenizer_dir, name).absolute()}"
    )


def language_model_scores(spark: SparkSession, data: str, order: int = 2) -> DataFrame:
    """Score each document with an n-gram model trained on 90% of the corpus, and with the exact unigram baseline."""
    documents = read_documents(spark, data)
    train_df = documents.filter(~held_out(10))
    scored_df = with_unigram_score(
        with_log_probability(documents, fit_ngram_model(train_df, order)), train_df
    )
    score_cols = ["base_score", F.col("log10_probability").alias("score"), "perplexity"]
    return scored_df.select(
        "doc_id", held_out(10), "n_tokens", "n_known", "train_tokens", *score_cols
    )


def archive_pages(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Archive the pages with deduplicated payloads, then read the archives back and list their records."""
    output_dir = JobOutput(spark, output, "archive_pages").path("archives")
    archives = web_archives.write_archives(read_table(spark, data, PAGES), output_dir)
    records = web_archives.read_records(web_archives.read_index(archives))
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    metadata_df = records.withColumns(payload_cols).select(
        "record_id", "record_type", "refers_to_record", "page_id", *payload_cols
    )
    return web_archives.with_original(metadata_df, ["page_id", *payload_cols]).select(
        "page_id",
        *[F.coalesce(f"original.{name}", name).alias(name) for name in payload_cols],
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def quality_rule_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Compute text metrics and apply the prose quality rules. ``base_failed`` flags short or repetitive documents."""
    verdicts_df = with_quality_verdict(read_documents(spark, data))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.measure for rule in BASE_RULES])
    ).alias("base_failed")
    return verdicts_df.select(
        "doc_id", *COUNT_COLUMNS, base_failed, "kept", *RATIO_COLUMNS
    )


def repeated_passages(
    spark: SparkSession, data: str, min_words: int = 50, similarity: float = 0.8
) -> DataFrame:
    """Return the passages that each document repeats from earlier documents, along with its deduplicated text."""
    deduplicated_df = with_deduplicated_text(
        read_documents(spark, data), SubstringDedupConfig(min_words, similarity)
    )
    return deduplicated_df.select(
        "doc_id",
        (F.size("repeats") > 0).alias("has_repeats"),
        "n_repeated_words",
        "repeats",
        "cut_text",
    )


def encode_and_decode(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Round-trip each text through BPE, returning its ``token_ids`` and checksums of the ids and decoded bytes."""
    codec = BytePairCodec.load(
        documents.sparkSession, rank_file or tokenizer_path(RANK_FILE)
    )
    return with_token_ids(documents, codec, and_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", "token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def byte_pair_checksums(
    spark: SparkSession, data: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and checksums of its token ids and decoded bytes."""
    return encode_and_decode(read_documents(spark, data), rank_file).drop("token_ids")


def near_duplicate_classes(
    spark: SparkSession, data: str, similarity: float = 0.8, recall: float = 0.999
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count the documents it is linked to."""
    clustered_df = with_duplicate_classes(
        read_documents(spark, data), ChosenPathConfig(similarity, recall)
    )
    return clustered_df.select(
        "doc_id", "class_id", "n_links", "class_size", "is_duplicate"
    )


def benchmark_leaks(
    spark: SparkSession, data: str, error_rate: float = 0.1
) -> DataFrame:
    """Check each document for benchmark contamination and report the matching spans."""
    benchmark = read_table(spark, data, BENCHMARK)
    leaks_df = with_leaks(
        read_documents(spark, data), benchmark, OverlapConfig(error_rate=error_rate)
    )
    return leaks_df.selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "size(leaks) AS n_leaks", "leaks"
    )


def store_token_ids(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all token ids to an ORC store, then read it back and return each document's position and checksum."""
    output_dir = JobOutput(spark, output, "store_token_ids").path("token_store")
    encoder = load_encoder(spark, tokenizer_file or tokenizer_path(TOKENIZER_FILE))
    write_token_store(read_documents(spark, data), output_dir, encoder, end_id)

    def compute_checksums(token_ids: pa.Array) -> dict:
        return {
            "ids_crc32": [
                zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_ids
            ]
        }

    return with_computed_columns(
        read_token_store(spark, output_dir),
        compute_checksums,
        "ids_crc32 long",
        ["token_ids"],
    ).drop("token_ids")


def quality_scores(
    spark: SparkSession, data: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Train a quality classifier on the labels of 80% of the documents, then score and classify every document."""
    documents = read_documents(spark, data)
    labels = read_table(spark, data, LABELS).filter(~held_out())
    scored_df = with_quality_score(
        documents, fit_quality_classifier(documents, labels, max_training_rows)
    )
    score = F.col("quality_score")
    predicted = (score >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out(), score.alias("score"), predicted.alias("predicted")
    )


def document_languages(
    spark: SparkSession, data: str, order: int = 4, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Train per-language models on 80% of the documents, then predict the language of every document."""
    documents = read_documents(spark, data)
    predictions_df = with_language(
        documents,
        fit_language_models(documents.filter(~held_out()), order, sample_bytes),
    )
    return predictions_df.select(
        "doc_id",
        held_out(),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "code_bits",
    )
