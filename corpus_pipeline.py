"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, regardless of column names, and all stages handle empty input.

Run it with ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.decontamination import drop_contaminated
from staywise.llm.jobs import QUALITY_THRESHOLD, held_out, encode_and_decode
from staywise.llm.near_duplicates import drop_near_duplicates
from staywise.llm.quality_classifier import drop_low_quality, fit_quality_classifier
from staywise.llm.substring_dedup import remove_repeats
from staywise.llm.tables import BENCHMARK, LABELS, read_documents
from staywise.session import build_session
from staywise.sources.output import JobOutput
from staywise.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null text is scored as empty; with no labels, all rows are kept."""
    labels_df = read_table(spark, sf_dir, LABELS).filter(~held_out())
    return drop_low_quality(
        docs, fit_quality_classifier(docs, labels_df), QUALITY_THRESHOLD
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates and repeated rows, keeping the lowest id (nulls last) and texts with no words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, update ``n_chars``, drop emptied rows. Keep null and short texts."""
    deduped_df = remove_repeats(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows contaminated with benchmark text. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def encode_byte_pairs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with checksums of the ids and the decoded bytes. Null text yields no tokens."""
    return encode_and_decode(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_pair_encoding", encode_byte_pairs),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order. Each writes a Parquet table to ``output_dir``, which the next stage reads."""
    job_output = JobOutput(spark, output_dir, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, apply_stage in STAGES:
        docs = job_output.write(name, apply_stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    with build_session() as session:
        run(session, *sys.argv[1:])
