"""Input tables for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywise.sources import files
from staywise.sources.schemas import SourceTable
from staywise.sources.tables import find_table, read_table

DOCUMENTS = SourceTable("documents", {"doc_id": "bigint", "text": "string"})
LABELS = SourceTable("labels", {"doc_id": "bigint", "quality": "int"})
BENCHMARK = SourceTable("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = SourceTable("pages", {"page_id": "bigint", "url": "string", "html": "string"})

# A file up to this size is usually a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus. A single small file is repartitioned, since processing text costs far more than shuffling it."""
    path = find_table(spark, data_dir, DOCUMENTS)
    documents = read_table(spark, data_dir, DOCUMENTS)
    if (
        files.is_file(spark, path)
        and files.get_size_bytes(spark, path) <= _ROW_GROUP_BYTES
    ):
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents
