"""Schemas and loader for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources.tables import input_path, read_table

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    # Human-annotated labels (0 or 1) for a subset of the documents.
    "labels": "doc_id long, quality int, toxic int",
    # Evaluation items, which must be excluded from the training data.
    "benchmark": "item_id long, text string",
    # Raw crawled web pages.
    "pages": "page_id long, url string, html string",
}


def load_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its declared schema."""
    return read_table(
        spark,
        input_path(data_dir, table_name),
        StructType.fromDDL(CORPUS_TABLES[table_name]),
    )
