"""Schemas of the text-corpus tables and how to read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bloomcast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one corpus table with its declared schema; filters and projections push down."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
