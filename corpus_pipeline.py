"""Prepare a training corpus: from a table of documents to packed token ids.

Each stage takes what the one before it kept. A document without a clear language goes, one
document of each near-duplicate group stays, documents with benchmark passages go, small sources
are repeated, and the rest is tokenised and stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bloomcast.llm.decontamination import without_benchmark_text
from bloomcast.llm.languages import with_clear_language
from bloomcast.llm.mixing import mix_sources
from bloomcast.llm.near_duplicates import without_near_duplicates
from bloomcast.llm.tables import read_corpus_table
from bloomcast.llm.token_ids import default_tokenizer, store_token_ids
from bloomcast.runtime import cut_lineage

#: No source is used more often than this in the mix, and every document at least once.
MAX_REPETITION = 1.25


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return with_clear_language(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark_text(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs, max_repetition=MAX_REPETITION).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return store_token_ids(docs, default_tokenizer())


STAGES = [("language", identify), ("near duplicates", deduplicate), ("benchmark passages", decontaminate),
          ("source mix", mix), ("token ids", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written as Parquet and read again by the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
