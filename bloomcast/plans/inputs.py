"""Shared inputs of the jobs: source tables from a folder and the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bloomcast.plans.curation import Sources, curate_monthly_median, source_dated
from bloomcast.runtime import cut_lineage
from bloomcast.sources.ingest import clean_lab_results, valid_lab_rows
from bloomcast.sources.tables import read_table


def sources(spark: SparkSession, base_dir: str) -> Sources:
    """The curation inputs of ``base_dir``."""
    return Sources(*[read_table(spark, base_dir, t) for t in ("lab_results", "depth_readings", "air_readings",
                                                              "rain_readings")])


def dated_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide records from the cutoff on with the level filled, written once for the steps that read it again."""
    return source_dated(sources(spark, base_dir))


def clean_lab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lab rows for record-level aggregation (re-delivered copies change nothing)."""
    return valid_lab_rows(read_table(spark, base_dir, "lab_results"))


def deduplicated_lab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lab rows, one per reading id, for counts and distributions."""
    return clean_lab_results(read_table(spark, base_dir, "lab_results"))


def curated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The median-arm curated table of the sources in ``base_dir``, derived from them and written
    once for the steps that read it again."""
    return cut_lineage(curate_monthly_median(sources(spark, base_dir)))
