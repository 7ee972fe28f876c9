"""Report and approximate-statistics jobs: (spark, base_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast.operators import approx, imputation, reports
from bloomcast.plans import curation
from bloomcast.plans.inputs import curated, deduplicated_lab, sources
from bloomcast.sources.tables import read_table

# The report instances these jobs run.
OBSERVATION_FILTER = {"site": "C1", "year": 2015}
PREDICTION_FILTER = {"target": "Clorofila", "month": "MARZO"}


def filter_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.filter_observations(curated(spark, base_dir), **OBSERVATION_FILTER)


def filter_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.filter_predictions(read_table(spark, base_dir, "alert_history"), **PREDICTION_FILTER)


def paginate_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = reports.filter_observations(curated(spark, base_dir))
    order = [F.col("network_id"), F.col("site").asc_nulls_last(), F.col("sample_date"), F.col("record_id")]
    return reports.paginate(rows, order).select("record_id", "position", "page", "page_count")


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.facet_values(curated(spark, base_dir), read_table(spark, base_dir, "alert_history"))


def format_report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.format_report_rows(reports.filter_observations(curated(spark, base_dir)))


def parameter_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.parameter_quantiles(deduplicated_lab(spark, base_dir))


def distinct_records_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.distinct_records(deduplicated_lab(spark, base_dir))


def median_baseline_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = imputation.mark_complete_rows(curation.pre_imputation_rows(sources(spark, base_dir)))
    return approx.approx_median_baseline(rows, imputation.IMPUTED_VARIABLES, imputation.GROUP_KEYS)
