"""Curation jobs over a folder of source tables: each takes (spark, base_dir) and returns
its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomcast import config as C
from bloomcast.operators import changes, episodes, fills, imputation, levels, monthly, records, thermal, weather
from bloomcast.plans import curation
from bloomcast.plans.inputs import clean_lab, curated, dated_table, sources
from bloomcast.runtime import cut_lineage, lasting_table_path, scratch_path
from bloomcast.sources import ingest, sinks
from bloomcast.sources.tables import read_table


def ingest_lab_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate raw lab results, write the clean table and the quarantine to a new run
    folder, and return the clean table as written."""
    raw = read_table(spark, base_dir, "lab_results")
    clean_path = scratch_path(spark, "lab_results_clean")
    quarantine_path = scratch_path(spark, "lab_results_quarantine")
    ingest.write_ingested(raw, clean_path, quarantine_path)
    return spark.read.parquet(clean_path).select(*ingest.CLEAN_COLUMNS)


def record_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.record_headers(clean_lab(spark, base_dir))


def record_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.record_rows(clean_lab(spark, base_dir))


def cyano_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.cyano_totals(clean_lab(spark, base_dir))


def distinct_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.distinct_sites(read_table(spark, base_dir, "lab_results"))


def fill_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return dated_table(spark, base_dir).select("record_id", "network_id", "sample_date", "level_m", "level_source")


def sites_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly.sites_per_day(dated_table(spark, base_dir))


def missing_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly.missing_share(dated_table(spark, base_dir)).select(
        "record_id", "n_missing", "missing_share")


def monthly_representative(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly.monthly_representative(dated_table(spark, base_dir))


def daily_air_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.daily_air_extremes(read_table(spark, base_dir, "air_readings"))


def rainfall_3d(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.rainfall_3d(read_table(spark, base_dir, "rain_readings"))


def rain_by_gauge(spark: SparkSession, base_dir: str) -> DataFrame:
    rain = read_table(spark, base_dir, "rain_readings")
    return weather.rain_by_gauge(weather.rainfall_3d(rain), weather.gauge_ids(rain))


def join_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    src = sources(spark, base_dir)
    rows = curation.monthly_from_dated(dated_table(spark, base_dir))
    return curation.with_weather(rows, src).select(
        "record_id", "network_id", "sample_date", "air_temp_max", "air_temp_min", *C.RAIN_COLUMNS)


def fill_water_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = fills.with_calendar(curation.monthly_from_dated(dated_table(spark, base_dir)))
    return fills.fill_water_temperature(rows).select(
        "record_id", "season", "water_temp", F.col("water_temp_filled").alias("filled"))


def fill_air_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    src = sources(spark, base_dir)
    rows = curation.with_weather(curation.monthly_from_dated(dated_table(spark, base_dir)), src)
    rows = fills.has_biology(fills.with_calendar(rows))
    return fills.fill_air_temperature(rows).select("record_id", "air_temp_max", "air_temp_min")


def derived_chemistry(spark: SparkSession, base_dir: str) -> DataFrame:
    return fills.derived_chemistry(records.record_rows(clean_lab(spark, base_dir)))


def depth_gradients(spark: SparkSession, base_dir: str) -> DataFrame:
    return thermal.depth_gradients(read_table(spark, base_dir, "depth_readings"))


def profile_thermal_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return thermal.profile_thermal_state(read_table(spark, base_dir, "depth_readings"))


def backfill_thermal_state(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = curation.monthly_from_dated(dated_table(spark, base_dir))
    filled = thermal.backfill_thermal_state(rows, read_table(spark, base_dir, "depth_readings"))
    return filled.select("record_id", "thermal_state", F.col("state_origin").alias("source"))


def curate_monthly_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated table with median imputation, derived from the raw tables. Replaces the
    lasting curated table (only with a non-empty result) and writes the imputation audit."""
    chain = cut_lineage(curation.median_chain(sources(spark, base_dir)))
    table = cut_lineage(curation.finish(chain))
    sinks.replace_if_nonempty(table, lasting_table_path(spark, base_dir, "curated_monthly_median"))
    imputation.imputation_audit(chain).write.parquet(scratch_path(spark, "imputation_audit"))
    return table


def default_thermal_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return thermal.default_thermal_state(curated(spark, base_dir)).select("record_id", "site", "thermal_state")


def choose_predictors(spark: SparkSession, base_dir: str) -> DataFrame:
    return imputation.choose_predictors(curation.pre_imputation_rows(sources(spark, base_dir)))


def median_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return imputation.median_baseline(curation.median_chain(sources(spark, base_dir)))


def imputation_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return imputation.imputation_audit(curation.median_chain(sources(spark, base_dir)))


def export_curated_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated rows as JSON objects with explicit nulls, written as JSON lines to a new run
    folder; returns (record_id, line)."""
    table = curated(spark, base_dir)
    line = F.to_json(F.struct(*[F.col(c) for c in table.columns]), {"ignoreNullFields": "false"})
    lines = cut_lineage(table.select("record_id", line.alias("line")))
    sinks.write_json_lines(lines.select("line"), scratch_path(spark, "curated_json"))
    return lines


def alert_levels_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed alert class and label per monthly record and target; nothing imputed."""
    return levels.observed_levels(curation.monthly_from_dated(dated_table(spark, base_dir)))


def corrected_alert_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly alert levels that rest on a lab value corrected later, and the level the correction gives."""
    return levels.corrected_levels(curation.monthly_from_dated(dated_table(spark, base_dir)), clean_lab(spark, base_dir))


def site_history(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = curated(spark, base_dir).where(F.col("site").isNotNull())
    w = Window.partitionBy("network_id", "site").orderBy("sample_date", "record_id")
    return rows.select("network_id", "site", "record_id", "sample_date", "chlorophyll",
                       F.row_number().over(w).cast("int").alias("position"))


def bloom_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every past bloom episode per site and target, with its length and peak."""
    return episodes.bloom_episodes(alert_levels_monthly(spark, base_dir))


def curated_changes(spark: SparkSession, base_dir: str, since: str = "2025-07-01T00:00:00Z") -> DataFrame:
    """Months of the curated table that lab results loaded from ``since`` on have added, removed or revised."""
    src = sources(spark, base_dir)
    early = ingest.valid_lab_rows(src.lab).withColumn("early", F.col("loaded_at") < F.lit(since).cast("timestamp"))
    # The long lab rows are read and aggregated once for both versions.
    variants = cut_lineage(records.record_variants(early, "early"))
    dated = [cut_lineage(curation.dated_records(records.rows_of_variants(part))) for part in (variants.where("early"), variants)]
    return changes.curated_changes(*[cut_lineage(curation.curate_monthly_median(src, rows)) for rows in dated])
