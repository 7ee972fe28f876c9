"""The curation job: long lab results, depth profiles and weather to one clean, filled row
per network, site and month.

Order matters and is fixed: records, level fill, monthly choice, thermal back-fill,
weather, calendar, water-temperature fill, biology filter, air-temperature fill, the
imputation chain, then derived chemistry.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomcast import config as C
from bloomcast.operators import fills, imputation, monthly, records, thermal, weather
from bloomcast.runtime import cut_lineage
from bloomcast.sources.ingest import valid_lab_rows


@dataclass
class Sources:
    """The four raw inputs of curation."""
    lab: DataFrame
    depth: DataFrame
    air: DataFrame
    rain: DataFrame


def dated_records(record_rows: DataFrame) -> DataFrame:
    """Wide records from the cutoff on, with the reservoir level filled."""
    return monthly.fill_level(monthly.from_cutoff(record_rows))


def monthly_from_dated(dated: DataFrame) -> DataFrame:
    """The representative record of each network, site and month, with its values."""
    chosen = monthly.monthly_representative(dated).select("record_id")
    return dated.join(chosen, "record_id", "left_semi")


def source_dated(src: Sources) -> DataFrame:
    """The dated record table, materialised once (record grain, far smaller than the long lab
    table), since the day counts, missing shares and the semi-join all read it."""
    return cut_lineage(dated_records(records.record_rows(valid_lab_rows(src.lab))))


def weather_tables(src: Sources) -> tuple[DataFrame, DataFrame]:
    return (weather.daily_air_extremes(src.air),
            weather.rain_by_gauge(weather.rainfall_3d(src.rain)))


def with_weather(rows: DataFrame, src: Sources) -> DataFrame:
    air, rain = weather_tables(src)
    return weather.join_weather(rows, air, rain)


def pre_imputation_rows(src: Sources, dated: DataFrame | None = None) -> DataFrame:
    """Monthly rows after thermal back-fill, weather, calendar, water-temperature fill,
    the biology filter and the air-temperature fill: the imputation chain's input.
    ``dated`` replaces the dated record table of ``src.lab``."""
    rows = monthly_from_dated(source_dated(src) if dated is None else dated)
    rows = thermal.backfill_thermal_state(rows, src.depth).drop("state_origin")
    rows = with_weather(rows, src)
    rows = fills.with_calendar(rows)
    rows = fills.fill_water_temperature(rows).drop("water_temp_filled")
    # Monthly grain: materialised before the air fill, whose grouped means join back.
    rows = cut_lineage(fills.has_biology(rows))
    return cut_lineage(fills.fill_air_temperature(rows))


def finish(chain: DataFrame) -> DataFrame:
    """Derived chemistry from filled values, nitrate back to mg/l, curated column order."""
    out = chain.withColumn("no3_mg", F.col("no3_ug") / F.lit(1000.0))
    out = out.withColumn("inorganic_n", fills.inorganic_nitrogen(F.col("nh4"), F.col("no2"), F.col("no3_mg"))) \
        .withColumn("dominance_pct", fills.dominance_pct(F.col("cyano_total"), F.col("algae_total")))
    return out.select(*C.CURATED_COLUMNS)


def median_chain(src: Sources, dated: DataFrame | None = None) -> DataFrame:
    return imputation.impute_median_chain(pre_imputation_rows(src, dated))


def curate_monthly_median(src: Sources, dated: DataFrame | None = None) -> DataFrame:
    """The curated table with every imputation forced to the median arm."""
    return finish(median_chain(src, dated))
