"""Gap fills of the monthly table from group means, and values derived from measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomcast.functions.calendar import season
from bloomcast.runtime import join_spread


def with_calendar(records: DataFrame) -> DataFrame:
    """Add ``month`` (1..12) and the southern-hemisphere ``season`` of ``sample_date``."""
    month = F.month("sample_date")
    return records.withColumn("month", month).withColumn("season", season(month))


def fill_water_temperature(records: DataFrame) -> DataFrame:
    """Fill ``water_temp`` with the mean of its network, site and season over all years.

    Rows without a site are never filled; a group without values stays NULL. The window
    partition is one site's season: at most a few rows a year after monthly selection.
    """
    w = Window.partitionBy("network_id", "site", "season")
    mean = F.avg("water_temp").over(w)
    fill = F.col("water_temp").isNull() & F.col("site").isNotNull()
    return records.withColumn("water_temp_filled", fill & mean.isNotNull()) \
        .withColumn("water_temp", F.when(fill, mean).otherwise(F.col("water_temp")))


def has_biology(records: DataFrame) -> DataFrame:
    """Rows with an algae total or a cyanobacteria total."""
    return records.where(F.col("algae_total").isNotNull() | F.col("cyano_total").isNotNull())


def fill_air_temperature(records: DataFrame) -> DataFrame:
    """Fill air extremes from the mean of the same network, season and month (all sites and
    years), then from the network mean of the partly filled column.

    Both means are grouped aggregates joined back, so a network of any size is combined
    map-side rather than gathered into one window partition.
    """
    cols = ["air_temp_max", "air_temp_min"]
    by_month = records.groupBy("network_id", "season", "month").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols])
    step1 = records.join(by_month, ["network_id", "season", "month"], "left")
    for c in cols:
        step1 = step1.withColumn(c, F.coalesce(F.col(c), F.col(f"_m_{c}"))).drop(f"_m_{c}")
    by_network = step1.groupBy("network_id").agg(*[F.avg(c).alias(f"_n_{c}") for c in cols])
    step2 = join_spread(step1, by_network, "network_id", "record_id")
    for c in cols:
        step2 = step2.withColumn(c, F.coalesce(F.col(c), F.col(f"_n_{c}"))).drop(f"_n_{c}")
    return step2


def inorganic_nitrogen(nh4, no2, no3_mg):
    """Total inorganic nitrogen in µg/l; nitrate converts from mg/l; NULL if a part is."""
    return nh4 + no2 + no3_mg * F.lit(1000.0)


def dominance_pct(cyano_total, algae_total):
    """Cyanobacteria share of all algae in percent, not capped; NULL when algae is 0."""
    return F.when(algae_total != 0, cyano_total * F.lit(100.0) / algae_total)


def derived_chemistry(records: DataFrame) -> DataFrame:
    """Per record: ``inorganic_n`` and ``dominance_pct`` from the values as they are."""
    return records.select(
        "record_id",
        inorganic_nitrogen(F.col("nh4"), F.col("no2"), F.col("no3_mg")).alias("inorganic_n"),
        dominance_pct(F.col("cyano_total"), F.col("algae_total")).alias("dominance_pct"))
