"""Bloom episodes: runs of consecutive months in which a site was at alert level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["network_id", "site", "target"]


def bloom_episodes(levels: DataFrame) -> DataFrame:
    """One row per longest run of consecutive months with alert class 1 or higher, per site and target.

    Within a series, a month's number less its rank among the alert months is the same for
    all months of a run. A series has at most one row a month, so its window is small.
    """
    alerts = levels.where(F.col("site").isNotNull() & (F.col("alert_class") >= 1))
    number = F.year("month_start") * 12 + F.month("month_start")
    in_order = Window.partitionBy(*SERIES).orderBy("month_start")
    runs = alerts.withColumn("_run", number - F.row_number().over(in_order))
    peak = F.max(F.struct("value", (-F.unix_date("month_start")).alias("day")))
    return runs.groupBy(*SERIES, "_run").agg(
        F.min("month_start").alias("first_month"), F.max("month_start").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("n_months"), F.max("alert_class").alias("peak_class"), peak.alias("_peak")).select(
        *SERIES, "first_month", "last_month", "n_months", "peak_class", F.col("_peak.value").alias("peak_value"),
        F.date_from_unix_date(-F.col("_peak.day")).alias("peak_month"))
