"""Daily weather: air temperature extremes, three-day rainfall per gauge, and the join of
both onto monthly records by network and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomcast import config as C
from bloomcast.functions.calendar import utc_day


def daily_air_extremes(air: DataFrame) -> DataFrame:
    """Largest and smallest non-NULL reading per network and UTC day, over all stations.

    Duplicates cannot move a maximum or minimum, so no de-duplication is needed;
    ``n_readings`` counts them as delivered.
    """
    return air.where(F.col("air_temp_c").isNotNull()) \
        .groupBy("network_id", utc_day(F.col("observed_at")).alias("day")) \
        .agg(F.max("air_temp_c").alias("air_temp_max"), F.min("air_temp_c").alias("air_temp_min"),
             F.count(F.lit(1)).alias("n_readings"))


def daily_rainfall(rain: DataFrame) -> DataFrame:
    """Rain per gauge (network, sensor) and UTC day over distinct non-NULL readings."""
    return rain.where(F.col("rain_mm").isNotNull()).distinct() \
        .groupBy("network_id", "sensor_id", utc_day(F.col("observed_at")).alias("day")) \
        .agg(F.sum("rain_mm").alias("rain_day"))


def rainfall_3d(rain: DataFrame) -> DataFrame:
    """Rain of the day and the two calendar days before, per gauge and day with readings.

    A range frame over the day number, per gauge: days without readings add nothing and
    no gap filling is needed. A gauge's daily series is bounded by the calendar.
    """
    daily = daily_rainfall(rain)
    w = Window.partitionBy("network_id", "sensor_id").orderBy(F.unix_date("day")).rangeBetween(-2, 0)
    return daily.select("network_id", "sensor_id", "day", F.sum("rain_day").over(w).alias("rain_3d"))


def gauge_ids(rain: DataFrame) -> list[int]:
    """The configured gauges and every other one with readings, ascending; each becomes a column of the wide table."""
    present = rain.where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct()
    return sorted({row.sensor_id for row in present.collect()}.union(C.RAIN_GAUGES))


def rain_by_gauge(rain3d: DataFrame, gauges: list[int] = C.RAIN_GAUGES) -> DataFrame:
    """One row per network and day, one ``rain_<id>`` column per gauge id."""
    cols = [F.max(F.when(F.col("sensor_id") == g, F.col("rain_3d"))).alias(f"rain_{g}") for g in gauges]
    return rain3d.groupBy("network_id", "day").agg(*cols)


def join_weather(records: DataFrame, air_daily: DataFrame, rain_wide: DataFrame) -> DataFrame:
    """Attach the day's air extremes and rain columns; a missing match gives NULL.

    Both weather tables are unique on (network, day), so the row count never changes.
    """
    air = air_daily.select("network_id", F.col("day").alias("sample_date"), "air_temp_max", "air_temp_min")
    wet = rain_wide.withColumnRenamed("day", "sample_date")
    return records.join(air, ["network_id", "sample_date"], "left") \
        .join(wet, ["network_id", "sample_date"], "left")
