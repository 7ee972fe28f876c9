"""Daily air temperature extremes kept current as station readings stream in.

The streaming aggregation keeps one state row per network and day (bounded by the
calendar) with no watermark, so a reading that arrives after later days still updates
its own day. Each micro-batch's updated rows replace their keys in a bucketed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bloomcast.operators.weather import daily_air_extremes
from bloomcast.sources.keyed_table import KeyedTable, replace_rows
from bloomcast.sources.schemas import AIR_READINGS

DAILY_AIR = T.StructType([
    T.StructField("network_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("air_temp_max", T.DoubleType()), T.StructField("air_temp_min", T.DoubleType()),
    T.StructField("n_readings", T.LongType()),
])
KEY = ["network_id", "day"]


def apply_air_batch(updated: DataFrame, batch_id: int, table: str) -> None:
    """Replace the updated (network, day) rows in the table."""
    fresh = updated.select(*DAILY_AIR.fieldNames())
    KeyedTable(updated.sparkSession, table, DAILY_AIR, KEY).merge(fresh, replace_rows(KEY), version=batch_id)


def start_daily_air(spark: SparkSession, landing_dir: str, table: str, checkpoint: str,
                    files_per_batch: int = 1, available_now: bool = True):
    stream = spark.readStream.schema(AIR_READINGS).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(landing_dir)
    writer = daily_air_extremes(stream).writeStream.outputMode("update") \
        .option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, batch_id: apply_air_batch(df, batch_id, table))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_air(spark: SparkSession, table: str) -> DataFrame:
    return KeyedTable(spark, table, DAILY_AIR, KEY).read()
