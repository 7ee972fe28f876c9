"""Forecast writes applied to the stored alert history as they arrive.

Per key the table remembers the first and the last write seen so far, ordered by
(run_at, write_id). Folding a micro-batch takes the least first and the greatest last,
so writes take effect in run_at order whatever batch carries them, and replaying a batch
changes nothing. A micro-batch rewrites only the buckets of the keys it writes to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bloomcast.operators.alert_history import HISTORY_COLUMNS, KEY
from bloomcast.sources.keyed_table import KeyedTable
from bloomcast.sources.schemas import ALERT_HISTORY, ALERT_WRITES

_FIRST = T.StructType([T.StructField("run_at", T.TimestampType()), T.StructField("write_id", T.LongType())])
_LAST = T.StructType([T.StructField("run_at", T.TimestampType()), T.StructField("write_id", T.LongType()),
                      T.StructField("alert_class", T.IntegerType()), T.StructField("label", T.StringType())])
STATE = T.StructType(list(ALERT_HISTORY.fields) + [T.StructField("first_write", _FIRST),
                                                    T.StructField("last_write", _LAST)])


def initial_state(history: DataFrame) -> DataFrame:
    return history.select(*HISTORY_COLUMNS, F.lit(None).cast(_FIRST).alias("first_write"),
                          F.lit(None).cast(_LAST).alias("last_write"))


def fold_writes(state: DataFrame, writes: DataFrame) -> DataFrame:
    per_key = writes.groupBy(*KEY).agg(
        F.min(F.struct("run_at", "write_id")).alias("_first"),
        F.max(F.struct("run_at", "write_id", "alert_class", "label")).alias("_last"))
    merged = state.join(per_key, KEY, "full_outer")
    return merged.select(
        "prediction_id", "run_at", *KEY, "alert_class", "label",
        F.least("first_write", "_first").alias("first_write"),
        F.greatest("last_write", "_last").alias("last_write"))


def current_history(state: DataFrame) -> DataFrame:
    """The alert history as users see it."""
    last = F.col("last_write")
    return state.select(
        F.coalesce(F.col("prediction_id"), F.col("first_write.write_id")).alias("prediction_id"),
        F.when(last.isNotNull(), last.run_at).otherwise(F.col("run_at")).alias("run_at"),
        *KEY,
        F.when(last.isNotNull(), last.alert_class).otherwise(F.col("alert_class")).alias("alert_class"),
        F.when(last.isNotNull(), last.label).otherwise(F.col("label")).alias("label"))


def apply_writes_batch(batch: DataFrame, batch_id: int, table: str, history: DataFrame) -> None:
    KeyedTable(batch.sparkSession, table, STATE, KEY).merge(batch, fold_writes, version=batch_id, start=initial_state(history))


def start_alert_writes(spark: SparkSession, landing_dir: str, history: DataFrame, table: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True):
    stream = spark.readStream.schema(ALERT_WRITES).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(landing_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, batch_id: apply_writes_batch(df, batch_id, table, history))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_history(spark: SparkSession, table: str) -> DataFrame:
    return current_history(KeyedTable(spark, table, STATE, KEY).read())
