"""Alarms on lab results as they arrive, before the monthly curation has run.

The state has one row per record: its header and the first reading of each watched parameter, all
ordered by reading id. Folding readings in takes the least of each, so order, repeated deliveries and
replayed batches do not matter. A micro-batch rewrites only the buckets that hold its records, and
alarms are read off the state without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bloomcast import config as C
from bloomcast.functions.alerts import alert_label
from bloomcast.operators.levels import alert_class
from bloomcast.runtime import cut_lineage
from bloomcast.sources.ingest import valid_lab_rows
from bloomcast.sources.keyed_table import KeyedTable
from bloomcast.sources.schemas import LAB_RESULTS

OnAlarms = Callable[[DataFrame], None]

_WATCHED = {**{p: c for p, c in C.PARAMETER_COLUMNS.items() if c == "chlorophyll"}, **{g: g for g in C.GENERA}}
_READING = T.StructType([T.StructField("reading_id", T.LongType()), T.StructField("value", T.DoubleType())])
_HEADER = T.StructType([T.StructField("reading_id", T.LongType()), T.StructField("network_id", T.LongType()),
                        T.StructField("site", T.StringType()), T.StructField("sample_date", T.DateType())])
STATE = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("header", _HEADER),
                      *[T.StructField(column, _READING) for column in _WATCHED.values()]])


def first_readings(lab: DataFrame) -> DataFrame:
    """The state that raw lab rows amount to on their own."""
    value = F.col("value")
    readings = [F.min(F.when((F.col("parameter") == parameter) & value.isNotNull(), F.struct("reading_id", "value"))).alias(column)
                for parameter, column in _WATCHED.items()]
    header = F.min(F.struct("reading_id", "network_id", "site", "sample_date")).alias("header")
    return valid_lab_rows(lab).groupBy("record_id").agg(header, *readings)


def fold_readings(state: DataFrame, found: DataFrame) -> DataFrame:
    """Both states in one, each record with the earlier of its readings."""
    columns = [c for c in STATE.fieldNames() if c != "record_id"]
    return state.unionByName(found).groupBy("record_id").agg(*[F.min(c).alias(c) for c in columns])


def threshold_alarms(state: DataFrame) -> DataFrame:
    """Records at alert class 1 or higher, per target.

    A genus without a reading adds nothing: a partial count over the threshold is an alarm already.
    """
    genera = F.array_compact(F.array(*[F.col(f"{g}.value") for g in C.GENERA]))
    cells = F.when(F.size(genera) > 0, F.aggregate(genera, F.lit(0.0), lambda total, x: total + x))
    targets = F.inline(F.array(F.struct(F.lit("Clorofila").alias("target"), F.col("chlorophyll.value").alias("value")),
                               F.struct(F.lit("Cianobacterias").alias("target"), (cells / F.lit(1000.0)).alias("value"))))
    rows = state.select("record_id", "header.network_id", "header.site", "header.sample_date", targets) \
        .withColumn("alert_class", alert_class(F.col("target"), F.col("value"))).where(F.col("alert_class") >= 1)
    return rows.select("record_id", "target", "network_id", "site", "sample_date", "value", "alert_class",
                       alert_label(F.col("target"), F.col("alert_class")).alias("label"))


def _table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, STATE, ["record_id"])


def apply_lab_batch(batch: DataFrame, batch_id: int, path: str, on_alarms: OnAlarms | None = None) -> None:
    """Fold a micro-batch in, then hand the standing alarms of its records to ``on_alarms``. A batch that is
    replayed after a stop hands them over again."""
    table = _table(batch.sparkSession, path)
    table.merge(cut_lineage(first_readings(batch)), fold_readings, version=batch_id)
    if on_alarms is not None:
        on_alarms(threshold_alarms(table.read_rows(batch.select("record_id"))))


def start_threshold_alarms(spark: SparkSession, landing_dir: str, path: str, checkpoint: str, on_alarms: OnAlarms | None = None,
                           files_per_batch: int = 1, available_now: bool = True):
    stream = spark.readStream.schema(LAB_RESULTS).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda batch, batch_id: apply_lab_batch(batch, batch_id, path, on_alarms))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_alarms(spark: SparkSession, path: str) -> DataFrame:
    """All alarms that stand after the batches so far."""
    return threshold_alarms(_table(spark, path).read())
