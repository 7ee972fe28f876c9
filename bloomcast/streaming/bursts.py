"""Bursts of change notifications: per network, events in changed_at order join the
current burst when less than ten seconds after the previous one.

The batch form sessionises a whole table. The streaming form keeps a table of bursts and, per
micro-batch, re-sessionises only the stored bursts within reach of the new events (their
time span widened by the gap), so a late event can join or merge bursts and none is lost.
A burst is stored as one row per changed record and source, so its size has no limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bloomcast import config as C
from bloomcast.runtime import join_spread
from bloomcast.sources.schemas import SOURCE_CHANGES
from bloomcast.streaming import snapshots

BURST_STATE = T.StructType([
    T.StructField("network_id", T.LongType()),
    T.StructField("burst_start", T.TimestampType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("first_at", T.TimestampType()),
    T.StructField("last_at", T.TimestampType()),
    T.StructField("n_events", T.LongType()),
])


def _as_spans(events: DataFrame) -> DataFrame:
    """Each event as a span of its own."""
    return events.select("network_id", "record_id", "source", F.col("changed_at").alias("first_at"),
                         F.col("changed_at").alias("last_at"), F.lit(1).cast("long").alias("n_events"))


def assign_bursts(spans: DataFrame, gap_seconds: int = C.BURST_GAP_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``burst_start`` to spans (``network_id``, ``first_at``, ``last_at``).

    A span that begins less than ``gap_seconds`` after the latest end before it belongs to the
    same burst. Spans are ordered within (network, hour) buckets, so no task gathers a network;
    only one row per bucket is scanned per network, to carry the latest end and the latest
    burst into the buckets after it.
    """
    keys = ["network_id", "_bucket"]
    within = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    earlier = Window.partitionBy("network_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    rows = spans.withColumn("_bucket", F.floor(F.unix_micros("first_at") / F.lit(bucket_seconds * 1_000_000)))

    ends = rows.groupBy(*keys).agg(F.max("last_at").alias("_end")).select(*keys, F.max("_end").over(earlier).alias("_reached"))
    before = F.greatest(F.max("last_at").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.col("_reached"))
    gap = F.unix_micros("first_at") - F.unix_micros(before)
    rows = rows.join(ends, keys).withColumn(
        "_start", F.when(before.isNull() | (gap >= gap_seconds * 1_000_000), F.col("first_at")))

    starts = rows.groupBy(*keys).agg(F.max("_start").alias("_last")).select(*keys, F.max("_last").over(earlier).alias("_carried"))
    # A range frame holds all spans that begin together, whichever of them was marked as the start.
    latest = F.max("_start").over(Window.partitionBy(*keys).orderBy("first_at").rangeBetween(Window.unboundedPreceding, 0))
    return rows.join(starts, keys).withColumn("burst_start", F.coalesce(latest, "_carried")) \
        .select(*spans.columns, "burst_start")


def burst_report(rows: DataFrame, gap_seconds: int = C.BURST_GAP_SECONDS) -> DataFrame:
    """One row per burst with its firing time, distinct records and sorted sources."""
    return rows.groupBy("network_id", "burst_start").agg(
        F.max("last_at").alias("burst_end"), F.sum("n_events").alias("n_events"),
        F.count_distinct("record_id").alias("n_records"), F.array_sort(F.collect_set("source")).alias("sources")).select(
        "network_id", "burst_start", "burst_end",
        (F.col("burst_end") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("fires_at"),
        "n_events", "n_records", "sources")


def change_bursts(events: DataFrame, gap_seconds: int = C.BURST_GAP_SECONDS,
                  bucket_seconds: int = 3600) -> DataFrame:
    """Batch form: all bursts of a table of change notifications."""
    return burst_report(assign_bursts(_as_spans(events), gap_seconds, bucket_seconds), gap_seconds)


def apply_burst_batch(batch: DataFrame, batch_id: int, table: str,
                      gap_seconds: int = C.BURST_GAP_SECONDS) -> None:
    """Fold one micro-batch of notifications into the burst table."""
    stored = snapshots.read_latest(batch.sparkSession, table, BURST_STATE, before=batch_id)
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    reach = batch.groupBy("network_id").agg((F.min("changed_at") - gap).alias("_from"),
                                            (F.max("changed_at") + gap).alias("_to"))
    burst = ["network_id", "burst_start"]
    ends = stored.groupBy(*burst).agg(F.max("last_at").alias("burst_end"))
    touched = join_spread(ends, reach, "network_id", "burst_start").where(
        (F.col("burst_end") >= F.col("_from")) & (F.col("burst_start") <= F.col("_to"))).select(*burst)
    redone = stored.join(touched, burst, "left_semi").drop("burst_start").unionByName(_as_spans(batch))
    merged = assign_bursts(redone, gap_seconds).groupBy(*burst, "record_id", "source").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n_events").alias("n_events"))
    kept = stored.join(touched, burst, "left_anti")
    snapshots.write_version(kept.unionByName(merged).select(*BURST_STATE.fieldNames()), table, batch_id)


def start_change_bursts(spark: SparkSession, landing_dir: str, table: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True):
    stream = spark.readStream.schema(SOURCE_CHANGES).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(landing_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, batch_id: apply_burst_batch(df, batch_id, table))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_bursts(spark: SparkSession, table: str) -> DataFrame:
    return burst_report(snapshots.read_latest(spark, table, BURST_STATE))
