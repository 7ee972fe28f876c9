"""Fire one trigger per burst of change notifications, once a network has been silent for a while.

The stream keeps one small state row per network, the burst that is still open, and a timer. Every
notification joins the open burst and starts the timer anew, however late it is; when the timer runs out,
the burst is fired and its state goes. State and timers lie in the stream's checkpoint, so a restart goes on
with the bursts that were open. Fired bursts are stored under the number of their micro-batch: one that runs
again after a failure replaces its own rows and fires nothing twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bloomcast import config as C
from bloomcast.runtime import ship_package
from bloomcast.sources.schemas import SOURCE_CHANGES
from bloomcast.sources.sinks import path_exists

FIRED = "network_id long, burst_start timestamp, burst_end timestamp, n_events long"
_OPEN = "first_us long, last_us long, n_events long"


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per network and batch of rows, so that a busy network sends little to the task with its state."""
    for rows in batches:
        yield rows.groupby("network_id", as_index=False).agg({"first_us": "min", "last_us": "max", "n_events": "sum"})


def _debouncer(gap_seconds: float):
    def debounce(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Add a network's notifications to its open burst, or fire the burst when its timer has run out."""
        if state.hasTimedOut:
            first, last, n = state.get
            state.remove()
            yield pd.DataFrame({"network_id": [key[0]], "burst_start": pd.to_datetime([first], unit="us"),
                                "burst_end": pd.to_datetime([last], unit="us"), "n_events": [n]})
            return
        first, last, n = state.get if state.exists else (None, None, 0)
        for rows in batches:
            first = min(x for x in (first, int(rows["first_us"].min())) if x is not None)
            last = max(x for x in (last, int(rows["last_us"].max())) if x is not None)
            n += int(rows["n_events"].sum())
        state.update((first, last, n))
        state.setTimeoutDuration(int(gap_seconds * 1000))

    return debounce


def fired_bursts(notifications: DataFrame, gap_seconds: float = C.BURST_GAP_SECONDS) -> DataFrame:
    """Streaming bursts (``network_id``, ``burst_start``, ``burst_end``, ``n_events``), each once its network was silent for the gap."""
    ship_package(notifications.sparkSession)
    at = F.unix_micros("changed_at")
    events = notifications.select("network_id", at.alias("first_us"), at.alias("last_us"), F.lit(1).cast("long").alias("n_events"))
    return events.mapInPandas(_combine, events.schema).groupBy("network_id").applyInPandasWithState(_debouncer(gap_seconds), FIRED, _OPEN, "append", GroupStateTimeout.ProcessingTimeTimeout)


def start_debounced(spark: SparkSession, landing_dir: str, table: str, checkpoint: str, on_burst: Callable[[DataFrame], None] | None = None,
                    gap_seconds: float = C.BURST_GAP_SECONDS):
    """Follow the notifications that land in ``landing_dir``; store every fired burst in ``table`` and hand it to ``on_burst``.

    ``on_burst`` gets the fired bursts of a micro-batch, for instance to refresh their networks. It may see a
    burst again if it failed or the process ended before the micro-batch was complete, so it must be repeatable.
    """
    def fire(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(table, f"batch={batch_id:012d}")
        batch.write.mode("overwrite").parquet(path)
        fired = spark.read.schema(FIRED).parquet(path)
        if on_burst is not None and not fired.isEmpty():
            on_burst(fired)

    # Timers run out in micro-batches, and after a restart Spark plans one only for new data: a clock provides it.
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load().where("value < 0")
    stream = spark.readStream.schema(SOURCE_CHANGES).parquet(landing_dir).unionByName(
        clock.select(*[F.lit(None).cast(field.dataType).alias(field.name) for field in SOURCE_CHANGES]))
    return fired_bursts(stream, gap_seconds).writeStream.outputMode("append").option("checkpointLocation", checkpoint) \
        .trigger(processingTime="1 second").foreachBatch(fire).start()


def read_fired(spark: SparkSession, table: str) -> DataFrame:
    """All bursts fired so far."""
    return spark.read.schema(FIRED).parquet(os.path.join(table, "batch=*")) if path_exists(spark, table) else spark.createDataFrame([], FIRED)
