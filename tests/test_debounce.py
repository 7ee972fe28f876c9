"""Bursts fire once, after silence, with late notifications, and across a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from bloomcast.sources.schemas import SOURCE_CHANGES
from bloomcast.streaming.debounce import read_fired, start_debounced

START = dt.datetime(2026, 1, 1, 12)


def notify(spark, folder, *events):
    """Land made-up notifications given as (network, second)."""
    rows = [(i, n, "lab_results", "INSERT", i, START + dt.timedelta(seconds=s), START) for i, (n, s) in enumerate(events)]
    names = ["event_id", "network_id", "source", "op", "record_id", "changed_at", "received_at"]
    assert sorted(names) == sorted(SOURCE_CHANGES.fieldNames())
    spark.createDataFrame([tuple(dict(zip(names, row))[c] for c in SOURCE_CHANGES.fieldNames()) for row in rows], SOURCE_CHANGES) \
        .coalesce(1).write.mode("append").parquet(folder)


def fired(spark, table):
    return sorted((r["network_id"], (r["burst_start"] - START).seconds, (r["burst_end"] - START).seconds, r["n_events"]) for r in read_fired(spark, table).collect())


def open_bursts(query):
    return sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"]) if query.lastProgress else 0


def wait_for(found, expected, seconds=120):
    end = time.time() + seconds
    while time.time() < end and found() != expected:
        time.sleep(0.5)
    assert found() == expected


def test_bursts_fire_once_across_a_restart(spark):
    run = tempfile.mkdtemp(prefix="debounce-")
    landing, table, checkpoint = (os.path.join(run, name) for name in ("landing", "fired", "checkpoint"))
    handed = []

    def start():
        return start_debounced(spark, landing, table, checkpoint, lambda bursts: handed.extend(r["network_id"] for r in bursts.collect()), gap_seconds=15)

    notify(spark, landing, (1, 20), (1, 25), (2, 0))
    query = start()
    wait_for(lambda: open_bursts(query), 2)
    notify(spark, landing, (1, 10))  # late, and still part of the open burst
    wait_for(lambda: fired(spark, table), [(1, 10, 25, 3), (2, 0, 0, 1)])
    notify(spark, landing, (2, 90))
    wait_for(lambda: open_bursts(query), 1)
    query.stop()
    query = start()
    wait_for(lambda: fired(spark, table), [(1, 10, 25, 3), (2, 0, 0, 1), (2, 90, 90, 1)])
    query.stop()
    assert sorted(handed) == [1, 2, 2]
