"""Alarms on arriving lab results: order, repeats and corrections, on small made-up readings."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

from bloomcast.sources.schemas import LAB_RESULTS
from bloomcast.streaming import alarms

CHLOROPHYLL = "Chlorophyll a (µg/L)"


def _lab(spark, rows):
    """Lab rows from (reading id, record id, parameter, value)."""
    day = datetime(2024, 3, 1, tzinfo=timezone.utc)
    given = [dict(reading_id=i, record_id=r, network_id=1, site=f"S{i}", sample_date="2024-03-01", parameter=p, value=v, loaded_at=day)
             for i, r, p, v in rows]
    return spark.createDataFrame([tuple(g.get(c) for c in LAB_RESULTS.fieldNames()) for g in given], LAB_RESULTS)


def _standing(spark, table):
    return {(r["record_id"], r["target"]): (r["value"], r["alert_class"], r["site"]) for r in alarms.read_alarms(spark, table).collect()}


def test_later_batches_raise_change_and_withdraw_alarms(spark):
    table, heard = tempfile.mkdtemp(prefix="alarms-"), []
    first = _lab(spark, [(5, 1, CHLOROPHYLL, 30.0), (6, 2, "Microcystis", 4e6), (7, 3, CHLOROPHYLL, None)])
    hear = lambda found: heard.append(sorted(r["record_id"] for r in found.collect()))
    alarms.apply_lab_batch(first, 0, table, hear)
    assert _standing(spark, table) == {(1, "Clorofila"): (30.0, 2, "S5")}
    # An earlier reading of record 1 arrives late and is harmless; a second genus takes record 2 over the threshold.
    second = _lab(spark, [(2, 1, CHLOROPHYLL, 3.0), (8, 2, "Anabaena", 2e6), (9, 3, CHLOROPHYLL, 10.0)])
    for _ in range(2):  # a replayed batch changes nothing
        alarms.apply_lab_batch(second, 1, table, hear)
        assert _standing(spark, table) == {(2, "Cianobacterias"): (6000.0, 1, "S6"), (3, "Clorofila"): (10.0, 1, "S7")}
    alarms.apply_lab_batch(first, 2, table, hear)
    assert len(_standing(spark, table)) == 2
    assert heard == [[1], [2, 3], [2, 3], [2, 3]]


def test_empty_batch(spark):
    table = tempfile.mkdtemp(prefix="alarms-")
    alarms.apply_lab_batch(_lab(spark, []), 0, table)
    assert _standing(spark, table) == {}
