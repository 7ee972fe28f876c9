"""Merges into a bucketed table touch only the buckets of their keys, and fail or repeat without harm."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bloomcast.operators.alert_history import KEY, upsert_alert_history
from bloomcast.sources.keyed_table import KeyedTable, replace_rows
from bloomcast.sources.schemas import ALERT_HISTORY
from bloomcast.sources.tables import read_table
from tests.helpers import assert_same_rows


@pytest.fixture()
def table(spark):
    rows = spark.range(500).select("id", F.lit("old").alias("value"))
    made = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-"), rows.schema, ["id"], n_buckets=16)
    made.merge(rows, replace_rows(["id"]))
    return made


def test_small_merge_leaves_other_buckets_alone(spark, table):
    before = table.folders()
    changes = spark.createDataFrame([(3, "new"), (1000, "new")], "id long, value string")
    table.merge(changes, replace_rows(["id"]))
    after = table.folders()
    assert 1 <= sum(before.get(b) != folder for b, folder in after.items()) <= 2
    values = {r["id"]: r["value"] for r in table.read().collect()}
    assert len(values) == 501 and {i for i, v in values.items() if v == "new"} == {3, 1000}


def test_failed_merge_leaves_the_old_version(spark, table):
    failing = spark.range(5).select("id", F.raise_error(F.lit("made-up failure")).cast("string").alias("value"))
    with pytest.raises(Exception, match="made-up failure"):
        table.merge(failing, replace_rows(["id"]))
    assert table.latest() == 1 and table.read().where("value = 'old'").count() == 500


def test_repeated_version_starts_from_the_one_before(spark, table):
    add = lambda stored, changes: stored.unionByName(changes)  # not repeatable by itself
    for _ in range(2):
        table.merge(spark.createDataFrame([(1000, "new")], "id long, value string"), add, version=2)
    assert table.read().count() == 501


def test_alert_history_in_batches_equals_one_upsert(spark, medium_dir):
    history, writes = read_table(spark, medium_dir, "alert_history"), read_table(spark, medium_dir, "alert_writes")
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-"), ALERT_HISTORY, KEY)
    by_time = writes.select("*", F.ntile(2).over(Window.orderBy("run_at", "write_id")).alias("half"))
    for half in (1, 2):
        table.merge(by_time.where(F.col("half") == half).drop("half"), upsert_alert_history, start=history)
    assert_same_rows(table.read(), upsert_alert_history(history, writes).toPandas())
