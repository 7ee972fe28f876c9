"""Ingestion: every distinct reading lands once, in the clean table or the quarantine."""

from __future__ import annotations

import os

import pytest
import tempfile

from bloomcast.sources import ingest
from bloomcast.sources.tables import read_table


def test_clean_and_quarantine_partition_the_readings(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    raw = read_table(spark, base, "lab_results")
    out = tempfile.mkdtemp(prefix="ingest-")
    clean_path, quarantine_path = os.path.join(out, "clean"), os.path.join(out, "quarantine")
    ingest.write_ingested(raw, clean_path, quarantine_path)
    clean = spark.read.parquet(clean_path)
    quarantine = spark.read.parquet(quarantine_path)
    distinct_ids = raw.select("reading_id").distinct().count()
    assert clean.count() + quarantine.count() == distinct_ids
    assert clean.select("reading_id").union(quarantine.select("reading_id")).distinct().count() == distinct_ids
    reasons = {r[0] for r in quarantine.select("reject_reason").distinct().collect()}
    assert reasons <= {"missing_date", "invalid_date", "empty_parameter"}
    assert clean.where("parameter <> trim(parameter) OR isnan(value)").count() == 0
    # Rerunning on the same input gives the same table.
    n_clean = clean.count()
    ingest.write_ingested(raw, clean_path, quarantine_path)
    assert spark.read.parquet(clean_path).count() == n_clean


def test_invalid_rows_are_quarantined(spark):
    # Made-up readings: a padded date, a day/month/year date, an impossible date, an empty
    # parameter and a NULL date, plus one valid reading delivered twice.
    rows = [
        (1, 10, 1, "C1", " 2020-01-01", None, None, "pH", 7.0),
        (2, 10, 1, "C1", "01/02/2020", None, None, "pH", 7.0),
        (3, 10, 1, "C1", "2019-13-02", None, None, "pH", 7.0),
        (4, 10, 1, "C1", "2020-01-01", None, None, "   ", 7.0),
        (5, 10, 1, "C1", None, None, None, "pH", 7.0),
        (6, 10, 1, "C1", "2020-01-01", None, None, " pH  ", float("nan")),
        (6, 10, 1, "C1", "2020-01-01", None, None, " pH  ", float("nan")),
    ]
    raw = spark.createDataFrame(rows, "reading_id long, record_id long, network_id long, site string, "
                                      "sample_date string, thermal_state string, stratification_note string, "
                                      "parameter string, value double")
    from pyspark.sql import functions as F
    raw = raw.withColumn("loaded_at", F.current_timestamp())
    clean = ingest.clean_lab_results(raw).collect()
    assert [(r.reading_id, r.parameter, r.value) for r in clean] == [(6, "pH", None)]
    refused = {r.reading_id: r.reject_reason for r in ingest.quarantined_lab_results(raw).collect()}
    assert refused == {1: "invalid_date", 2: "invalid_date", 3: "invalid_date", 4: "empty_parameter",
                       5: "missing_date"}


def test_stream_batches_count_each_reading_once(spark, data_root):
    import tempfile as tf

    from bloomcast.streaming import ingest as stream_ingest
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "lab_results")
    first = raw.where("reading_id % 2 = 0")
    out = tf.mkdtemp(prefix="stream-ingest-")
    clean_path, quarantine_path = os.path.join(out, "clean"), os.path.join(out, "quarantine")
    stream_ingest.apply_lab_batch(first, clean_path, quarantine_path)
    stream_ingest.apply_lab_batch(first, clean_path, quarantine_path)  # a replayed batch
    stream_ingest.apply_lab_batch(raw, clean_path, quarantine_path)  # re-deliveries of batch one
    clean = stream_ingest.read_clean(spark, clean_path)
    assert clean.count() == ingest.clean_lab_results(raw).count()
    assert clean.select("reading_id").distinct().count() == clean.count()
