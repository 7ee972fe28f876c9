"""Single steps of the training job on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from bloomcast.operators import features as FE
from bloomcast.plans import training


def test_feature_arrays_of_all_records_are_not_broadcast(spark, capsys):
    features = spark.range(20).select(F.col("id").alias("record_id"), *[F.lit(float(i)).alias(c) for i, c in enumerate(FE.FEATURE_COLUMNS)])
    joined = training.with_feature_arrays(spark.range(5).select(F.col("id").alias("record_id"), F.lit(1).alias("label")), features)
    assert [list(r["x"]) for r in joined.collect()] == [[float(i) for i in range(len(FE.FEATURE_COLUMNS))]] * 5
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_a_fold_with_one_training_class_has_no_predictions(spark):
    rows = [(site, position, 1 if site == "flat" else position % 2, [float(position), float(position % 2)])
            for site in ("flat", "mixed") for position in range(12)]
    tasks = spark.createDataFrame(rows, "site string, position int, label int, xs array<double>").select(
        F.lit(1).cast("long").alias("network_id"), "site", F.lit("Clorofila").alias("target"), F.lit(3).alias("n_splits"), F.lit(0).alias("fold"),
        F.lit("logistic").alias("model"), F.lit('{"C": 1.0}').alias("params"), F.when(F.col("position") < 8, "train").otherwise("test").alias("role"),
        F.col("position").cast("long").alias("record_id"), "position", "label", "xs")
    predicted = training._fit(tasks).collect()
    assert sorted((r["site"], r["record_id"], r["predicted_class"]) for r in predicted) == [("mixed", i, i % 2) for i in range(8, 12)]
