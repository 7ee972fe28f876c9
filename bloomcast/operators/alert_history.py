"""Stored forecasts: merging forecast writes into the history and scoring forecasts
against the alert level observed later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["network_id", "site", "forecast_date", "target"]
HISTORY_COLUMNS = ["prediction_id", "run_at", "network_id", "site", "forecast_date", "target",
                   "alert_class", "label"]


def upsert_alert_history(history: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply writes in (run_at, write_id) order: the last write per key sets class, label and
    run time; a stored key keeps its prediction id, a new key takes its first write's id.

    Writes collapse to one row per key (a partial aggregation), then a full outer join
    with the history. Re-applying the same batch yields the same table.
    """
    per_key = writes.groupBy(*KEY).agg(
        F.max(F.struct("run_at", "write_id", "alert_class", "label")).alias("_last"),
        F.min(F.struct("run_at", "write_id")).alias("_first"))
    merged = history.join(per_key, KEY, "full_outer")
    touched = F.col("_last").isNotNull()
    return merged.select(
        F.coalesce(F.col("prediction_id"), F.col("_first.write_id")).alias("prediction_id"),
        F.when(touched, F.col("_last.run_at")).otherwise(F.col("run_at")).alias("run_at"),
        *KEY,
        F.when(touched, F.col("_last.alert_class")).otherwise(F.col("alert_class")).alias("alert_class"),
        F.when(touched, F.col("_last.label")).otherwise(F.col("label")).alias("label"))


def forecast_hit_rate(history: DataFrame, observed: DataFrame) -> DataFrame:
    """Share of stored forecasts whose class equals the class observed in the forecast month.

    ``observed`` holds network_id, site, target, month_start and alert_class.
    """
    obs = observed.where(F.col("alert_class").isNotNull()).select(
        "network_id", "site", "target", "month_start", F.col("alert_class").alias("_observed"))
    fc = history.withColumn("month_start", F.trunc("forecast_date", "month"))
    matched = fc.join(obs, ["network_id", "site", "target", "month_start"])
    return matched.groupBy("network_id", "site", "target").agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.sum((F.col("alert_class") == F.col("_observed")).cast("long")).alias("n_hits")) \
        .withColumn("hit_rate", F.col("n_hits") / F.col("n_matched"))
