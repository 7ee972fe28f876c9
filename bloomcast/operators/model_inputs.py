"""Warnings about the inputs of forecast models: features that no longer arrive or have drifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomcast.operators.features import FEATURE_COLUMNS, SERIES_KEYS, unusable, zero_filled
from bloomcast.operators.model_store import PAIR_KEYS, current_bundles

#: Rows of a series that count as recent: a year of monthly records.
RECENT_ROWS = 12


def recent_inputs(raw_features: DataFrame, recent_rows: int = RECENT_ROWS) -> DataFrame:
    """Per series, the number of its last rows and, by feature, how many lack it and its zero-filled mean.

    One aggregate over at most ``recent_rows`` rows a series, whatever the number of models.
    """
    newest_first = Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("sample_date"), F.desc("record_id"))
    recent = raw_features.withColumn("_age", F.row_number().over(newest_first)).where(F.col("_age") <= recent_rows)
    per_feature = [F.struct(F.count_if(unusable(F.col(c))).alias("n_missing"), F.avg(zero_filled(F.col(c))).alias("mean"))
                   for c in FEATURE_COLUMNS]
    return recent.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.map_from_arrays(F.array(*[F.lit(c) for c in FEATURE_COLUMNS]), F.array(*per_feature)).alias("inputs"))


def check_model_inputs(raw_features: DataFrame, store: DataFrame, recent_rows: int = RECENT_ROWS) -> DataFrame:
    """One row per current model and entry of its feature list, over the site's last ``recent_rows`` rows.

    ``mean_z`` tells how many training deviations the recent mean lies from the training mean. A
    feature that the feature table lacks is missing in every row and scores as 0, as in a forecast.
    """
    models = current_bundles(store).select(*PAIR_KEYS, "bundle_id", F.posexplode(F.arrays_zip("features", "center", "scale")).alias("pos", "f"))
    found = models.join(recent_inputs(raw_features, recent_rows), SERIES_KEYS, "left")
    known = F.coalesce(F.col("f.features").isin(FEATURE_COLUMNS), F.lit(False))
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0))
    of_feature = F.when(known, F.try_element_at("inputs", F.col("f.features")))
    mean = F.when(known, of_feature["mean"]).when(n_rows > 0, F.lit(0.0))
    return found.select(
        *PAIR_KEYS, "bundle_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("f.features").alias("feature"),
        known.alias("is_known"), n_rows.alias("n_rows"),
        F.when(known, F.coalesce(of_feature["n_missing"], F.lit(0))).otherwise(n_rows).alias("n_missing"),
        F.try_divide(mean - F.col("f.center"), F.col("f.scale")).alias("mean_z"))
