"""Feature table of each site series: current values, calendar terms, thermal one-hot,
lags and rolling statistics, then zero filling; plus next-step labels and latest rows.

A series is one network and site, ordered by sample date then record id. Steps are
rows, not months. Every window shares one specification, so the whole feature table
costs one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bloomcast import config as C
from bloomcast.functions import alerts
from bloomcast.functions.calendar import forecast_date, month_cos, month_sin

SERIES_KEYS = ["network_id", "site"]
KEY_COLUMNS = ["record_id", "network_id", "site", "sample_date"]
CURRENT_COLUMNS = ["chlorophyll", "cyano_per_ml", "algae_per_ml", "dominance_pct", "inorganic_n",
                   "water_temp", "level_m", "total_p", "reactive_p", "ph", "conductivity", "oxygen",
                   "secchi", "turbidity", "air_temp_max", "air_temp_min"] + C.RAIN_COLUMNS
THERMAL_COLUMNS = [f"thermal_{s}" for s in C.THERMAL_STATES + [C.THERMAL_UNKNOWN]]
LAG_COLUMNS = [f"{c}_lag{k}" for c in C.TREND_COLUMNS for k in C.LAGS]
ROLLING_COLUMNS = [f"{c}_{stat}{n}" for c in C.TREND_COLUMNS
                   for stat, n in [("mean", 3), ("mean", 6), ("std", 3), ("std", 6)]]
FEATURE_COLUMNS = (["month", "month_sin", "month_cos"] + THERMAL_COLUMNS + CURRENT_COLUMNS
                   + LAG_COLUMNS + ROLLING_COLUMNS)

# Target -> the feature column its class is computed from.
TARGET_VALUES = {"Clorofila": "chlorophyll", "Cianobacterias": "cyano_per_ml",
                 "Dominancia": "dominance_pct"}


def series_window() -> Window:
    return Window.partitionBy(*SERIES_KEYS).orderBy("sample_date", "record_id")


def series_rows(curated: DataFrame) -> DataFrame:
    """Curated rows that belong to a series (non-NULL site), with per-ml totals."""
    return curated.where(F.col("site").isNotNull()) \
        .withColumn("cyano_per_ml", F.col("cyano_total") / F.lit(1000.0)) \
        .withColumn("algae_per_ml", F.col("algae_total") / F.lit(1000.0))


def lag_columns() -> list[Column]:
    w = series_window()
    return [F.lag(c, k).over(w).alias(f"{c}_lag{k}") for c in C.TREND_COLUMNS for k in C.LAGS]


def rolling_columns() -> list[Column]:
    w = series_window()
    out = []
    for c in C.TREND_COLUMNS:
        for stat, n in [("mean", 3), ("mean", 6), ("std", 3), ("std", 6)]:
            frame = w.rowsBetween(1 - n, 0)
            fn = F.avg(c) if stat == "mean" else F.stddev_samp(c)
            out.append(fn.over(frame).alias(f"{c}_{stat}{n}"))
    return out


def lag_features(curated: DataFrame) -> DataFrame:
    """Lags 1 to 3 of the trend columns per series, without zero filling."""
    return series_rows(curated).select("record_id", *lag_columns())


def rolling_stats(curated: DataFrame) -> DataFrame:
    """Means and sample deviations over the last 3 and 6 rows, without zero filling."""
    return series_rows(curated).select("record_id", *rolling_columns())


def unusable(c: Column) -> Column:
    """True for NULL, NaN and infinities."""
    return c.isNull() | F.isnan(c) | (c == float("inf")) | (c == float("-inf"))


def zero_filled(c: Column) -> Column:
    """NULL, NaN and infinities become 0."""
    return F.when(unusable(c), F.lit(0.0)).otherwise(c.cast("double"))


def raw_features(curated: DataFrame) -> DataFrame:
    """Keys plus every numeric feature as measured, gaps included."""
    rows = series_rows(curated)
    state = F.coalesce(F.col("thermal_state"), F.lit(C.THERMAL_UNKNOWN))
    thermal = [(state == F.lit(s)).cast("double").alias(f"thermal_{s}")
               for s in C.THERMAL_STATES + [C.THERMAL_UNKNOWN]]
    month = F.col("month").cast("double")
    return rows.select(*KEY_COLUMNS, month.alias("month"), month_sin(month).alias("month_sin"),
                       month_cos(month).alias("month_cos"), *thermal, *CURRENT_COLUMNS,
                       *lag_columns(), *rolling_columns())


def build_features(curated: DataFrame) -> DataFrame:
    """The feature table: keys plus every numeric feature, zero filled."""
    return raw_features(curated).select(*KEY_COLUMNS, *[zero_filled(F.col(c)).alias(c) for c in FEATURE_COLUMNS])


def labelled_rows(features: DataFrame) -> DataFrame:
    """Per row and target: the current class from the zero-filled value and the next row's
    class as the label (NULL on each series' last row). Keeps ``sample_date``."""
    w = series_window()
    classes = features.select(
        "record_id", "network_id", "site", "sample_date",
        *[alerts.target_class(t, F.col(v)).alias(f"_c{i}") for i, (t, v) in enumerate(TARGET_VALUES.items())])
    with_next = classes.select("*", *[F.lead(f"_c{i}").over(w).alias(f"_n{i}") for i in range(len(TARGET_VALUES))])
    per_target = [F.struct(F.lit(t).alias("target"), F.col(f"_c{i}").alias("current_class"),
                           F.col(f"_n{i}").alias("label")) for i, t in enumerate(TARGET_VALUES)]
    return with_next.select("record_id", "network_id", "site", "sample_date",
                            F.explode(F.array(*per_target)).alias("t")) \
        .select("record_id", "network_id", "site", "sample_date", "t.target",
                F.col("t.current_class").cast("int").alias("current_class"),
                F.col("t.label").cast("int").alias("label"))


def next_step_labels(features: DataFrame) -> DataFrame:
    return labelled_rows(features).drop("sample_date")


def latest_rows(features: DataFrame) -> DataFrame:
    """Latest row of each series (ties to the larger record id) and its forecast date."""
    latest = features.groupBy(*SERIES_KEYS).agg(F.max(F.struct("sample_date", "record_id")).alias("_l"))
    return latest.select(*SERIES_KEYS, F.col("_l.record_id").alias("record_id"),
                         F.col("_l.sample_date").alias("sample_date"),
                         forecast_date(F.col("_l.sample_date")).alias("forecast_date"))
