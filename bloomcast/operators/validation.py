"""Training-set preparation per modelled site and target: eligibility, expanding-window
folds, balanced class weights and fold-wise standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomcast import config as C

PAIR_KEYS = ["network_id", "site", "target"]


def training_eligibility(labels: DataFrame, sites: list[str] = C.MODELLED_SITES) -> DataFrame:
    """Labelled rows and classes per pair, and whether each model family may train."""
    return labels.where(F.col("site").isin(sites)).groupBy(*PAIR_KEYS).agg(
        F.count("label").alias("n_labelled"),
        F.count_distinct("label").cast("int").alias("n_classes")) \
        .withColumn("eligible_classic", (F.col("n_labelled") >= C.MIN_ROWS_CLASSIC) & (F.col("n_classes") >= 2)) \
        .withColumn("eligible_network", (F.col("n_labelled") >= C.MIN_ROWS_NETWORK) & (F.col("n_classes") >= 2))


def eligible_rows(labels: DataFrame, eligibility: DataFrame, flag: str = "eligible_classic") -> DataFrame:
    """Labelled rows of eligible pairs, with ``position`` 0..n-1 in series order and ``n``."""
    pairs = eligibility.where(F.col(flag)).select(*PAIR_KEYS)
    rows = labels.where(F.col("label").isNotNull()).join(pairs, PAIR_KEYS, "left_semi")
    w = Window.partitionBy(*PAIR_KEYS).orderBy("sample_date", "record_id")
    return rows.withColumn("position", (F.row_number().over(w) - 1).cast("int")) \
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*PAIR_KEYS)))


def time_series_folds(rows: DataFrame, splits: tuple[int, ...] = (C.TUNING_SPLITS, C.EVALUATION_SPLITS)) -> DataFrame:
    """Expanding-window splits: with t = n div (k + 1), fold i tests the t rows from
    n - (k - i) * t on and trains on every earlier row."""
    combos = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(i).alias("i")) for k in splits for i in range(k)])
    exploded = rows.withColumn("_c", F.explode(combos))
    k, i, n, p = F.col("_c.k"), F.col("_c.i"), F.col("n"), F.col("position")
    t = F.floor(n / (k + 1))
    start = n - (k - i) * t
    role = F.when(p < start, F.lit("train")).when(p < start + t, F.lit("test"))
    return exploded.withColumn("role", role).where(F.col("role").isNotNull()).select(
        *PAIR_KEYS, k.cast("int").alias("n_splits"), i.cast("int").alias("fold"), "record_id",
        "position", "role", *[c for c in rows.columns if c not in PAIR_KEYS + ["record_id", "position", "n"]])


def class_weights(folds: DataFrame, n_splits: int = C.EVALUATION_SPLITS) -> DataFrame:
    """Balanced weights n / (m * n_class) over each fold's training rows."""
    keys = PAIR_KEYS + ["fold"]
    counts = folds.where((F.col("n_splits") == n_splits) & (F.col("role") == "train")) \
        .groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy(*keys)
    return counts.withColumn("weight", F.sum("n_rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_rows")))


def fold_scaling(train_rows: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """Centre (mean) and scale (population deviation, 1 when 0) of each feature per group,
    long: one row per group and feature. A wide partial aggregate, unpivoted after."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m__{f}"), F.stddev_pop(f).alias(f"s__{f}")]
    wide = train_rows.groupBy(*keys).agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"m__{f}").alias("center"),
                                         F.col(f"s__{f}").alias("sd")) for f in features])).alias("s")
    return wide.select(*keys, stack).select(
        *keys, "s.feature", F.col("s.center").alias("center"),
        F.when(F.col("s.sd") == 0, F.lit(1.0)).otherwise(F.col("s.sd")).alias("scale"))
