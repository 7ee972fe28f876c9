"""Champion selection, leaderboards and the champion-metrics log over model trials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bloomcast import config as C

RUN_PAIR_KEYS = ["run_id", "network_id", "site", "target"]
METRICS = ["macro_f1", "roc_auc", "weighted_precision"]


def without_nan(df: DataFrame, cols: list[str] = METRICS) -> DataFrame:
    """NaN metrics become NULL, so they never sort above real numbers."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


def family_rank(model: Column) -> Column:
    """Tie order of model families: logistic, forest, network, then anything else."""
    ranks = F.create_map(*[x for i, m in enumerate(C.FAMILY_ORDER) for x in (F.lit(m), F.lit(i))])
    return F.coalesce(F.try_element_at(ranks, model), F.lit(len(C.FAMILY_ORDER)))


def auc_tier(auc: Column) -> Column:
    """1 for AUC >= 0.60, 2 for >= 0.50, else (NULL included) 3."""
    hi, lo = C.AUC_TIERS
    return F.when(auc >= hi, 1).when(auc >= lo, 2).otherwise(3)


def select_champion(trials: DataFrame, keys: list[str] = RUN_PAIR_KEYS) -> DataFrame:
    """The winner per group: the best tier present, then highest macro-F1 (NULL lowest),
    then family order, then smallest trial id. Two small aggregations; no sort of groups."""
    clean = without_nan(trials).withColumn("_tier", auc_tier(F.col("roc_auc")))
    chosen = clean.groupBy(*keys).agg(F.min("_tier").alias("tier"))
    eligible = clean.join(chosen, keys).where((F.col("_tier") == F.col("tier")) | (F.col("tier") == 3))
    order = F.struct(F.col("macro_f1").isNull().alias("_f1_null"), (-F.col("macro_f1")).alias("_neg_f1"),
                     family_rank(F.col("model")).alias("_fam"), F.col("trial_id").alias("_tid"))
    best = eligible.groupBy(*keys, "tier").agg(F.min(order).alias("_best"))
    return best.join(eligible.drop("tier"), keys).where(F.col("trial_id") == F.col("_best._tid")) \
        .select(*keys, "trial_id", "model", F.col("tier").cast("int").alias("tier"), *METRICS,
                *[c for c in trials.columns if c not in keys + ["trial_id", "model"] + METRICS])


def leaderboard(trials: DataFrame) -> DataFrame:
    """Each trial's position within its run (ordered by target, site, macro-F1 descending
    with NULL last, family order, trial id) and its rank within the run's target and site.

    Ranks within (run, target, site) come from a window over that small group; positions
    add the sizes of the run's earlier groups, computed on the per-group table, so no task
    ever orders a whole run.
    """
    clean = without_nan(trials)
    pair = ["run_id", "target", "site"]
    w = Window.partitionBy(*pair).orderBy(F.col("macro_f1").desc_nulls_last(), family_rank(F.col("model")),
                                         F.col("trial_id"))
    ranked = clean.withColumn("rank_in_pair", F.row_number().over(w).cast("int"))
    sizes = clean.groupBy(*pair).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("run_id").orderBy("target", "site").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return ranked.join(offsets, pair).select(
        "trial_id", "run_id", (F.col("_offset") + F.col("rank_in_pair")).cast("int").alias("position"),
        "rank_in_pair")


def champion_metrics(trials: DataFrame) -> DataFrame:
    """One metrics-history row per run and pair: the champion's metrics and parameters."""
    return select_champion(trials).select(
        "run_id", "trained_at", "network_id", "site", "target", "model", *METRICS, "params")


def metric_history(log: DataFrame) -> DataFrame:
    """Logged champion metrics with their position in training order per pair."""
    w = Window.partitionBy("network_id", "site", "target").orderBy("trained_at", "run_id")
    return log.select("network_id", "site", "target", "run_id", "trained_at",
                      F.row_number().over(w).cast("int").alias("position"), "model", *METRICS)
