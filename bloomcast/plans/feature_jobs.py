"""Feature and validation jobs over the curated table: (spark, base_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast.operators import features as FE
from bloomcast.operators import metrics, validation
from bloomcast.plans.inputs import curated
from bloomcast.runtime import cut_lineage


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The zero-filled feature table, written once for the steps that read it again."""
    return cut_lineage(FE.build_features(curated(spark, base_dir)))


def build_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.build_features(curated(spark, base_dir))


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.lag_features(curated(spark, base_dir))


def rolling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.rolling_stats(curated(spark, base_dir))


def next_step_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.next_step_labels(feature_table(spark, base_dir))


def latest_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.latest_rows(feature_table(spark, base_dir))


def training_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.training_eligibility(FE.labelled_rows(feature_table(spark, base_dir)))


def _folds(spark: SparkSession, base_dir: str) -> DataFrame:
    labels = FE.labelled_rows(feature_table(spark, base_dir))
    rows = validation.eligible_rows(labels, validation.training_eligibility(labels))
    return validation.time_series_folds(rows)


def time_series_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return _folds(spark, base_dir).select(*validation.PAIR_KEYS, "n_splits", "fold", "record_id",
                                          "position", "role")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.class_weights(_folds(spark, base_dir))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = feature_table(spark, base_dir)
    labels = FE.labelled_rows(feats)
    rows = validation.eligible_rows(labels, validation.training_eligibility(labels))
    train = validation.time_series_folds(rows, (3,)).where(F.col("role") == "train") \
        .select(*validation.PAIR_KEYS, "fold", "record_id")
    joined = train.join(feats.select("record_id", *FE.FEATURE_COLUMNS), "record_id")
    return validation.fold_scaling(joined, validation.PAIR_KEYS + ["fold"], FE.FEATURE_COLUMNS)


def persistence_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Macro-F1, weighted precision and accuracy of 'next month equals this month'."""
    labels = FE.next_step_labels(feature_table(spark, base_dir)).where(F.col("label").isNotNull())
    pred = labels.select(*validation.PAIR_KEYS, F.col("label").alias("truth"),
                         F.col("current_class").alias("prediction"))
    return metrics.classification_scores(pred, validation.PAIR_KEYS)


def dominance_persistence_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC of this month's dominance percentage as a score for next month's class."""
    feats = feature_table(spark, base_dir)
    labels = FE.next_step_labels(feats).where((F.col("target") == "Dominancia") & F.col("label").isNotNull())
    scored = labels.join(feats.select("record_id", F.col("dominance_pct").alias("score")), "record_id") \
        .select("network_id", "site", F.col("label").alias("truth"), "score")
    return metrics.binary_auc(scored, ["network_id", "site"])
