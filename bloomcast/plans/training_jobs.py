"""Imputation-model and training jobs: (spark, base_dir) -> DataFrame."""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast import config as C
from bloomcast.operators import imputation, selection
from bloomcast.operators import features as FE
from bloomcast.operators.model_scoring import score_models
from bloomcast.plans import backtest, imputation_models, training
from bloomcast.plans.feature_jobs import feature_table
from bloomcast.plans.curation import finish, median_chain
from bloomcast.plans.inputs import sources
from bloomcast.runtime import cut_lineage, lasting_table_path, scratch_path
from bloomcast.sources import sinks
from bloomcast.sources.tables import read_table
from bloomcast.streaming import snapshots

PAIR = training.PAIR
PREDICTION_COLUMNS = [*PAIR, "fold", "record_id", "predicted_class", "probabilities"]


def curate_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated table with model-or-median imputation. Writes the table (only when the
    result is non-empty), the imputation audit and the nitrogen diagnostics."""
    chain = imputation_models.model_chain(sources(spark, base_dir))
    table = cut_lineage(finish(chain))
    sinks.replace_if_nonempty(table, lasting_table_path(spark, base_dir, "curated_monthly"))
    imputation.imputation_audit(chain).write.parquet(scratch_path(spark, "imputation_audit"))
    imputation_models.imputation_diagnostics(chain, C.NITROGEN_VARIABLES).write.parquet(scratch_path(spark, "imputation_diagnostics"))
    return table


def _fills(spark: SparkSession, base_dir: str, variables: list[str]) -> DataFrame:
    """Value and method of ``variables`` per record after their steps of the chain; later variables are not computed."""
    chain = imputation_models.model_chain(sources(spark, base_dir), last=variables[-1])
    stack = F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value"), F.col(f"{v}_method").alias("method"))
                               for v in variables]))
    return chain.select("record_id", stack)


def impute_chlorophyll(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fills(spark, base_dir, ["chlorophyll"]).select("record_id", F.col("value").alias("chlorophyll"), "method")


def impute_phosphorus(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fills(spark, base_dir, ["total_p", "reactive_p"])


def impute_nitrogen(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fills(spark, base_dir, C.NITROGEN_VARIABLES)


def imputation_audit_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows of the model-or-median curation: method 'modelo' or 'mediana'."""
    return imputation.imputation_audit(imputation_models.model_chain(sources(spark, base_dir)))


def regression_cv_mae(spark: SparkSession, base_dir: str) -> DataFrame:
    errors = imputation_models.median_chain_errors(sources(spark, base_dir), imputation.IMPUTED_VARIABLES)
    return errors.select("network_id", "site", "season", "variable", "n_complete", "mae_model")


def imputation_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    return imputation_models.imputation_diagnostics(cut_lineage(median_chain(sources(spark, base_dir))), C.NITROGEN_VARIABLES)


def _run(spark: SparkSession, base_dir: str) -> training.TrainingRun:
    return training.TrainingRun(feature_table(spark, base_dir))


def select_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).selection


def _default_fold_predictions(spark: SparkSession, base_dir: str, family: str) -> DataFrame:
    run = _run(spark, base_dir)
    params = training.default_params(run.data, family)
    return training.evaluation_predictions(run.data, run.selected, params).select(*PREDICTION_COLUMNS)


def fit_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    return _default_fold_predictions(spark, base_dir, "logistic")


def fit_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _default_fold_predictions(spark, base_dir, "forest")


def fit_mlp(spark: SparkSession, base_dir: str) -> DataFrame:
    """The network with default settings on the holdout split of eligible pairs."""
    run = _run(spark, base_dir)
    pairs = run.data.eligibility.where("eligible_network").select(*PAIR)
    rows = run.data.selected_rows(run.selected).join(pairs, PAIR, "left_semi")
    params = json.dumps({"units": 128, "dropout": 0.3, "learning_rate": 0.001})
    tasks = training.fold_tasks(rows, C.TUNING_SPLITS, [("network", json.loads(params))]) \
        .where(F.col("fold") == 1)
    return training._fit(tasks).select(*PREDICTION_COLUMNS)


def grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).grid()


def random_search_mlp(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).network().select(*PAIR, "params", "val_accuracy", "n_folds", "macro_f1",
                                                  "weighted_precision", "roc_auc")


def walk_forward_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run(spark, base_dir).evaluation().select(*PAIR, "model", "n_folds", "macro_f1",
                                                     "weighted_precision", "roc_auc")


def refit_champion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refit each pair's champion and store the bundles in a new model table."""
    bundles = cut_lineage(_run(spark, base_dir).bundles())
    bundles.write.parquet(scratch_path(spark, "model_bundles"))
    return bundles.select(*PAIR, "family", "params", "classes", "features", "center", "scale")


def model_table_path(spark: SparkSession, base_dir: str) -> str:
    """The model table of one data folder, shared by every training run over it."""
    return lasting_table_path(spark, base_dir, "models")


def store_bundles(bundles: DataFrame, table: str, run_id: int) -> DataFrame:
    """Write a new version of the model table: this run's bundles replace their pairs and
    every pair that could not be retrained keeps its previous bundle. Returns the table as
    reloaded from the new version.

    Rows carry the model-table columns: logistic bundles are linear scorers (status 'ok')
    that ``model_store.latest_models`` and the forecast job read; forests and networks are
    kept as arrays in ``forest`` and ``network`` (status 'not_linear').
    """
    spark = bundles.sparkSession
    stamped = bundles.withColumn("run_id", F.lit(run_id).cast("long")) \
        .withColumn("trained_at", F.current_timestamp()) \
        .withColumn("bundle_id", F.abs(F.xxhash64(*PAIR, "run_id"))) \
        .withColumn("status", F.when(F.col("coef").isNotNull(), F.lit("ok")).otherwise(F.lit("not_linear")))
    fresh = cut_lineage(stamped)
    previous = snapshots.latest(spark, table)
    version = (previous or 0) + 1
    merged = fresh
    if previous is not None:
        stored = spark.read.parquet(snapshots.version_path(table, previous))
        merged = stored.join(fresh.select(*PAIR), PAIR, "left_anti").unionByName(fresh, allowMissingColumns=True)
    snapshots.write_version(merged, table, version)
    return spark.read.parquet(snapshots.version_path(table, version))


def retrain(curated_rows: DataFrame, model_table: str, run_id: int | None = None) -> DataFrame:
    """Train every eligible pair on a curated table, store the bundles and reload them."""
    run = training.TrainingRun(FE.build_features(curated_rows), run_id or int(time.time()))
    return store_bundles(run.bundles(), model_table, run.run_id)


def train(spark: SparkSession, base_dir: str, features: DataFrame) -> DataFrame:
    """Train on a feature table: log every candidate, store one bundle per pair (keeping the
    previous bundle of pairs that could not be retrained), then log the champions' metrics
    and write the leaderboard; returns the champions."""
    run = training.TrainingRun(features, int(time.time()))
    candidates = cut_lineage(run.candidates().withColumn("run_id", F.lit(run.run_id).cast("long")))
    champions = cut_lineage(run.champions())
    sinks.append_new(candidates, lasting_table_path(spark, base_dir, "model_trials"), ["run_id", *PAIR, "model"])
    store_bundles(run.bundles(), model_table_path(spark, base_dir), run.run_id)
    sinks.append_new(champions.withColumn("run_id", F.lit(run.run_id).cast("long")),
                     lasting_table_path(spark, base_dir, "training_metrics"), ["run_id", *PAIR])
    board = candidates.withColumn("trial_id", F.monotonically_increasing_id())
    selection.leaderboard(board).write.mode("overwrite").parquet(lasting_table_path(spark, base_dir, "leaderboard"))
    return champions


def train_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole training job over the curated table of ``base_dir``; returns the champions."""
    return train(spark, base_dir, feature_table(spark, base_dir))


def backtest_training(spark: SparkSession, base_dir: str,
                      cutoffs: tuple[str, ...] = ("2014-01-01", "2018-01-01", "2022-01-01")) -> DataFrame:
    """How the champions that training would have chosen at past dates did in the months that followed."""
    return backtest.backtest_training(feature_table(spark, base_dir), cutoffs)


def refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the curated table from its sources, retrain every model and make both current.

    A network without curated rows keeps what was stored, and nothing is trained when no
    network has any. Returns a row per network of the lab results: whether its rows were
    replaced, how many there are, for which sites and dates, and how many models it has.
    Callers run one refresh at a time.
    """
    chain = imputation_models.model_chain(sources(spark, base_dir))
    rows = cut_lineage(finish(chain))
    models = None
    if not rows.isEmpty():
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("network_id").parquet(
            lasting_table_path(spark, base_dir, "curated_by_network"))
        models = train_all(spark, base_dir).groupBy("network_id").agg(F.count(F.lit(1)).alias("n_models"))
    networks = read_table(spark, base_dir, "lab_results").select("network_id").distinct()
    summary = rows.groupBy("network_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("site").alias("n_sites"),
        F.min("sample_date").alias("first_date"), F.max("sample_date").alias("last_date"))
    result = networks.join(summary, "network_id", "left")
    result = result.withColumn("n_models", F.lit(0)) if models is None else result.join(models, "network_id", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return result.select("network_id", F.when(F.col("n_rows") > 0, "replaced").otherwise("kept").alias("status"), count("n_rows"),
                         count("n_sites"), "first_date", "last_date", count("n_models"))


def forecast_trained(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next month's alert class per network, modelled site and target from the models this
    library trained on ``base_dir`` (any family), training them first when none are stored.
    Statuses and labels follow the forecast job."""
    from bloomcast.functions import alerts
    from bloomcast.plans.inputs import curated

    table = model_table_path(spark, base_dir)
    if snapshots.latest(spark, table) is None:
        train_all(spark, base_dir)
    bundles = spark.read.parquet(snapshots.version_path(table, snapshots.latest(spark, table)))
    cur = curated(spark, base_dir)
    feats = FE.build_features(cur)
    expected = cur.select("network_id").distinct() \
        .withColumn("site", F.explode(F.array(*[F.lit(s) for s in C.MODELLED_SITES]))) \
        .withColumn("target", F.explode(F.array(*[F.lit(t) for t in C.TARGETS])))
    latest = FE.latest_rows(feats).select("network_id", "site", "record_id", "forecast_date")
    to_score = latest.join(bundles.select(*PAIR, "classes", "features", "center", "scale", "coef", "intercept", "forest", "network"),
                           ["network_id", "site"]).join(feats.select("record_id", *FE.FEATURE_COLUMNS), "record_id")
    scored = score_models(to_score, FE.FEATURE_COLUMNS).select(*PAIR, "alert_class")
    rows = expected.join(latest, ["network_id", "site"], "left") \
        .join(bundles.select(*PAIR, "bundle_id", "family"), PAIR, "left").join(scored, PAIR, "left")
    has_rows, has_model = F.col("record_id").isNotNull(), F.col("bundle_id").isNotNull()
    ok = has_rows & has_model
    status = F.when(~has_rows, F.lit(C.STATUS_NO_HISTORY)).when(~has_model, F.lit(C.STATUS_NO_MODEL)) \
        .otherwise(F.lit(C.STATUS_OK))
    return rows.select(*PAIR, status.alias("status"), F.when(has_rows, F.col("forecast_date")).alias("forecast_date"),
                       F.when(ok, F.col("bundle_id")).alias("bundle_id"), F.when(ok, F.col("family")).alias("family"),
                       F.when(ok, F.col("alert_class")).cast("int").alias("alert_class"),
                       F.when(ok, alerts.alert_label(F.col("target"), F.col("alert_class"))).alias("label"))
