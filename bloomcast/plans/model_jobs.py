"""Jobs over the model tables and stored forecasts: (spark, base_dir) -> DataFrame."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast import config as C
from bloomcast.functions import alerts
from bloomcast.operators import alert_history, model_inputs, model_store, selection
from bloomcast.operators import features as FE
from bloomcast.plans import curation_jobs, shared_model
from bloomcast.plans.feature_jobs import feature_table
from bloomcast.plans.inputs import curated
from bloomcast.runtime import cut_lineage, lasting_table_path, scratch_path
from bloomcast.sources import sinks
from bloomcast.sources.keyed_table import KeyedTable
from bloomcast.sources.schemas import ALERT_HISTORY
from bloomcast.sources.tables import read_table

log = logging.getLogger(__name__)


def select_champion(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.select_champion(read_table(spark, base_dir, "model_trials")).select(
        *selection.RUN_PAIR_KEYS, "trial_id", "model", "tier", *selection.METRICS)


def leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.leaderboard(read_table(spark, base_dir, "model_trials"))


def log_champion_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append each run's champion metrics to the lasting metrics history, once per run, and
    return the rows of this batch."""
    rows = selection.champion_metrics(read_table(spark, base_dir, "model_trials"))
    table = lasting_table_path(spark, base_dir, "champion_metrics")
    sinks.append_new(rows, table, ["run_id", "network_id", "site", "target"])
    return rows


def metric_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection.metric_history(selection.champion_metrics(read_table(spark, base_dir, "model_trials")))


def latest_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_store.latest_models(read_table(spark, base_dir, "model_store"))


def missing_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_store.missing_models(curated(spark, base_dir), read_table(spark, base_dir, "model_store"))


def forecasts(feats: DataFrame, curated_rows: DataFrame, store: DataFrame,
              sites: list[str] = C.MODELLED_SITES) -> DataFrame:
    """Next month's alert class per network, site of ``sites`` and target, with a status."""
    expected = curated_rows.select("network_id").distinct() \
        .withColumn("site", F.explode(F.array(*[F.lit(s) for s in sites]))) \
        .withColumn("target", F.explode(F.array(*[F.lit(t) for t in C.TARGETS])))
    latest = FE.latest_rows(feats).select("network_id", "site", "record_id", "forecast_date")
    bundles = model_store.current_bundles(store).select(
        *model_store.PAIR_KEYS, "bundle_id", "run_id", "family", "classes", "features", "center", "scale",
        "coef", "intercept")
    rows = expected.join(latest, ["network_id", "site"], "left") \
        .join(bundles, model_store.PAIR_KEYS, "left") \
        .join(feats.drop("network_id", "site", "sample_date"), "record_id", "left")
    scored = model_store.score_bundles(rows, FE.FEATURE_COLUMNS)
    has_rows, has_model = F.col("record_id").isNotNull(), F.col("bundle_id").isNotNull()
    status = F.when(~has_rows, F.lit(C.STATUS_NO_HISTORY)).when(~has_model, F.lit(C.STATUS_NO_MODEL)) \
        .otherwise(F.lit(C.STATUS_OK))
    ok = has_rows & has_model
    return scored.select(
        *model_store.PAIR_KEYS, status.alias("status"),
        F.when(has_rows, F.col("forecast_date")).alias("forecast_date"),
        F.when(ok, F.col("bundle_id")).alias("bundle_id"),
        F.when(ok, F.col("alert_class")).cast("int").alias("alert_class"),
        F.when(ok, alerts.alert_label(F.col("target"), F.col("alert_class"))).alias("label"),
        F.when(ok, F.col("run_id")).alias("run_id"), F.when(ok, F.col("family")).alias("family"))


def _log_forecasts(spark: SparkSession, base_dir: str, result: DataFrame) -> None:
    """Upsert the 'ok' rows into the lasting alert history, which starts as the source table.
    A failed write is logged, not raised, as it must not lose the forecasts."""
    try:
        run_at = F.lit(datetime.now(timezone.utc)).cast("timestamp")
        key = F.xxhash64("network_id", "site", "forecast_date", "target", run_at)
        writes = result.where(F.col("status") == C.STATUS_OK).select(
            F.abs(key).alias("write_id"), run_at.alias("run_at"), "network_id", "site",
            "forecast_date", "target", "alert_class", "label")
        table = KeyedTable(spark, lasting_table_path(spark, base_dir, "alert_history"), ALERT_HISTORY, alert_history.KEY)
        table.merge(writes, alert_history.upsert_alert_history, start=read_table(spark, base_dir, "alert_history"))
    except Exception as exc:
        log.error("alert history upsert failed: %s", exc)


def forecast_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every modelled site's latest row and keep the results in the alert history."""
    cur = curated(spark, base_dir)
    result = cut_lineage(forecasts(FE.build_features(cur), cur, read_table(spark, base_dir, "model_store")))
    _log_forecasts(spark, base_dir, result)
    return result.drop("run_id", "family")


def replay(feats: DataFrame, store: DataFrame) -> DataFrame:
    """Hits and misses of every current bundle over its site's labelled rows, per calendar year.

    The bundle scores each row as it would the latest one; the label is the class that the next row
    of the series then had. ``n_missed`` counts forecasts below it and ``n_false`` those above.
    """
    labels = FE.labelled_rows(feats).where("label is not null").select(
        "record_id", *model_store.PAIR_KEYS, F.year("sample_date").alias("year"), "label")
    bundles = model_store.current_bundles(store).select(
        *model_store.PAIR_KEYS, "bundle_id", "classes", "features", "center", "scale", "coef", "intercept")
    rows = labels.join(bundles, model_store.PAIR_KEYS).join(feats.select("record_id", *FE.FEATURE_COLUMNS), "record_id")
    found = model_store.score_bundles(rows, FE.FEATURE_COLUMNS)
    forecast, label = F.col("alert_class"), F.col("label")
    return found.groupBy(*model_store.PAIR_KEYS, "year", "bundle_id").agg(
        F.count("*").alias("n_forecasts"), F.count_if(forecast == label).alias("n_hits"),
        F.count_if(forecast < label).alias("n_missed"), F.count_if(forecast > label).alias("n_false")) \
        .withColumn("hit_rate", F.col("n_hits") / F.col("n_forecasts"))


def replay_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current model replayed over its site's history, to see where it misses alerts."""
    return replay(feature_table(spark, base_dir), read_table(spark, base_dir, "model_store"))


def check_model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inputs of the current models that no longer arrive or have drifted since training."""
    return model_inputs.check_model_inputs(FE.raw_features(curated(spark, base_dir)), read_table(spark, base_dir, "model_store"))


def forecast_all_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next month's alert class at every site, also those too short for a model of their own."""
    return shared_model.forecast_all_sites(feature_table(spark, base_dir))


ALL_SITES, NO_SITE = "Todos", "No se especificó un sitio."


def forecast_on_request(spark: SparkSession, base_dir: str,
                        requests: tuple[str | None, ...] = (ALL_SITES, "TAC4", "TAC7", "EMB1", "todos", "")) -> DataFrame:
    """Forecasts for each request: one site, or every modelled site for 'Todos'. A request without a
    site gets a single row that says so; the others are still answered."""
    asked = [(i, request, site) for i, request in enumerate(requests, 1) if request
             for site in (C.MODELLED_SITES if request == ALL_SITES else [request])]
    refused = [(i, request, NO_SITE) for i, request in enumerate(requests, 1) if not request]
    answers = spark.createDataFrame(refused, "request_no int, request string, status string")
    cur = curated(spark, base_dir)
    sites = list(dict.fromkeys(site for *_, site in asked)) or C.MODELLED_SITES
    result = cut_lineage(forecasts(FE.build_features(cur), cur, read_table(spark, base_dir, "model_store"), sites))
    _log_forecasts(spark, base_dir, result)
    given = spark.createDataFrame(asked, "request_no int, request string, site string").join(result, "site")
    return given.unionByName(answers, allowMissingColumns=True).select(
        "request_no", "request", "network_id", "site", "target", "status", "forecast_date", "bundle_id", "alert_class", "label")


def forecast_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast rows with the model's name, rounded cross-validated metrics and parameters."""
    cur = curated(spark, base_dir)
    fc = forecasts(FE.build_features(cur), cur, read_table(spark, base_dir, "model_store")).where(F.col("status") == C.STATUS_OK)
    trials = selection.without_nan(read_table(spark, base_dir, "model_trials"))
    first = trials.groupBy("run_id", "network_id", "site", "target", "model").agg(
        F.min("trial_id").alias("trial_id"))
    trial = first.join(trials, ["run_id", "network_id", "site", "target", "model", "trial_id"]) \
        .withColumnRenamed("model", "family")
    joined = fc.join(trial, ["run_id", "network_id", "site", "target", "family"], "left")
    rounded = {m: F.coalesce(F.bround(F.col(m), 4), F.lit(0.0)).alias(m) for m in selection.METRICS}
    return joined.select(*model_store.PAIR_KEYS, "forecast_date", "label",
                         F.coalesce(F.col("family"), F.lit("N/D")).alias("model"),
                         rounded["macro_f1"], rounded["roc_auc"], rounded["weighted_precision"],
                         F.coalesce(F.col("params"), F.lit("{}")).alias("params"))


def upsert_alert_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the write batch into the stored history and return the new version."""
    table = KeyedTable(spark, scratch_path(spark, "alert_history"), ALERT_HISTORY, alert_history.KEY)
    table.merge(read_table(spark, base_dir, "alert_writes"), alert_history.upsert_alert_history,
                start=read_table(spark, base_dir, "alert_history"))
    return table.read()


def forecast_hit_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    observed = curation_jobs.alert_levels_monthly(spark, base_dir)
    return alert_history.forecast_hit_rate(read_table(spark, base_dir, "alert_history"), observed)


def forecast_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON document per site and forecast date: for each target, the label, the model's
    name, its rounded cross-validated metrics and its parameters."""
    report = forecast_report(spark, base_dir)
    entry = F.struct(F.col("target").alias("key"), F.struct(
        "label", "model", "macro_f1", "roc_auc", "weighted_precision", "params").alias("value"))
    nested = report.groupBy("network_id", "site", "forecast_date").agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("forecasts"))
    body = F.struct(F.col("site").alias("site"), F.col("forecast_date").alias("forecast_date"), "forecasts")
    return nested.select("network_id", "site", "forecast_date",
                         F.to_json(body, {"ignoreNullFields": "false"}).alias("response"))
