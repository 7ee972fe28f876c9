"""DuckDB statements of the model-table and forecast-history results, over the raw tables
as views, for comparing results in tests.

NaN metrics are recognised through their text form: DuckDB's ``isnan`` and comparisons
miss NaN values stored with the sign bit set.
"""

_TRIALS = """
trials AS (
  SELECT * REPLACE (CASE WHEN CAST(macro_f1 AS VARCHAR) NOT ILIKE '%nan%' THEN macro_f1 END AS macro_f1,
                    CASE WHEN CAST(roc_auc AS VARCHAR) NOT ILIKE '%nan%' THEN roc_auc END AS roc_auc,
                    CASE WHEN CAST(weighted_precision AS VARCHAR) NOT ILIKE '%nan%' THEN weighted_precision END AS weighted_precision),
         CASE model WHEN 'logistic' THEN 0 WHEN 'forest' THEN 1 WHEN 'network' THEN 2 ELSE 3 END AS fam,
         CASE WHEN CAST(roc_auc AS VARCHAR) ILIKE '%nan%' THEN 3
              WHEN roc_auc >= 0.6 THEN 1 WHEN roc_auc >= 0.5 THEN 2 ELSE 3 END AS cand_tier
  FROM model_trials
),
champions AS (
  SELECT * FROM (
    SELECT *, min(cand_tier) OVER p AS tier FROM trials
    WINDOW p AS (PARTITION BY run_id, network_id, site, target)
  ) QUALIFY row_number() OVER (PARTITION BY run_id, network_id, site, target
                               ORDER BY (cand_tier = tier OR tier = 3) DESC, macro_f1 DESC NULLS LAST, fam, trial_id) = 1
)"""

SELECT_CHAMPION_SQL = "WITH" + _TRIALS + """
SELECT run_id, network_id, site, target, trial_id, model, CAST(tier AS INTEGER) AS tier,
       macro_f1, roc_auc, weighted_precision FROM champions"""

LOG_CHAMPION_METRICS_SQL = "WITH" + _TRIALS + """
SELECT run_id, trained_at, network_id, site, target, model, macro_f1, roc_auc, weighted_precision, params
FROM champions"""

METRIC_HISTORY_SQL = "WITH" + _TRIALS + """
SELECT network_id, site, target, run_id, trained_at,
       CAST(row_number() OVER (PARTITION BY network_id, site, target ORDER BY trained_at, run_id) AS INTEGER) AS position,
       model, macro_f1, roc_auc, weighted_precision
FROM champions"""

LEADERBOARD_SQL = "WITH" + _TRIALS + """
SELECT trial_id, run_id,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY target, site, macro_f1 DESC NULLS LAST, fam, trial_id) AS INTEGER) AS position,
       CAST(row_number() OVER (PARTITION BY run_id, target, site ORDER BY macro_f1 DESC NULLS LAST, fam, trial_id) AS INTEGER) AS rank_in_pair
FROM trials"""

LATEST_MODELS_SQL = """
SELECT network_id, site, target, bundle_id, run_id, family, trained_at, CAST(len(features) AS INTEGER) AS n_features
FROM model_store
WHERE status = 'ok' AND coef IS NOT NULL AND len(center) = len(features) AND len(scale) = len(features)
  AND len(intercept) = len(classes) AND len(coef) = len(classes) * len(features)
QUALIFY row_number() OVER (PARTITION BY network_id, site, target
                           ORDER BY trained_at DESC, run_id DESC, bundle_id DESC) = 1"""

UPSERT_ALERT_HISTORY_SQL = """
WITH last_write AS (
  SELECT * FROM alert_writes
  QUALIFY row_number() OVER (PARTITION BY network_id, site, forecast_date, target ORDER BY run_at DESC, write_id DESC) = 1
),
first_write AS (
  SELECT network_id, site, forecast_date, target, arg_min(write_id, (run_at, write_id)) AS first_id
  FROM alert_writes GROUP BY ALL
)
SELECT coalesce(h.prediction_id, f.first_id) AS prediction_id,
       coalesce(w.run_at, h.run_at) AS run_at,
       coalesce(h.network_id, w.network_id) AS network_id, coalesce(h.site, w.site) AS site,
       coalesce(h.forecast_date, w.forecast_date) AS forecast_date, coalesce(h.target, w.target) AS target,
       CASE WHEN w.write_id IS NOT NULL THEN w.alert_class ELSE h.alert_class END AS alert_class,
       CASE WHEN w.write_id IS NOT NULL THEN w.label ELSE h.label END AS label
FROM alert_history h
FULL OUTER JOIN last_write w USING (network_id, site, forecast_date, target)
LEFT JOIN first_write f USING (network_id, site, forecast_date, target)"""

FILTER_PREDICTIONS_SQL = """
SELECT prediction_id, network_id, site, forecast_date, target, alert_class, label, run_at,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre',
        'Noviembre','Diciembre'][month(forecast_date)] || ' ' || CAST(year(forecast_date) AS VARCHAR) AS month_text
FROM alert_history WHERE target = 'Clorofila' AND month(forecast_date) = 3"""


def _missing_models_sql() -> str:
    from bloomcast import config as C
    from bloomcast.plans.curation_sql import with_curated
    sites = ", ".join(f"'{s}'" for s in C.MODELLED_SITES)
    targets = ", ".join(f"('{t}')" for t in C.TARGETS)
    return with_curated(f"""
, pairs AS (
  SELECT e.network_id, e.site, t.target
  FROM (SELECT DISTINCT network_id, site FROM curated WHERE site IN ({sites})) e
  CROSS JOIN (VALUES {targets}) t(target)
),
readable AS (
  SELECT DISTINCT network_id, site, target FROM model_store
  WHERE status = 'ok' AND coef IS NOT NULL AND len(center) = len(features) AND len(scale) = len(features)
    AND len(intercept) = len(classes) AND len(coef) = len(classes) * len(features)
),
any_bundle AS (SELECT DISTINCT network_id, site, target FROM model_store)
SELECT p.network_id, p.site, p.target, a.site IS NOT NULL AS has_unreadable
FROM pairs p
LEFT JOIN readable r ON r.network_id = p.network_id AND r.site = p.site AND r.target = p.target
LEFT JOIN any_bundle a ON a.network_id = p.network_id AND a.site = p.site AND a.target = p.target
WHERE r.site IS NULL""")


MISSING_MODELS_SQL = _missing_models_sql()
