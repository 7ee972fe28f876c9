"""DuckDB statements of the feature, label, fold and persistence-metric results, built on
the curated CTE chain, for comparing results in tests."""

from bloomcast import config as C
from bloomcast.operators.features import CURRENT_COLUMNS, FEATURE_COLUMNS, LAG_COLUMNS, ROLLING_COLUMNS
from bloomcast.plans.curation_sql import with_curated
from bloomcast.plans.model_sql import LATEST_MODELS_SQL

_W = "PARTITION BY network_id, site ORDER BY sample_date, record_id"
_LAGS = ",\n  ".join(f"lag({c}, {k}) OVER ({_W}) AS {c}_lag{k}" for c in C.TREND_COLUMNS for k in C.LAGS)
_ROLL = ",\n  ".join(
    f"{'avg' if stat == 'mean' else 'stddev_samp'}({c}) OVER ({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    f" AS {c}_{stat}{n}"
    for c in C.TREND_COLUMNS for stat, n in [("mean", 3), ("mean", 6), ("std", 3), ("std", 6)])
_THERMAL = ",\n  ".join(
    f"CAST(coalesce(thermal_state, '{C.THERMAL_UNKNOWN}') = '{s}' AS DOUBLE) AS thermal_{s}"
    for s in C.THERMAL_STATES + [C.THERMAL_UNKNOWN])
_RAW = ", ".join(CURRENT_COLUMNS)


def _zero(c: str) -> str:
    return f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) ELSE 0.0 END AS {c}"


FEATURE_CTE = f""",
series AS (
  SELECT *, cyano_total / 1000.0 AS cyano_per_ml, algae_total / 1000.0 AS algae_per_ml
  FROM curated WHERE site IS NOT NULL
),
raw_features AS (
  SELECT record_id, network_id, site, sample_date, CAST(month AS DOUBLE) AS month,
  sin(2 * pi() * month / 12.0) AS month_sin, cos(2 * pi() * month / 12.0) AS month_cos,
  {_THERMAL},
  {_RAW},
  {_LAGS},
  {_ROLL}
  FROM series
),
feat AS (
  SELECT record_id, network_id, site, sample_date, {", ".join(_zero(c) for c in FEATURE_COLUMNS)}
  FROM raw_features
),
classes AS (
  SELECT record_id, network_id, site, sample_date,
         CASE WHEN chlorophyll < 10 THEN 0 WHEN chlorophyll <= 24 THEN 1 ELSE 2 END AS c_clorofila,
         CASE WHEN cyano_per_ml < 5000 THEN 0 WHEN cyano_per_ml <= 60000 THEN 1 ELSE 2 END AS c_ciano,
         CASE WHEN dominance_pct < 50 THEN 0 ELSE 1 END AS c_dominancia
  FROM feat
),
labels AS (
  SELECT record_id, network_id, site, sample_date, target, CAST(current_class AS INTEGER) AS current_class,
         CAST(lead(current_class) OVER (PARTITION BY network_id, site, target ORDER BY sample_date, record_id)
              AS INTEGER) AS label
  FROM (
    SELECT record_id, network_id, site, sample_date, 'Clorofila' AS target, c_clorofila AS current_class FROM classes
    UNION ALL SELECT record_id, network_id, site, sample_date, 'Cianobacterias', c_ciano FROM classes
    UNION ALL SELECT record_id, network_id, site, sample_date, 'Dominancia', c_dominancia FROM classes
  )
),
eligibility AS (
  SELECT network_id, site, target, count(label) AS n_labelled, CAST(count(DISTINCT label) AS INTEGER) AS n_classes,
         count(label) >= 20 AND count(DISTINCT label) >= 2 AS eligible_classic,
         count(label) >= 30 AND count(DISTINCT label) >= 2 AS eligible_network
  FROM labels WHERE site IN ({", ".join(f"'{s}'" for s in C.MODELLED_SITES)}) GROUP BY ALL
),
positioned AS (
  SELECT l.*, CAST(row_number() OVER (PARTITION BY l.network_id, l.site, l.target ORDER BY l.sample_date, l.record_id) - 1
                   AS INTEGER) AS position,
         count(*) OVER (PARTITION BY l.network_id, l.site, l.target) AS n
  FROM labels l JOIN eligibility e USING (network_id, site, target)
  WHERE e.eligible_classic AND l.label IS NOT NULL
),
folds AS (
  SELECT p.network_id, p.site, p.target, CAST(k AS INTEGER) AS n_splits, CAST(i AS INTEGER) AS fold, p.record_id,
         p.position, CASE WHEN p.position < p.n - (k - i) * (p.n // (k + 1)) THEN 'train' ELSE 'test' END AS role,
         p.label
  FROM positioned p, (VALUES (2, 0), (2, 1), (3, 0), (3, 1), (3, 2)) s(k, i)
  WHERE p.position < p.n - (k - i) * (p.n // (k + 1)) + (p.n // (k + 1))
)"""


def with_features(select: str) -> str:
    """A full statement: the curated and feature CTE chains, then ``select`` (which may
    start with further CTEs, written as ", name AS (...)")."""
    return with_curated("").rstrip("\n") + FEATURE_CTE + "\n" + select


LAG_FEATURES_SQL = with_features("SELECT record_id, " + ", ".join(LAG_COLUMNS) + " FROM raw_features")
ROLLING_STATS_SQL = with_features("SELECT record_id, " + ", ".join(ROLLING_COLUMNS) + " FROM raw_features")
BUILD_FEATURES_SQL = with_features("SELECT * FROM feat")
NEXT_STEP_LABELS_SQL = with_features("SELECT record_id, network_id, site, target, current_class, label FROM labels")
LATEST_ROWS_SQL = with_features("""
SELECT network_id, site, record_id, sample_date,
       CAST(sample_date + INTERVAL 1 MONTH AS DATE) AS forecast_date
FROM feat QUALIFY row_number() OVER (PARTITION BY network_id, site ORDER BY sample_date DESC, record_id DESC) = 1""")
TRAINING_ELIGIBILITY_SQL = with_features("SELECT * FROM eligibility")
TIME_SERIES_FOLDS_SQL = with_features(
    "SELECT network_id, site, target, n_splits, fold, record_id, position, role FROM folds")
CLASS_WEIGHTS_SQL = with_features("""
SELECT network_id, site, target, fold, label, n_rows,
       sum(n_rows) OVER (PARTITION BY network_id, site, target, fold)
         / (count(*) OVER (PARTITION BY network_id, site, target, fold) * n_rows) AS weight
FROM (SELECT network_id, site, target, fold, label, count(*) AS n_rows FROM folds
      WHERE n_splits = 3 AND role = 'train' GROUP BY ALL)""")
STANDARDIZE_FEATURES_SQL = with_features("""
SELECT network_id, site, target, fold, feature, avg(value) AS center,
       CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
FROM (
  SELECT f.network_id, f.site, f.target, f.fold, u.feature, u.value
  FROM folds f JOIN (UNPIVOT (SELECT record_id, """ + ", ".join(FEATURE_COLUMNS) + """ FROM feat)
                     ON """ + ", ".join(FEATURE_COLUMNS) + """ INTO NAME feature VALUE value) u USING (record_id)
  WHERE f.n_splits = 3 AND f.role = 'train'
) GROUP BY ALL""")
PERSISTENCE_SCORES_SQL = with_features("""
, pairs AS (SELECT network_id, site, target, label AS truth, current_class AS pred FROM labels WHERE label IS NOT NULL),
per_class AS (
  SELECT network_id, site, target, c,
         sum(CASE WHEN truth = c THEN 1 ELSE 0 END) AS n_true,
         sum(CASE WHEN pred = c THEN 1 ELSE 0 END) AS n_pred,
         sum(CASE WHEN truth = c AND pred = c THEN 1 ELSE 0 END) AS tp
  FROM pairs JOIN (SELECT DISTINCT network_id, site, target, truth AS c FROM pairs
                   UNION SELECT DISTINCT network_id, site, target, pred FROM pairs) USING (network_id, site, target)
  GROUP BY ALL
),
scored AS (
  SELECT *, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0 END AS p, CASE WHEN n_true > 0 THEN tp / n_true ELSE 0 END AS r
  FROM per_class
)
SELECT network_id, site, target, sum(n_true) AS n,
       avg(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END) AS macro_f1,
       sum(n_true * p) / sum(n_true) AS weighted_precision, sum(tp) / sum(n_true) AS accuracy
FROM scored GROUP BY ALL""")
DOMINANCE_PERSISTENCE_AUC_SQL = with_features("""
, scored AS (
  SELECT l.network_id, l.site, l.label AS truth, f.dominance_pct AS score
  FROM labels l JOIN feat f USING (record_id) WHERE l.target = 'Dominancia' AND l.label IS NOT NULL
),
counts AS (SELECT network_id, site, sum(truth) AS n_pos, sum(1 - truth) AS n_neg FROM scored GROUP BY ALL),
wins AS (
  SELECT a.network_id, a.site,
         sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS w
  FROM scored a JOIN scored b ON a.network_id = b.network_id AND a.site = b.site
  WHERE a.truth = 1 AND b.truth = 0 GROUP BY ALL
)
SELECT c.network_id, c.site, c.n_pos, c.n_neg,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN w.w / (c.n_pos * c.n_neg) END AS auc
FROM counts c LEFT JOIN wins w USING (network_id, site)""")

_UNPIVOTED = "\n  UNION ALL ".join(f"SELECT network_id, site, '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM recent" for c in FEATURE_COLUMNS)
CHECK_MODEL_INPUTS_SQL = with_features(f"""
, models AS ({LATEST_MODELS_SQL}),
entries AS (
  SELECT m.network_id, m.site, m.target, m.bundle_id, CAST(p.i AS INTEGER) AS position, s.features[p.i] AS feature,
         s.center[p.i] AS center, s.scale[p.i] AS scale
  FROM models m JOIN model_store s USING (bundle_id), LATERAL (SELECT unnest(range(1, len(s.features) + 1)) AS i) p
),
recent AS (
  SELECT * FROM raw_features
  QUALIFY row_number() OVER (PARTITION BY network_id, site ORDER BY sample_date DESC, record_id DESC) <= 12
),
sizes AS (SELECT network_id, site, count(*) AS n_rows FROM recent GROUP BY ALL),
long AS (
  {_UNPIVOTED}
),
stats AS (
  SELECT network_id, site, feature, count(*) FILTER (WHERE x IS NULL OR NOT isfinite(x)) AS n_missing,
         avg(CASE WHEN isfinite(x) THEN x ELSE 0.0 END) AS mean
  FROM long GROUP BY ALL
)
SELECT e.network_id, e.site, e.target, e.bundle_id, e.position, e.feature,
       coalesce(e.feature IN ({", ".join(f"'{c}'" for c in FEATURE_COLUMNS)}), false) AS is_known,
       coalesce(n.n_rows, 0) AS n_rows, coalesce(t.n_missing, n.n_rows, 0) AS n_missing,
       CASE WHEN n.n_rows > 0 AND e.scale <> 0 THEN (coalesce(t.mean, 0.0) - e.center) / e.scale END AS mean_z
FROM entries e LEFT JOIN sizes n USING (network_id, site) LEFT JOIN stats t USING (network_id, site, feature)""")
