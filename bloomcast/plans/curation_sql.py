"""DuckDB statement of the median-arm curation job and its intermediate results, over the
raw tables as views, for comparing results in tests."""

from bloomcast import config as C
from bloomcast.operators.imputation import IMPUTED_VARIABLES, PREDICTORS
from bloomcast.operators.monthly_sql import FILL_LEVEL_CTE
from bloomcast.operators.records_sql import CLEAN_LAB_CTE

_GROUP_RE = "(" + "|".join(C.SITE_GROUP_PREFIXES) + ")[1-" + str(C.SITE_GROUP_MEMBERS) + "]"
_RAIN_COLS = ",\n  ".join(f"max(rain_3d) FILTER (WHERE sensor_id = {g}) AS rain_{g}" for g in C.RAIN_GAUGES)

WEATHER_CTE = r""",
air_daily AS (
  SELECT network_id, CAST(timezone('UTC', observed_at) AS DATE) AS day, max(air_temp_c) AS air_temp_max,
         min(air_temp_c) AS air_temp_min, count(*) AS n_readings
  FROM air_readings WHERE air_temp_c IS NOT NULL GROUP BY ALL
),
rain_daily AS (
  SELECT network_id, sensor_id, CAST(timezone('UTC', observed_at) AS DATE) AS day, sum(rain_mm) AS rain_day
  FROM (SELECT DISTINCT * FROM rain_readings WHERE rain_mm IS NOT NULL) GROUP BY ALL
),
rain3 AS (
  SELECT network_id, sensor_id, day,
         sum(rain_day) OVER (PARTITION BY network_id, sensor_id ORDER BY day
                             RANGE BETWEEN INTERVAL 2 DAY PRECEDING AND CURRENT ROW) AS rain_3d
  FROM rain_daily
),
rain_wide AS (
  SELECT network_id, day,
  """ + _RAIN_COLS + r"""
  FROM rain3 GROUP BY ALL
)"""

THERMAL_CTE = r""",
drg AS (
  SELECT *, CASE WHEN regexp_full_match(site, '""" + _GROUP_RE + r"""')
                 THEN regexp_extract(site, '^([A-Z]+)', 1) ELSE site END AS site_group
  FROM (SELECT DISTINCT * FROM depth_readings)
),
steps AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS position,
         abs(depth_m - lag(depth_m) OVER w) AS dz,
         CAST(round_even(abs(value - lag(value) OVER w) * 10, 0) AS INTEGER) AS dt_tenths
  FROM drg
  WINDOW w AS (PARTITION BY network_id, sample_date, site_group
               ORDER BY depth_m ASC NULLS LAST, record_id ASC, value ASC NULLS LAST)
),
verdicts AS (
  SELECT *, CASE WHEN dz IS NULL OR dt_tenths IS NULL THEN NULL
                 WHEN dz <= 1 AND dt_tenths >= 10 THEN 'ESTRATIFICADA'
                 WHEN dz <= 1 AND dt_tenths = 9 THEN 'INDETERMINACION'
                 WHEN dz > 1 AND dt_tenths > 10 THEN 'INDETERMINACION' END AS verdict
  FROM steps
),
pstate AS (
  SELECT network_id, sample_date, site_group, count(*) AS n_readings,
         min({'r': record_id, 's': thermal_state}) FILTER (WHERE thermal_state IS NOT NULL) AS rec,
         count(value) AS nv, count(depth_m) AS nd,
         arg_min(verdict, position) FILTER (WHERE verdict IS NOT NULL) AS first_verdict
  FROM verdicts GROUP BY ALL
),
profile_state AS (
  SELECT network_id, sample_date, site_group, n_readings,
         CASE WHEN rec IS NOT NULL THEN 'recorded' ELSE 'derived' END AS state_source,
         CASE WHEN rec IS NOT NULL THEN rec.s
              WHEN nv < 2 OR nd < 2 THEN NULL
              ELSE coalesce(first_verdict, 'MEZCLA') END AS thermal_state
  FROM pstate
),
state_by_record AS (
  SELECT m.record_id, max({'d': p.sample_date, 'g': p.site_group, 's': p.thermal_state}).s AS profile_state
  FROM (SELECT DISTINCT record_id, network_id, sample_date, site_group FROM drg) m
  JOIN profile_state p USING (network_id, sample_date, site_group)
  WHERE p.thermal_state IS NOT NULL GROUP BY 1
)"""

_RAIN_SELECT = ", ".join(f"r.rain_{g}" for g in C.RAIN_GAUGES)

PRE_IMPUTATION_CTE = FILL_LEVEL_CTE + WEATHER_CTE + THERMAL_CTE + r""",
mrows AS (SELECT * FROM filled_level WHERE record_id IN (SELECT record_id FROM monthly)),
thermo AS (
  SELECT m.* REPLACE (coalesce(m.thermal_state, s.profile_state) AS thermal_state),
         CASE WHEN m.thermal_state IS NOT NULL THEN 'own'
              WHEN s.profile_state IS NOT NULL THEN 'profile' END AS state_origin
  FROM mrows m LEFT JOIN state_by_record s USING (record_id)
),
wx AS (
  SELECT t.*, a.air_temp_max, a.air_temp_min, """ + _RAIN_SELECT + r"""
  FROM thermo t
  LEFT JOIN air_daily a ON a.network_id = t.network_id AND a.day = t.sample_date
  LEFT JOIN rain_wide r ON r.network_id = t.network_id AND r.day = t.sample_date
),
cal AS (
  SELECT *, CAST(month(sample_date) AS INTEGER) AS month,
         CASE WHEN month(sample_date) IN (12, 1, 2) THEN 'Verano'
              WHEN month(sample_date) IN (3, 4, 5) THEN 'Otoño'
              WHEN month(sample_date) IN (6, 7, 8) THEN 'Invierno' ELSE 'Primavera' END AS season
  FROM wx
),
wt AS (
  SELECT * REPLACE (CASE WHEN water_temp IS NULL AND site IS NOT NULL
                         THEN avg(water_temp) OVER (PARTITION BY network_id, site, season)
                         ELSE water_temp END AS water_temp),
         water_temp IS NULL AND site IS NOT NULL
           AND avg(water_temp) OVER (PARTITION BY network_id, site, season) IS NOT NULL AS water_temp_filled
  FROM cal
),
bio AS (SELECT * FROM wt WHERE algae_total IS NOT NULL OR cyano_total IS NOT NULL),
air1 AS (
  SELECT * REPLACE (
    coalesce(air_temp_max, avg(air_temp_max) OVER (PARTITION BY network_id, season, month)) AS air_temp_max,
    coalesce(air_temp_min, avg(air_temp_min) OVER (PARTITION BY network_id, season, month)) AS air_temp_min)
  FROM bio
),
pre AS (
  SELECT * REPLACE (
    coalesce(air_temp_max, avg(air_temp_max) OVER (PARTITION BY network_id)) AS air_temp_max,
    coalesce(air_temp_min, avg(air_temp_min) OVER (PARTITION BY network_id)) AS air_temp_min)
  FROM air1
)"""


def _present(cols):
    return "(" + " AND ".join(f"{c} IS NOT NULL" for c in cols) + ")"


def _chain_cte() -> str:
    phos, temp = _present(C.PHOSPHORUS_PREDICTORS), _present(C.TEMPERATURE_PREDICTORS)
    parts = [""",
imp0 AS (
  SELECT *, no3_mg * 1000.0 AS no3_ug,
         site IS NOT NULL AND bool_and(total_p IS NOT NULL AND reactive_p IS NOT NULL)
           OVER (PARTITION BY network_id, site, season) AS use_phosphorus
  FROM pre
)"""]
    prev = "imp0"
    for v in IMPUTED_VARIABLES:
        preds = (f"(CASE WHEN use_phosphorus THEN {phos} ELSE {temp} END)" if v == "chlorophyll"
                 else _present(PREDICTORS[v]))
        parts.append(f""",
{v}_a AS (SELECT *, (site IS NOT NULL AND {v} IS NOT NULL AND {preds}) AS {v}_c FROM {prev}),
{v}_b AS (
  SELECT *, count(CASE WHEN {v}_c THEN {v} END) OVER g AS {v}_n,
         median(CASE WHEN {v}_c THEN {v} END) OVER g AS {v}_median
  FROM {v}_a WINDOW g AS (PARTITION BY network_id, site, season)
),
{v}_e AS (
  SELECT *, avg(CASE WHEN {v}_c THEN abs({v} - {v}_median) END)
              OVER (PARTITION BY network_id, site, season) AS {v}_mae
  FROM {v}_b
),
{v}_d AS (
  SELECT * EXCLUDE ({v}_c) REPLACE (
           CASE WHEN site IS NOT NULL AND {v} IS NULL AND {preds} AND {v}_n >= 5
                THEN {v}_median ELSE {v} END AS {v}),
         CASE WHEN {v} IS NOT NULL THEN 'observed'
              WHEN site IS NOT NULL AND {preds} AND {v}_n >= 5 THEN 'mediana' END AS {v}_method
  FROM {v}_e
)""")
        prev = f"{v}_d"
    parts.append(f""",
chain AS (SELECT * FROM {prev})""")
    return "".join(parts)


CHAIN_CTE = PRE_IMPUTATION_CTE + _chain_cte()

_CURATED_SELECT = ", ".join(
    c if c not in ("inorganic_n", "dominance_pct") else
    ("nh4 + no2 + (no3_ug / 1000.0) * 1000.0 AS inorganic_n" if c == "inorganic_n" else
     "CASE WHEN algae_total <> 0 THEN cyano_total * 100.0 / algae_total END AS dominance_pct")
    for c in C.CURATED_COLUMNS)

CURATED_CTE = CHAIN_CTE + f""",
curated AS (SELECT {_CURATED_SELECT} FROM chain)"""


def with_curated(select: str) -> str:
    """A full statement: the curated CTE chain followed by ``select``."""
    return "WITH" + CLEAN_LAB_CTE + CURATED_CTE + "\n" + select


CURATE_MONTHLY_MEDIAN_SQL = with_curated("SELECT * FROM curated")

DAILY_AIR_EXTREMES_SQL = "WITH" + CLEAN_LAB_CTE + WEATHER_CTE + "\nSELECT * FROM air_daily"
RAINFALL_3D_SQL = "WITH" + CLEAN_LAB_CTE + WEATHER_CTE + "\nSELECT network_id, sensor_id, day, rain_3d FROM rain3"
RAIN_BY_GAUGE_SQL = "WITH" + CLEAN_LAB_CTE + WEATHER_CTE + "\nSELECT * FROM rain_wide"
DEPTH_GRADIENTS_SQL = "WITH" + CLEAN_LAB_CTE + THERMAL_CTE + """
SELECT network_id, sample_date, site_group, position, record_id, dz, dt_tenths
FROM steps WHERE position > 1"""
PROFILE_THERMAL_STATE_SQL = "WITH" + CLEAN_LAB_CTE + THERMAL_CTE + "\nSELECT * FROM profile_state"

JOIN_WEATHER_SQL = with_curated("SELECT record_id, network_id, sample_date, air_temp_max, air_temp_min, "
                                + ", ".join(C.RAIN_COLUMNS) + " FROM wx")
BACKFILL_THERMAL_STATE_SQL = with_curated("SELECT record_id, thermal_state, state_origin AS source FROM thermo")
FILL_WATER_TEMPERATURE_SQL = with_curated(
    "SELECT record_id, season, water_temp, water_temp_filled AS filled FROM wt")
FILL_AIR_TEMPERATURE_SQL = with_curated("SELECT record_id, air_temp_max, air_temp_min FROM pre")
CHOOSE_PREDICTORS_SQL = with_curated("""
SELECT network_id, site, season, count(*) AS n_rows,
       bool_and(total_p IS NOT NULL AND reactive_p IS NOT NULL) AS use_phosphorus,
       CASE WHEN bool_and(total_p IS NOT NULL AND reactive_p IS NOT NULL)
            THEN '""" + ",".join(C.PHOSPHORUS_PREDICTORS) + """'
            ELSE '""" + ",".join(C.TEMPERATURE_PREDICTORS) + """' END AS predictors
FROM pre WHERE site IS NOT NULL GROUP BY ALL""")
MEDIAN_BASELINE_SQL = with_curated("\nUNION ALL\n".join(
    f"""SELECT DISTINCT network_id, site, season, '{v}' AS variable, {v}_n AS n_complete,
       {v}_median AS median, {v}_mae AS mae
FROM chain WHERE site IS NOT NULL AND {v}_n >= 5""" for v in IMPUTED_VARIABLES))
IMPUTATION_AUDIT_SQL = with_curated("\nUNION ALL\n".join(
    f"""SELECT record_id, '{v}' AS variable, {v} AS value, site, season, {v}_method AS method
FROM chain WHERE {v}_method = 'mediana'""" for v in IMPUTED_VARIABLES))
DEFAULT_THERMAL_STATE_SQL = with_curated(
    "SELECT record_id, site, CASE WHEN thermal_state IS NULL AND site IN ("
    + ", ".join(f"'{s}'" for s in C.DEEP_SITES) + ") THEN 'SD' ELSE thermal_state END AS thermal_state FROM curated")
SITE_HISTORY_SQL = with_curated("""
SELECT network_id, site, record_id, sample_date, chlorophyll,
       CAST(row_number() OVER (PARTITION BY network_id, site ORDER BY sample_date, record_id) AS INTEGER) AS position
FROM curated WHERE site IS NOT NULL""")
DERIVED_CHEMISTRY_SQL = with_curated("""
SELECT record_id, nh4 + no2 + no3_mg * 1000.0 AS inorganic_n,
       CASE WHEN algae_total <> 0 THEN cyano_total * 100.0 / algae_total END AS dominance_pct
FROM record_rows""")
ALERT_LEVELS_SELECT = """
SELECT network_id, site, month_start, record_id, target, value,
       CAST(CASE WHEN value IS NULL THEN NULL
            WHEN target = 'Clorofila' THEN (CASE WHEN value < 10 THEN 0 WHEN value <= 24 THEN 1 ELSE 2 END)
            WHEN target = 'Cianobacterias' THEN (CASE WHEN value < 5000 THEN 0 WHEN value <= 60000 THEN 1 ELSE 2 END)
            ELSE (CASE WHEN value < 50 THEN 0 ELSE 1 END) END AS INTEGER) AS alert_class,
       CASE WHEN value IS NULL THEN NULL
            WHEN target = 'Clorofila' THEN (CASE WHEN value < 10 THEN 'Vigilancia' WHEN value <= 24 THEN 'Alerta 1' ELSE 'Alerta 2' END)
            WHEN target = 'Cianobacterias' THEN (CASE WHEN value < 5000 THEN 'Vigilancia' WHEN value <= 60000 THEN 'Alerta 1' ELSE 'Alerta 2' END)
            ELSE (CASE WHEN value < 50 THEN 'No Dominante' ELSE 'Dominante' END) END AS label
FROM (
  SELECT m.network_id, m.site, m.month_start, m.record_id, t.target,
         CASE t.target WHEN 'Clorofila' THEN f.chlorophyll
                       WHEN 'Cianobacterias' THEN f.cyano_total / 1000.0
                       ELSE CASE WHEN f.algae_total <> 0 THEN f.cyano_total * 100.0 / f.algae_total END END AS value
  FROM monthly m JOIN filled_level f USING (record_id)
  CROSS JOIN (VALUES ('Clorofila'), ('Cianobacterias'), ('Dominancia')) t(target)
)"""
ALERT_LEVELS_MONTHLY_SQL = with_curated(ALERT_LEVELS_SELECT)

# The same statement over the last value of each parameter in place of the first.
_LAST_LEVELS = "WITH" + CLEAN_LAB_CTE + CURATED_CTE.replace("arg_min(value, reading_id)", "arg_max(value, (loaded_at, reading_id))") \
    + ALERT_LEVELS_SELECT
CORRECTED_ALERT_LEVELS_SQL = f"""
SELECT record_id, target, f.network_id, f.site, f.month_start, f.value AS value_first, f.alert_class AS class_first,
       l.value AS value_last, l.alert_class AS class_last
FROM ({ALERT_LEVELS_MONTHLY_SQL}) f JOIN ({_LAST_LEVELS}) l USING (record_id, target)
WHERE f.alert_class IS DISTINCT FROM l.alert_class"""


FORECAST_HIT_RATE_SQL = with_curated(", levels AS (" + ALERT_LEVELS_SELECT + """)
SELECT h.network_id, h.site, h.target, count(*) AS n_matched,
       CAST(sum(CASE WHEN h.alert_class = l.alert_class THEN 1 ELSE 0 END) AS BIGINT) AS n_hits,
       sum(CASE WHEN h.alert_class = l.alert_class THEN 1 ELSE 0 END) / count(*) AS hit_rate
FROM alert_history h
JOIN levels l ON l.network_id = h.network_id AND l.site = h.site AND l.target = h.target
 AND l.month_start = CAST(date_trunc('month', h.forecast_date) AS DATE)
WHERE l.alert_class IS NOT NULL
GROUP BY ALL""")
