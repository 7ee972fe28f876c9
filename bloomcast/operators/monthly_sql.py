"""DuckDB statements of the monthly-selection results, for comparing results in tests."""

from bloomcast.operators.records_sql import CLEAN_LAB_CTE, RECORD_ROWS_CTE

# Level filled from the same day, then the network mean; records from the cutoff on.
FILL_LEVEL_CTE = RECORD_ROWS_CTE + r""",
dated AS (SELECT * FROM record_rows WHERE sample_date >= DATE '1999-07-24'),
level_day AS (
  SELECT *, coalesce(level_m,
      last_value(level_m IGNORE NULLS) OVER (PARTITION BY network_id, sample_date ORDER BY record_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
      first_value(level_m IGNORE NULLS) OVER (PARTITION BY network_id, sample_date ORDER BY record_id
                                              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS level_1
  FROM dated
),
level_net AS (SELECT *, avg(level_1) OVER (PARTITION BY network_id) AS level_mean FROM level_day),
filled_level AS (
  SELECT * EXCLUDE (level_m, level_1, level_mean),
         coalesce(level_1, level_mean) AS level_m,
         CASE WHEN level_m IS NOT NULL THEN 'observed' WHEN level_1 IS NOT NULL THEN 'same_day'
              WHEN level_mean IS NOT NULL THEN 'network_mean' END AS level_source
  FROM level_net
),
day_sites AS (
  SELECT network_id, sample_date, count(DISTINCT site) AS n_sites, count(*) AS n_records
  FROM filled_level GROUP BY ALL
),
shares AS (
  SELECT record_id,
    CAST((chlorophyll IS NULL)::INT + (total_p IS NULL)::INT + (reactive_p IS NULL)::INT
      + (nh4 IS NULL)::INT + (no2 IS NULL)::INT + (no3_mg IS NULL)::INT + (water_temp IS NULL)::INT
      + (level_m IS NULL)::INT + (algae_total IS NULL)::INT + (ph IS NULL)::INT
      + (conductivity IS NULL)::INT + (oxygen IS NULL)::INT + (secchi IS NULL)::INT
      + (turbidity IS NULL)::INT + (cyano_total IS NULL)::INT AS INTEGER) AS n_missing
  FROM filled_level
),
candidates AS (
  SELECT f.network_id, f.site, CAST(date_trunc('month', f.sample_date) AS DATE) AS month_start,
         f.record_id, f.sample_date, d.n_sites, s.n_missing / 15.0 AS missing_share
  FROM filled_level f JOIN day_sites d USING (network_id, sample_date) JOIN shares s USING (record_id)
),
monthly AS (
  SELECT network_id, site, month_start, record_id, sample_date, n_sites, missing_share, n_candidates
  FROM (SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY network_id, site, month_start) AS n_candidates
        FROM candidates
        WINDOW w AS (PARTITION BY network_id, site, month_start
                     ORDER BY n_sites DESC, missing_share ASC, sample_date DESC, record_id ASC))
  WHERE rn = 1
)"""

FILL_LEVEL_SQL = "WITH" + CLEAN_LAB_CTE + FILL_LEVEL_CTE + """
SELECT record_id, network_id, sample_date, level_m, level_source FROM filled_level"""

SITES_PER_DAY_SQL = "WITH" + CLEAN_LAB_CTE + FILL_LEVEL_CTE + "\nSELECT * FROM day_sites"

MISSING_SHARE_SQL = "WITH" + CLEAN_LAB_CTE + FILL_LEVEL_CTE + """
SELECT record_id, n_missing, n_missing / 15.0 AS missing_share FROM shares"""

MONTHLY_REPRESENTATIVE_SQL = "WITH" + CLEAN_LAB_CTE + FILL_LEVEL_CTE + "\nSELECT * FROM monthly"
