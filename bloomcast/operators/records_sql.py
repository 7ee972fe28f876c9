"""DuckDB statements of the record-level results, over the raw tables as views.

They restate what the Spark operators compute, for comparing results in tests.
"""

from bloomcast import config as C

# Valid readings of lab_results, one per reading_id, as ingestion defines them.
CLEAN_LAB_CTE = r"""
clean AS (
  SELECT reading_id, record_id, network_id, site,
         CAST(try_strptime(sample_date, '%Y-%m-%d') AS DATE) AS sample_date,
         thermal_state, stratification_note,
         regexp_replace(parameter, '^\s+|\s+$', '', 'g') AS parameter,
         CASE WHEN CAST(value AS VARCHAR) NOT ILIKE '%nan%' THEN value END AS value, loaded_at
  FROM (SELECT DISTINCT ON (reading_id) * FROM lab_results)
  WHERE regexp_full_match(sample_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(sample_date, '%Y-%m-%d') IS NOT NULL
    AND regexp_replace(parameter, '^\s+|\s+$', '', 'g') <> ''
)"""

INGESTED_LAB_RESULTS_SQL = "WITH" + CLEAN_LAB_CTE + "\nSELECT * FROM clean"

RECORD_HEADERS_SQL = "WITH" + CLEAN_LAB_CTE + r"""
SELECT record_id,
       arg_min_null(network_id, reading_id) AS network_id,
       arg_min_null(site, reading_id) AS site,
       arg_min_null(sample_date, reading_id) AS sample_date,
       arg_min(thermal_state, reading_id) FILTER (WHERE thermal_state IS NOT NULL) AS thermal_state,
       arg_min_null(stratification_note, reading_id) AS stratification_note,
       CAST(count(DISTINCT (site, sample_date, thermal_state, stratification_note)) AS INTEGER)
         AS n_header_variants
FROM clean GROUP BY record_id"""

_GENUS_LIST = ", ".join(f"'{g}'" for g in C.GENERA)

RECORD_VALUES_CTE = r""",
firsts AS (
  SELECT record_id, parameter, arg_min(value, reading_id) AS value
  FROM clean WHERE value IS NOT NULL GROUP BY record_id, parameter
),
panel AS (
  SELECT DISTINCT network_id, parameter AS genus FROM clean
  WHERE value IS NOT NULL AND parameter IN (""" + _GENUS_LIST + r""")
),
panel_size AS (SELECT network_id, count(*) AS n_panel FROM panel GROUP BY network_id),
headers AS (
  SELECT record_id, arg_min_null(network_id, reading_id) AS network_id,
         arg_min_null(site, reading_id) AS site, arg_min_null(sample_date, reading_id) AS sample_date,
         arg_min(thermal_state, reading_id) FILTER (WHERE thermal_state IS NOT NULL) AS thermal_state,
         arg_min_null(stratification_note, reading_id) AS stratification_note
  FROM clean GROUP BY record_id
),
genus_sums AS (
  SELECT h.record_id, count(f.value) AS n_genera, sum(f.value) AS genus_sum
  FROM headers h JOIN panel p ON p.network_id = h.network_id
  LEFT JOIN firsts f ON f.record_id = h.record_id AND f.parameter = p.genus
  GROUP BY h.record_id
),
cyano AS (
  SELECT h.record_id, h.network_id, CAST(coalesce(g.n_genera, 0) AS INTEGER) AS n_genera,
         CASE WHEN ps.n_panel > 0 AND g.n_genera = ps.n_panel THEN g.genus_sum END AS cyano_total
  FROM headers h LEFT JOIN genus_sums g USING (record_id)
  LEFT JOIN panel_size ps ON ps.network_id = h.network_id
)"""

CYANO_TOTALS_SQL = "WITH" + CLEAN_LAB_CTE + RECORD_VALUES_CTE + """
SELECT record_id, network_id, n_genera, cyano_total FROM cyano"""

_PIVOT = ",\n".join(
    f"  max(f.value) FILTER (WHERE f.parameter = '{p}') AS {c}"
    for p, c in C.PARAMETER_COLUMNS.items())

RECORD_ROWS_CTE = RECORD_VALUES_CTE + """,
record_rows AS (
SELECT h.record_id, h.network_id, h.site, h.sample_date, h.thermal_state, h.stratification_note,
""" + _PIVOT + """,
  any_value(c.cyano_total) AS cyano_total
FROM headers h LEFT JOIN firsts f USING (record_id) LEFT JOIN cyano c USING (record_id)
GROUP BY ALL
)"""

RECORD_ROWS_SQL = "WITH" + CLEAN_LAB_CTE + RECORD_ROWS_CTE + "\nSELECT * FROM record_rows"

DISTINCT_SITES_SQL = """
SELECT network_id, site, count(DISTINCT record_id) AS n_records
FROM lab_results WHERE site IS NOT NULL GROUP BY ALL"""
