"""DuckDB statements of the report results over the curated CTE chain, for comparing
results in tests."""

from bloomcast.operators.reports import REPORT_COLUMNS
from bloomcast.plans.curation_sql import with_curated

FILTER_OBSERVATIONS_SQL = with_curated(
    "SELECT network_id, " + ", ".join(REPORT_COLUMNS)
    + " FROM curated WHERE site = 'C1' AND year(sample_date) = 2015")

PAGINATE_OBSERVATIONS_SQL = with_curated("""
SELECT record_id, position, CAST((position - 1) // 18 + 1 AS INTEGER) AS page,
       CAST(ceil(count(*) OVER () / 18.0) AS INTEGER) AS page_count
FROM (SELECT record_id, row_number() OVER (ORDER BY network_id, site NULLS LAST, sample_date, record_id) AS position
      FROM curated)""")

FACET_VALUES_SQL = with_curated("""
, facets AS (
  SELECT 'observations' AS source, 'site' AS facet, site AS value, NULL::BIGINT AS num FROM curated
  UNION SELECT 'observations', 'season', season, NULL FROM curated
  UNION SELECT 'observations', 'year', CAST(year(sample_date) AS VARCHAR), year(sample_date) FROM curated
  UNION SELECT 'observations', 'month', CAST(month(sample_date) AS VARCHAR), month(sample_date) FROM curated
  UNION SELECT 'predictions', 'site', site, NULL FROM alert_history
  UNION SELECT 'predictions', 'target', target, NULL FROM alert_history
  UNION SELECT 'predictions', 'label', label, NULL FROM alert_history
  UNION SELECT 'predictions', 'year', CAST(year(forecast_date) AS VARCHAR), year(forecast_date) FROM alert_history
)
SELECT source, facet, value,
       CAST(row_number() OVER (PARTITION BY source, facet ORDER BY num DESC NULLS LAST, value) AS INTEGER) AS position
FROM facets WHERE value IS NOT NULL AND value <> ''""")
