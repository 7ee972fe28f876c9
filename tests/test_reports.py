"""Report jobs against DuckDB restatements, and display text against exact decimal rounding."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from bloomcast.operators import reports
from bloomcast.plans import report_jobs, report_sql
from bloomcast.plans.inputs import curated
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("job,sql", [
    (report_jobs.filter_observations, report_sql.FILTER_OBSERVATIONS_SQL),
    (report_jobs.paginate_observations, report_sql.PAGINATE_OBSERVATIONS_SQL),
    (report_jobs.facet_values, report_sql.FACET_VALUES_SQL),
], ids=["filter_observations", "paginate_observations", "facet_values"])
def test_report_matches_restatement(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), duck(sql, medium_dir))


def _exact(value, decimals):
    if value is None or pd.isna(value):
        return ""
    q = Decimal(value).quantize(Decimal(1).scaleb(-decimals), rounding=ROUND_HALF_UP)
    text = f"{abs(q):f}"
    return ("-" + text) if value < 0 else text


def test_format_report_rows_rounds_exact_binary_values(spark, medium_dir):
    rows = report_jobs.format_report_rows(spark, medium_dir).toPandas().set_index("record_id")
    raw = reports.filter_observations(curated(spark, medium_dir)).toPandas().set_index("record_id")
    for rid, r in raw.iterrows():
        got = rows.loc[rid]
        assert got.date_text == (r.sample_date.strftime("%d/%m/%Y") if r.sample_date is not None else "-")
        for c in ("chlorophyll", "total_p", "reactive_p"):
            assert got[f"{c}_text"] == _exact(r[c], 0)
        assert got["inorganic_n_text"] == _exact(r["inorganic_n"], 1)
        for c in ("cyano_total", "dominance_pct", "water_temp", "level_m", "air_temp_min", "air_temp_max",
                  "rain_600", "rain_700", "rain_1100"):
            v = r[c]
            want = "" if pd.isna(v) else _exact(v, 0) if float(v).is_integer() else _exact(v, 2)
            assert got[f"{c}_text"] == want, (rid, c, v)


def test_exported_json_parses_back_to_the_curated_rows(spark, medium_dir):
    import json

    from bloomcast.plans import curation_jobs
    lines = curation_jobs.export_curated_json(spark, medium_dir).toPandas()
    rows = curated(spark, medium_dir).toPandas().set_index("record_id")
    assert len(lines) == len(rows)
    for _, line in lines.iterrows():
        parsed = json.loads(line.line)
        assert set(parsed) == set(rows.columns) | {"record_id"}
        row = rows.loc[line.record_id]
        for c, v in parsed.items():
            if c == "record_id":
                assert v == line.record_id
            elif c == "sample_date":
                assert v == (row[c].isoformat() if row[c] is not None else None)
            elif v is None:
                assert pd.isna(row[c])
            else:
                assert v == row[c], (c, v, row[c])
