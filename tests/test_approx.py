"""Approximate statistics stay within their stated error of exact DuckDB answers."""

from __future__ import annotations

import math

import numpy as np

from bloomcast.operators.records_sql import CLEAN_LAB_CTE
from bloomcast.plans import report_jobs
from tests.helpers import duck

_VALUES = "WITH" + CLEAN_LAB_CTE + """
SELECT network_id, parameter, list(value ORDER BY value) AS vals, count(DISTINCT record_id) AS n_records,
       count(*) AS n_rows
FROM clean WHERE value IS NOT NULL GROUP BY ALL"""


def test_quantiles_within_one_percent_of_rank(spark, medium_dir):
    exact = duck(_VALUES, medium_dir).set_index(["network_id", "parameter"])
    got = report_jobs.parameter_quantiles_approx(spark, medium_dir).toPandas()
    assert len(got) == len(exact)
    for _, r in got.iterrows():
        vals = np.asarray(exact.at[(r.network_id, r.parameter), "vals"])
        n = len(vals)
        assert r.n == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and np.abs(ranks - target).min() <= tol
        assert r.p05 <= r.p50 <= r.p95


def test_distinct_records_within_five_percent(spark, medium_dir):
    exact = duck(_VALUES, medium_dir).set_index(["network_id", "parameter"])
    got = report_jobs.distinct_records_approx(spark, medium_dir).toPandas()
    assert len(got) == len(exact)
    for _, r in got.iterrows():
        true = exact.at[(r.network_id, r.parameter), "n_records"]
        assert r.n_rows == exact.at[(r.network_id, r.parameter), "n_rows"]
        if true < 100:
            assert r.n_records == true
        else:
            assert abs(r.n_records - true) <= 0.05 * true


def test_approximate_median_baseline_ranks(spark, medium_dir):
    from pyspark.sql import functions as F

    from bloomcast.operators import imputation
    from bloomcast.plans import curation
    from bloomcast.plans.inputs import sources
    chain = curation.median_chain(sources(spark, medium_dir)).where(F.col("site").isNotNull())
    got = report_jobs.median_baseline_approx(spark, medium_dir).toPandas()
    values = {}
    for v in imputation.IMPUTED_VARIABLES:
        rows = chain.where(F.col(f"{v}_complete")).select("network_id", "site", "season", F.col(v).alias("x")).toPandas()
        for key, group in rows.groupby(["network_id", "site", "season"]):
            values[(*key, v)] = np.sort(group["x"].to_numpy())
    expected_groups = {k for k, vals in values.items() if len(vals) >= 5}
    assert {(r.network_id, r.site, r.season, r.variable) for r in got.itertuples()} == expected_groups
    for r in got.itertuples():
        vals = values[(r.network_id, r.site, r.season, r.variable)]
        n = len(vals)
        assert r.n_complete == n
        ranks = np.nonzero(vals == r.median)[0] + 1
        assert len(ranks) and np.abs(ranks - math.ceil(n / 2)).min() <= max(1, math.floor(0.01 * n))
        assert math.isclose(r.mae, np.mean(np.abs(vals - r.median)), rel_tol=1e-9, abs_tol=1e-9)
