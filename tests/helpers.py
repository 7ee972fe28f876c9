"""Comparison helpers: run DuckDB statements over the source tables and compare results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["lab_results", "depth_readings", "air_readings", "rain_readings", "source_changes",
          "alert_history", "alert_writes", "model_trials", "model_store"]


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con.execute(sql).fetchdf()


def _missing(x) -> bool:
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def _naive(x) -> pd.Timestamp:
    t = pd.Timestamp(x)
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo is not None else t


def _same(a, b, tol: float) -> bool:
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") or hasattr(b, "isoformat"):
        return _naive(a) == _naive(b)
    if isinstance(a, (bool,)) or isinstance(b, (bool,)):
        return bool(a) == bool(b)
    return str(a) == str(b)


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same columns, same number of rows and the same values, ignoring row order."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    for frame in (got, expected):
        for c in frame.columns:
            if frame[c].map(lambda v: isinstance(v, (list, tuple)) or hasattr(v, "tolist")).any():
                frame[c] = frame[c].map(lambda v: str(list(v)) if v is not None else None)
    assert len(got) == len(expected)
    key = list(got.columns)
    got = got.sort_values(key, na_position="last").reset_index(drop=True)
    expected = expected[key].sort_values(key, na_position="last").reset_index(drop=True)
    bad = [(c, i, got.at[i, c], expected.at[i, c]) for c in key for i in range(len(got))
           if not _same(got.at[i, c], expected.at[i, c], tol)]
    assert not bad, f"{len(bad)} differing cells, first: {bad[:5]}"
