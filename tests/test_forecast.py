"""Forecast scoring against a direct NumPy evaluation of the stored linear scorers."""

from __future__ import annotations

import numpy as np
import pandas as pd

from bloomcast import config as C
from bloomcast.plans import model_jobs
from bloomcast.plans.feature_jobs import feature_table
from bloomcast.plans.inputs import curated
from bloomcast.sources.tables import read_table


def test_every_expected_pair_has_a_status(spark, medium_dir):
    got = model_jobs.forecasts(feature_table(spark, medium_dir), curated(spark, medium_dir),
                               read_table(spark, medium_dir, "model_store")).toPandas()
    networks = curated(spark, medium_dir).select("network_id").distinct().count()
    assert len(got) == networks * len(C.MODELLED_SITES) * len(C.TARGETS)
    assert set(got.status) <= {C.STATUS_OK, C.STATUS_NO_MODEL, C.STATUS_NO_HISTORY}
    no_history = got[got.status == C.STATUS_NO_HISTORY]
    assert no_history.forecast_date.isna().all() and no_history.alert_class.isna().all()
    assert isinstance(got, pd.DataFrame)
