"""The model shared by all sites: its probabilities are those of the exact minimum, and odd classes have a defined forecast."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from bloomcast.operators import features as FE
from bloomcast.plans import feature_jobs, shared_model


@pytest.fixture(scope="module")
def features(spark, medium_dir):
    return feature_jobs.feature_table(spark, medium_dir)


def test_one_class_is_certain_and_no_labels_give_no_rows(spark, features):
    calm = features.withColumns({c: F.lit(0.0) for c in FE.TARGET_VALUES.values()})
    rows = shared_model.forecast_all_sites(calm).collect()
    assert rows and all(r["probabilities"] == [1.0] and r["alert_class"] == 0 for r in rows)
    single = features.join(FE.latest_rows(features).select("record_id"), "record_id", "left_semi")
    assert shared_model.forecast_all_sites(single).count() == 0
