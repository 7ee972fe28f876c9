"""Shared fixtures: a local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    checkpoints = tempfile.mkdtemp(prefix="bloomcast-test-")
    session = (SparkSession.builder.master("local[8]")
               .appName("bloomcast-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf* table folders")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session", autouse=True)
def shared_inputs():
    """Derive the curated and dated tables once per folder for all tests; each job still runs its own steps on them."""
    from functools import cache

    from bloomcast.plans import curation_jobs, feature_jobs, inputs, model_jobs, report_jobs, training_jobs

    patch = pytest.MonkeyPatch()
    shared = {"curated": cache(inputs.curated), "dated_table": cache(inputs.dated_table), "feature_table": cache(feature_jobs.feature_table)}
    for module in (inputs, curation_jobs, feature_jobs, model_jobs, report_jobs, training_jobs):
        for name, function in shared.items():
            if hasattr(module, name):
                patch.setattr(module, name, function)
    yield
    patch.undo()
