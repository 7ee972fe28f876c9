"""Laws of the fitted-model jobs on the sf0.01 tables: probabilities, folds, metric ranges,
grids, the champion rule and the imputation bounds."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from bloomcast import config as C
from bloomcast.operators import features as FE
from bloomcast.plans import training
from bloomcast.plans.inputs import curated, sources


@pytest.fixture(scope="module")
def run(spark, medium_dir):
    feats = FE.build_features(curated(spark, medium_dir))
    return training.TrainingRun(feats)


def test_selection_sizes(run):
    sel = run.selection.toPandas()
    for _, group in sel.groupby(["network_id", "site", "target"]):
        k = min(C.MAX_FEATURES, len(FE.FEATURE_COLUMNS))
        assert sorted(group["rank"]) == list(range(1, k + 1))
        assert group["feature"].nunique() == k
        assert set(group["feature"]) <= set(FE.FEATURE_COLUMNS)


def test_grid_choices_lie_in_grid(run):
    grid = run.grid().toPandas()
    allowed = {json.dumps(p) for p in training.LOGISTIC_CANDIDATES + training.FOREST_CANDIDATES}
    assert set(grid["params"]) <= allowed
    assert ((grid["mean_macro_f1"] >= 0) & (grid["mean_macro_f1"] <= 1)).all()


def test_evaluation_predictions_are_distributions(run):
    run.evaluation()
    pred = run._eval_pred.toPandas()
    for _, r in pred.iterrows():
        probs = np.asarray(r["probabilities"])
        assert abs(probs.sum() - 1) < 1e-9
        assert list(r["classes"]) == sorted(r["classes"])
        assert r["predicted_class"] == r["classes"][int(np.argmax(probs))]


def test_walk_forward_ranges(run):
    ev = run.evaluation().toPandas()
    assert (ev["n_folds"] <= C.EVALUATION_SPLITS).all()
    for c in ["macro_f1", "weighted_precision", "roc_auc"]:
        vals = ev[c].dropna()
        assert ((vals >= 0) & (vals <= 1)).all()


def test_champion_obeys_tiers(run):
    champs = run.champions().toPandas()
    cands = run.candidates().toPandas()
    elig = run.data.eligibility.where("eligible_classic").count()
    assert len(champs) == elig
    for _, ch in champs.iterrows():
        group = cands[(cands.site == ch.site) & (cands.target == ch.target) & (cands.network_id == ch.network_id)]
        auc = group["roc_auc"]
        tier = 1 if (auc >= 0.6).any() else 2 if (auc >= 0.5).any() else 3
        pool = group[auc >= 0.6] if tier == 1 else group[auc >= 0.5] if tier == 2 else group
        assert ch.macro_f1 == pool["macro_f1"].max()


def filled_table(spark, rows, variable):
    """``rows`` as the chain leaves them where nothing was filled."""
    from pyspark.sql import functions as F

    return rows.withColumn(f"{variable}_method", F.when(F.col(variable).isNotNull(), "observed"))
