"""Grouped model fits: the bodies of ``applyInPandas`` tasks, one model per group.

Each task receives the rows of one (pair, split scheme, fold, family, parameters) group
with a ``role`` of 'train' or 'test' and the selected features as an array. It scales on
its training rows (mean and population deviation, 1 when 0) unless the rows carry a
given centre and scale, weights classes in balance for the linear and forest families,
fits, and returns one prediction row per test row.
Seeds derive from the group key, so reruns give the same models.
"""

from __future__ import annotations

import json
import logging
import zlib

import numpy as np
import pandas as pd

from bloomcast import config as C
from bloomcast.learners.logistic import fit_logistic
from bloomcast.learners.mlp import fit_mlp
from bloomcast.learners.trees import fit_classification_forest, fit_regression_forest
from bloomcast.operators.model_scoring import FOREST, NETWORK

PREDICTION_SCHEMA = ("network_id long, site string, target string, n_splits int, fold int, model string, "
                     "params string, record_id long, truth int, predicted_class int, "
                     "probabilities array<double>, classes array<int>")


def seed_of(*parts) -> int:
    return zlib.crc32("|".join(str(p) for p in parts).encode("utf-8"))


def scale_fit(X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    center = X.mean(axis=0)
    scale = X.std(axis=0)
    scale[scale == 0] = 1.0
    return center, scale


def balanced_weights(y: np.ndarray, classes: np.ndarray) -> np.ndarray:
    counts = np.array([(y == c).sum() for c in classes], dtype=float)
    per_class = len(y) / (len(classes) * counts)
    return per_class[np.searchsorted(classes, y)]


def fit_family(model: str, params: dict, X: np.ndarray, y: np.ndarray, classes: np.ndarray, seed: int,
               weighted: bool = True):
    """Fit one family on scaled rows; returns an object with ``predict_proba``."""
    w = balanced_weights(y, classes) if weighted else np.ones(len(y))
    if model == "logistic":
        return fit_logistic(X, y, classes, w, C=float(params.get("C", 1.0)), max_iter=2000)
    if model == "forest":
        forest = fit_classification_forest(X, y, classes, w, n_trees=int(params.get("n_estimators", 100)),
                                           max_depth=int(params.get("max_depth", 5)), seed=seed)
        forest.predict_proba = forest.predict
        return forest
    if model == "network":
        net, _ = fit_mlp(X, y, classes, units=int(params.get("units", 128)),
                         dropout=float(params.get("dropout", 0.3)),
                         rate=float(params.get("learning_rate", 0.001)), epochs=C.MLP_FIT_EPOCHS,
                         batch=C.MLP_BATCH, seed=seed)
        return net
    raise ValueError(f"unknown model family {model}")


#: What a numerical fit may raise on data it cannot learn from.
FIT_ERRORS = (ValueError, ArithmeticError, np.linalg.LinAlgError)
log = logging.getLogger(__name__)


def _empty() -> pd.DataFrame:
    """No predictions; Arrow turns empty columns into arrays only if they hold objects."""
    return pd.DataFrame({c.split()[0]: [] for c in PREDICTION_SCHEMA.split(", ")}, dtype=object)


def fit_and_predict(pdf: pd.DataFrame) -> pd.DataFrame:
    """One task: fit on the 'train' rows, predict the 'test' rows."""
    first = pdf.iloc[0]
    train = pdf[pdf["role"] == "train"].sort_values("position")
    test = pdf[pdf["role"] == "test"].sort_values("position")
    if train.empty or test.empty:
        return _empty()
    y = train["label"].to_numpy().astype(int)
    classes = np.unique(y)
    if len(classes) < 2:
        return _empty()
    Xtr = np.vstack(train["xs"].to_numpy()).astype(float)
    Xte = np.vstack(test["xs"].to_numpy()).astype(float)
    given = first.get("center") if "center" in pdf.columns else None
    if given is not None and not (isinstance(given, float) and np.isnan(given)):
        center, scale = np.asarray(given, dtype=float), np.asarray(first["scale"], dtype=float)
    else:
        center, scale = scale_fit(Xtr)
    params = json.loads(first["params"])
    seed = seed_of(first["network_id"], first["site"], first["target"], first["n_splits"], first["fold"],
                   first["model"], first["params"])
    try:
        model = fit_family(first["model"], params, (Xtr - center) / scale, y, classes, seed,
                           weighted=first["model"] != "network")
    except FIT_ERRORS as error:  # the fold has no predictions, which counts as a score of 0
        log.warning("%s fit of %s failed: %s", first["model"], first["site"], error)
        return _empty()
    proba = model.predict_proba((Xte - center) / scale)
    predicted = classes[np.argmax(proba, axis=1)]
    n = len(test)
    return pd.DataFrame({
        "network_id": [first["network_id"]] * n, "site": [first["site"]] * n, "target": [first["target"]] * n,
        "n_splits": [int(first["n_splits"])] * n, "fold": [int(first["fold"])] * n,
        "model": [first["model"]] * n, "params": [first["params"]] * n,
        "record_id": test["record_id"].to_numpy(), "truth": test["label"].to_numpy().astype(int),
        "predicted_class": predicted.astype(int), "probabilities": list(proba.astype(float)),
        "classes": [classes.astype(int).tolist()] * n,
    })


TRIAL_SCHEMA = "network_id long, site string, target string, trial int, params string, val_accuracy double"


def network_parts(n: int) -> tuple[int, int]:
    """Where validation and the holdout begin among ``n`` rows: the last third is the holdout, and
    the last third of the rows before it is for validation."""
    holdout = n - n // 3
    return holdout - holdout // 3, holdout


def network_trial(pdf: pd.DataFrame) -> pd.DataFrame:
    """One random setting of the network for one pair: trained with early stopping and scored on the
    validation rows. Classes come from training and validation rows; a failed fit scores 0."""
    rows = pdf.sort_values("position")
    first, trial = rows.iloc[0], int(rows["trial"].iloc[0])
    seed = seed_of(first["network_id"], first["site"], first["target"], "network", trial)
    rng = np.random.default_rng(seed)
    params = {"units": int(rng.choice(C.MLP_UNITS)), "dropout": float(rng.choice(C.MLP_DROPOUTS)),
              "learning_rate": float(rng.choice(C.MLP_RATES))}
    validation, holdout = network_parts(len(rows))
    X, y = np.vstack(rows["xs"].to_numpy()).astype(float), rows["label"].to_numpy().astype(int)
    classes, accuracy = np.unique(y[:holdout]), 0.0
    if len(classes) >= 2 and 0 < validation < holdout:
        center, scale = scale_fit(X[:validation])
        X = (X - center) / scale
        try:
            _, accuracy = fit_mlp(X[:validation], y[:validation], classes, params["units"], params["dropout"],
                                  params["learning_rate"], epochs=C.MLP_TUNE_EPOCHS, batch=32, seed=seed,
                                  X_val=X[validation:holdout], y_val=y[validation:holdout], patience=C.MLP_PATIENCE)
        except FIT_ERRORS as error:
            log.warning("network trial of %s failed: %s", first["site"], error)
    return pd.DataFrame({"network_id": [first["network_id"]], "site": [first["site"]], "target": [first["target"]],
                         "trial": [trial], "params": [json.dumps(params)],
                         "val_accuracy": [0.0 if np.isnan(accuracy) else float(accuracy)]})


FEATURE_SCORE_SCHEMA = "network_id long, site string, target string, feature string, score double"


def score_features_task(names: list[str]):
    """A grouped task scoring every feature of one pair by mutual information with the label."""
    from bloomcast.learners.mutual_info import feature_scores

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        X = np.vstack(pdf["x"].to_numpy()).astype(float)
        y = pdf["label"].to_numpy().astype(int)
        scores = feature_scores(X, y, seed=seed_of(first["network_id"], first["site"], first["target"]))
        k = len(names)
        return pd.DataFrame({"network_id": [first["network_id"]] * k, "site": [first["site"]] * k,
                             "target": [first["target"]] * k, "feature": names, "score": scores})
    return run


REFIT_SCHEMA = ("network_id long, site string, target string, family string, params string, "
                "classes array<int>, features array<string>, center array<double>, scale array<double>, "
                f"coef array<double>, intercept array<double>, forest {FOREST}, network {NETWORK}")


def refit_task(pdf: pd.DataFrame) -> pd.DataFrame:
    """Refit the champion of one pair on all its labelled rows and describe the bundle."""
    rows = pdf.sort_values("position")
    first = rows.iloc[0]
    X = np.vstack(rows["xs"].to_numpy()).astype(float)
    y = rows["label"].to_numpy().astype(int)
    classes = np.unique(y)
    center, scale = scale_fit(X)
    params = json.loads(first["params"])
    model = fit_family(first["family"], params, (X - center) / scale, y, classes,
                       seed_of(first["network_id"], first["site"], first["target"], "refit"),
                       weighted=first["family"] != "network")
    coef = intercept = None
    if first["family"] == "logistic":
        coef, intercept = model.coef.ravel().tolist(), model.intercept.tolist()
    return pd.DataFrame({
        "network_id": [first["network_id"]], "site": [first["site"]], "target": [first["target"]],
        "family": [first["family"]], "params": [first["params"]], "classes": [classes.astype(int).tolist()],
        "features": [list(first["selected"])], "center": [center.tolist()], "scale": [scale.tolist()],
        "coef": [coef], "intercept": [intercept],
        "forest": [model.as_arrays() if first["family"] == "forest" else None],
        "network": [model.as_layers() if first["family"] == "network" else None]})


REGRESSION_SCHEMA = ("network_id long, site string, season string, variable string, fold int, record_id long, "
                     "truth double, predicted double")


def regression_task(pdf: pd.DataFrame) -> pd.DataFrame:
    """One forest: learn a variable of one group on the rows marked ``train`` and predict the others."""
    pdf = pdf.sort_values("position")
    train, test = pdf[pdf["train"]], pdf[~pdf["train"]]
    key = pdf.iloc[0][["network_id", "site", "season", "variable", "fold"]]
    forest = fit_regression_forest(np.vstack(train["xs"].to_numpy()).astype(float), train["truth"].to_numpy(float),
                                   C.FOREST_TREES, seed_of(*key))
    predicted = forest.predict(np.vstack(test["xs"].to_numpy()).astype(float))[:, 0]
    return pd.DataFrame({**{name: [value] * len(test) for name, value in key.items()}, "record_id": test["record_id"].to_numpy(),
                         "truth": test["truth"].to_numpy(), "predicted": predicted})
