"""One forecast model per target for all sampling sites together.

A site with a short series cannot train a model of its own, but its latest row can be scored by a model
that has learned from every site. The training rows are all labelled rows of all networks, so the fit
itself is distributed: each Newton step is an aggregate over the rows, and a few steps suffice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomcast import config as C
from bloomcast.functions.alerts import alert_label
from bloomcast.operators import features as FE
from bloomcast.learners.logistic import softmax
from bloomcast.operators.model_scoring import dense_layer
from bloomcast.operators.model_store import first_highest
from bloomcast.operators.validation import fold_scaling
from bloomcast.plans.training import union_results
from bloomcast.runtime import cut_lineage, ship_package


#: Newton's method stops when a step promises to lower the loss by less than this.
LEAST_GAIN = 1e-9
MAX_STEPS = 100


def standardised_rows(rows: DataFrame, scaling: DataFrame, columns: list[str]) -> DataFrame:
    """Put ``columns``, centred and scaled by ``scaling`` (one row per feature), into the array ``x``."""
    of = {r["feature"]: (r["center"], r["scale"]) for r in scaling.collect()}
    return rows.withColumn("x", F.array(*[(F.col(c) - F.lit(of[c][0])) / F.lit(of[c][1]) for c in columns])).drop(*columns)


def _loss_sums(coef: np.ndarray, own: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that sums the weighted log loss of its rows with its gradient and Hessian by the coefficients of the classes ``own``."""
    n_classes, width = coef.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, gradient, hessian = np.zeros(1), np.zeros((len(own), width)), np.zeros((len(own), width, len(own), width))
        for batch in batches:
            if not len(batch):
                continue
            x = np.column_stack([batch["x"].flatten().to_numpy().reshape(len(batch), -1), np.ones(len(batch))])
            weight, label = batch["weight"].to_numpy(), batch["class_no"].to_numpy()
            p = softmax(x @ coef.T)
            loss -= weight @ np.log(np.maximum(p[np.arange(len(p)), label], 1e-300))
            gradient += ((p - np.eye(n_classes)[label]) * weight[:, None])[:, own].T @ x
            for i, a in enumerate(own):
                for j, b in enumerate(own[:i + 1]):
                    block = (x * (weight * p[:, a] * ((a == b) - p[:, b]))[:, None]).T @ x
                    hessian[i, :, j] += block
                    if i != j:
                        hessian[j, :, i] += block.T
        yield pa.record_batch([pa.array([np.concatenate([loss, gradient.ravel(), hessian.ravel()]).tobytes()])], names=["sums"])

    return run


def fit_coefficients(rows: DataFrame, n_features: int, n_classes: int) -> np.ndarray:
    """Coefficients per class, the intercept last, that minimise the weighted log loss of ``rows`` plus half the sum of squared coefficients.

    ``rows`` hold ``x``, ``class_no`` from 0 and ``weight``, and are read once per step. Of two classes only the second has coefficients.
    """
    own = np.arange(n_classes) if n_classes > 2 else np.array([1])
    coef, width = np.zeros((n_classes, n_features + 1)), n_features + 1
    penalty = np.tile(np.append(np.ones(n_features), 0.0), len(own))

    def sums(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        parts = rows.mapInArrow(_loss_sums(at, own), "sums binary").rdd.map(lambda r: np.frombuffer(r["sums"]))
        total, flat = parts.treeReduce(np.add), at[own].ravel()
        size = len(own) * width
        return (total[0] + 0.5 * (penalty * flat ** 2).sum(), total[1:size + 1] + penalty * flat,
                total[size + 1:].reshape(size, size) + np.diag(penalty))

    loss, gradient, hessian = sums(coef)
    for _ in range(MAX_STEPS):
        # The intercepts of all classes can move together without effect; the smallest solution leaves them.
        step = np.linalg.lstsq(hessian, gradient, rcond=1e-13)[0]
        gain, share = gradient @ step, 1.0
        while True:
            moved = coef.copy()
            moved[own] -= share * step.reshape(len(own), width)
            if gain < LEAST_GAIN:
                return moved
            found = sums(moved)
            if found[0] <= loss * (1 + 1e-12) or share < 1e-6:
                break
            share /= 2
        coef, (loss, gradient, hessian) = moved, found
    return coef


def class_probabilities(train: DataFrame, latest: DataFrame) -> DataFrame:
    """Add ``classes`` and their ``probabilities`` to ``latest`` from a model of ``train`` (``x``, ``label``).

    Classes weigh the same in total. The penalty is half the sum of squared coefficients against the summed
    loss. Two classes share one coefficient per feature. A single class is certain, and without any class no row is left.
    """
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().orderBy("label").collect()}
    classes = F.array(*[F.lit(label) for label in counts]).cast("array<int>")
    if len(counts) < 2:
        return latest.withColumns({"classes": classes, "probabilities": F.array(F.lit(1.0))}).where(F.lit(bool(counts)))
    n = sum(counts.values())
    weight = F.coalesce(*[F.when(F.col("label") == label, F.lit(n / (len(counts) * count))) for label, count in counts.items()])
    rows = train.select("x", weight.alias("weight"), (F.array_position(classes, F.col("label")) - 1).cast("int").alias("class_no")).persist()
    ship_package(train.sparkSession)
    coef = fit_coefficients(rows, len(train.select("x").first()["x"]), len(counts))
    rows.unpersist()
    scores = dense_layer(F.col("x"), F.lit(coef[:, :-1].ravel().tolist()), F.lit(coef[:, -1].tolist()))
    powers = latest.withColumn("_s", scores).withColumn("_e", F.transform("_s", lambda s: F.exp(s - F.array_max("_s"))))
    total = F.aggregate("_e", F.lit(0.0), lambda a, e: a + e)
    return powers.withColumn("_t", total).withColumns({"classes": classes, "probabilities": F.transform("_e", lambda e: e / F.col("_t"))}) \
        .drop("_s", "_e", "_t")


def forecast_all_sites(features: DataFrame, columns: list[str] = FE.FEATURE_COLUMNS) -> DataFrame:
    """Next month's alert class of every site series per target, with the probability of each trained class.

    ``features`` is read several times and should be a written table. Each series is forecast, however
    short; equal probabilities go to the lower class.
    """
    labels = FE.labelled_rows(features).where(F.col("label").isNotNull()).select("record_id", "target", "label")
    labelled = cut_lineage(labels.join(features.select("record_id", *columns), "record_id"))
    latest = FE.latest_rows(features).select("network_id", "site", "forecast_date", "record_id") \
        .join(features.select("record_id", *columns), "record_id")
    forecasts = []
    for target in C.TARGETS:
        rows = labelled.where(F.col("target") == target)
        scaling = fold_scaling(rows, ["target"], columns)
        if scaling.isEmpty():
            continue
        found = class_probabilities(standardised_rows(rows, scaling, columns), standardised_rows(latest, scaling, columns))
        forecasts.append(found.select("network_id", "site", F.lit(target).alias("target"), "forecast_date",
                                      first_highest("classes", "probabilities").alias("alert_class"), "probabilities"))
    if not forecasts:
        return features.sparkSession.createDataFrame(
            [], "network_id long, site string, target string, forecast_date date, alert_class int, label string, probabilities array<double>")
    return union_results(forecasts).select("network_id", "site", "target", "forecast_date", "alert_class",
                                           alert_label(F.col("target"), F.col("alert_class")).alias("label"), "probabilities")
