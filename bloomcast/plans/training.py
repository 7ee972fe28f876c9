"""The training job over all modelled series at once.

Pairs (network, modelled site, target) with enough labelled rows get: mutual-information
feature selection (25 features), a grid search for the linear and forest families on two
expanding-window folds, a walk-forward evaluation on three folds, a random search for the
network on its holdout, a champion by AUC tier and macro-F1, and a refit on all labelled
rows. Every fit is a grouped Pandas task keyed by pair, split scheme, fold and candidate;
folds, metrics, ranking and selection are DataFrame operations.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomcast import config as C
from bloomcast.operators import metrics, selection, validation
from bloomcast.operators import features as FE
from bloomcast.plans import model_fits
from bloomcast.runtime import cut_lineage, ship_package, spread_groups

PAIR = validation.PAIR_KEYS
LOGISTIC_CANDIDATES = [{"C": c} for c in C.LOGISTIC_GRID]
FOREST_CANDIDATES = [{"n_estimators": n, "max_depth": d} for n, d in C.FOREST_GRID]
DEFAULT_PARAMS = {"logistic": {"C": 1.0}, "forest": {"n_estimators": 100, "max_depth": 5}}


def with_candidates(df: DataFrame, family_params: list[tuple[str, dict]]) -> DataFrame:
    """One copy of each row per candidate (family, JSON parameters, grid position)."""
    cands = F.array(*[F.struct(F.lit(fam).alias("model"), F.lit(json.dumps(p)).alias("params"),
                               F.lit(i).alias("candidate")) for i, (fam, p) in enumerate(family_params)])
    return df.withColumn("_cand", F.explode(cands)).select("*", "_cand.*").drop("_cand")


def with_feature_arrays(rows: DataFrame, features: DataFrame) -> DataFrame:
    """``rows`` with the array ``x`` of their record's features.

    Both sides grow with the records. Spark counts an array as one value when it estimates sizes, so without
    the hint it would broadcast the features of all records.
    """
    x = F.array(*[F.col(c) for c in FE.FEATURE_COLUMNS])
    return rows.join(features.select("record_id", x.alias("x")).hint("merge"), "record_id")


class TrainingData:
    """Labelled rows of eligible pairs with their feature arrays, and the eligibility.

    ``labels`` replaces the labels that follow from ``features``, for example by those known at some date."""

    def __init__(self, features: DataFrame, labels: DataFrame | None = None):
        ship_package(features.sparkSession)
        self.features = features
        self.labels = FE.labelled_rows(features) if labels is None else labels
        self.eligibility = cut_lineage(validation.training_eligibility(self.labels))
        self.rows = cut_lineage(with_feature_arrays(validation.eligible_rows(self.labels, self.eligibility), features))

    def selected_rows(self, selected: DataFrame) -> DataFrame:
        """Rows with ``xs``: the selected features' values in rank order."""
        names = F.array(*[F.lit(c) for c in FE.FEATURE_COLUMNS])
        xs = F.transform("selected", lambda n: F.element_at(F.col("x"), F.array_position(names, n).cast("int")))
        return self.rows.join(selected, PAIR).withColumn("xs", xs)


def feature_scores(data: TrainingData) -> DataFrame:
    task = model_fits.score_features_task(FE.FEATURE_COLUMNS)
    rows = spread_groups(data.rows.select(*PAIR, "x", "label"), PAIR)
    return rows.groupBy(*PAIR).applyInPandas(task, model_fits.FEATURE_SCORE_SCHEMA)


def select_features(data: TrainingData) -> DataFrame:
    """The top features per pair by score, ties by name; rank 1 is the best."""
    w = Window.partitionBy(*PAIR).orderBy(F.col("score").desc(), F.col("feature"))
    return feature_scores(data).withColumn("rank", F.row_number().over(w).cast("int")) \
        .where(F.col("rank") <= C.MAX_FEATURES).select(*PAIR, "rank", "feature")


def selected_lists(selection_rows: DataFrame) -> DataFrame:
    return selection_rows.groupBy(*PAIR).agg(F.array_sort(F.collect_list(F.struct("rank", "feature"))).alias("_s")) \
        .select(*PAIR, F.transform("_s", lambda s: s["feature"]).alias("selected"))


def pair_scaling(rows: DataFrame) -> DataFrame:
    """Centre and scale arrays (selected-feature order) over all labelled rows of each pair:
    mean and population deviation, 1 when the deviation is 0."""
    long = rows.select(*PAIR, F.posexplode("xs").alias("_j", "_v"))
    stats = long.groupBy(*PAIR, "_j").agg(F.avg("_v").alias("_c"), F.stddev_pop("_v").alias("_s"))
    ordered = stats.groupBy(*PAIR).agg(F.array_sort(F.collect_list(F.struct("_j", "_c", "_s"))).alias("_a"))
    return ordered.select(*PAIR, F.transform("_a", lambda a: a["_c"]).alias("center"),
                          F.transform("_a", lambda a: F.when(a["_s"] == 0, F.lit(1.0)).otherwise(a["_s"]))
                          .alias("scale"))


def _fit(tasks: DataFrame) -> DataFrame:
    if "center" not in tasks.columns:
        tasks = tasks.withColumn("center", F.lit(None).cast("array<double>")) \
            .withColumn("scale", F.lit(None).cast("array<double>"))
    cols = [*PAIR, "n_splits", "fold", "model", "params", "role", "record_id", "position", "label", "xs",
            "center", "scale"]
    keys = [*PAIR, "n_splits", "fold", "model", "params"]
    return spread_groups(tasks.select(*cols), keys).groupBy(*keys) \
        .applyInPandas(model_fits.fit_and_predict, model_fits.PREDICTION_SCHEMA)


def fold_tasks(rows: DataFrame, n_splits: int, candidates) -> DataFrame:
    """Expanding-window fold rows with candidate parameters: a list of (family, params)
    for every pair, or a DataFrame of per-pair choices joined on the pair."""
    folds = validation.time_series_folds(rows, (n_splits,))
    if isinstance(candidates, DataFrame):
        return folds.join(candidates, PAIR)
    return with_candidates(folds, candidates)


def fold_metrics(pred: DataFrame, keys: list[str]) -> DataFrame:
    """Per fold: macro-F1, weighted precision and AUC (binary, or one-vs-rest weighted by
    support; NULL with one test class or a test class unseen in training)."""
    scores = metrics.classification_scores(pred, keys, "truth", "predicted_class")
    exploded = pred.select(*keys, "truth", F.posexplode("classes").alias("_i", "cls"), "probabilities") \
        .withColumn("score", F.element_at("probabilities", F.col("_i") + 1)) \
        .withColumn("is_c", (F.col("truth") == F.col("cls")).cast("int"))
    per_class = metrics.binary_auc(exploded.select(*keys, "cls", F.col("is_c").alias("truth"), "score"),
                                   keys + ["cls"])
    shape = pred.groupBy(*keys).agg(
        F.count_distinct("truth").alias("_n_test"), F.first("classes").alias("_classes"),
        F.collect_set("truth").alias("_test_classes"))
    auc_parts = per_class.join(shape, keys)
    binary = F.size(F.array_union("_classes", "_test_classes")) == 2
    top = F.array_max("_classes")
    valid = (F.col("_n_test") > 1) & (F.size(F.array_except("_test_classes", "_classes")) == 0)
    weighted = auc_parts.where(F.col("n_pos") > 0).groupBy(*keys).agg(
        (F.sum(F.col("auc") * F.col("n_pos")) / F.sum("n_pos")).alias("_ovr"),
        F.max(F.when(F.col("cls") == top, F.col("auc"))).alias("_bin"),
        F.first(valid).alias("_valid"), F.first(binary).alias("_binary"))
    auc = weighted.select(*keys, F.when(F.col("_valid"), F.when(F.col("_binary"), F.col("_bin"))
                                        .otherwise(F.col("_ovr"))).alias("roc_auc"))
    return scores.join(auc, keys, "left")


def grid_search(data: TrainingData, selected: DataFrame) -> DataFrame:
    """Best parameters per pair and family by mean macro-F1 over the two tuning folds;
    a fold without predictions scores 0; ties go to the earlier grid candidate."""
    grid = [("logistic", p) for p in LOGISTIC_CANDIDATES] + [("forest", p) for p in FOREST_CANDIDATES]
    rows = data.selected_rows(selected)
    # Tuning scales over all labelled rows of the pair, as the evaluation does not.
    pred = _fit(fold_tasks(rows, C.TUNING_SPLITS, grid).join(pair_scaling(rows), PAIR))
    keys = PAIR + ["model", "params", "fold"]
    per_fold = metrics.classification_scores(pred, keys, "truth", "predicted_class")
    means = per_fold.groupBy(*PAIR, "model", "params").agg(
        (F.sum("macro_f1") / F.lit(float(C.TUNING_SPLITS))).alias("mean_macro_f1"))
    scored = with_candidates(data.eligibility.where("eligible_classic").select(*PAIR), grid) \
        .join(means, PAIR + ["model", "params"], "left") \
        .withColumn("mean_macro_f1", F.coalesce("mean_macro_f1", F.lit(0.0)))
    best = scored.groupBy(*PAIR, "model").agg(
        F.min(F.struct((-F.col("mean_macro_f1")).alias("neg"), F.col("candidate"), F.col("params"))).alias("_b"))
    return best.select(*PAIR, "model", F.col("_b.params").alias("params"),
                       (-F.col("_b.neg")).alias("mean_macro_f1"))


def evaluation_predictions(data: TrainingData, selected: DataFrame, params: DataFrame) -> DataFrame:
    rows = data.selected_rows(selected)
    return _fit(fold_tasks(rows, C.EVALUATION_SPLITS, params.select(*PAIR, "model", "params")))


def default_params(data: TrainingData, family: str) -> DataFrame:
    return data.eligibility.where("eligible_classic").select(
        *PAIR, F.lit(family).alias("model"), F.lit(json.dumps(DEFAULT_PARAMS[family])).alias("params"))


def walk_forward(pred: DataFrame) -> DataFrame:
    """Fold metrics averaged without weights, ignoring NULL, per pair and family."""
    keys = PAIR + ["model", "params", "fold"]
    per_fold = fold_metrics(pred, keys)
    return per_fold.groupBy(*PAIR, "model", "params").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"), F.avg("macro_f1").alias("macro_f1"),
        F.avg("weighted_precision").alias("weighted_precision"), F.avg("roc_auc").alias("roc_auc"))


def network_search(data: TrainingData, selected: DataFrame) -> DataFrame:
    """Holdout predictions of the tuned network for pairs eligible for it."""
    pairs = data.eligibility.where("eligible_network").select(*PAIR)
    rows = data.selected_rows(selected).join(pairs, PAIR, "left_semi")
    rows = cut_lineage(rows.select(*PAIR, "record_id", "position", "label", "xs"))
    trials = rows.withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(C.MLP_TRIALS - 1))))
    tried = spread_groups(trials, [*PAIR, "trial"]).groupBy(*PAIR, "trial").applyInPandas(
        model_fits.network_trial, model_fits.TRIAL_SCHEMA)
    best = tried.groupBy(*PAIR).agg(F.min(F.struct((-F.col("val_accuracy")).alias("below"), "trial", "params")).alias("b")) \
        .select(*PAIR, F.lit("network").alias("model"), F.col("b.params").alias("params"), (-F.col("b.below")).alias("val_accuracy"))
    best = cut_lineage(best)
    size = Window.partitionBy(*PAIR)
    holdout = F.col("position") >= F.col("_n") - F.floor(F.col("_n") / 3)
    tasks = rows.withColumn("_n", F.count(F.lit(1)).over(size)).withColumn("role", F.when(holdout, "test").otherwise("train")) \
        .join(best.drop("val_accuracy"), PAIR).withColumns({"n_splits": F.lit(2), "fold": F.lit(1)})
    return _fit(tasks).join(best.select(*PAIR, "val_accuracy"), PAIR)


def network_metrics(pred: DataFrame) -> DataFrame:
    keys = PAIR + ["model", "params", "fold"]
    m = fold_metrics(pred.drop("val_accuracy"), keys)
    acc = pred.groupBy(*PAIR).agg(F.first("val_accuracy").alias("val_accuracy"))
    return m.join(acc, PAIR).select(*PAIR, "model", "params", F.lit(1).alias("n_folds"), "macro_f1",
                                    "weighted_precision", "roc_auc", "val_accuracy")


def refit(data: TrainingData, selected: DataFrame, champions: DataFrame) -> DataFrame:
    rows = data.selected_rows(selected).join(
        champions.select(*PAIR, F.col("model").alias("family"), "params"), PAIR)
    rows = spread_groups(rows.select(*PAIR, "family", "params", "selected", "position", "label", "xs"), PAIR)
    return rows.groupBy(*PAIR).applyInPandas(model_fits.refit_task, model_fits.REFIT_SCHEMA)


class TrainingRun:
    """All stages of one training run, computed once and shared."""

    def __init__(self, features: DataFrame, run_id: int = 0, labels: DataFrame | None = None):
        self.run_id = run_id
        self.data = TrainingData(features, labels)
        self.selection = cut_lineage(select_features(self.data))
        self.selected = cut_lineage(selected_lists(self.selection))

    def grid(self) -> DataFrame:
        if not hasattr(self, "_grid"):
            self._grid = cut_lineage(grid_search(self.data, self.selected))
        return self._grid

    def evaluation(self) -> DataFrame:
        if not hasattr(self, "_eval"):
            pred = evaluation_predictions(self.data, self.selected, self.grid())
            self._eval_pred = cut_lineage(pred)
            self._eval = cut_lineage(walk_forward(self._eval_pred))
        return self._eval

    def network(self) -> DataFrame:
        if not hasattr(self, "_net"):
            self._net_pred = cut_lineage(network_search(self.data, self.selected))
            self._net = cut_lineage(network_metrics(self._net_pred))
        return self._net

    def candidates(self) -> DataFrame:
        cols = [*PAIR, "model", "params", "n_folds", "macro_f1", "weighted_precision", "roc_auc"]
        return union_results([self.evaluation().select(*cols), self.network().select(*cols)])

    def champions(self) -> DataFrame:
        cands = self.candidates().withColumn("trial_id", selection.family_rank(F.col("model")).cast("long"))
        n_feat = self.selected.select(*PAIR, F.size("selected").cast("int").alias("n_features"))
        return selection.select_champion(cands, PAIR).join(n_feat, PAIR).select(
            *PAIR, "model", "params", "macro_f1", "roc_auc", "weighted_precision", "n_features")

    def bundles(self) -> DataFrame:
        return refit(self.data, self.selected, self.champions())


def union_results(frames: list[DataFrame]) -> DataFrame:
    """Stack result tables by column name, keeping duplicates; missing columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
