"""Toxicity scores from classifiers trained on toxic examples and unlabelled text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast.llm.languages import held_out
from bloomcast.llm.tables import read_corpus_table
from bloomcast.llm.words import ALPHANUMERIC, Texts, chunks, word_bounds, word_hashes
from bloomcast.runtime import ship_package

#: Most toxic examples, and most unlabelled documents for each classifier, that a fit uses.
MAX_POSITIVE, MAX_UNLABELLED = 8000, 8000
#: Classifiers; each sees every toxic example and its own share of the unlabelled text.
CLASSIFIERS = 4
#: Words are features, and so are runs of this many characters in them, which rare toxic words with a common stem share.
RUN = 5
#: A feature is used if at least this many toxic examples hold it, and if it is more frequent there than in
#: unlabelled text by this many standard errors.
MIN_POSITIVE, MIN_DEVIATION = 4, 7.0
STEPS, LEARNING_RATE, SHRINKAGE = 400, 0.05, 1e-4

_WEIGHTS = "classifier bigint, feature bigint, weight double"
_FEATURE_BITS, _CELL_BITS = 40, 20
#: A text's runs take many times its bytes of memory, so few texts are worked on at once.
_CHUNK_BYTES = 1 << 20


def _document_features(column: pa.ChunkedArray | pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every distinct feature of each text, or of those in ``known`` only (sorted)."""
    documents, features = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for texts in chunks(column, chunk_bytes=_CHUNK_BYTES):
        parts = [_among(owner, hashes >> np.uint64(64 - _FEATURE_BITS), known) for owner, hashes in (_words_of(texts), _runs_of(texts))]
        held = np.unique(np.concatenate([owner.astype(np.uint64) << np.uint64(_FEATURE_BITS) | hashes for owner, hashes in parts]))
        documents.append((held >> np.uint64(_FEATURE_BITS)).astype(np.int64) + texts.first)
        features.append(held & np.uint64((1 << _FEATURE_BITS) - 1))
    return np.concatenate(documents), np.concatenate(features)


def _words_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_bounds(texts, ALPHANUMERIC)
    return np.repeat(np.arange(len(texts)), np.diff(first)), word_hashes(texts.data, starts, ends)


def _runs_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``RUN`` characters within a word, where the borders before and after the word count as characters."""
    data = np.insert(np.where(ALPHANUMERIC[texts.data], texts.data, np.uint8(0)), texts.offsets, 0)
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    borders = np.cumsum(data[characters] == 0)
    last = max(len(characters) - RUN + 1, 0)
    begin = np.flatnonzero(borders[:last] == borders[RUN - 2:RUN - 2 + last])
    starts, ends = characters[begin], np.append(characters, len(data))[begin + RUN]
    first = np.searchsorted(starts, texts.offsets + np.arange(len(texts.offsets)))
    return np.repeat(np.arange(len(texts)), np.diff(first)), ~word_hashes(data, starts, ends)


def _among(owner: np.ndarray, hashes: np.ndarray, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    if known is None:
        return owner, hashes
    cells = np.zeros(1 << _CELL_BITS, dtype=bool)  # most features are ruled out by a glance at their cell
    cells[known >> np.uint64(_FEATURE_BITS - _CELL_BITS)] = True
    maybe = np.flatnonzero(cells[hashes >> np.uint64(_FEATURE_BITS - _CELL_BITS)])
    maybe = maybe[np.isin(hashes[maybe], known)]
    return owner[maybe], hashes[maybe]


def fit_positive_unlabelled(rows: np.ndarray, columns: np.ndarray, positive: np.ndarray, n_features: int, prior: float) -> np.ndarray:
    """Weights of a linear classifier (the last is the bias) by the non-negative positive-unlabelled risk.

    ``rows`` and ``columns`` list the features present in each example. The risk is
    ``prior * loss(P, +) + max(0, loss(U, -) - prior * loss(P, -))`` with the logistic loss.
    Where the second part turns negative, its gradient is reversed, so the classifier never
    profits from calling known toxic examples' look-alikes clean.
    """
    n = len(positive)
    share_p, share_u = positive / max(positive.sum(), 1), ~positive / max((~positive).sum(), 1)
    weights, mean, spread = np.append(np.zeros(n_features), -1.0), np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, STEPS + 1):
        z = np.bincount(rows, weights[columns], minlength=n) + weights[-1]
        probability = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        clean_loss = np.logaddexp(0, z)
        rest = (share_u - prior * share_p)
        by_example = rest * probability
        if (rest * clean_loss).sum() >= 0:
            by_example = by_example - prior * share_p * (1 - probability)
        else:
            by_example = -by_example
        gradient = np.append(np.bincount(columns, by_example[rows], minlength=n_features), by_example.sum())
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights -= LEARNING_RATE * ((mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6) + SHRINKAGE * weights)
    return weights


def telling_features(toxic: pa.ChunkedArray, unlabelled: pa.ChunkedArray) -> np.ndarray:
    """Sorted features that clearly more of the ``toxic`` texts hold than of the ``unlabelled`` ones."""
    held, counts = np.unique(_document_features(toxic)[1], return_counts=True)
    common = counts >= MIN_POSITIVE
    held, share = held[common], counts[common] / len(toxic)
    elsewhere = np.searchsorted(held, _document_features(unlabelled, held)[1])
    background = (np.bincount(elsewhere, minlength=len(held)) + 1) / (len(unlabelled) + 2)
    return held[share - background >= MIN_DEVIATION * np.sqrt(background * (1 - background) / len(toxic))]


def _fitter(prior: float):
    def fit(key: tuple, examples: pa.Table) -> pa.Table:
        text, positive = examples["text"], examples["positive"].to_numpy()
        features = telling_features(text.filter(pa.array(positive)), text.filter(pa.array(~positive)))
        documents, held = _document_features(text, features)
        weights = fit_positive_unlabelled(documents, np.searchsorted(features, held), positive, len(features), prior)
        names = np.append(features, np.uint64(0)).view(np.int64)
        return pa.table({"classifier": np.full(len(names), key[0].as_py()), "feature": names, "weight": weights})

    return fit


@dataclass
class ToxicityModel:
    """Sorted hashes of features and, per classifier, a weight for each and a bias."""

    features: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Mean probability over the classifiers, 0 to 1, for each text; a null text scores as an empty one."""
        documents, held = _document_features(column, self.features)
        at = np.searchsorted(self.features, held)
        totals = np.stack([np.bincount(documents, w[at], minlength=len(column)) for w in self.weights], axis=1) + self.biases
        return (1 / (1 + np.exp(-np.clip(totals, -50, 50)))).mean(axis=1)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Train on ``documents`` (``doc_id``, ``text``) with the toxic examples that ``labels`` (``doc_id``, ``toxic``) confirms.

    Unlabelled text is drawn from all documents. The class prior is the toxic share of ``labels``. Examples are the first by a hash of the id, up to ``MAX_POSITIVE`` and
    ``CLASSIFIERS * MAX_UNLABELLED``; each classifier is fitted in a task of its own. Returns None without toxic examples.
    """
    ship_package(documents.sparkSession)
    toxic = labels.where("toxic = 1").select("doc_id").distinct()
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not prior:
        return None
    order = F.xxhash64("doc_id")
    positives = documents.join(toxic, "doc_id", "left_semi").orderBy(order).limit(MAX_POSITIVE)
    unlabelled = documents.select("doc_id").orderBy(order).limit(CLASSIFIERS * MAX_UNLABELLED)
    every = F.explode(F.sequence(F.lit(0), F.lit(CLASSIFIERS - 1)))
    examples = positives.select("text", F.lit(True).alias("positive"), every.alias("classifier")).unionByName(
        documents.join(unlabelled, "doc_id", "left_semi").select("text", F.lit(False).alias("positive"), F.pmod(order, F.lit(CLASSIFIERS)).cast("int").alias("classifier")))
    rows = examples.groupBy("classifier").applyInArrow(_fitter(min(prior, 0.9)), _WEIGHTS).toPandas()
    biases = rows[rows["feature"] == 0].groupby("classifier")["weight"].sum()
    table = rows[rows["feature"] != 0].pivot_table(index="feature", columns="classifier", values="weight", fill_value=0.0).reindex(columns=biases.index, fill_value=0.0)
    features = table.index.to_numpy(dtype=np.int64).view(np.uint64)
    rank = np.argsort(features)
    return ToxicityModel(features[rank], table.to_numpy(dtype=np.float64)[rank].T.copy(), biases.to_numpy())


def toxicity_score(model: ToxicityModel | None, text: Column) -> Column:
    """Probability that a text is toxic; 0 where no toxic example was known."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(column))

    return F.lit(0.0) if model is None else score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents that are not held out."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, folder, "labels").select("doc_id", "toxic")
    out = held_out(F.col("doc_id"))
    model = fit_toxicity(documents.where(~out), labels.where(~out))
    scored = documents.withColumn("score", toxicity_score(model, F.col("text")))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
