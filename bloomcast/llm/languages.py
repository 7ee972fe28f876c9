"""Language identification with error-correcting output codes over byte n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast.llm.tables import read_corpus_table
from bloomcast.llm.words import Texts, chunks
from bloomcast.runtime import ship_package

#: Three-byte sequences are counted in this many hashed cells.
CELLS = 1 << 13
#: Predictions below this score are flagged as ambiguous.
AMBIGUOUS_BELOW = 0.6
UNKNOWN = "und"
#: Texts are counted in runs of this many bytes, a longer one in pieces.
PIECE_BYTES = 1 << 20

_PREDICTION = "struct<language: string, score: double>"


def gram_cells(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hashed cell of every three bytes that lie in one document, and where each document's begin (one more entry ends the last)."""
    data = texts.data.astype(np.uint32)
    grams = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    cells = (grams * np.uint32(2654435761)) >> np.uint32(32 - (CELLS.bit_length() - 1))
    lengths = np.maximum(np.diff(texts.offsets) - 2, 0)
    inside = np.ones(len(cells), dtype=bool)
    for back in (1, 2):  # sequences that would run into the next document
        at = texts.offsets[1:-1] - back
        inside[at[(at >= 0) & (at < len(cells))]] = False
    return cells[inside], np.concatenate([[0], np.cumsum(lengths)])


def in_pieces(texts: Texts) -> Iterator[Texts]:
    """``texts`` as they are, or a single very long text in pieces that share no three bytes and miss none."""
    if len(texts) > 1 or len(texts.data) <= PIECE_BYTES:
        yield texts
        return
    for begin in range(0, len(texts.data), PIECE_BYTES):
        piece = texts.data[begin:begin + PIECE_BYTES + 2]
        yield Texts(texts.first, piece, np.array([0, len(piece)]))


def codewords(classes: int, bits: int = 31) -> np.ndarray:
    """A row of +1 and -1 per class. Up to six classes use every way to split them in two; more use spread-out random splits."""
    if classes <= 6:
        splits = np.arange(1, 2 ** max(classes - 1, 0))
        return np.where(splits[None, :] >> np.arange(classes)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(0)
    tried = [rng.permuted(np.where(np.arange(classes) % 2, 1, -1)[:, None].repeat(bits, 1), axis=0) for _ in range(50)]
    return min(tried, key=lambda code: (code @ code.T - np.eye(classes) * 2 * bits).max())


@dataclass
class LanguageModel:
    """Languages, their codewords and, per bit, the log odds of each cell."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Language number and score of each document. A single one, which may be very long, is counted piece by piece."""
        if len(texts) == 1:
            totals = sum((np.bincount(gram_cells(piece)[0], minlength=CELLS) for piece in in_pieces(texts)), np.zeros(CELLS, np.int64))
            counts, margins = np.array([totals.sum()]), (totals @ self.weights.astype(np.float64))[None]
        else:
            cells, starts = gram_cells(texts)
            counts = np.diff(starts)
            margins = np.zeros((len(texts), self.code.shape[1]))
            some = counts > 0
            if some.any():
                margins[some] = np.add.reduceat(self.weights[cells], starts[:-1][some], axis=0)
        margins /= np.sqrt(np.maximum(counts, 1))[:, None]
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(axis=2)
        likely = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return losses.argmin(axis=1), likely.max(axis=1) / likely.sum(axis=1)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cell counts per language over a whole partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch["lang"].to_pylist(), dtype=object)
        for texts in (piece for run in chunks(batch["text"], chunk_bytes=PIECE_BYTES) for piece in in_pieces(run)):
            cells, starts = gram_cells(texts)
            names, numbers = np.unique(languages[texts.first:texts.first + len(texts)].astype(str), return_inverse=True)
            counted = np.bincount(np.repeat(numbers, np.diff(starts)) * CELLS + cells, minlength=len(names) * CELLS)
            for name, counts in zip(names, counted.reshape(-1, CELLS)):
                totals[name] = totals.get(name, 0) + counts
    for name, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array([str(name)] * len(used)), pa.array(used), pa.array(counts[used])], names=["lang", "cell", "n"])


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn one binary classifier per codeword bit from every row of ``labelled`` (``text``, ``lang``).

    Cell counts are summed per partition and then by Spark; the driver receives one table of
    at most languages x ``CELLS`` counts. A bit's classifier is the smoothed log odds of a cell
    in the languages with that bit against the others.
    """
    ship_package(labelled.sparkSession)
    counted = labelled.where("lang is not null and text is not null").select("lang", "text").mapInArrow(_count_cells, "lang string, cell bigint, n bigint")
    rows = counted.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), CELLS), 0.5)
    counts[np.searchsorted(languages, rows["lang"]), rows["cell"].to_numpy(dtype=np.int64)] += rows["n"].to_numpy(dtype=np.int64)
    shares = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    ones, zeros = code == 1, code == -1
    weights = np.log((shares.T @ ones) / ones.sum(axis=0)) - np.log((shares.T @ zeros) / zeros.sum(axis=0))
    return LanguageModel(languages, code, weights.astype(np.float32))


def language_of(model: LanguageModel, text: Column) -> Column:
    """Predicted ``language`` and ``score`` (0 to 1) of a text; ``und`` with score 0 where it is null, has no letter or nothing was learned."""
    @F.arrow_udf(_PREDICTION)
    def predict(column: pa.Array) -> pa.Array:
        parts = [model.predict(texts) for texts in chunks(column, chunk_bytes=PIECE_BYTES)]
        best = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, dtype=np.int64)
        scores = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(scores)], names=["language", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` and ``ambiguous`` added, learned from ``labelled``.

    Loss-weighted decoding picks the language whose codeword costs least; a score under
    ``AMBIGUOUS_BELOW`` sets ``ambiguous``. Columns of these names in ``documents`` are replaced.
    """
    predicted = documents.withColumn("_language", language_of(fit_languages(labelled), F.col("text")))
    return predicted.withColumns({"lang_pred": F.col("_language.language"), "score": F.col("_language.score"),
                                  "ambiguous": F.col("_language.score") < AMBIGUOUS_BELOW}).drop("_language")


def with_clear_language(documents: DataFrame) -> DataFrame:
    """The ``documents`` whose language is clear, learned from their own ``lang`` column; texts without letters and ambiguous ones go."""
    identified = identify_languages(documents, documents)
    clear = identified.where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous"))
    return clear.select(*documents.columns)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text", "lang")
    labelled = documents.where(~held_out(F.col("doc_id")))
    return identify_languages(documents.select("doc_id", "text"), labelled).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
