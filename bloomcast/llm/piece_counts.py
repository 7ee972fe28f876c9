"""Count the pieces a unigram tokenizer cuts texts into, without producing the pieces."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast.llm.tables import read_corpus_table
from bloomcast.runtime import ship_package

SPACE = "▁"
#: An unknown character scores so much less than the vocabulary's lowest score.
UNKNOWN_PENALTY = 10.0

_COUNT = "struct<n_pieces: bigint, score: double>"


class PieceCounter:
    """Best score and number of pieces of a text under a unigram vocabulary.

    An Aho-Corasick automaton lists every vocabulary piece that ends at a character, and
    dynamic programming carries the best score and its piece count. Of equal scores the path whose
    last piece is longest wins, as in the tokenizers and sentencepiece libraries. With
    ``byte_fallback`` an unknown character counts as its UTF-8 bytes, else a run of them as one piece.

    No piece may cross from a word into the space after it, so words are counted one by one and
    remembered, up to ``REMEMBERED``. A vocabulary with pieces that do is applied to whole texts.
    """

    REMEMBERED, LONGEST = 500_000, 64

    def __init__(self, pieces: Iterable[tuple[str, float]], byte_fallback: bool):
        import ahocorasick

        self.automaton, scores = ahocorasick.Automaton(), {}
        for piece, score in pieces:
            scores.setdefault(piece, score)
            self.automaton.add_word(piece, (len(piece), scores[piece]))
        if scores:
            self.automaton.make_automaton()
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        self.singles = {piece for piece in scores if len(piece) == 1}
        crossing = re.compile(f"[^{SPACE}]{SPACE}")
        self.by_word = SPACE in self.singles and not any(crossing.search(piece) for piece in scores)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, tuple[int, float]] = {}

    def best(self, text: str) -> tuple[int, float]:
        """Piece count and score of ``text`` as one stretch."""
        n, singles = len(text), self.singles
        scores, counts, ends_unknown = [0.0] + [None] * n, [0] * (n + 1), [False] * (n + 1)
        matches = self.automaton.iter(text) if len(self.automaton) else iter(())
        match = next(matches, None)
        for end in range(1, n + 1):
            best = None
            while match is not None and match[0] == end - 1:
                length, score = match[1]
                score += scores[end - length]
                if best is None or score > best or score == best and length > longest:
                    best, longest = score, length
                match = next(matches, None)
            character = text[end - 1]
            if character not in singles and (best is None or scores[end - 1] + self.unknown > best):
                scores[end], ends_unknown[end] = scores[end - 1] + self.unknown, True
                more = len(character.encode("utf-8", "replace")) if self.byte_fallback else not ends_unknown[end - 1]
                counts[end] = counts[end - 1] + more
            else:
                scores[end], counts[end] = best, counts[end - longest] + 1
        return counts[n], scores[n]

    def count(self, text: str) -> tuple[int, float]:
        """Piece count and score of a text, which starts with a space mark and has one for every space."""
        if not text:
            return 0, 0.0
        marked = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return self.best(marked)
        known, pieces, total = self.known, 0, 0.0
        for word in self.words.findall(marked):
            found = known.get(word)
            if found is None:
                found = self.best(word)
                if len(word) <= self.LONGEST:
                    if len(known) >= self.REMEMBERED:
                        known.clear()
                    known[word] = found
            pieces += found[0]
            total += found[1]
        return pieces, total


def read_vocabulary(model_file: str) -> tuple[list[tuple[str, float]], bool]:
    """Pieces with their scores from a sentencepiece model file, and whether it falls back to bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    ordinary = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [(model.id_to_piece(i), model.get_score(i)) for i in ordinary], any(model.is_byte(i) for i in ids)


def count_pieces(documents: DataFrame, pieces: list[tuple[str, float]], byte_fallback: bool) -> DataFrame:
    """``documents`` with ``n_pieces`` and ``piece_score`` of ``text`` added; a null or empty text has no pieces.

    The vocabulary goes to every task, so its size bounds what is sent. Columns of these names are replaced.
    """
    ship_package(documents.sparkSession)
    vocabulary = documents.sparkSession.sparkContext.broadcast((pieces, byte_fallback))
    counters: list[PieceCounter] = []

    @F.arrow_udf(_COUNT)
    def count(column: pa.Array) -> pa.Array:
        if not counters:
            counters.append(PieceCounter(*vocabulary.value))
        found = [counters[0].count(text.as_py() or "") for text in column]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.float64())], names=["n_pieces", "score"])

    return documents.withColumn("_counted", count("text")).withColumns(
        {"n_pieces": F.col("_counted.n_pieces"), "piece_score": F.col("_counted.score")}).drop("_counted")


def document_piece_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Pieces of every document under the vocabulary of ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names, or of ``model_file``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return count_pieces(documents, *read_vocabulary(model_file)).select("doc_id", "n_pieces", "piece_score")
