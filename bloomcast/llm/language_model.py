"""Score texts by a word-pair language model whose counts lie in a Bloom filter."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast.llm.packing import pack_numbers, unpack_numbers
from bloomcast.llm.tables import read_corpus_table
from bloomcast.llm.words import NOT_SPACE, Texts, chunks, mix, shingle_hashes, word_bounds, word_hashes
from bloomcast.runtime import cut_lineage, ship_package

#: Text that is counted in one go, and text whose words and pairs make up one range, which a task adds up.
CHUNK_BYTES, RANGE_BYTES = 8 << 20, 16 << 20
#: A larger filter is not sent to every worker; its parts then meet the pairs that ask for them.
BROADCAST_BYTES = 256 << 20
#: Bits set for each entry of the filter; a pair that was never seen is taken for one with probability 2 ** -PROBES.
PROBES = 8
#: Smallest count of each level: 1, 2, 3, 4, 6, 8, 12, 16, ... Counts are rounded down to these.
LEVELS = np.array([1] + [c for i in range(1, 62) for c in (2**i, 3 * 2**(i - 1))], dtype=np.int64)
#: Weight of the word's own frequency beside the pairs seen.
PRIOR = 30.0
#: Stands for the end of a text among the words' hashes.
END = np.uint64(0x9D39247E33776D41)

_CHUNK = ("chunk bigint, documents array<struct<doc_id: bigint, learned: boolean, n_tokens: bigint>>, learned_tokens bigint, "
          "tokens binary, words binary")
_RUNS = "chunk bigint, radix int, run struct<keys: binary, counts: binary>"
_ANSWER = "chunk bigint, kind string, radix int, answer binary, distinct bigint"
_SCORE = "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def token_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, with an end after each text's words, and where each text begins."""
    starts, ends, first = word_bounds(texts, NOT_SPACE)
    begins = first + np.arange(len(first))
    tokens = np.full(begins[-1], END)
    inside = np.ones(len(tokens), dtype=bool)
    inside[begins[1:] - 1] = False
    tokens[inside] = word_hashes(texts.data, starts, ends)
    return tokens, begins[:-1]


def pair_keys(tokens: np.ndarray, bits: int) -> np.ndarray:
    """Key of ``bits`` bits of every token with the one before it; an end comes before each text's first word."""
    return shingle_hashes(np.concatenate([[END], tokens]), 2) >> np.uint64(64 - bits)


def _range_of(keys: np.ndarray, bits: int, ranges: int) -> np.ndarray:
    """Which of so many ranges of equal width a key of ``bits`` bits lies in."""
    return (((keys >> np.uint64(bits - 32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)


def _runs(keys: np.ndarray, counts: np.ndarray, bits: int, radixes: int) -> list[dict]:
    """Ascending ``keys`` and their counts, cut into ranges."""
    bounds = np.searchsorted(_range_of(keys, bits, radixes), np.arange(radixes + 1))
    return [{"keys": pack_numbers(np.diff(keys[i:j], prepend=np.uint64(0))), "counts": pack_numbers(counts[i:j])} for i, j in zip(bounds[:-1], bounds[1:])]


def _keys(run: pa.Scalar) -> np.ndarray:
    return np.cumsum(unpack_numbers(run["keys"].as_py(), np.uint64), dtype=np.uint64)


def _number_words(chunk_bytes: int):
    documents = pa.struct([("doc_id", pa.int64()), ("learned", pa.bool_()), ("n_tokens", pa.int64())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chunks of texts as the numbers of their tokens among the chunk's distinct words."""
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in chunks(batch["text"], chunk_bytes=chunk_bytes):
                ids, learned = (batch[name].slice(texts.first, len(texts)) for name in ("doc_id", "learned"))
                tokens, begins = token_hashes(texts)
                lengths = np.diff(begins, append=len(tokens))
                words, place = np.unique(tokens, return_inverse=True)
                rows = pa.StructArray.from_arrays([ids, learned, pa.array(lengths)], fields=list(documents))
                yield pa.record_batch([pa.array([chunk]), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                                       pa.array([int(lengths[learned.to_numpy(zero_copy_only=False)].sum())]),
                                       pa.array([pack_numbers(place)], pa.binary()), pa.array([pack_numbers(np.diff(words, prepend=np.uint64(0)))], pa.binary())],
                                      names=["chunk", "documents", "learned_tokens", "tokens", "words"])
                chunk += 1

    return number


def _tokens(chunk: pa.Table | pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of each token of a chunk, and the hashes of its distinct words."""
    return unpack_numbers(chunk["tokens"][row].as_py()), np.cumsum(unpack_numbers(chunk["words"][row].as_py(), np.uint64), dtype=np.uint64)


def _write_runs(pair_bits: int | None, radixes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A chunk's distinct words, or with ``pair_bits`` its pairs, with their counts in learned texts: one run for each range."""
        for batch in batches:
            for row in range(len(batch)):
                place, keys = _tokens(batch, row)
                documents = batch["documents"][row].values
                counted = np.repeat(documents.field("learned").to_numpy(zero_copy_only=False), documents.field("n_tokens").to_numpy())
                if pair_bits:
                    keys, place = np.unique(pair_keys(keys[place], pair_bits), return_inverse=True)
                runs = _runs(keys, np.bincount(place[counted], minlength=len(keys)), pair_bits or 64, radixes)
                yield pa.record_batch([pa.array([batch["chunk"][row].as_py()] * radixes), pa.array(np.arange(radixes, dtype=np.int32)),
                                       pa.array(runs, pa.struct([("keys", pa.binary()), ("counts", pa.binary())]))], names=["chunk", "radix", "run"])

    return write


def _add_up(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys of all runs of a range, their total counts, and where each run's keys lie among them."""
    keys, counts = [_keys(run) for run in table["run"]], [unpack_numbers(run["counts"].as_py()) for run in table["run"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(totals, place, np.concatenate(counts))
    return distinct, totals, np.split(place, np.cumsum([len(k) for k in keys])[:-1])


def _answers(kind: str, table: pa.Table, answers: list[np.ndarray], distinct: int) -> pa.Table:
    n = len(answers)
    return pa.table({"chunk": table["chunk"], "kind": [kind] * n, "radix": table["radix"].cast(pa.int32()),
                     "answer": pa.array([pack_numbers(a) for a in answers], pa.binary()), "distinct": pa.array([distinct] * n, pa.int64())})


def _total_words(table: pa.Table) -> pa.Table:
    """The corpus-wide counts of each run's words, and how many distinct words the range holds."""
    _, totals, places = _add_up(table)
    return _answers("words", table, [totals[p] for p in places], int((totals > 0).sum()))


def _bit_places(hashes: np.ndarray, probe: int, size: int) -> np.ndarray:
    """Bit number, under ``size`` < 2 ** 32, that a probe looks at; the two halves of a hash give all its probes."""
    low, high = hashes & np.uint64(2**32 - 1), hashes >> np.uint64(32) | np.uint64(1)
    return ((low + np.uint64(probe) * high & np.uint64(2**32 - 1)) * np.uint64(size)) >> np.uint64(32)


def _level_hashes(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))


def filter_range(keys: np.ndarray, counts: np.ndarray, probes: int) -> np.ndarray:
    """Bits of one range of the filter for ``keys`` with positive ``counts``, so many that half of them are set."""
    levels = np.searchsorted(LEVELS, counts, side="right")
    marks = np.zeros(8 * max(1, math.ceil(levels.sum() * probes / math.log(2) / 8)), dtype=bool)
    for level in range(levels.max(initial=0)):
        hashes = _level_hashes(keys[levels > level], level)
        for probe in range(probes):
            marks[_bit_places(hashes, probe, len(marks))] = True
    return np.packbits(marks, bitorder="little")


@dataclass
class CountFilter:
    """Bloom filter over (key, level): a key is entered once for each level that its count reaches.

    ``ranges`` are its parts by key range, so that ascending keys are looked up in one small part after another.
    """

    key_bits: int
    probes: int
    ranges: list[np.ndarray]

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The count of each of the ascending ``keys``, rounded down to a level: levels are probed in turn until one is missing."""
        bounds = np.searchsorted(_range_of(keys, self.key_bits, len(self.ranges)), np.arange(len(self.ranges) + 1))
        reached = np.zeros(len(keys), dtype=np.int64)
        for bits, begin, end in zip(self.ranges, bounds[:-1], bounds[1:]):
            found, level = np.arange(begin, end), 0
            while len(found):
                hashes = _level_hashes(keys[found], level)
                for probe in range(self.probes):
                    at = _bit_places(hashes, probe, 8 * len(bits))
                    there = (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    found, hashes = found[there], hashes[there]
                level += 1
                reached[found] = level
        return np.concatenate([[0], LEVELS])[np.minimum(reached, len(LEVELS))]


def _build_filter(probes: int):
    def build(table: pa.Table) -> pa.Table:
        """The part of the filter for one range of pairs."""
        keys, totals, _ = _add_up(table)
        bits = filter_range(keys[totals > 0], totals[totals > 0], probes)
        return pa.table({"radix": table["radix"][:1].cast(pa.int32()), "bits": pa.array([bits.tobytes()], pa.binary())})

    return build


def _ask_filter(key_bits: int, probes: int):
    def ask(part: pa.Table, runs: pa.Table) -> pa.Table:
        """What one part of the filter says about the pairs of every run of its range."""
        own = CountFilter(key_bits, probes, [np.frombuffer(bits.as_py(), np.uint8) for bits in part["bits"]])
        return _answers("pairs", runs, [own.counts(_keys(run)) for run in runs["run"]], 0)

    return ask


def _score_chunk(key_bits: int, n: int, distinct: int, prior: float, sent_filter):
    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        """Scores of a chunk's texts from the counts of its words and pairs."""
        documents = chunk["documents"].combine_chunks().flatten()
        answers = answers.sort_by("radix")

        def counts(kind: str) -> np.ndarray:
            return np.concatenate([unpack_numbers(a.as_py()) for a, k in zip(answers["answer"], answers["kind"]) if k.as_py() == kind])

        (place, words), totals = _tokens(chunk, 0), counts("words")
        seen = totals[place]
        before = np.concatenate([[totals[np.searchsorted(words, END)]], seen[:-1]])
        pairs, of_token = np.unique(pair_keys(words[place], key_bits), return_inverse=True)
        together = sent_filter.value.counts(pairs) if sent_filter else counts("pairs")
        together = np.minimum(together[of_token], np.minimum(seen, before))
        alone = (seen + 0.5) / (n + 0.5 * (distinct + 1))
        likely = (together + prior * alone) / (before + prior)
        lengths = documents.field("n_tokens").to_numpy()
        begins = np.cumsum(lengths) - lengths
        sums = [pa.array(np.add.reduceat(x, begins)) for x in ((seen > 0).astype(np.int64), np.log10(alone), np.log10(likely))]
        return pa.Table.from_arrays([*documents.flatten(), *sums], names=[f.split(":")[0].split()[0] for f in _SCORE.split(", ")])

    return score


def score_texts(documents: DataFrame, learned: Column, prior: float = PRIOR, probes: int = PROBES, broadcast_bytes: int = BROADCAST_BYTES,
                chunk_bytes: int = CHUNK_BYTES, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Log10 probability of every ``text`` of ``documents`` (``doc_id``, ``text``) under a model of the rows where ``learned`` holds.

    Tokens are words between white space with A-Z lower-cased, then one end. Returns ``doc_id``, ``learned``,
    ``n_tokens``, ``n_known`` (tokens that occur in learned texts), ``train_tokens``, ``base_score`` (from the
    words' own smoothed frequencies) and ``score``, where a token's probability is
    (c(before, token) + prior * own frequency) / (c(before) + prior).

    1. Texts become chunks of numbered words. A chunk's distinct words and pairs are counted first and cross the network once.
    2. Ranges of words are added up exactly, and every chunk gets its words' totals back.
    3. Ranges of pairs become parts of a Bloom filter over (pair, level) for all levels that a pair's count reaches.
       It grows with the distinct pairs. Up to ``broadcast_bytes`` it is sent to all workers, which probe level after
       level; beyond, each part meets the pairs of its range in a task and answers the chunks. Both ways give equal scores.

    Every chunk has a run for every range. On executors with more memory, let both grow with the corpus
    (``chunk_bytes``, ``range_bytes``), so that runs do not become many and short.

    Rounding counts down keeps a word's followers from adding up to more than 1. Pairs are told apart by as many bits
    as keep chance matches under one in 6,000. A null text is an empty one and is scored for its end alone. Where
    nothing is learned, all tokens are unknown. Repeated rows count and appear once each. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    source = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    radixes = max(spark.sparkContext.defaultParallelism, -(-size // range_bytes))
    key_bits = min(64, max(32, size.bit_length() + 10))
    counted = cut_lineage(source.mapInArrow(_number_words(chunk_bytes), _CHUNK))
    word_runs, pair_runs = (counted.mapInArrow(_write_runs(bits, radixes), _RUNS) for bits in (None, key_bits))
    answers = cut_lineage(word_runs.groupBy("radix").applyInArrow(_total_words, _ANSWER))
    distinct = answers.groupBy("radix").agg(F.first("distinct").alias("n")).agg(F.sum("n")).first()[0] or 0
    train_tokens = counted.agg(F.sum("learned_tokens")).first()[0] or 0
    parts = cut_lineage(pair_runs.groupBy("radix").applyInArrow(_build_filter(probes), "radix int, bits binary"))
    sent_filter = None
    if (parts.agg(F.sum(F.octet_length("bits"))).first()[0] or 0) <= broadcast_bytes:
        sent_filter = spark.sparkContext.broadcast(CountFilter(key_bits, probes, [np.frombuffer(r["bits"], np.uint8) for r in parts.orderBy("radix").collect()]))
    else:
        answers = answers.unionByName(parts.groupBy("radix").cogroup(pair_runs.groupBy("radix")).applyInArrow(_ask_filter(key_bits, probes), _ANSWER))
    scored = counted.select("chunk", "documents", "tokens", "words").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score_chunk(key_bits, train_tokens, distinct, prior, sent_filter), _SCORE)
    return scored.select("doc_id", "learned", "n_tokens", "n_known", F.lit(train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the ``documents`` table under a model of four fifths of it; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = score_texts(read_corpus_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
