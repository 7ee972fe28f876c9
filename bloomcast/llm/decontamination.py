"""Find benchmark passages in training text with suffix arrays over shards of the corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast.llm.tables import read_corpus_table
from bloomcast.llm.words import ALPHANUMERIC, Texts, chunks, word_bounds, word_hashes
from bloomcast.runtime import cut_lineage, ship_package

#: Benchmark text sent to the tasks at once; a larger benchmark is searched block by block.
BENCHMARK_BYTES = 32 << 20
#: Training text under one suffix array.
SHARD_BYTES = 2 << 20

_FOUND = ("struct<n_words: bigint, hit_words: array<int>, "
          "matches: array<struct<item_id: bigint, item_word: int, document_word: int, words: int>>>")
_CELL_BITS = 18


def _member_cells(values: np.ndarray) -> np.ndarray:
    cells = np.zeros(1 << _CELL_BITS, dtype=bool)
    cells[values >> np.uint64(64 - _CELL_BITS)] = True
    return cells


def _numbers(values: np.ndarray, known: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Place from 1 of each value in the sorted ``known``, or 0. A glance at a value's cell rules most others out."""
    numbers = np.zeros(len(values), dtype=np.int64)
    maybe = np.flatnonzero(cells[values >> np.uint64(64 - _CELL_BITS)])
    if len(maybe) and len(known):
        at = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
        same = known[at] == values[maybe]
        numbers[maybe[same]] = at[same] + 1
    return numbers


def _pair_codes(numbers: np.ndarray) -> np.ndarray:
    """A scrambled code of every two neighbouring word numbers; equal codes mean equal pairs."""
    return ((numbers[:-1] << 32) | numbers[1:]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _prefixes(numbers: np.ndarray, at: np.ndarray, lengths: np.ndarray, window: int, filler: int = 0) -> np.ndarray:
    """The first ``window`` words from each place as byte strings in dictionary order, filled up where ``lengths`` ends earlier."""
    steps = np.arange(window)
    words = numbers[np.minimum(at[:, None] + steps, len(numbers) - 1)]
    words[steps >= lengths[:, None]] = filler
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * window}").ravel()


@dataclass
class BenchmarkIndex:
    """Every suffix of the benchmark items that is long enough to be a window, as word numbers."""

    vocabulary: np.ndarray
    pairs: np.ndarray
    item_ids: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray
    window: int

    @classmethod
    def build(cls, item_ids: list, texts: list, window: int) -> BenchmarkIndex:
        hashes, sizes = [np.zeros(0, np.uint64)], []
        for part in chunks(pa.array(texts, pa.string())):
            starts, ends, first = word_bounds(part, ALPHANUMERIC)
            hashes.append(word_hashes(part.data, starts, ends))
            sizes.extend(np.diff(first))
        words, sizes = np.concatenate(hashes), np.array(sizes, dtype=np.int64)
        begin = np.concatenate([[0], np.cumsum(sizes)])[:-1].astype(np.int64)
        vocabulary, numbers = np.unique(words, return_inverse=True)
        numbers = numbers.astype(np.int64) + 1
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(words)) - np.repeat(begin, sizes)
        length = np.minimum(window, sizes)[owner]
        inner = owner[1:] == owner[:-1]
        whole = place + length <= sizes[owner]
        at = np.flatnonzero(whole)
        low = _prefixes(numbers, at, length[at], window) if len(at) else np.zeros(0, f"S{4 * window}")
        high = _prefixes(numbers, at, length[at], window, 2**32 - 1) if len(at) else low
        return cls(vocabulary, np.unique(_pair_codes(numbers)[inner]), np.array(item_ids, dtype=object), owner[at], place[at], length[at], low, high, window)

    def occurrences(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every place where a window occurs in a shard: word numbers and window numbers; then each document's first word."""
        starts, ends, first = word_bounds(texts, ALPHANUMERIC)
        numbers = _numbers(word_hashes(texts.data, starts, ends), self.vocabulary, _member_cells(self.vocabulary))
        nothing = np.zeros(0, np.int64)
        if not len(self.low) or not numbers.any():
            return nothing, nothing, first
        # Only a run of words whose neighbours are all neighbours in the benchmark can hold a window.
        goes_on = np.zeros(len(numbers), dtype=bool)
        inside = (numbers[:-1] > 0) & (numbers[1:] > 0)
        goes_on[:-1][inside] = _numbers(_pair_codes(numbers)[inside], self.pairs, _member_cells(self.pairs)) > 0
        last = first[1:] - 1
        goes_on[last[last >= 0]] = False
        stops = np.flatnonzero(~goes_on)
        known = np.flatnonzero(numbers)
        reach = stops[np.searchsorted(stops, known)] - known + 1
        suffixes, reach = known[reach >= self.length.min()], reach[reach >= self.length.min()]
        if not len(suffixes):
            return nothing, nothing, first
        keys = _prefixes(numbers, suffixes, reach, self.window)
        order = np.argsort(keys, kind="stable")
        suffix_array, keys = suffixes[order], keys[order]
        begin, end = np.searchsorted(keys, self.low), np.searchsorted(keys, self.high, side="right")
        counts = end - begin
        windows = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(windows)) - np.repeat(np.cumsum(counts) - counts, counts)
        return suffix_array[begin[windows] + within], windows, first

    def search(self, texts: Texts) -> tuple[np.ndarray, list[np.ndarray], list[list[dict]]]:
        """Per document: number of words, the words inside any window, and the longest match with each item."""
        at, windows, first = self.occurrences(texts)
        change = np.bincount(at, minlength=first[-1] + 1) - np.bincount(at + self.length[windows], minlength=first[-1] + 1)
        hit = np.flatnonzero(np.cumsum(change)[:-1] > 0)
        bounds = np.searchsorted(hit, first)
        hit_words = [hit[a:b] - start for a, b, start in zip(bounds[:-1], bounds[1:], first)]

        # Windows that follow each other in the document and in the item are one longer match.
        document = np.searchsorted(first, at, side="right") - 1
        item, place = self.owner[windows], self.place[windows]
        order = np.lexsort([at, at - place, item, document])
        document, item, place, at, length = (x[order] for x in (document, item, place, at, self.length[windows]))
        new = np.ones(len(at), dtype=bool)
        new[1:] = (document[1:] != document[:-1]) | (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1) | (place[1:] != place[:-1] + 1)
        head = np.flatnonzero(new)
        words = np.diff(np.append(head, len(at))) + length[head] - 1 if len(head) else head
        best = np.lexsort([at[head], -words, item[head], document[head]])
        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        seen = None
        for i in best:
            h = head[i]
            if (document[h], item[h]) != seen:
                seen = (document[h], item[h])
                matches[document[h]].append({"item_id": self.item_ids[item[h]], "item_word": int(place[h]),
                                             "document_word": int(at[h] - first[document[h]]), "words": int(words[i])})
        return np.diff(first), hit_words, matches


def _finder(index) -> Column:
    @F.arrow_udf(_FOUND)
    def find(column: pa.Array) -> pa.Array:
        sizes, hits, matches = [np.zeros(0, np.int64)], [], []
        for texts in chunks(column, chunk_bytes=SHARD_BYTES):
            n, hit, found = index.value.search(texts)
            sizes.append(n)
            hits.extend(hit)
            matches.extend(found)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("item_word", pa.int32()), ("document_word", pa.int32()), ("words", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(hits, pa.list_(pa.int32())), pa.array(matches, kind)],
                                          names=["n_words", "hit_words", "matches"])

    return find


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``documents`` with ``found`` added: ``n_words``, ``hit_words`` and ``matches``.

    A window is ``window`` consecutive words of an item's text, or the whole of a shorter item. Each
    shard of documents gets a suffix array over the suffixes that could start a window, and every
    window is searched in it by bisection. ``hit_words`` numbers the document's words inside any
    occurrence from 0; ``matches`` has the longest verbatim match with each item and where it lies.
    A null or word-less text has no words and no hits; an item without words has no windows; the
    texts of a repeated item id are all searched. An empty benchmark finds nothing.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BENCHMARK_BYTES) or 1
    result = documents
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(BenchmarkIndex.build([r["item_id"] for r in rows], [r["text"] for r in rows], window))
        found = _finder(index)(F.col("text"))
        if block == 0:
            result = result.withColumn("found", found)
        else:
            result = cut_lineage(result).withColumn("_more", found).withColumn("found", F.struct(
                F.col("found.n_words").alias("n_words"), F.array_union("found.hit_words", "_more.hit_words").alias("hit_words"),
                F.concat("found.matches", "_more.matches").alias("matches"))).drop("_more")
    return result


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The ``documents`` that hold no window of the benchmark, with their own columns."""
    found = find_benchmark_text(documents, benchmark, window)
    return found.where(F.size("found.hit_words") == 0).select(*documents.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and of which items."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(documents, read_corpus_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("found.matches", lambda m: m["item_id"].cast("string")), lambda i: i.isNotNull())))
    return found.select("doc_id", "found.n_words", F.size("found.hit_words").cast("bigint").alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("found.hit_words") > 0).alias("contaminated"), F.col("found.matches").alias("matches"))
