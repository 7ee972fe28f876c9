"""Near-duplicate documents: min-max hashing proposes groups, full shingle sets confirm every link."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast.llm.components import connected_components
from bloomcast.llm.tables import read_corpus_table
from bloomcast.llm.words import NOT_SPACE, Texts, chunks, mix, shingle_hashes, word_bounds, word_hashes
from bloomcast.runtime import cut_lineage, ship_package

#: Permutations; each gives two signature values, its minimum and its maximum.
PERMUTATIONS = 80
#: Signature values in a band. With 32 bands of five, a pair of similarity 0.8 is missed with probability 3e-6.
BAND_ROWS = 5
#: Texts are hashed in runs of about so many bytes.
SKETCH_BYTES = 1 << 20
#: Largest block of a candidate group that one task holds: bytes of text, and documents.
BLOCK_BYTES, BLOCK_DOCS = 4 << 20, 4096

_SKETCH = "struct<n_shingles: bigint, digest: binary, bands: array<bigint>>"
_LINK = "node bigint, hub bigint"


def shingle_sets(texts: Texts, shingle_words: int) -> list[np.ndarray]:
    """Each document's distinct shingles as sorted 64-bit hashes; a shorter text is one shingle, one without words has none."""
    starts, ends, first = word_bounds(texts, NOT_SPACE)
    hashes = word_hashes(texts.data, starts, ends)
    rolled = shingle_hashes(hashes, shingle_words)
    sets = []
    for begin, end in zip(first[:-1], first[1:]):
        if end - begin >= shingle_words:
            sets.append(np.unique(rolled[begin:end - shingle_words + 1]))
        else:
            sets.append(shingle_hashes(hashes[begin:end], end - begin) if end > begin else rolled[:0])
    return sets


def _permutations(count: int) -> np.ndarray:
    """Odd multipliers; each permutes the 32-bit values."""
    return (mix(np.arange(1, count + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def min_max_signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The minimum of a set under every permutation, then the maximum under every permutation."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(len(factors), 2**32 - 1, dtype=np.uint32), np.zeros(len(factors), dtype=np.uint32)
    for i in range(0, len(folded), 1024):
        permuted = folded[i:i + 1024, None] * factors
        low, high = np.minimum(low, permuted.min(axis=0)), np.maximum(high, permuted.max(axis=0))
    return np.concatenate([low, high])


def _band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` signature values, distinct between bands."""
    bands = signature[:len(signature) // rows * rows].reshape(-1, rows).astype(np.uint64)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return keys.view(np.int64)


def _sketcher(shingle_words: int, permutations: int, band_rows: int):
    @F.arrow_udf(_SKETCH)
    def sketch(text: pa.Array) -> pa.Array:
        factors = _permutations(permutations)
        sizes, digests, bands = [], [], []
        for part in chunks(text, chunk_bytes=SKETCH_BYTES):
            for shingles in shingle_sets(part, shingle_words):
                some = len(shingles) > 0
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if some else None)
                bands.append(_band_keys(min_max_signature(shingles, factors), band_rows) if some else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["n_shingles", "digest", "bands"])

    return sketch


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number of each set, where sets with 100 * intersection >= percent * union are linked, directly or in a chain.

    Linked sets share one of their rarest shingles: with all shingles in one order from rare to frequent, the first
    ones of each set, one more than it may lack, have one in common. An index of these first shingles names the sets
    to compare; those in one group already, or too different in size, are left out.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    _, flat, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(frequency), dtype=np.int64)
    rank[np.argsort(frequency, kind="stable")] = np.arange(len(frequency))
    flat = np.sort(np.repeat(np.arange(n), sizes) * len(rank) + rank[flat]) % max(len(rank), 1)  # each set from rare to frequent
    starts = np.concatenate([[0], np.cumsum(sizes)])
    first = np.arange(len(flat)) - np.repeat(starts[:-1], sizes) <= np.repeat(sizes * (100 - percent) // 100, sizes)
    indexed, members = flat[first], np.repeat(np.arange(n), sizes)[first]
    by_shingle = np.argsort(indexed, kind="stable")
    members, indexed = members[by_shingle], indexed[by_shingle]
    bounds = np.searchsorted(indexed, np.arange(len(rank) + 1))
    group, marks = np.arange(n), np.zeros(len(rank), dtype=np.int32)
    for i in range(n - 1):
        open_pairs = (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        open_pairs[:i] = False
        if not open_pairs.any():
            continue
        own = flat[starts[i]:starts[i + 1]]
        rare = own[:sizes[i] * (100 - percent) // 100 + 1]
        shared = rare[bounds[rare + 1] - bounds[rare] > 1]
        named = np.zeros(n, dtype=bool)
        for begin, end in zip(bounds[shared].tolist(), bounds[shared + 1].tolist()):
            named[members[begin:end]] = True
        others = np.flatnonzero(named & open_pairs)
        if not len(others):
            continue
        marks[own] = 1
        common = np.array([marks[flat[starts[j]:starts[j + 1]]].sum() for j in others])
        marks[own] = 0
        linked = others[100 * common >= percent * (sizes[others] + sizes[i] - common)]
        if len(linked):
            group[np.isin(group, group[linked])] = group[i]
    return group


def _confirmer(shingle_words: int, percent: int):
    def confirm(block: pa.Table) -> pa.Table:
        sets = [s for part in chunks(block["text"]) for s in shingle_sets(part, shingle_words)]
        nodes, group = block["node"].to_numpy(), linked_groups(sets, percent)
        order = np.lexsort([nodes, group])
        first = np.concatenate([[True], group[order][1:] != group[order][:-1]])
        hubs = nodes[order][first][np.cumsum(first) - 1]
        return pa.table({"node": nodes[order], "hub": hubs}).filter(pa.array(nodes[order] != hubs))

    return confirm


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                    percent: int = 80, permutations: int = PERMUTATIONS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns ``id_column``, ``n_shingles``, ``component_id`` (smallest id reachable over links) and
    ``kept`` (true for that document), one row per input row. Other input columns are not read.

    1. One pass over the texts gives each document its set's digest and band keys.
    2. Equal sets fold into one node, so groups of exact copies never meet in one task.
    3. Sets that share a band form candidate groups. Groups beyond ``BLOCK_BYTES`` or
       ``BLOCK_DOCS`` are cut into blocks, and every two blocks meet in a task of their own.
    4. Tasks compare the full sets, and confirmed links give the components.

    A null or word-less text has no shingles and is linked with nothing. Rows that share an id
    count as one document. A row with a null id takes the component of an equal set with an id,
    else null. An empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    source = documents.select(F.col(id_column).cast("bigint").alias("node"), F.col(text_column).alias("text"))
    sketched = cut_lineage(source.select("node", _sketcher(shingle_words, permutations, band_rows)("text").alias("s"))
                           .select("node", "s.*"))

    nodes = sketched.where("digest is not null and node is not null").groupBy("digest").agg(
        F.min_by(F.struct("node", "bands"), "node").alias("first")).select("digest", "first.*")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    candidates = banded.join(hubs.drop("last"), "band").where("node != hub").select("node", "hub").distinct()
    groups = connected_components(candidates)

    # The groups grow with the corpus, so they are merged with it at every size and never broadcast.
    texts = source.join(groups.hint("merge"), "node").withColumn("bytes", F.octet_length("text"))
    texts = cut_lineage(texts)
    sizes = texts.groupBy("root").agg(F.greatest(F.ceil(F.sum("bytes") / BLOCK_BYTES), F.ceil(F.count("*") / BLOCK_DOCS)).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = texts.join(sizes, "root").withColumn("own", own).withColumn(
        "other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("bigint")))
                           .otherwise(F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda b: b != F.col("own")))))
    cells = dealt.select("root", F.least("own", "other").alias("block"), F.greatest("own", "other").alias("with_block"), "node", "text")
    links = cells.groupBy("root", "block", "with_block").applyInArrow(_confirmer(shingle_words, percent), _LINK)
    components = connected_components(links)

    of_set = nodes.select("digest", "node").join(components, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("root"))
    component = F.when(F.col("digest").isNull(), F.col("node")).otherwise(F.col("root"))
    return sketched.select("node", "n_shingles", "digest").join(of_set, "digest", "left").select(
        F.col("node").alias(id_column), "n_shingles", component.alias("component_id"),
        F.col("node").eqNullSafe(component).alias("kept"))


def without_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, the one with the smallest ``doc_id``; an id comes before none.

    Rows are told apart by id and text, so repeated and missing ids are compared like others. Texts without
    words are in no group: they stay, but a row delivered again with its id does not.
    """
    keyed = documents.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = near_duplicates(keyed, "_row", shingle_words=shingle_words, percent=percent).distinct()
    rows = cut_lineage(found.join(keyed.groupBy("_row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "_row"))
    first = rows.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")).select("first._row")
    removed = rows.join(first, "_row", "left_anti").select("_row")
    repeated = rows.where("copies > 1 and (doc_id is not null or n_shingles > 0)").join(first, "_row", "left_semi").select("_row")
    # Only rows delivered more than once are grouped with their texts.
    single = keyed.join(removed.unionByName(repeated), "_row", "left_anti")
    return single.unionByName(keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])).select(*documents.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, by sets of four-word shingles."""
    return near_duplicates(read_corpus_table(spark, folder, "documents"), shingle_words=4)
