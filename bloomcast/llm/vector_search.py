"""Exact top-k inner-product search by tiled matrix products and tree-merged lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast.llm.tables import read_corpus_table
from bloomcast.runtime import ship_package

#: Queries and vectors that meet in one task.
QUERY_TILE, VECTOR_TILE = 1024, 8192
#: Lists merged into one in a step of the tree.
FAN_IN = 16

_HIT = "query_id bigint, vec_id bigint, score bigint, shard bigint"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products: in doubles where every sum stays exact, else in 64-bit integers."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` highest scores; of equal scores the first ones."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])


def _tile_search(k: int):
    def search(key: tuple, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(vectors):
            vectors = vectors.sort_by("vec_id")
            query_ids, ids = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy()
            held = _matrix(vectors["vector"])
            asked = _matrix(queries["query"])
            for begin in range(0, len(asked), 128):
                for row, scores in enumerate(inner_products(asked[begin:begin + 128], held), begin):
                    others = np.flatnonzero(ids != query_ids[row])
                    best = others[best_columns(scores[others], k)]
                    found.append((np.full(len(best), query_ids[row]), ids[best], scores[best]))
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3)]
        shard = np.full(len(columns[0]), key[2].as_py(), dtype=np.int64)
        return pa.table([pa.array(c, pa.int64()) for c in (*columns, shard)], names=["query_id", "vec_id", "score", "shard"])

    return search


def scaled(embedding: Column, factor: int = 256) -> Column:
    """Each component as the whole number floor(factor * x)."""
    return F.transform(embedding, lambda x: F.floor(F.lit(factor) * x.cast("double")))


def usable(embedding: Column) -> Column:
    """True for a vector without null or non-finite components."""
    inf = F.lit(float("inf"))
    return embedding.isNotNull() & F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < inf), F.lit(False)))


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query, exactly.

    ``queries`` has ``query_id`` and ``vector``, ``vectors`` has ``vec_id`` and ``vector``
    (arrays of bigint). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go
    to the smaller ``vec_id``, and a query never meets a vector of its own id. Both sides are
    dealt into tiles by a hash of the id. Each pair of tiles is one matrix product in its own
    task that keeps its ``k`` best, and lists merge ``FAN_IN`` at a time, so no task holds more
    than a tile of each side or ``FAN_IN * k`` hits. Vectors meet only those of equal length.
    Rows with a null id are left out; no queries or no vectors give an empty result.
    """
    ship_package(vectors.sparkSession)
    queries, vectors = queries.where("query_id is not null"), vectors.where("vec_id is not null")
    tiles, shards = -(-queries.count() // QUERY_TILE) or 1, -(-vectors.count() // VECTOR_TILE) or 1
    asked = queries.select("query_id", F.col("vector").alias("query"), F.size("vector").alias("length"), F.pmod(F.xxhash64("query_id"), F.lit(tiles)).alias("tile"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard"))
    held = vectors.select("vec_id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(tiles - 1).cast("bigint"))).alias("tile"))
    hits = asked.groupBy("length", "tile", "shard").cogroup(held.groupBy("length", "tile", "shard")).applyInArrow(_tile_search(k), _HIT)

    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id")))
    while shards > 1:
        shards = -(-shards // FAN_IN)
        merged = hits.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).alias("shard")).agg(F.slice(order, 1, k).alias("best"))
        hits = merged.select("query_id", "shard", F.explode("best").alias("hit")).select(
            "query_id", "shard", "hit.vec_id", (-F.col("hit.below")).alias("score"))
    ranked = hits.groupBy("query_id").agg(F.slice(order, 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.below")).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all ``embeddings`` for every vector whose id is divisible by 50."""
    table = read_corpus_table(spark, folder, "embeddings").where(usable(F.col("embedding")))
    vectors = table.select("vec_id", scaled(F.col("embedding")).alias("vector"))
    queries = vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return top_matches(queries, vectors, k=5)
