"""Top matches equal those of scoring every vector for every query."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from bloomcast.llm import vector_search
from bloomcast.llm.vector_search import inner_products, scaled, top_matches, usable


def test_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_TILE", 7)
    monkeypatch.setattr(vector_search, "QUERY_TILE", 3)
    monkeypatch.setattr(vector_search, "FAN_IN", 3)
    rng = np.random.default_rng(4)
    rows = [(i, [float(np.float32(x)) for x in rng.integers(-3, 3, 4) / 7]) for i in range(150)]  # few values, so many ties
    rows += [(200, None), (201, [0.1, None, 0.2, 0.3]), (202, [math.nan, 0.0, 0.0, 0.0]), (203, [math.inf, 0.0, 0.0, 0.0]), (None, [9.0] * 4), (205, [9.0] * 3)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").where(usable(F.col("embedding")))
    vectors = table.select("vec_id", scaled(F.col("embedding")).alias("vector"))
    queries = vectors.where("vec_id % 10 = 0").withColumnRenamed("vec_id", "query_id")
    found = {}
    for r in top_matches(queries, vectors, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows[:150]}
    for q in range(0, 150, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert found[q] == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert set(found) == set(range(0, 150, 10))
    assert top_matches(queries.limit(0), vectors).count() == 0


def test_large_components_stay_exact():
    vectors = np.array([[2**31, 1], [2**31, 0]], dtype=np.int64)
    assert (inner_products(vectors[:, :], vectors) == [[2**62 + 1, 2**62], [2**62, 2**62]]).all()
