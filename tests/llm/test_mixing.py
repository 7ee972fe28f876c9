"""Source weights meet their target, budgets are spent, and every pass is a permutation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from bloomcast.llm.mixing import fit_exponent, mix_sources
from tests.llm.conftest import random_text

DOCUMENTS = "doc_id bigint, text string, source string, place string"


def sources_of(spark, tokens):
    return spark.createDataFrame([(str(i), n) for i, n in enumerate(tokens)], "source string, tokens bigint")


def test_exponent_meets_its_target(spark):
    tokens = [100000, 4000, 4000, 900, 0]
    sources = sources_of(spark, tokens)
    exponent = fit_exponent(sources, max_repetition=3.0)
    assert exponent == pytest.approx(1 - math.log(3) / math.log(100000 / 900), abs=1e-6)
    exponent = fit_exponent(sources, min_entropy=0.8)
    weights = np.array(tokens[:4], dtype=float) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() / math.log(4) == pytest.approx(0.8, abs=1e-6)
    assert fit_exponent(sources, max_repetition=1e9) == 0.0
    assert fit_exponent(sources_of(spark, [5]), max_repetition=1.5) == 0.0
    assert fit_exponent(sources.limit(0), min_entropy=0.5) == 0.0


def table(spark):
    rng = np.random.default_rng(2)
    rows = [(i, random_text(rng, int(rng.integers(1, 40))), "large" if i % 10 else f"small{i % 20}", "own") for i in range(1500)]
    return rows + [(5000, None, None, "own"), (5001, "a b c", None, "own"), (5001, "a b c", None, "own"), (5002, "", "empty", "own")]


def test_every_document_is_used_and_small_sources_repeat(spark):
    rows = table(spark)
    result = mix_sources(spark.createDataFrame(rows, DOCUMENTS), max_repetition=2.5).collect()
    tokens, used = Counter(), Counter()
    for _, text, source, _ in rows:
        tokens[source] += len((text or "").split())
    for row in result:
        used[row["source"]] += len((row["text"] or "").split())
    assert {r["doc_id"] for r in result} == {r[0] for r in rows}
    assert max(used[s] / n for s, n in tokens.items() if n) <= 2.5 + 1e-9
    assert used["large"] == tokens["large"] and used[None] >= 2 * tokens[None]


def test_budget_is_spent_in_permuted_passes(spark):
    rows = [r for r in table(spark) if r[2] and r[1]]
    result = mix_sources(spark.createDataFrame(rows, DOCUMENTS), min_entropy=0.9, budget_tokens=40000).collect()
    used, passes = Counter(), defaultdict(list)
    for row in result:
        used[row["source"]] += len(row["text"].split())
        passes[row["source"], row["pass_number"]].append((row["place"], row["doc_id"]))
    weights = {r["source"]: r["source_weight"] for r in result}
    assert sum(weights.values()) == pytest.approx(1)
    for source, weight in weights.items():
        assert 40000 * weight - 45 <= used[source] <= 40000 * weight + 1
    for (source, number), placed in passes.items():
        ids = [doc_id for _, doc_id in sorted(placed)]
        assert len(set(ids)) == len(ids) and ids != sorted(ids)
    first, second = ([i for _, i in sorted(passes["small0", n])] for n in (1, 2))
    assert sorted(first) == sorted(second) and first != second
    assert mix_sources(spark.createDataFrame(rows, DOCUMENTS).limit(0), max_repetition=2.0).count() == 0
