"""Scores equal those from exact counts rounded down, and pairs predict unseen text better than single words."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bloomcast.llm.language_model import LEVELS, CountFilter, filter_range, score_texts
from tests.llm.conftest import random_text

PRIOR = 5.0


def brute_force(texts, learned):
    """Expected (n_tokens, n_known, train_tokens, base_score, score) per text, without chance matches of the filter."""
    tokens = [[None, *re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for text in texts]
    words = Counter(w for own, use in zip(tokens, learned) if use for w in own[1:])
    pairs = Counter(p for own, use in zip(tokens, learned) if use for p in zip(own, own[1:]))
    n, rows = sum(words.values()), []
    for own in tokens:
        base = score = 0.0
        for before, word in zip(own, own[1:]):
            alone = (words[word] + 0.5) / (n + 0.5 * (len(words) + 1))
            together = max([level for level in LEVELS[:40].tolist() if level <= pairs[before, word]], default=0)
            base, score = base + math.log10(alone), score + math.log10((together + PRIOR * alone) / (words[before] + PRIOR))
        rows.append((len(own) - 1, sum(words[w] > 0 for w in own[1:]), n, base, score))
    return rows


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_equals_exact_counts(spark, make_documents, broadcast_bytes):
    rng = np.random.default_rng(1)
    texts = [random_text(rng, int(rng.integers(80)), 30) for _ in range(200)] + [None, "", " \t", "W1 É w1\x0b\x85x", "w1 w2 " * 3000, "unseen", "w3", "w3"]
    documents = make_documents(list(enumerate(texts))).withColumnRenamed("lang", "score").repartition(4)
    learned = [i % 4 != 0 for i in range(len(texts))]
    # With so many probes no pair is taken for another by chance.
    scored = score_texts(documents, F.col("doc_id") % 4 != 0, PRIOR, probes=30, broadcast_bytes=broadcast_bytes, chunk_bytes=4000)
    found = {r["doc_id"]: r for r in scored.collect()}
    assert len(found) == len(texts)
    for i, expected in enumerate(brute_force(texts, learned)):
        assert tuple(found[i])[2:5] == expected[:3] and found[i]["learned"] == learned[i]
        assert tuple(found[i])[5:] == pytest.approx(expected[3:], rel=1e-9)


def test_filter_rounds_down_and_rarely_errs():
    rng = np.random.default_rng(2)
    keys, counts = np.sort(rng.integers(0, 2**48, 20000)).astype(np.uint64), rng.zipf(1.5, 20000).clip(max=10**12)
    part = CountFilter(48, 8, [filter_range(keys[keys < 2**47], counts[keys < 2**47], 8), filter_range(keys[keys >= 2**47], counts[keys >= 2**47], 8)])
    found, rounded = part.counts(keys), LEVELS[np.searchsorted(LEVELS, counts, side="right") - 1]
    assert (found >= rounded).all() and (found == rounded).mean() > 0.99
    assert (part.counts(np.sort(rng.integers(0, 2**48, 20000)).astype(np.uint64)) > 0).mean() < 0.01


def test_nothing_to_learn_from(spark, make_documents):
    documents = make_documents([(1, "a b"), (None, None)])
    assert {r["doc_id"]: (r["n_tokens"], r["n_known"], r["train_tokens"]) for r in score_texts(documents, F.lit(None).cast("boolean")).collect()} == {
        1: (3, 0, 0), None: (1, 0, 0)}
    assert score_texts(documents.limit(0), F.lit(True)).count() == 0


def test_pairs_help_on_unseen_text(spark, make_documents):
    rng = np.random.default_rng(3)
    follows = rng.integers(0, 200, (200, 3))  # made-up language: a word is followed by one of three

    def text():
        words = [0]
        for _ in range(100):
            words.append(follows[words[-1], rng.integers(3)])
        return " ".join(f"w{w}" for w in words)

    scored = score_texts(make_documents([(i, text()) for i in range(300)]), F.col("doc_id") % 5 != 1).where("not learned")
    base, score = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.5 * base
