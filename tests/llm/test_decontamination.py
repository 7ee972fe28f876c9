"""Benchmark passages found by suffix arrays equal those found by comparing every window."""

from __future__ import annotations

import re

import numpy as np

from bloomcast.llm.decontamination import find_benchmark_text, without_benchmark_text
from tests.llm.conftest import random_text

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == item[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(item_id)
    return len(own), sorted(hit), found


def test_matches_equal_brute_force(spark, make_documents):
    rng = np.random.default_rng(5)
    items = [(i, random_text(rng, int(rng.integers(1, 30)), 9)) for i in range(12)] + [(50, None), (51, ""), (3, "Ünder-way W1 w2, w3 w4 w5 w6 w7 w8 w9 w10")]
    texts = [random_text(rng, int(rng.integers(0, 120)), 9) for _ in range(60)]
    texts += [None, "", "...", "ÜNDER way ünder WAY w1 w2 w3 w4 w5 w6 w7 w8 w9", "Ünder way w1; w2 w3 w4 w5 w6 w7 w8 w9 w10 w11", items[0][1], items[0][1] * 2]
    documents = make_documents(list(enumerate(texts)))
    rows = find_benchmark_text(documents, spark.createDataFrame(items, "item_id bigint, text string"), window=6).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, hit, found = brute_force(row["text"], items, 6)
        assert (row["found"]["n_words"], sorted(row["found"]["hit_words"])) == (n_words, hit), row["text"]
        assert {m["item_id"] for m in row["found"]["matches"]} == found
        for m in row["found"]["matches"]:
            own = words(row["text"])[m["document_word"]:m["document_word"] + m["words"]]
            assert any(own == words(text)[m["item_word"]:m["item_word"] + m["words"]] for i, text in items if i == m["item_id"])


def test_affected_documents_go(spark, make_documents):
    passage = "one two three four five six seven eight nine ten"
    documents = make_documents([(1, f"before {passage} after"), (2, "clean text"), (3, None), (2, "clean text")])
    benchmark = spark.createDataFrame([(1, passage, "x")], "item_id bigint, text string, lang string")
    kept = without_benchmark_text(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 2, 3]
    assert without_benchmark_text(documents, benchmark.limit(0)).count() == 4
    assert without_benchmark_text(documents.limit(0), benchmark).count() == 0
