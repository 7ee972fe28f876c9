"""Near-duplicate groups equal those of comparing every pair of shingle sets."""

from __future__ import annotations

import re

import numpy as np

from bloomcast.llm import near_duplicates
from bloomcast.llm.near_duplicates import without_near_duplicates
from tests.llm.conftest import random_text


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_force(texts, size):
    sets = {i: shingles(text, size) for i, text in texts.items()}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def family(rng, n_copies):
    """Made-up copies of one text, each with a few words changed."""
    words = random_text(rng, 60, 10**6).split()
    for _ in range(n_copies):
        copy = list(words)
        for at in rng.integers(0, len(copy), rng.integers(0, 5)):
            copy[at] = f"x{rng.integers(10**6)}"
        yield " ".join(copy)


def made_up_texts():
    rng = np.random.default_rng(11)
    texts = [text for _ in range(12) for text in family(rng, int(rng.integers(1, 14)))] + list(family(rng, 90))
    texts += [random_text(rng, int(rng.integers(0, 9)), 3) for _ in range(60)] + [None, "", " \n", "One two", "one\tTWO", "é É", "é é", texts[3], texts[3]]
    return dict(enumerate(texts[i] for i in rng.permutation(len(texts))))


def check(make_documents, texts):
    rows = near_duplicates.near_duplicates(make_documents(list(texts.items())), shingle_words=4).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_force(texts, 4)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_groups_equal_brute_force(make_documents):
    check(make_documents, made_up_texts())


def test_large_groups_are_cut_into_blocks(make_documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 20)
    check(make_documents, made_up_texts())


def test_odd_rows(spark, make_documents):
    long = "a b c d e f g"
    documents = make_documents([(1, long), (2, long), (2, long), (None, long), (None, "other"), (3, None), (4, None)]).withColumnRenamed("lang", "node")
    rows = near_duplicates.near_duplicates(documents).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 0), (0, 1), (1, 1), (2, 1), (2, 1), (3, 3), (4, 4)]
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 4]
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_one_row_of_a_group_stays_whatever_its_ids(make_documents):
    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join([*words, "more"]), " ".join(reversed(words))
    rows = [(7, text), (7, text), (7, near), (None, near), (9, text), (7, other), (None, "alone here"), (None, "alone here"), (None, None), (None, ""), (8, None), (8, None)]
    kept = [(r["doc_id"], r["text"]) for r in without_near_duplicates(make_documents(rows)).collect()]
    assert len(kept) == 6 and sum(i == 7 and t in (text, near) for i, t in kept) == 1
    assert {(7, other), (None, "alone here"), (None, None), (None, ""), (8, None)} < set(kept)
