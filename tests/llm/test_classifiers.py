"""Language and toxicity models are right on made-up text that they have not seen."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from bloomcast.llm.languages import codewords, identify_languages, with_clear_language
from bloomcast.llm.toxicity import fit_toxicity, toxicity_score

SYLLABLES = {"en": ["the", "ing", "th", "on", "er", "ly"], "de": ["der", "sch", "ung", "ei", "zu", "ä"], "fr": ["eau", "le", "é", "tion", "ou", "ç"]}


def made_up(rng, language, n_words):
    return " ".join("".join(rng.choice(SYLLABLES[language], 3)) for _ in range(n_words))


def test_languages(spark):
    rng = np.random.default_rng(1)
    rows = [(i, made_up(rng, language, int(rng.integers(2, 60))), language) for i, language in enumerate(list(SYLLABLES) * 60)]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", "en"), (902, "", None)], "doc_id bigint, text string, lang string")
    found = {r["doc_id"]: r for r in identify_languages(table, table.where("doc_id % 3 != doc_id % 5")).collect()}
    assert len(found) == len(rows) + 3
    assert np.mean([found[i]["lang_pred"] == language for i, _, language in rows]) > 0.98
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (900, 901, 902))
    assert all(0 <= r["score"] <= 1 for r in found.values())
    clear = with_clear_language(table)
    assert clear.columns == table.columns and clear.count() >= 0.95 * len(rows)
    assert {r["lang_pred"] for r in identify_languages(table, table.limit(0)).collect()} == {"und"}


def test_codewords_differ():
    for n in (2, 3, 6, 7, 20):
        code = codewords(n)
        distance = (code.shape[1] - code @ code.T) // 2 + np.eye(n, dtype=int) * 99
        assert distance.min() >= (1 if n == 2 else 2 if n < 7 else 5)


def test_toxicity(spark):
    rng = np.random.default_rng(2)
    insults = ["blorp", "gnarf", "zutz"]  # made-up insults
    rows = []
    for i in range(1200):
        words, toxic = made_up(rng, "en", 30).split(), rng.random() < 0.15
        if toxic:
            words[5:5] = list(rng.choice(insults, 2, replace=False))
        rows.append((i, " ".join(words), int(toxic)))
    documents = spark.createDataFrame([*rows, (5000, None, None), (5001, "", 0)], "doc_id bigint, text string, toxic int")
    labels = documents.where("doc_id % 2 = 0").select("doc_id", "toxic")
    model = fit_toxicity(documents.drop("toxic"), labels.where("doc_id % 4 = 0"))
    scores = {r["doc_id"]: r["score"] for r in documents.select("doc_id", toxicity_score(model, F.col("text")).alias("score")).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i % 4]) > 0.97
    assert scores[5000] == scores[5001] < 0.5
    assert fit_toxicity(documents.drop("toxic"), labels.where("toxic = 0")) is None
    assert fit_toxicity(documents.drop("toxic").limit(0), labels.limit(0)) is None


def test_toxic_words_of_a_rare_language(spark):
    """Each toxic word is rare among all toxic examples; only its stem is frequent."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(3000):
        language, toxic = "de" if i % 6 < 1 else "en", rng.random() < 0.15
        words = made_up(rng, language, 30).split()
        if toxic:  # made-up insults
            words[5:5] = ["quarg" + "".join(rng.choice(SYLLABLES["de"], 2)) for _ in range(2)] if language == "de" else ["blorp", "gnarf"]
        rows.append((i, " ".join(words), int(toxic), language))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, lang string")
    learned = documents.where("doc_id % 5 != 0")
    model = fit_toxicity(learned.select("doc_id", "text"), learned.select("doc_id", "toxic"))
    unseen = documents.where("doc_id % 5 = 0 and lang = 'de'").select("toxic", toxicity_score(model, F.col("text")).alias("score")).collect()
    assert np.mean([r["score"] >= 0.5 for r in unseen if r["toxic"]]) > 0.9
    assert np.mean([r["score"] >= 0.5 for r in unseen if not r["toxic"]]) < 0.05
