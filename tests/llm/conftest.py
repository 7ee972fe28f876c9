"""Fixtures for the text-corpus tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with made-up languages and sources."""
    def build(pairs):
        return spark.createDataFrame([(i, text, "en", f"s{(i or 0) % 3}") for i, text in pairs], DOCUMENTS)

    return build


def random_text(rng, n_words: int, vocabulary: int = 400) -> str:
    """Made-up text of numbered words."""
    return " ".join(f"w{rng.integers(vocabulary)}" for _ in range(n_words))
