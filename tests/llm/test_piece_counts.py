"""Piece counts equal those of the tokenizers library's unigram model with the same vocabulary."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import models

from bloomcast.llm.piece_counts import SPACE, PieceCounter, count_pieces, read_vocabulary

TIES = [(SPACE, -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), (SPACE + "a", -2.0), ("bb", -1.5), ("é", -4.0), (SPACE * 2, -2.0)]


def reference(pieces, byte_fallback=False):
    extra = [("<unk>", min(s for _, s in pieces))] + ([(f"<0x{b:02X}>", -1e9) for b in range(256)] if byte_fallback else [])
    return models.Unigram(extra + pieces, unk_id=0, byte_fallback=byte_fallback)


@pytest.fixture(scope="module")
def published():
    pieces, byte_fallback = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert byte_fallback and len(pieces) > 30000
    return PieceCounter(pieces, False), reference(pieces)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab cé"), min_size=1, max_size=25))
def test_equal_scores_are_settled_alike(text):
    expected = reference(TIES).tokenize(SPACE + text.replace(" ", SPACE))
    assert PieceCounter(TIES, False).count(text)[0] == len(expected)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["the ", "thing", "ation", "Über", "語", " ", "\n", "don't ", "12.5", "\U0001f600", "xq"]), min_size=1, max_size=20).map("".join))
def test_published_vocabulary(published, text):
    counter, unigram = published
    assert counter.by_word
    assert counter.count(text)[0] == len(unigram.tokenize(SPACE + text.replace(" ", SPACE)))


def test_unknown_characters_count_as_bytes(spark, make_documents):
    documents = make_documents([(1, "ab語"), (2, None), (3, ""), (3, ""), (4, "a" * 3000)]).withColumnRenamed("lang", "n_pieces")
    counts = {r["doc_id"]: r["n_pieces"] for r in count_pieces(documents, TIES, True).collect()}
    assert counts == {1: PieceCounter(TIES, True).count("ab")[0] + 3, 2: 0, 3: 0, 4: PieceCounter(TIES, True).count("a" * 3000)[0]}
    assert count_pieces(documents.limit(0), TIES, True).count() == 0
