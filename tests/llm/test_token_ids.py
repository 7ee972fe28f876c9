"""Packed blocks give back every id, and every text is encoded as the tokenizers library does."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bloomcast.llm.token_ids import PieceEncoder, default_tokenizer, pack, store_token_ids, unpack


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.just(0), st.integers(0, 7), st.integers(0, 60000), st.integers(0, 2**64 - 1)), max_size=700))
def test_packed_values_come_back(values):
    values = np.array(values, dtype=np.uint64)
    words, escapes = pack(values)
    assert (unpack(words, escapes, len(values)) == values).all()


def test_small_values_share_words():
    assert len(pack(np.zeros(480, np.uint64))[0]) == 2
    assert len(pack(np.ones(120, np.uint64))[0]) == 2
    assert len(pack(np.full(30, 1000, np.uint64))[0]) == 5


@pytest.fixture(scope="module")
def encoders():
    with open(default_tokenizer(), encoding="utf-8") as f:
        content = f.read()
    return PieceEncoder(content), Tokenizer.from_str(content)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab's1.é語 \n\t\r\x1c\x85\xa0 ​　<|endoftext|>"), max_size=40))
def test_pieces_encode_as_the_whole_text(encoders, text):
    pieces, whole = encoders
    assert pieces.ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_index_of_a_table(spark, make_documents, encoders):
    texts = {7: "Some text, twice.", 3: None, 5: "", 11: "x" * 5000 + " end", 2: "Ünï <|endoftext|> code  and   spaces \n\n"}
    rows = store_token_ids(make_documents([*texts.items(), (7, "Some text, twice.")]), default_tokenizer()).orderBy("start").collect()
    start = 0
    assert [r["doc_id"] for r in rows] == [2, 3, 5, 7, 7, 11]
    for row in rows:
        ids = encoders[1].encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    assert store_token_ids(make_documents([(1, "x")]).limit(0), default_tokenizer()).count() == 0
