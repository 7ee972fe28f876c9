"""Token alignment equals a version that compares all token pairs of whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bloomcast.llm.alignment import align_tokenizers


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(texts, files):
    """Expected result per text, from whole-text encodings and every pair of tokens."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    characters = {c: i for i, c in enumerate(map(chr, range(256))) if c.isprintable() and c not in " \xa0\xad"}
    characters |= {chr(256 + n): byte for n, byte in enumerate(x for x in range(256) if x not in characters.values())}
    found = []
    for text in texts:
        spans = []
        encoded = a.encode(" " + text, add_special_tokens=False) if text else None
        for ids, token in (((encoded.ids, lambda i: bytes(characters[c] for c in a.id_to_token(i))), (b.encode(text), lambda i: (
                bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()))) if text else ()):
            content = [token(i) for i in ids]
            ends = np.cumsum([len(c) for c in content]).tolist()
            spans.append((b"".join(content), [(i, end - len(c), end) for i, c, end in zip(ids, content, ends)]))
        found.append(None if not text or any(joined != (" " + text).encode() for joined, _ in spans) else [s for _, s in spans])
    links = [[(y[0], x[0]) for x in f[0] for y in f[1] if x[1] < y[2] and y[1] < x[2]] if f else [] for f in found]
    totals = Counter(link for own in links for link in own)
    highest = {}
    for (side, _), n in totals.items():
        highest[side] = max(n, highest.get(side, 0))
    rows = []
    for f, own in zip(found, links):
        if not f:
            rows.append((0, 0, 0, 0, "", 0, 0))
            continue
        ends = sorted({x[2] for x in f[0]} & {y[2] for y in f[1]})
        groups = [[",".join(str(i) for i, _, end in side if begin < end <= stop) for side in f] for begin, stop in zip([0, *ends], ends)]
        digest = hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest()
        rows.append((len(f[0]), len(f[1]), len(ends), len(own), digest, sum(totals[x] == highest[x[0]] for x in own), sum(totals[x] for x in own)))
    return rows


def test_equals_all_pairs(spark, make_documents, files):
    rng = np.random.default_rng(3)
    parts = ["the", "token", "izers", "Über", "naïve", "語学", "\U0001f600", "12.5", "don't", " ", "  ", "\n", "\n\n", "\t", "\r", "　", "<s>", "<|endoftext|>", "<0x41>", "xq", "-"]
    texts = ["".join(rng.choice(parts) + " " * int(rng.integers(2)) for _ in range(rng.integers(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "   ", "\n", "a", "a", "a", "a▁b c", "\0", "x" * 3000, "the cat " * 400]
    rows = align_rows(make_documents(list(enumerate(texts))).withColumnRenamed("lang", "n_a"), files)
    assert rows == {i: row for i, row in enumerate(brute_force(texts, files))}


def test_empty_table(spark, make_documents, files):
    assert align_rows(make_documents([]), files) == {}
    assert align_rows(make_documents([(None, None), (None, "")]), files) == {None: (0, 0, 0, 0, "", 0, 0)}


def align_rows(documents, files):
    return {r["doc_id"]: tuple(r)[1:] for r in align_tokenizers(documents, *files, chunk_bytes=300).collect()}
