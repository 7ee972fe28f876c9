"""Vectorised word splitting and hashing over the byte buffers of Arrow text columns.

Texts stay in the UTF-8 buffer that Spark hands to a Python task; words are found and hashed
with NumPy on whole buffers, so no Python string is made for a word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in runs of whole documents of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 4 << 20
#: Words longer than this are hashed one by one.
LONG_WORD = 256

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(characters: str) -> np.ndarray:
    """Marks of the 256 byte values: the ASCII ``characters`` given and every byte of a non-ASCII character."""
    marks = np.zeros(256, dtype=bool)
    marks[[ord(c) for c in characters]] = True
    marks[128:] = True
    return marks


#: Every byte but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = byte_class("".join(chr(c) for c in range(128) if c != 32 and not 9 <= c <= 13))
#: Digits, lower-case letters and everything outside ASCII.
ALPHANUMERIC = byte_class("0123456789abcdefghijklmnopqrstuvwxyz")


@dataclass
class Texts:
    """A run of documents: their bytes with A-Z lower-cased, and where each document starts (one more entry ends the last)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array, lower: bool = True, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split a text column into runs of whole documents; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + chunk_bytes, side="right")) - 1)
        part = data[offsets[begin]:offsets[end]]
        yield Texts(begin, _LOWER[part] if lower else part, offsets[begin:end + 1] - offsets[begin])
        begin = end


def word_bounds(texts: Texts, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run of ``allowed`` bytes within a document, and each document's first word number."""
    inside = allowed[texts.data]
    n = len(inside)
    edge = np.zeros(n + 1, dtype=bool)
    edge[texts.offsets] = True
    before = np.empty(n, dtype=bool)
    after = np.empty(n, dtype=bool)
    if n:
        before[0], before[1:] = False, inside[:-1]
        after[-1], after[:-1] = False, inside[1:]
    starts = np.flatnonzero(inside & (edge[:n] | ~before))
    ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    return starts, ends, np.searchsorted(starts, texts.offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, read eight at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), shape=(len(data) + 1,), strides=(1,))
    lengths = ends - starts
    hashes = mix((eights[starts] & _MASKS[np.minimum(lengths, 8)]) ^ (lengths.astype(np.uint64) * _ODD[0]))
    rest, done = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD)), 8
    while len(rest):
        piece = eights[starts[rest] + done] & _MASKS[np.minimum(lengths[rest] - done, 8)]
        hashes[rest] = mix(hashes[rest] * _ODD[1] + piece)
        done += 8
        rest = rest[lengths[rest] > done]
    for i in np.flatnonzero(lengths > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each ``size`` consecutive words, in order (up to eight words)."""
    n = max(len(hashes) - size + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * _ODD[k]
    return mix(total)
