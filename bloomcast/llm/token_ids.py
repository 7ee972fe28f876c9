"""Tokenise a corpus and store its ids in word-aligned packed blocks (Simple-8b)."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomcast.llm.tables import read_corpus_table
from bloomcast.runtime import scratch_path, ship_package

#: Values in a 64-bit word and bits of each, by selector. Selector 0 is a run of zeros; selector 1 is an
#: escape, and the next word then holds one whole 64-bit value.
COUNTS = np.array([240, 1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 1
#: A block ends with the document that brings it to so many ids.
BLOCK_IDS = 1 << 17
#: Document bytes that one range partition should hold.
PARTITION_BYTES = 64 << 20

_BLOCKS = ("shard int, block int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
           "escapes array<int>, words binary")
_DOCUMENTS = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids_crc32 bigint"


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit words that hold unsigned ``values`` in order, each as many as fit, and the places of the escape words."""
    values = values.astype(np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    chosen = np.full(n, ESCAPE, dtype=np.uint8)
    widths = np.zeros(n + COUNTS[0], dtype=np.uint8)
    widths[:n] = np.frexp(values.astype(np.float64))[1]  # bits of each value
    widest, reach = widths[:n].copy(), 1  # most bits among the next ``reach`` values
    for selector in [*range(15, 1, -1), 0]:  # from few wide values to many narrow ones
        for reach in range(reach, COUNTS[selector]):
            np.maximum(widest, widths[reach:reach + n], out=widest)
        reach = COUNTS[selector]
        fits = widest <= BITS[selector]
        if not fits.any():  # then nothing narrower fits either
            break
        chosen[fits] = selector
    # The first value of every word: each round doubles the heads known and the words that ``jump`` leaps over.
    jump = np.append(np.minimum(np.arange(n) + COUNTS[chosen], n), n).astype(np.int32)
    heads = more = np.zeros(1, dtype=np.int32)
    while len(more):
        more = jump[heads]
        more = more[more < n]
        heads, jump = np.concatenate([heads, more]), jump[jump]
    selectors = chosen[heads]
    widths = 1 + (selectors == ESCAPE)
    at = np.cumsum(widths) - widths
    words = np.zeros(widths.sum(), dtype=np.uint64)
    words[at] = selectors
    padded = np.concatenate([values, np.zeros(COUNTS[0], dtype=np.uint64)])
    for selector in np.unique(selectors):
        own = selectors == selector
        places, first = at[own], heads[own]
        if selector == ESCAPE:
            words[places + 1] = values[first]
        elif selector:
            packed = words[places]
            for k in range(COUNTS[selector]):
                packed |= padded[first + k] << np.uint64(4 + k * BITS[selector])
            words[places] = packed
    return words, at[selectors == ESCAPE]


def unpack(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` stored; all words of a selector are decoded together."""
    whole = np.ones(len(words), dtype=bool)
    whole[np.asarray(escapes, dtype=np.int64) + 1] = False
    at = np.flatnonzero(whole)
    selectors = (words[at] & np.uint64(15)).astype(np.int64)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), dtype=np.uint64)
    for selector in np.unique(selectors):
        own = selectors == selector
        first = starts[own]
        if selector == ESCAPE:
            values[first] = words[at[own] + 1]
        elif selector:
            packed, mask = words[at[own]], np.uint64((1 << int(BITS[selector])) - 1)
            for k in range(COUNTS[selector]):
                values[first + k] = (packed >> np.uint64(4 + k * BITS[selector])) & mask
    return values[:n]


class PieceEncoder:
    """Ids of a text, looked up piece by piece.

    Byte-level tokenizers never join text across the start of a white-space run, so a text is
    cut there. The first ``REMEMBERED`` distinct pieces, which soon include all common ones, are
    encoded once; a text's other pieces are encoded together.
    """

    REMEMBERED, LONGEST = 400_000, 64
    SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():  # a token is written with one character for each byte
            self.token_bytes[number] = len(token)
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _encode_all(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece. Those from white space to a word's end are encoded as one text and told apart by their bytes."""
        joined = [piece for piece in pieces if piece[0] in " \n\t" and not piece[-1].isspace()]
        text = "".join(joined)
        ids, sizes = self._encode(text), list(map(len, joined if text.isascii() else map(str.encode, joined)))
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(sizes)) + 1
        content, found, begin = ids.tobytes(), {}, 0
        for piece, end in zip(joined, ends.tolist()):
            found[piece] = content[4 * begin:4 * end]
            begin = end
        for piece in pieces:
            if piece not in found:
                found[piece] = self._encode(piece).tobytes()
        return found

    def ids(self, text: str) -> np.ndarray:
        """Token ids of the whole text."""
        pieces, known = self.PIECE.findall(text), self.known
        new = set(pieces).difference(known)
        if new:
            known.update(self._encode_all(list(new)))
        ids = np.frombuffer(b"".join(map(known.__getitem__, pieces)), dtype="<u4")
        full = len(known) > self.REMEMBERED
        for piece in new if full else [piece for piece in new if len(piece) > self.LONGEST]:
            del known[piece]
        return ids


def _write_blocks(tokenizer_json: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = PieceEncoder(tokenizer_json), TaskContext.get().partitionId()
        block, start, held, doc_ids = 0, 0, [], []

        def flush() -> pa.RecordBatch:
            nonlocal block, start, held, doc_ids
            lengths = [len(ids) for ids in held]
            words, escapes = pack(np.concatenate(held))
            row = [shard, block, start, sum(lengths), doc_ids, lengths, escapes.tolist(), words.astype("<u8").tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            block, start, held, doc_ids = block + 1, start + sum(lengths), [], []
            return pa.record_batch([pa.array([x], kind) for x, kind in zip(row, kinds)],
                                   names=["shard", "block", "start", "n_ids", "doc_ids", "lengths", "escapes", "words"])

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                held.append(np.append(encoder.ids(text.as_py() or ""), np.uint32(end_id)))
                doc_ids.append(doc_id)
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield flush()
                    size = 0
        if held:
            yield flush()

    return encode


def write_token_ids(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Tokenise ``documents`` (``doc_id``, ``text``) and write their ids to ``path`` in ascending ``doc_id`` order.

    Every text is followed by ``end_id``; a null text is an empty one. Documents are range-partitioned
    by id, so each shard holds a contiguous range, and shards are numbered in order. A row is a block of
    whole documents: packed words, the documents' ids and lengths, the ids before the block in its shard,
    and where escapes lie. Blocks are Parquet rows, so Spark's commit covers tasks that are lost and run
    again. Rows with equal ids are ordered by text; null ids come first. No documents give an empty table.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(spark.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))
    ordered = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange(
        partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_write_blocks(tokenizer_json, end_id), _BLOCKS).write.parquet(path)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            block = {name: batch[name][row] for name in batch.schema.names}
            escapes, lengths = np.array(block["escapes"].as_py(), dtype=np.int64), np.array(block["lengths"].as_py(), dtype=np.int64)
            ids = unpack(np.frombuffer(block["words"].as_buffer(), dtype="<u8"), escapes, block["n_ids"].as_py()).astype("<u4")
            ends = np.cumsum(lengths)
            crcs = [zlib.crc32(ids[end - length:end]) for end, length in zip(ends, lengths)]
            yield pa.record_batch([block["doc_ids"].values, pa.array(np.full(len(ends), block["shard"].as_py(), np.int32)),
                                   pa.array(block["start"].as_py() + ends - lengths), pa.array(lengths), pa.array(crcs, pa.int64())],
                                  names=["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode the blocks under ``path``: per document its ``start`` in the whole corpus, ``n_tokens`` and the CRC-32 of its ids."""
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).select(  # one row per shard
        "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    return blocks.mapInArrow(_read_blocks, _DOCUMENTS).join(shards, "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")


def store_token_ids(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the ids of ``documents`` to a new folder under the checkpoint folder and read them back as an index."""
    path = scratch_path(documents.sparkSession, "token-ids")
    write_token_ids(documents, path, tokenizer_file)
    return token_index(documents.sparkSession, path)


def document_token_ids(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token index of the ``documents`` table; the tokenizer is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names unless given."""
    return store_token_ids(read_corpus_table(spark, folder, "documents"), tokenizer_file or default_tokenizer())


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
