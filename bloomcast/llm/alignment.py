"""Align the tokens of two tokenizers on every text and count which ids meet across the corpus."""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcast.llm.packing import pack_numbers, unpack_numbers
from bloomcast.llm.tables import read_corpus_table
from bloomcast.llm.words import chunks, mix
from bloomcast.runtime import cut_lineage, ship_package

#: Text that is counted in one go; its pairs leave the task as one set of runs.
CHUNK_BYTES = 4 << 20
#: Text whose pairs one merge task counts.
RADIX_BYTES = 256 << 20
#: Records that the merge reads from a run at a time.
BLOCK_RECORDS = 1 << 13

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_DOCUMENT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
_CHUNK = f"chunk bigint, documents array<struct<{_DOCUMENT}>>, records binary, runs array<binary>"
_TOTALS = "chunk bigint, radix int, totals binary"
_RESULT = f"{_DOCUMENT}, n_best bigint, count_sum bigint"


class TokenAligner:
    """Tokens of a text by a byte-level BPE tokenizer (A) and by a sentencepiece model (B), cut where both end.

    Neither joins text across a space that follows a non-space character, so a text is cut there
    and each distinct stretch is encoded and aligned once.
    """

    SPACE = "▁"
    STRETCH = re.compile(r"(?<=\S)(?= )")
    SPACED = re.compile(r"\s ")
    BATCH = 20_000

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every task has a core of its own
        self.a, self.b = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        vocabulary = self.a.get_vocab()
        self.a_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():  # written with one character for each byte
            self.a_bytes[number] = len(token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_tokens = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(self.SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.b_bytes = np.array([len(t) for t in self.b_tokens], dtype=np.int64)
        self.written = [f"{i}{sign}" for i in range(max(len(self.a_bytes), len(pieces))) for sign in ",|;"]
        self.by_stretch = not any(re.search(f"[^{self.SPACE}]{self.SPACE}", p) for p in pieces)

    def cut(self, text: str | None) -> list[str]:
        """Stretches of a space and ``text``; none for a null or empty text."""
        if not text:
            return []
        if not self.by_stretch:
            return [" " + text]
        if text[0] == " " or self.SPACED.search(text):
            return self.STRETCH.split(" " + text)
        return [" " + word for word in text.split(" ")]

    def align(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Counts of A tokens, B tokens, groups and links per stretch; all links in order; where each stretch's links end; its groups as text.

        A link is kept as B id << 32 | A id. A stretch that B does not give back byte for byte has the counts -1.
        """
        a_ids = [e.ids for i in range(0, len(stretches), self.BATCH) for e in self.a.encode_batch_fast(stretches[i:i + self.BATCH], add_special_tokens=False)]
        b_ids = self.b.encode([s[1:] for s in stretches], num_threads=1)  # puts the first space back, unless nothing follows it
        b_ids = [ids or [self.b.piece_to_id(self.SPACE)] for ids in b_ids]
        same = np.ones(len(stretches), dtype=bool)
        if b"".join(map(self.b_tokens.__getitem__, chain.from_iterable(b_ids))) != "".join(stretches).encode():
            same[:] = [b"".join(map(self.b_tokens.__getitem__, ids)) == s.encode() for ids, s in zip(b_ids, stretches)]
            a_ids, b_ids = ([x if ok else [] for x, ok in zip(ids, same)] for ids in (a_ids, b_ids))
        n_a, n_b = (np.array(list(map(len, ids)), dtype=np.int64) for ids in (a_ids, b_ids))
        a, b = (np.array(list(chain.from_iterable(ids)), dtype=np.int64) for ids in (a_ids, b_ids))
        # Every stretch has as many bytes in A as in B, so one axis holds them all. Between two
        # neighbouring token ends lies exactly one pair of overlapping tokens.
        a_ends, b_ends = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])
        ends = np.union1d(a_ends, b_ends)
        in_a, in_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        links = (b[in_b] << 32) | a[in_a]
        both = np.flatnonzero((a_ends[in_a] == ends) & (b_ends[in_b] == ends)) if len(ends) else np.zeros(0, np.int64)
        last_token = np.cumsum(n_a)  # tokens of A up to each stretch's end
        last_link = np.searchsorted(in_a, last_token)
        last_group = np.searchsorted(both, last_link)
        counts = np.stack([n_a, n_b, np.diff(last_group, prepend=0), np.diff(last_link, prepend=0)])
        counts[:, ~same] = -1

        # A group is written as its A ids, then its B ids; each id comes with the sign that follows it.
        group_a, group_b = np.searchsorted(ends[both], a_ends), np.searchsorted(ends[both], b_ends)
        part = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(part, kind="stable")
        last = np.diff(part[order], append=-1) != 0
        written = list(map(self.written.__getitem__, (3 * np.concatenate([a, b])[order] + np.where(last, 1 + part[order] % 2, 0)).tolist()))
        stops = (last_token + np.cumsum(n_b)).tolist()
        texts = ["".join(written[begin:end])[:-1] for begin, end in zip([0, *stops], stops)]
        return counts, links, last_link, texts


def _align_chunk(aligner: TokenAligner, texts: list[str | None], radixes: int) -> tuple[np.ndarray, list[str], bytes, list[bytes | None]]:
    """Counts and group digest of each text, and the chunk's records of (pair, document, links) with one run of pair counts per radix."""
    numbers: dict[str, int] = {}
    lengths, flat = np.zeros(len(texts), dtype=np.int64), []
    for i, text in enumerate(texts):
        stretches = aligner.cut(text)
        lengths[i] = len(stretches)
        flat.extend([numbers.setdefault(s, len(numbers)) for s in stretches])
    counts, links, last_link, groups = aligner.align(list(numbers))
    flat, document = np.array(flat, dtype=np.int64), np.repeat(np.arange(len(texts)), lengths)
    bad = np.zeros(len(texts), dtype=bool)
    bad[document[counts[0][flat] < 0]] = True
    ends = np.cumsum(lengths)
    digests = ["" if bad[i] or not lengths[i] else hashlib.sha256(";".join([groups[s] for s in flat[ends[i] - lengths[i]:ends[i]].tolist()]).encode()).hexdigest()
               for i in range(len(texts))]
    flat, document = flat[~bad[document]], document[~bad[document]]
    per_text = np.zeros((4, len(texts)), dtype=np.int64)
    for row, own in zip(per_text, counts):
        np.add.at(row, document, own[flat])

    # Pairs are numbered by radix, B id and A id. Every link becomes pair * documents + document, and equal ones are counted.
    pairs, of_link = np.unique(links, return_inverse=True)
    radix = (mix((pairs >> 32).astype(np.uint64)) % np.uint64(radixes)).astype(np.int64)
    order = np.argsort(radix, kind="stable")
    pairs, rank = pairs[order], np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    sizes = counts[3][flat]
    first = np.repeat(last_link[flat] - sizes - np.cumsum(sizes) + sizes, sizes)
    codes = np.sort(rank[of_link[first + np.arange(len(first))]] * len(texts) + np.repeat(document, sizes))
    heads = np.flatnonzero(np.diff(codes, prepend=-1))
    records = np.stack([codes[heads] // len(texts), codes[heads] % len(texts), np.diff(heads, append=len(codes))])
    totals = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(totals, records[0], records[2])
    packer, bounds = zstandard.ZstdCompressor(level=1), np.searchsorted(radix[order], np.arange(radixes + 1))
    runs = [packer.compress(np.stack([np.diff(pairs[i:j], prepend=0), totals[i:j]], axis=1).tobytes()) if j > i else None for i, j in zip(bounds[:-1], bounds[1:])]
    return per_text, digests, pack_numbers(np.diff(records, axis=1, prepend=0)), runs


def _write_runs(tokenizer_json: str, piece_model: bytes, radixes: int, chunk_bytes: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = TokenAligner(tokenizer_json, piece_model), TaskContext.get().partitionId() << 32
        kinds = pa.schema([("chunk", pa.int64()), ("documents", pa.list_(pa.struct(
            [("doc_id", pa.int64()), *[(name, pa.int64()) for name in _COUNTS], ("groups_sha256", pa.string())]))),
            ("records", pa.binary()), ("runs", pa.list_(pa.binary()))])
        for batch in batches:
            for part in chunks(batch["text"], lower=False, chunk_bytes=chunk_bytes):
                counts, digests, records, runs = _align_chunk(aligner, batch["text"].slice(part.first, len(part)).to_pylist(), radixes)
                documents = pa.StructArray.from_arrays([batch["doc_id"].slice(part.first, len(part)), *map(pa.array, counts), pa.array(digests, pa.string())],
                                                       fields=list(kinds.field("documents").type.value_type))
                yield pa.record_batch([pa.array([chunk]), pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), documents),
                                       pa.array([records], pa.binary()), pa.array([runs], pa.list_(pa.binary()))], schema=kinds)
                chunk += 1

    return align


def _sides(run: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pairs and counts of each B id of a run in turn, read a block at a time."""
    key, pairs, counts = 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
    with zstandard.ZstdDecompressor().stream_reader(run) as stream:
        while True:
            block = np.frombuffer(stream.read(16 * BLOCK_RECORDS), dtype=np.int64).reshape(-1, 2)
            if len(block):
                pairs, counts = np.concatenate([pairs, key + np.cumsum(block[:, 0])]), np.concatenate([counts, block[:, 1]])
                key = pairs[-1]
            sides = pairs >> 32
            edges = np.concatenate([[0], np.flatnonzero(np.diff(sides)) + 1, [len(pairs)]]) if len(pairs) else np.zeros(1, np.int64)
            complete = edges if not len(block) else edges[:-1]  # the last id may go on in the next block
            for begin, end in zip(complete[:-1].tolist(), complete[1:].tolist()):
                yield int(sides[begin]), pairs[begin:end], counts[begin:end]
            if not len(block):
                return
            pairs, counts = pairs[complete[-1]:], counts[complete[-1]:]


def _merge_runs(table: pa.Table) -> pa.Table:
    """Merge the runs of a radix by B id and hand each run its pairs' totals, doubled, plus one where the total is the B id's highest."""
    readers, back = [_sides(run.as_py()) for run in table["run"]], [[] for _ in range(len(table))]
    heap = [(*next(reader), i) for i, reader in enumerate(readers)]
    heap = [(side, i, pairs, counts) for side, pairs, counts, i in heap]
    heapq.heapify(heap)
    while heap:
        side, found = heap[0][0], []
        while heap and heap[0][0] == side:
            _, i, pairs, counts = heap[0]
            found.append((i, pairs, counts))
            following = next(readers[i], None)
            if following:
                heapq.heapreplace(heap, (following[0], i, *following[1:]))
            else:
                heapq.heappop(heap)
        _, place = np.unique(np.concatenate([pairs for _, pairs, _ in found]), return_inverse=True)
        totals = np.zeros(place.max() + 1, dtype=np.int64)
        np.add.at(totals, place, np.concatenate([counts for _, _, counts in found]))
        marked = (2 * totals + (totals == totals.max()))[place]
        begin = 0
        for i, pairs, _ in found:
            back[i].append(marked[begin:begin + len(pairs)])
            begin += len(pairs)
    return pa.table({"chunk": table["chunk"], "radix": table["radix"].cast(pa.int32()), "totals": pa.array([pack_numbers(np.concatenate(b)) for b in back], pa.binary())})


def _contribute(chunk: pa.Table, totals: pa.Table) -> pa.Table:
    """The documents of a chunk with what their pairs' corpus-wide totals add up to."""
    documents = chunk["documents"].combine_chunks().flatten()
    pair, document, links = np.cumsum(unpack_numbers(chunk["records"][0].as_py()).reshape(3, -1), axis=1)
    ordered = totals.sort_by("radix")["totals"]
    marked = np.concatenate([unpack_numbers(t.as_py()) for t in ordered])[pair] if len(ordered) else np.zeros(0, np.int64)
    n_best, count_sum = np.zeros((2, len(documents)), dtype=np.int64)
    np.add.at(n_best, document, links * (marked & 1))
    np.add.at(count_sum, document, links * (marked >> 1))
    return pa.Table.from_arrays([*documents.flatten(), pa.array(n_best), pa.array(count_sum)], names=[*[f.name for f in documents.type], "n_best", "count_sum"])


def align_tokenizers(documents: DataFrame, tokenizer_file: str, piece_file: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """How two tokenizers cut the ``text`` of every row of ``documents`` (``doc_id``, ``text``), and how usual that is.

    Returns ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``, stretches between byte offsets where
    tokens of both end; ``n_links``, pairs of overlapping tokens; ``groups_sha256`` over the groups' ids;
    ``n_best``, links whose ids meet as often as the B id meets any A id in the corpus; and ``count_sum``,
    over all links how often their ids meet in the corpus.

    1. Tasks align chunks of text. The chunk's (pair, document) records stay in a table in the shared
       folder, and its pair counts become compressed runs, one per radix of the B id, so a pair crosses
       the network once per chunk and not once per document.
    2. A task merges the runs of a radix through a heap ordered by B id. It holds one B id at a time, knows
       that id's highest count, and hands every run the totals of its pairs.
    3. The totals go back to the chunk's documents.

    A null or empty text, and one that a tokenizer does not give back byte for byte, has no tokens: zeros
    and an empty digest. Repeated rows count and appear once each; other columns are not read. An empty
    table gives an empty result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    with open(piece_file, "rb") as f:
        piece_model = f.read()
    source = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    radixes = max(spark.sparkContext.defaultParallelism, -(-size // RADIX_BYTES))
    aligned = cut_lineage(source.mapInArrow(_write_runs(tokenizer_json, piece_model, radixes, chunk_bytes), _CHUNK))
    runs = aligned.select("chunk", F.posexplode("runs").alias("radix", "run")).where("run is not null")
    totals = runs.groupBy("radix").applyInArrow(_merge_runs, _TOTALS)
    return aligned.select("chunk", "documents", "records").groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(_contribute, _RESULT)


def document_alignment(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token alignment of the ``documents`` table; the tokenizers lie in the folder that ``TOKENIZER_DIR`` names unless one is given."""
    tokenizers = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_corpus_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                            os.path.join(tokenizers, "piece_bpe_32k.model"))
