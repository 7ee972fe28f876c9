"""Merge conversations that begin alike into one tree of turns, and count what sharing their beginnings saves."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomcast.runtime import cut_lineage, ship_package

#: A shard ends with the conversation that brings it to so many conversations or turns.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 1 << 18

_NODE = ("shard bigint, number bigint, parent bigint, size bigint, depth bigint, node binary, "
         "first bigint, members bigint, bytes bigint, ended array<bigint>")
_SUMS = ("node binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint")
_NODE_TYPES = [pa.int64()] * 5 + [pa.binary()] + [pa.int64()] * 3 + [pa.list_(pa.int64())]


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """Nodes of the tree over some conversations (ascending ``ids``), each before those below it.

    A turn is its digest and the bytes of its text. The index holds, for every position and turn, the
    set of conversations with that turn there, as bits of a number. The children of a node are its own
    set cut with the index entries of its members' next turns; each cut takes all members of one child.
    """
    index, ended = defaultdict(int), defaultdict(int)
    for i, own in enumerate(turns):
        ended[len(own)] |= 1 << i
        for position, (digest, _) in enumerate(own):
            index[position, digest] |= 1 << i
    number, stack = 0, [((1 << len(ids)) - 1, 0, b"", -1, 0)] if ids else []
    while stack:
        members, depth, node, parent, size = stack.pop()
        ends = members & ended[depth]
        yield (number, parent, depth, node, ids[_lowest(members)], members.bit_count(), size, [ids[i] for i in _bits(ends)])
        rest = members ^ ends
        while rest:
            digest, text_bytes = turns[_lowest(rest)][depth]
            child = members & index[depth, digest]
            rest ^= child
            stack.append((child, depth + 1, hashlib.blake2b(node + digest, digest_size=16).digest(), number, text_bytes))
        number += 1


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    """Places of the set bits, in ascending order."""
    if bits:
        yield from np.flatnonzero(np.unpackbits(np.frombuffer(bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8), bitorder="little")).tolist()


def _build_shards(batches: Iterator[pa.RecordBatch], shard_conversations: int) -> Iterator[pa.RecordBatch]:
    """Cut a partition's conversations, which arrive in order, into shards and give each shard's nodes."""
    shard, ids, turns, held = TaskContext.get().partitionId() << 32, [], [], 0

    def flush() -> pa.RecordBatch:
        columns = [list(c) for c in zip(*shard_nodes(ids, turns))]
        sizes = [1] * len(columns[0])
        for number in range(len(sizes) - 1, 0, -1):
            sizes[columns[1][number]] += sizes[number]
        columns = [[shard] * len(sizes), columns[0], columns[1], sizes, *columns[2:]]
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, _NODE_TYPES)], names=[f.split()[0] for f in _NODE.split(", ")])

    for batch in batches:
        for conversation, digest, size in zip(*(batch[name].to_pylist() for name in ("conv_id", "digest", "bytes"))):
            if not ids or ids[-1] != conversation:
                if len(ids) >= shard_conversations or held >= SHARD_TURNS:
                    yield flush()
                    shard, ids, turns, held = shard + 1, [], [], 0
                ids.append(conversation)
                turns.append([])
            if digest is not None:
                turns[-1].append((digest, size))
                held += 1
    if ids:
        yield flush()


def _sum_below(shard: pa.Table) -> pa.Table:
    """What a shard adds to each of its nodes. A node counts in one shard only, the one with its smallest member."""
    shard = shard.sort_by("number")
    column = {name: shard[name].to_numpy() for name in ("number", "parent", "size", "bytes", "conv_id", "n_convs", "owner", "inner", "shard")}
    own, last, parent = column["owner"] == column["shard"], column["number"] + column["size"], column["parent"]

    def below(weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(np.where(own, weights, 0))])
        return sums[last] - sums[column["number"]]

    children = np.zeros(len(own), dtype=np.int64)
    np.add.at(children, parent[1:], own[1:])
    above = pa.array(column["conv_id"][np.maximum(parent, 0)], mask=parent < 0)
    return pa.table({"node": shard["node"], "conv_id": shard["conv_id"], "depth": shard["depth"], "parent_conv_id": above, "n_convs": shard["n_convs"],
                     "n_children": children, "n_leaves": below(~column["inner"].astype(bool)),
                     "saved_tokens": below((column["n_convs"] - 1) * column["bytes"])})


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of ended conversations, whose parts arrive in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, part in zip(batch["node"].to_pylist(), batch["ended"]):
            text = ",".join(map(str, part.as_py())).encode()
            if key == node:
                digest.update(b"," + text)
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(text)
        yield _digests(done)
    if digest:
        yield _digests([(node, digest.hexdigest())])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["node", "ends_sha256"])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """The tree of all beginnings of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a distinct sequence of first turns (role and text), from the root without turns. Per node:
    ``conv_id``, the smallest conversation that begins so; ``depth`` in turns; ``parent_conv_id``, null for
    the root; ``n_convs``; ``n_children``; ``n_leaves``, nodes without children from here down;
    ``saved_tokens``, the bytes of text that need not be read again from here down when each node is read
    once; ``ends_sha256`` over the ids of the conversations that end here, ascending and comma-joined.

    Ranges of conversations become shards, which tasks turn into trees by bit sets. Turns travel as
    digests, never as texts. Nodes of several shards meet by the digest of their sequence, one row per
    shard, so a beginning that most conversations share stays small. Sums over subtrees are taken inside
    the shards and added up. One conversation's digests have to fit into a task.

    Turns are ordered by ``turn`` (null first), equal ones by role and then by digest; repeated rows are turns of their own.
    A null role or text is an empty one. Rows without ``conv_id`` belong to no conversation. ``conversations``
    may name further ids (``conv_id``) that have no turns and end at the root. Without any, the result is empty.
    """
    ship_package(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat_ws(":", F.octet_length(role).cast("string"), role, text)))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"),
                                                     digest.alias("digest"), F.octet_length(text).cast("bigint").alias("bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null"), allowMissingColumns=True)
    ordered = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    nodes = cut_lineage(ordered.select("conv_id", "digest", "bytes").mapInArrow(
        lambda batches: _build_shards(batches, shard_conversations), _NODE))

    totals = nodes.groupBy("node").agg(F.min("first").alias("conv_id"), F.sum("members").alias("n_convs"),
                                       F.max(F.col("size") > 1).alias("inner"), F.min_by("shard", "first").alias("owner"))
    sums = nodes.drop("ended", "first", "members").join(totals, "node").groupBy("shard").applyInArrow(_sum_below, _SUMS)
    merged = sums.groupBy("node", "conv_id", "depth", "parent_conv_id", "n_convs").agg(
        *[F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")])
    ended = nodes.where(F.size("ended") > 0).select("node", "shard", "ended").repartition("node").sortWithinPartitions("node", "shard")
    digests = ended.select("node", "ended").mapInArrow(_digest_ends, "node binary, ends_sha256 string")
    return merged.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
