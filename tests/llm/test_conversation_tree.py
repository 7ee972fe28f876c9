"""The tree over conversations equals one that lists every beginning of every conversation."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from bloomcast.llm.conversation_tree import conversation_tree

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def brute_force(conversations):
    """Expected rows from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
                  sum(not any(len(m) > len(n) and m[:len(n)] == n for m in below) for n in below),
                  sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_equals_list_of_beginnings(spark):
    rng = np.random.default_rng(5)
    # Made-up turns: few distinct ones, so that beginnings are shared.
    conversations = {int(i): [(str(rng.choice(["user", "assistant", ""])), str(rng.choice(["hé", "yes", "", "no, 2"]))) for _ in range(rng.integers(6))]
                     for i in rng.choice(10**6, 150, replace=False)}
    conversations |= {5 * 10**6 + i: [("user", "same"), ("assistant", "reply")] for i in range(40)}
    conversations[7 * 10**6] = [("user", f"turn {i}") for i in range(300)]
    rows = [(c, t or None, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "belongs nowhere", "x")], TURNS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = [tuple(r) for r in conversation_tree(table.repartition(5), ids, shard_conversations=7).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(conversations)


def test_repeated_rows_and_empty_table(spark):
    table = spark.createDataFrame([(1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (2, 0, "user", "a", "")], TURNS)
    assert {tuple(r) for r in conversation_tree(table).collect()} == brute_force({1: [("user", "a")] * 2, 2: [("user", "a")]})
    assert conversation_tree(table.limit(0)).count() == 0
