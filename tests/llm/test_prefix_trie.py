"""The conversation trie against one built node by node in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from paylens.llm.prefix_trie import conversation_trie


def plain_trie(conversations):
    """``conversations`` maps each id to its list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        has_child = {n[:-1] for n in members if n}
        rows.add((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(n[:-1] == node and n != () for n in members),
            sum(n not in has_child for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        ))
    return rows


def test_trie_equals_one_built_node_by_node(spark):
    # The turns are made up for the test.
    rng = random.Random(3)
    texts = ["", "hé", "hello", "yes", "no"]
    conversations = {c: [("user" if i % 2 else "assistant", rng.choice(texts[: 2 + i])) for i in range(rng.randrange(6))] for c in range(-30, 90)}
    conversations |= {c: [("user", "hi"), ("assistant", "held by a third")] for c in range(9000, 9060)}
    conversations[500] = [("user", "long " * 9000)] + [("user", "on")] * 300
    rows = [(c, i or None, role or None, text or None, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(turns, ids).collect()
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == plain_trie(conversations)


def test_repeated_and_missing_values_have_a_place(spark):
    rows = [(1, 1, "user", "b"), (1, 1, "user", "a"), (1, None, "user", "first"), (1, 1, "user", "a"), (2, 5, "user", "first"), (None, 1, "user", "no conversation")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plain = {1: [("user", t) for t in ("first", "a", "a", "b")], 2: [("user", "first")]}
    assert {tuple(r) for r in conversation_trie(turns).collect()} == plain_trie(plain)
    assert conversation_trie(turns.limit(0)).count() == 0
    silent = conversation_trie(turns.limit(0), spark.range(3).select(F.col("id").alias("conv_id"))).collect()
    assert {tuple(r) for r in silent} == plain_trie({0: [], 1: [], 2: []})
