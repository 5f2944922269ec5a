"""The trie of conversation beginnings against a dictionary of all beginnings."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from clickguard.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def expected(chats: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for conv in sorted(chats):
        for depth in range(len(chats[conv]) + 1):
            members[tuple(chats[conv][:depth])].append(conv)
    rows = set()
    for start, own in members.items():
        below = [p for p in members if p[: len(start)] == start]
        parents = {p[:-1] for p in members if p}
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in own if len(chats[c]) == len(start))
        rows.add((
            own[0], len(start), members[start[:-1]][0] if start else None, len(own), sum(p[:-1] == start and p != () for p in members),
            sum(p not in parents for p in below), saved, sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("counters", [2, 1 << 16])
def test_nodes_equal_a_dictionary_of_beginnings(spark, monkeypatch, counters):
    """With two counters the sketch proves nothing, with many it proves nearly all; the nodes are the same."""
    monkeypatch.setattr(prefix_trie, "MIN_COUNTERS", counters)
    monkeypatch.setattr(prefix_trie, "MAX_COUNTERS", counters)
    monkeypatch.setattr(prefix_trie, "CHUNK_IDS", 3)
    rng = random.Random(7)
    # Made up: short chats from few different turns, so that beginnings, whole chats and ends repeat.
    chats = {c: [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "long " * 40])) for _ in range(rng.randrange(6))] for c in range(60)}
    chats |= {c: [("user", "same"), ("assistant", f"own {c % 40}")] for c in range(60, 120)}
    turns = spark.createDataFrame([(c, n, *turn) for c, chat in chats.items() for n, turn in enumerate(chat)], TURNS).repartition(3)
    names = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns, names).collect()} == expected(chats)


def test_odd_rows(spark):
    """Nulls are empty, a null turn comes first, repeated rows count, rows without a conversation don't."""
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "b"), (None, 1, "user", "x"), (2, 1, "", "")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], f"{TURNS}, depth int")
    chats = {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]}
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns).collect()} == expected(chats)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    (root,) = prefix_trie.prefix_trie(turns.limit(0), turns.where("conv_id = 2").select("conv_id")).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves) == (2, 0, 1, 1)
