"""The trie of conversation beginnings against a plain version."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from arbor.llm import prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string, n_convs string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(y[:len(x)] == x and len(y) > len(x) for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                  saved, sha256(ends.encode()).hexdigest()))
    return rows


def found(turns, members=None):
    return {tuple(r) for r in prefix_trie.prefix_trie(turns, members).collect()}


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    # Made-up turns; a third of the conversations are equal, another third begins alike.
    draw = random.Random(1)
    out = {n: [("user", "hello é"), ("assistant", "")] for n in range(0, 120, 3)}
    out |= {n: [("user", "hello é")] + [(draw.choice("ab"), draw.choice("xyz") * 3) for _ in range(draw.randint(0, 5))] for n in range(1, 120, 3)}
    out |= {n: [(draw.choice("ab"), draw.choice("xy")) for _ in range(draw.randint(0, 4))] for n in range(2, 120, 3)}
    out[500] = [("user", str(n)) for n in range(150)]
    out[501] = out[500][:90] + [("user", "another end")]
    return out


@pytest.mark.parametrize("parts", ["1", "3", "40"])
def test_nodes_equal_a_plain_trie(spark, conversations, parts, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_ROW", 7)
    rows = [(c, t, *turn, "x") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert found(spark.createDataFrame(rows, TURNS), members) == plain_trie(conversations)
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)


def test_odd_conversations(spark):
    rows = [(1, 1, "a", "second", "x"), (1, None, None, None, "x"), (2, 0, "", "", "x"), (2, 0, "", "", "x")]
    turns = spark.createDataFrame(rows, TURNS)
    assert found(turns) == plain_trie({1: [("", ""), ("a", "second")], 2: [("", ""), ("", "")]})
    assert found(turns.limit(0)) == set()
    assert found(turns.limit(0), turns.select("conv_id")) == plain_trie({1: [], 2: []})
