"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from arbor.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in TERM.findall(text or ""))


def plain_search(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    held = [(i, terms(t)) for i, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    n_docs, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(w for _, c in held for w in c)
    out = set()
    for query, text in queries:
        scored = []
        for (i, c), size in zip(held, sizes):
            norm = 100 - 50 + (50 * size * n_docs // total if total else 0)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * norm))
                        for w in terms(text) if w in c)
            scored += [(-score, i)] if score > 0 else []
        out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    draw = random.Random(2)
    vocabulary = [f"w{n}" for n in range(300)]
    weights = [1 / (n + 1) for n in range(300)]
    rows = [(n, " ".join(draw.choices(vocabulary, weights, k=draw.choice([1, 5, 40, 200])))) for n in range(3000)]
    rows += [(5000 + n, rows[n % 7][1]) for n in range(300)]  # copies, so scores tie
    return rows + [(9000, None), (9001, ""), (9002, "... !"), (9003, "É é w1_w2 W1"), (9004, "w5 " * 30_000)]


QUERIES = [(1, "w1 w2 w150 w299"), (2, "É W1, w1"), (3, None), (4, "nowhere"), (5, "w200"), (6, " ".join(f"w{n}" for n in range(300)))]


@pytest.mark.parametrize("bits, leaf", [(12, 256), (6, 4)])
def test_results_equal_scoring_everything(spark, texts, bits, leaf, monkeypatch):
    for name, value in (("SHARD_BITS", bits), ("SHARD_DOCS", 1 << bits), ("LEAF_DOCS", leaf), ("BLOCK_TERMS", 200)):
        monkeypatch.setattr(search, name, value)
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)
    queries = spark.createDataFrame(QUERIES, "item_id bigint, text string")
    assert {tuple(r) for r in search.search(docs, queries, k=20).collect()} == plain_search(texts, QUERIES, 20)


def test_range_maxima_bound_every_score():
    draw = np.random.default_rng(4)
    document, term = np.divmod(draw.choice(search.SHARD_DOCS * 9, 9000, replace=False), 9)
    impact = draw.integers(0, 50, 9000)
    shard = search.Shard(document, term, impact)
    for low, high in draw.integers(0, search.SHARD_DOCS, (200, 2)):
        low, high = min(low, high), max(low, high) + 1
        inside = (document >= low) & (document < high)
        most, top = shard.bound(*shard.ranges(np.arange(9), low, high))
        assert most == sum(impact[inside & (term == t)].max(initial=0) for t in range(9))
        assert not inside.any() or impact[inside & (document == top)].max() == impact[inside].max()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, rank int, score string")
    queries = spark.createDataFrame(QUERIES, "item_id bigint, text string")
    assert search.search(docs, queries).count() == 0
    full = spark.createDataFrame([(1, "w1", 0, "x"), (2, "w2", 0, "x")], docs.schema)
    assert [tuple(r) for r in search.search(full, queries.where("item_id = 1")).select("rank", "doc_id").collect()] == [(1, 1), (2, 2)]
    assert search.search(full, queries.limit(0)).count() == 0


def test_small_leaves_find_the_same_documents(monkeypatch):
    monkeypatch.setattr(search, "LEAF_DOCS", 3)
    draw = np.random.default_rng(5)
    document, term = np.divmod(draw.choice(search.SHARD_DOCS * 9, 20_000, replace=False), 9)
    impact = draw.integers(0, 20, 20_000) ** 3
    scores = np.bincount(document, impact * (term < 6), search.SHARD_DOCS).astype(int)
    best = sorted((-s, d) for d, s in enumerate(scores))[:30]
    found = search.Shard(document, term, impact).search(np.arange(6), 30, 1)
    assert sorted((-s, d) for s, d in found)[:30] == best and len(found) < search.SHARD_DOCS
