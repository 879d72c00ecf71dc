"""The n-gram join against comparing all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from arbor.llm import ngram_join


def shingle_set(text: str | None) -> frozenset[tuple[str, ...]]:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))) if w else frozenset()


def plain_groups(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    first: dict[frozenset, int] = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        first.setdefault(shingle_set(text) or frozenset([i]), i)
    group = {i: i for i in first.values()}

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for (a, i), (b, j) in combinations(first.items(), 2):
        both = len(a & b)
        if both and 100 * both >= 80 * (len(a) + len(b) - both):
            i, j = sorted((root(i), root(j)))
            group[j] = i
    return {i: (len(shingle_set(t)), root(first[shingle_set(t) or frozenset([i])])) for i, t in rows}


def found(frame) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.joined(frame).collect()}


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Families of edited copies of many sizes, short texts of common phrases, and odd rows."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdef", k=4))
    rows = []
    for family, (size, length) in enumerate([(2, 300), (9, 80), (40, 60), (90, 120), (150, 30), (60, 12)]):
        base = [word() for _ in range(length)]
        for n in range(size):
            rate = draw.choice([0, 0.01, 0.02, 0.04])
            rows.append((1000 * family + n, " ".join(word() if draw.random() < rate else w for w in base)))
    phrases = [" ".join(word() for _ in range(draw.randint(5, 9))) for _ in range(6)]
    rows += [(10_000 + n, " ".join(draw.choices(phrases, k=draw.randint(1, 7)))) for n in range(250)]
    passage = " ".join(word() for _ in range(60))
    rows += [(20_000 + n, f"{' '.join(word() for _ in range(draw.randint(5, 40)))} {passage}") for n in range(80)]
    rows += [(30_000, None), (30_001, ""), (30_002, " \n"), (30_003, "one"), (30_004, "ONE"), (30_005, "one two"),
             (30_006, " ".join(word() for _ in range(40_000))), (30_007, "É é"), (30_008, "é é")]
    return rows


def test_groups_match_all_pairs(spark, texts):
    frame = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)
    want = plain_groups(texts)
    assert len({g for _, g in want.values()}) > 100
    assert found(frame) == want


def test_empty_and_repeated_rows(spark):
    rows = [(1, "some words that stand here", 5, "x")] * 2 + [(3, "some words that stand here", 5, "x")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, n_shingles int, id string")
    assert found(frame) == {1: (1, 1), 3: (1, 1)}
    assert found(frame.limit(0)) == {}


def test_prefixes_hold_a_common_token_of_similar_sets():
    for size in range(1, 300):
        least = next(n for n in range(size + 1) if 100 * n >= 80 * size)
        assert ngram_join.prefix_length(size) == size - least + 1


def test_copies_are_left_out_across_runs(monkeypatch):
    monkeypatch.setattr(ngram_join, "PACKED", 1)
    texts = ["a b c d e f", "g h", None, "a b c d e f", "", "G  h", "i j k l m"]
    batches = [pa.RecordBatch.from_arrays([pa.array([t], pa.string())], names=["text"]) for t in texts]
    runs = list(ngram_join._distinct_sets(iter(batches)))
    assert [np.diff(at).tolist() for _, _, at in runs] == [[2], [1], [1]]
    monkeypatch.setattr(ngram_join, "REMEMBERED", 1)
    assert len(list(ngram_join._distinct_sets(iter(batches)))) == 5


def test_sketches_never_differ_in_more_bits_than_their_sets():
    draw = np.random.default_rng(3)
    tokens = draw.integers(0, 1 << 63, 3000).astype(np.uint64)
    sets = [tokens[:1030], tokens[60:1020], tokens[1000:2000], tokens[2000:2001]]
    bits, words = ngram_join.sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])]))
    assert words.tolist() == [32, 16, 16, 1]
    first, second, third, _ = np.split(bits, np.cumsum(words)[:-1])
    halved = first[:16] ^ first[16:]
    assert 0 < np.bitwise_count(halved ^ second).sum() <= 70
    assert 400 < np.bitwise_count(halved ^ third).sum() <= len(np.setxor1d(sets[0], sets[2]))


def test_texts_with_one_common_phrase_are_not_compared(spark, monkeypatch):
    """Pairs that share a rare phrase only are dropped before their sets are built."""
    draw = random.Random(5)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    phrases = [text(45) for _ in range(30)]
    rows = [(2 * n + k, f"{phrase} {text(150)}") for n, phrase in enumerate(phrases) for k in (0, 1)]
    rows += [(100, rows[0][1] + " more")]
    compared = []
    plain = ngram_join.similar_links

    def counted(stars, docs, id_col, text_col, percent, pairs):
        compared.append(pairs.count())
        return plain(stars, docs, id_col, text_col, percent, pairs)

    monkeypatch.setattr(ngram_join, "similar_links", counted)
    groups = found(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert compared == [1]
    assert groups == plain_groups(rows)
