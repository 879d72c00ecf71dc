"""Topline and generation labelling: worked cases and brute-force comparisons."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from arbor.operators import upline as walks
from arbor.operators.labels import (assign_generations, assign_toplines, generation_count,
                                    generation_counts)
from arbor.operators.subtree import cycle_members, descendant_totals, downline_values
from arbor.operators.upline import upline

EDGE_SCHEMA = T.StructType([T.StructField("campaign", T.LongType()),
                            T.StructField("id", T.LongType()),
                            T.StructField("sponsor_id", T.LongType())])

# (id, sponsor_id, topline, generation, official generation) per campaign.
READ_ME_TREE = [  # 201901: A > B, C; B > D; D > E; C > F
    (1001, None, 1001, 1, 1), (1002, 1001, 1001, 2, 2), (1003, 1001, 1001, 2, 2),
    (1004, 1002, 1001, 3, 3), (1005, 1004, 1001, 4, 4), (1006, 1003, 1001, 3, 3)]
ROOTS_AND_ORPHANS = [  # 201902
    (1, None, 1, 1, 0), (21, 1, 21, 1, 1), (7, None, 7, 1, 1), (500, None, 500, 1, 1),
    (601, 0, 601, 1, 1), (602, 21, 602, 1, 1), (603, 7, 603, 1, 2), (604, 500, 604, 1, 2),
    (605, 300, 605, 1, None), (606, 605, 605, 2, None), (607, 603, 603, 2, 3),
    (608, 1001, None, None, None), (609, 608, None, None, None),
    (610, 611, None, None, None), (611, 610, None, None, None), (612, 612, None, None, None)]
HOUSE_IN_BRANCH = [  # 201903
    (700, None, 700, 1, 1), (8, 700, 700, 2, 2), (701, 8, 700, 3, 3), (702, 701, 700, 4, 4)]
FIXTURES = {201901: READ_ME_TREE, 201902: ROOTS_AND_ORPHANS, 201903: HOUSE_IN_BRANCH}


def edges(spark, rows):
    return spark.createDataFrame(rows, EDGE_SCHEMA)


def fixture_edges(spark):
    return edges(spark, [(c, i, s) for c, rows in FIXTURES.items() for i, s, *_ in rows])


def test_toplines_on_worked_cases(spark):
    got = {(r.campaign, r.id): (r.topline_id, r.generation)
           for r in assign_toplines(fixture_edges(spark)).collect()}
    want = {(c, i): (t, g) for c, rows in FIXTURES.items() for i, _, t, g, _ in rows}
    assert got == want


def test_generations_on_worked_cases(spark):
    got = {(r.campaign, r.id): r.generation
           for r in assign_generations(fixture_edges(spark)).collect()}
    want = {(c, i): o for c, rows in FIXTURES.items() for i, _, _, _, o in rows}
    assert got == want


def test_cycle_through_seed_fails(spark):
    with pytest.raises(Exception, match="sponsor cycle through seed"):
        assign_toplines(edges(spark, [(201904, 800, 9), (201904, 9, 800)])).collect()


def test_cycle_through_seed_leaves_official_generations_null(spark):
    got = assign_generations(edges(spark, [(201904, 800, 9), (201904, 9, 800)])).collect()
    assert sorted((r.id, r.generation) for r in got) == [(9, None), (800, None)]


@pytest.mark.parametrize("rows", [[(201906, 900, None), (201906, 900, 901)],
                                  [(201906, None, 900)]])
def test_repeated_or_null_member_key_fails(spark, rows):
    with pytest.raises(Exception, match="member key is null or repeated"):
        assign_toplines(edges(spark, rows)).collect()
    with pytest.raises(Exception, match="member key is null or repeated"):
        assign_generations(edges(spark, rows)).collect()


def test_empty_input_keeps_schema(spark):
    empty = edges(spark, [])
    labels = assign_toplines(empty)
    assert labels.columns == ["campaign", "id", "sponsor_id", "topline_id", "generation"]
    assert labels.count() == 0
    assert generation_count(labels, 201901, 1).collect()[0].members == 0


def test_long_chain(spark):
    chain = [(201905, 1000, None)] + [(201905, 1000 + k, 1000 + k - 1) for k in range(1, 150)]
    got = {r.id: r.generation for r in assign_toplines(edges(spark, chain)).collect()}
    assert got == {1000 + k: k + 1 for k in range(150)}


def test_generation_counts_add_up(spark):
    labels = assign_toplines(fixture_edges(spark))
    counts = {(r.campaign, r.generation): r.members for r in generation_counts(labels).collect()}
    assert counts[(201901, 2)] == 2 and counts[(201901, 4)] == 1
    assert generation_count(labels, 201901, 5).collect()[0].members == 0
    labelled = labels.where("generation is not null").count()
    assert sum(counts.values()) == labelled


# ---------------------------------------------------------------- brute force

def brute_upline(sponsor: dict[int, int | None], x: int) -> list[int]:
    chain, cur = [], sponsor[x]
    while cur is not None and cur in sponsor and cur != x and cur not in chain:
        chain.append(cur)
        cur = sponsor[cur]
    return chain


def brute_toplines(sponsor: dict[int, int | None], house: int = 500):
    children = defaultdict(list)
    for i, s in sponsor.items():
        children[s].append(i)
    best: dict[int, tuple[int, int]] = {}
    for seed in [i for i, s in sponsor.items() if i > house and (s is None or s <= house)]:
        stack, visited = [(seed, 1)], set()
        while stack:
            node, g = stack.pop()
            if node in visited:
                raise ValueError("cycle")
            visited.add(node)
            if node not in best or g > best[node][1]:
                best[node] = (seed, g)
            stack.extend((c, g + 1) for c in children[node])
    out = {}
    for i, s in sponsor.items():
        if i in best:
            out[i] = best[i]
        elif s is None or s <= house:
            out[i] = (i, 1)
        else:
            out[i] = (None, None)
    return out


def brute_generations(sponsor: dict[int, int | None]):
    gen: dict[int, int] = {}
    for i in sponsor:
        if i in (1, 21):
            gen[i] = 0
    for i, s in sponsor.items():
        if (s is None and i not in (1, 21)) or s in (0, 1, 21):
            gen[i] = 1
    g = 1
    while any(v == g for v in gen.values()):
        level = {i for i, v in gen.items() if v == g}
        for i, s in sponsor.items():
            if i not in gen and s in level:
                gen[i] = g + 1
        g += 1
    return {i: gen.get(i) for i in sponsor}


def random_forest(rng: random.Random, size: int) -> dict[int, int | None]:
    """A made-up sponsor table mixing house ids, members, orphans and loops."""
    ids = rng.sample([1, 7, 21, 300, 500] + list(range(501, 540)), size)
    pool = ids + [None, None, 0, 1, 21, 999]
    return {i: rng.choice(pool) for i in ids}


forests = st.lists(st.integers(min_value=0, max_value=10**6), min_size=6, max_size=6)


@settings(max_examples=4, deadline=None)
@given(forests)
def test_walk_matches_brute_force(spark, seeds):
    campaigns = {}
    for n, seed in enumerate(seeds):
        rng = random.Random(seed)
        campaigns[202000 + n] = random_forest(rng, rng.randint(3, 30))
    rows = [(c, i, s) for c, sp in campaigns.items() for i, s in sp.items()]
    df = edges(spark, rows)
    walk = upline(df).collect()
    for r in walk:
        assert list(r.up) == brute_upline(campaigns[r.campaign], r.id)

    gens = {(r.campaign, r.id): r.generation for r in assign_generations(df).collect()}
    for c, sp in campaigns.items():
        assert {i: gens[(c, i)] for i in sp} == brute_generations(sp)

    safe = {}
    for c, sp in campaigns.items():
        try:
            safe[c] = brute_toplines(sp)
        except ValueError:
            continue
    labels = assign_toplines(edges(spark, [x for x in rows if x[0] in safe])).collect()
    assert {(r.campaign, r.id): (r.topline_id, r.generation) for r in labels} == {
        (c, i): v for c, lab in safe.items() for i, v in lab.items()}

    desc = {(r.campaign, r.id): r.descendants
            for r in descendant_totals(upline(df)).collect()}
    for c, sp in campaigns.items():
        for x in sp:
            expected = sum(1 for y in sp if y != x and x in brute_upline(sp, y))
            assert desc.get((c, x), 0) == expected

    loops = {(r.campaign, r.id): (r.cycle_id, r.cycle_length)
             for r in cycle_members(upline(df)).collect()}
    for c, sp in campaigns.items():
        for x in sp:
            up = brute_upline(sp, x)
            on_cycle = sp[x] == x or (up and sp[up[-1]] == x)
            if on_cycle:
                assert loops[(c, x)] == (min([x] + up), len(up) + 1)
            else:
                assert (c, x) not in loops


def test_hot_sponsors_and_depth_together(spark):
    # one member and one house account each sponsor thousands of recruits
    rows = [(202101, 1000, None), (202101, 1, None)]
    rows += [(202101, 2000 + k, 1000) for k in range(3000)]
    rows += [(202101, 6000 + k, 1) for k in range(3000)]
    rows += [(202101, 9000 + k, 9000 + k - 1 if k else 2000) for k in range(40)]
    df = edges(spark, rows)
    labels = {r.id: (r.topline_id, r.generation) for r in assign_toplines(df).collect()}
    assert labels[2999] == (1000, 2)
    assert labels[6001] == (6001, 1)
    assert labels[9039] == (1000, 42)
    sizes = {r.id: r.descendants for r in descendant_totals(upline(df)).collect()}
    assert sizes[1000] == 3040 and sizes[1] == 3000 and sizes[2000] == 40


def test_only_members_with_recruits_are_walked(spark, monkeypatch):
    advanced = []
    monkeypatch.setattr(walks, "join_next", lambda pending, *rest, real=walks.join_next: advanced.append(pending.count()) or real(pending, *rest))
    # A line of four members, the last of whom has twenty recruits of their own.
    rows = [(1, 1001, None), (1, 1002, 1001), (1, 1003, 1002), (1, 1004, 1003), *((1, n, 1004) for n in range(2000, 2020))]
    labels = assign_toplines(spark.createDataFrame(rows, "campaign bigint, id bigint, sponsor_id bigint"))
    assert {(r.topline_id, r.generation) for r in labels.where("id >= 2000").collect()} == {(1001, 5)}
    assert advanced[0] == 3 and advanced.count(20) == 1


def test_downline_values_on_trees_and_loops(spark):
    # 1 leads 2, which leads 3 and 4; 5 and 6 sponsor each other, 7 hangs below 6; 8 sponsors itself.
    rows = [(1, None), (2, 1), (3, 2), (4, 2), (5, 6), (6, 5), (7, 6), (8, 8)]
    members = spark.createDataFrame([(9, i, s) for i, s in rows], "campaign bigint, id bigint, sponsor_id bigint").selectExpr(
        "*", "CAST(pow(10, id) AS DECIMAL(28, 2)) AS own")
    below = {r.id: int(r.below) for r in downline_values(members, "own").collect()}
    assert below == {1: 11100, 2: 11000, 5: 10**6 + 10**7, 6: 10**5 + 10**7, 8: 0}


def test_labels_read_as_many_tables_however_deep_the_chains(spark):
    def scans(depth: int) -> int:
        rows = [(1, 1000 + n, 999 + n if n else None) for n in range(depth)]
        labels = assign_toplines(edges(spark, rows))
        assert labels.where("topline_id = 1000 AND generation = id - 999").count() == depth
        return labels._jdf.queryExecution().executedPlan().toString().count("FileScan")
    assert scans(40) == scans(4)


def test_carried_columns_stay_with_their_members(spark):
    # 1001 leads 1002, which leads 1003; three sponsor each other in a ring, with 2004 below it; 3000 has no sponsor's row.
    sponsors = {1001: None, 1002: 1001, 1003: 1002, 2001: 2002, 2002: 2003, 2003: 2001, 2004: 2001, 3000: 2999}
    members = spark.createDataFrame([(7, i, s, f"m{i}") for i, s in sponsors.items()], "campaign long, id long, sponsor_id long, name string")
    got = {r.id: (r.topline_id, r.generation, r.name) for r in assign_toplines(members, carry=("name",)).collect()}
    tops = {1001: (1001, 1), 1002: (1001, 2), 1003: (1001, 3)}
    assert got == {i: (*tops.get(i, (None, None)), f"m{i}") for i in sponsors}
