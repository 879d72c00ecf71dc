"""Orphans' new sponsors against a plain climb, and replacing parts of stored tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from arbor.plans import payouts, recovery
from arbor.plans.common import roster
from arbor.plans.refresh import refresh_table_labels
from arbor.sources.storage import write_partitions

MEMBERS = "campaign bigint, id bigint, sponsor_id bigint"


def plain_climb(members: list[tuple[int, int, int | None]]) -> set[tuple]:
    sponsor = {(c, i): s for c, i, s in members}
    campaigns = sorted({c for c, _, _ in members}, reverse=True)
    out = set()
    for (c, i), s in sponsor.items():
        if s is None or s <= 500 or (c, s) in sponsor:
            continue
        at, left, steps, outcome, found = s, [], 0, None, None
        while outcome is None:
            left.append(at)
            earlier = next((k for k in campaigns if k < c and (k, at) in sponsor), None)
            if earlier is None:
                outcome = "none"
                break
            steps += 1
            found = sponsor[earlier, at]
            if found is None or found <= 500:
                outcome = "house"
            elif (c, found) in sponsor:
                above, seen = found, set()
                while above != i and (c, above) in sponsor and above not in seen:
                    seen.add(above)
                    above = sponsor[c, above]
                outcome = "none" if above == i else "member"
            elif found in left:
                outcome = "none"
            at = found
        out.add((c, i, s, found if outcome != "none" else None, outcome, steps))
    return out


def test_the_climb_ends_in_every_defined_way(spark):
    rows = [(1, 1001, 1002), (1, 1002, 1003), (1, 1003, None), (1, 1004, 1005), (1, 1005, 1004), (1, 1006, 7), (1, 1020, 1030),
            (2, 1002, 1010), (2, 1010, 1001), (2, 1001, None),
            (3, 1011, 1002), (3, 1001, None), (3, 1012, 1004), (3, 1013, 1006), (3, 1014, 9999), (3, 1015, 1003),
            (3, 1030, 1020), (3, 1031, 1030)]
    frame = spark.createDataFrame(rows, MEMBERS)
    want = plain_climb(rows)
    assert {o[4] for o in want} == {"house", "member", "none"} and (3, 1030, 1020, None, "none", 1) in want
    assert {tuple(r) for r in recovery.reattach(frame).collect()} == want
    assert recovery.reattach(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_orphans_of_the_tables(spark, data_root, folder):
    rows = [tuple(r) for r in roster(spark, f"{data_root}/{folder}").select("campaign", "id", "sponsor_id").collect()]
    assert {tuple(r) for r in recovery.orphan_reattachment(spark, f"{data_root}/{folder}").collect()} == plain_climb(rows)


def test_emptied_partitions_become_empty(spark, out_dir):
    rows = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "campaign bigint, id bigint")
    write_partitions(rows, out_dir)
    write_partitions(rows.where("campaign = 1").selectExpr("campaign", "id + 1 AS id"), out_dir, replaced=[1, 2, 4])
    assert sorted((r.campaign, r.id) for r in spark.read.parquet(out_dir).collect()) == [(1, 11), (3, 30)]


def test_labels_are_refreshed_inside_a_table(spark):
    rows = [(c, i, s, f"name {i}", 0, 0) for c in (1, 2, 3) for i, s in ((1001, None), (1002, 1001), (1003, 1003), (1004, 1003))]
    frame = spark.createDataFrame(rows, f"{MEMBERS}, account_name string, topline_id bigint, generation int")
    frame.write.partitionBy("campaign").format("parquet").mode("overwrite").saveAsTable("member_table")
    labels = {1001: (1001, 1), 1002: (1001, 2), 1003: (None, None), 1004: (None, None)}
    want = sorted((c, i, s, n, *(labels[i] if c == 2 else (0, 0))) for c, i, s, n, _, _ in rows)
    for _ in range(2):
        refresh_table_labels(spark, "MEMBER_Table", [2, 9])
        assert sorted(map(tuple, spark.table("member_table").select(frame.columns).collect()), key=lambda r: r[:2]) == want
    with pytest.raises(ValueError, match="no table"):
        refresh_table_labels(spark, "missing_table")
    assert not spark.catalog.tableExists("missing_table")


def test_a_failed_refresh_leaves_the_table_whole(spark):
    # The same member twice: labelling must fail.
    frame = spark.createDataFrame([(1, 1001, None, 0, 0), (1, 1001, 7, 0, 0), (2, 1002, None, 0, 0)], f"{MEMBERS}, topline_id bigint, generation int")
    frame.write.partitionBy("campaign").format("parquet").mode("overwrite").saveAsTable("repeated_members")
    with pytest.raises(PySparkException):
        refresh_table_labels(spark, "repeated_members")
    assert spark.table("repeated_members").where("topline_id = 0").count() == 3


def test_payout_lines_add_up_and_other_campaigns_stay(spark, small_dir, out_dir):
    first = payouts.commission_run(spark, small_dir, out_dir)
    every = {(r.campaign, r.id): r for r in first.collect()}
    lines = spark.read.parquet(f"{out_dir}/lines").groupBy("campaign", "id", "level").agg({"qv_dtc": "sum"}).collect()
    for campaign, earner, level, total in lines:
        if (campaign, earner) in every:
            assert every[campaign, earner][f"level{level}_qv_dtc"] == total
    chosen = max(c for c, _ in every)
    again = payouts.commission_run(spark, small_dir, out_dir, campaigns=[chosen], rates=(payouts.RATES[0],) * 3)
    after = {(r.campaign, r.id): r for r in again.collect()}
    assert after.keys() == every.keys()
    assert all(after[k] == every[k] for k in every if k[0] != chosen) and any(after[k].payout != every[k].payout for k in every)
