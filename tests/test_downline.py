"""Downline expansion, the sales report and sibling ordering."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbor.operators.downline import downline, sibling_order_key
from arbor.operators.ranking import consecutive_positions
from arbor.plans.hierarchy import REPORT_ORDER, downline_sales

MEMBER_SCHEMA = T.StructType([
    T.StructField("campaign", T.LongType()), T.StructField("id", T.LongType()),
    T.StructField("sponsor_id", T.LongType()), T.StructField("account_key", T.LongType()),
    T.StructField("account_name", T.StringType()), T.StructField("qv", T.DecimalType(18, 2)),
    T.StructField("status", T.StringType())])
SALES_SCHEMA = T.StructType([
    T.StructField("account_key", T.LongType()), T.StructField("yyyycc", T.LongType()),
    T.StructField("qv_dtc", T.DecimalType(18, 2))])

# The read-me tree plus G under E; C has no name.
TREE = [(1001, None, "A"), (1002, 1001, "B"), (1003, 1001, None), (1004, 1002, "D"),
        (1005, 1004, "E"), (1006, 1003, "F"), (1007, 1005, "G")]


def members(spark, campaign=201901, rows=TREE):
    return spark.createDataFrame(
        [(campaign, i, s, i + 5000, n, None, "ACTIVE") for i, s, n in rows], MEMBER_SCHEMA)


def test_sales_report_rows_and_order(spark):
    from decimal import Decimal
    # every member but B has one sales row
    sales = spark.createDataFrame([(i + 5000, 201901, Decimal("1.00")) for i, _, _ in TREE
                                   if i != 1002], SALES_SCHEMA)
    report = downline_sales(members(spark), sales, [1001, 1004], (201901, 201901), 4)
    got = [(r.topline_calculated, r.niveau, r.id, r.nom, r.sponsor_name, r.root_sponsor_name,
            r.lineage_ids) for r in report.orderBy(*REPORT_ORDER).collect()]
    assert got == [
        (1001, 1, 1001, "  A", None, "A", "/1001"),
        (1001, 2, 1003, "    ", "A", "A", "/1001/1003"),
        (1001, 3, 1004, "      D", "B", "A", "/1001/1002/1004"),
        (1001, 3, 1006, "      F", None, "A", "/1001/1003/1006"),
        (1001, 4, 1005, "        E", "D", "A", "/1001/1002/1004/1005"),
        (1004, 1, 1004, "  D", None, "D", "/1004"),
        (1004, 2, 1005, "    E", "D", "D", "/1004/1005"),
        (1004, 3, 1007, "      G", "E", "D", "/1004/1005/1007"),
    ]
    assert report.columns == ["campaign", "id", "account_key", "nom", "qv", "sponsor_id",
                              "sponsor_name", "root_sponsor_name", "topline_calculated",
                              "lineage_ids", "niveau", "qv_dtc"]


def test_campaigns_stay_separate_and_start_need_not_be_root(spark):
    both = members(spark, 201901).unionByName(members(spark, 201902, TREE[:4]))
    rows = downline(both, [1002], (201901, 201902)).collect()
    got = sorted((r.campaign, r.id, r.level) for r in rows)
    assert got == [(201901, 1002, 1), (201901, 1004, 2), (201901, 1005, 3), (201901, 1007, 4),
                   (201902, 1002, 1), (201902, 1004, 2)]


def test_cycle_within_reach_fails(spark):
    looped = members(spark, 201903, [(800, 9, "X"), (9, 800, "Y")])
    with pytest.raises(Exception, match="sponsor cycle"):
        downline(looped, [800], None, None).collect()


def test_depth_limit_stops_before_cycle(spark):
    looped = members(spark, 201903, [(800, 9, "X"), (9, 800, "Y")])
    assert downline(looped, [800], None, 2).count() == 2


def test_sibling_order_is_depth_first(spark):
    tree = [(1001, None, "A"), (1010, 1001, "B"), (1003, 1001, "C"), (1004, 1010, "D"),
            (1002, 1003, "E"), (1020, 7, "F"), (1021, 1020, "G")]
    rows = downline(members(spark, 201901, tree), [1001, 1020, 1003], None, None)
    keyed = rows.select("start_id", "id",
                        sibling_order_key(F.col("root_sponsor_id"), F.col("path")).alias("k"))
    got = [(r.start_id, r.id) for r in
           consecutive_positions(keyed, [], [F.col("k")]).orderBy("position").collect()]
    # start rows: sponsor 7 (1020) before sponsor 1001 (1003) before no sponsor (1001)
    assert got == [(1020, 1020), (1020, 1021), (1003, 1003), (1003, 1002),
                   (1001, 1001), (1001, 1003), (1001, 1002), (1001, 1010), (1001, 1004)]


def test_prior_and_root_columns(spark):
    rows = downline(members(spark), [1002], None, 3, prior_cols=("account_key",),
                    root_cols=("account_key", "status")).collect()
    got = sorted((r.id, r.prior_account_key, r.root_account_key, r.root_status) for r in rows)
    assert got == [(1002, None, 6002, "ACTIVE"), (1004, 6002, 6002, "ACTIVE"),
                   (1005, 6004, 6002, "ACTIVE")]


def test_reports_return_all_levels(spark, out_dir):
    from datetime import datetime

    from arbor.plans import hierarchy
    from arbor.sources.tables import read_account_volume, read_rep_roster

    first = 20_000_001
    empty = spark.createDataFrame([], "x int")
    roster = [(201901, first + n, first + n - 1 if n else None, datetime(2019, 1, 1), "ACTIVE") for n in range(9)]
    rows = spark.createDataFrame(roster, "campaign bigint, id bigint, sponsor_id bigint, extracted_at timestamp, status string")
    rows.selectExpr("*", "id + 1 AS account_key", "'name' AS account_name", "CAST(1 AS decimal(18,2)) AS qv",
                    "'title' AS badge_title").write.parquet(f"{out_dir}/rep_roster.parquet")
    empty.selectExpr("CAST(x AS bigint) AS account_key", "CAST(x AS bigint) AS yyyycc", "CAST(x AS decimal(18,2)) AS qv_dtc",
                     "CAST(NULL AS timestamp) AS loaded_at").write.parquet(f"{out_dir}/account_volume.parquet")
    assert read_rep_roster(spark, out_dir).count() == 9 and read_account_volume(spark, out_dir).count() == 0
    for report in (hierarchy.downline, hierarchy.downline_by_status, hierarchy.downline_sibling_order, hierarchy.downline_level_volume):
        levels = sorted(r.level for r in report(spark, out_dir, start_ids=[first]).collect())
        assert levels == list(range(1, 10)), report.__name__


def test_downlines_are_ranges_of_the_index(spark):
    from arbor.operators.intervals import downline_range, interval_numbers
    from arbor.operators.upline import upline

    # 1 > (2 > (4, 5 > 6), 3); 7 below an absent sponsor; 8 and 9 sponsor each other, 10 hangs below them; 11 sponsors itself.
    sponsors = {1: None, 2: 1, 3: 1, 4: 2, 5: 2, 6: 5, 7: 99, 8: 9, 9: 8, 10: 9, 11: 11}
    rows = [(c, i, s) for c in (201901, 201902) for i, s in sponsors.items()]
    index = interval_numbers(upline(spark.createDataFrame(rows, "campaign bigint, id bigint, sponsor_id bigint"))).cache()
    found = {r.id: (r.level, r.position, r.last_position) for r in index.where("campaign = 201901").collect()}
    assert found == {7: (1, 1, 1), 1: (1, 2, 7), 2: (2, 3, 6), 4: (3, 4, 4), 5: (3, 5, 6), 6: (4, 6, 6), 3: (2, 7, 7),
                     **{i: (None, None, None) for i in (8, 9, 10, 11)}}
    assert index.count() == len(rows)
    below = {i: {r.id for r in downline_range(index, 201902, i).collect()} for i in (1, 2, 6, 8)}
    assert below == {1: {2, 3, 4, 5, 6}, 2: {4, 5, 6}, 6: set(), 8: set()}


def test_downline_without_names(spark):
    rows = downline(members(spark), [1001], carry=("account_key",), name_col=None)
    assert not {"account_name", "sponsor_name", "root_name"} & set(rows.columns)
    assert {(r.id, r.level, r.account_key) for r in rows.collect()} == {
        (1001, 1, 6001), (1002, 2, 6002), (1003, 2, 6003), (1004, 3, 6004), (1006, 3, 6006), (1005, 4, 6005), (1007, 5, 6007)}


def test_numbered_rows_are_not_shuffled_for_their_offsets(spark):
    rows = spark.range(100).selectExpr("id % 3 AS g", "id AS k")
    numbered = consecutive_positions(rows, ["g"], [F.col("k")])
    assert "Exchange hashpartitioning" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.position for r in numbered.where("g = 1").collect()) == list(range(1, 34))
