"""Calendar arithmetic, partition-safe writes and table lifecycle."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from arbor.operators.periods import match_periods, shift_campaign, with_campaign, with_campaign_id
from arbor.operators.ranking import consecutive_positions, rank_descending
from arbor.sources.storage import drop_table_if_exists, truncate_table_if_exists, write_partitions

CAL_SCHEMA = T.StructType([T.StructField("campaign", T.LongType()),
                           T.StructField("campaign_id", T.LongType())])
CALENDAR = [(201825, 25), (201826, 26), (201901, 27), (201902, 28), (201904, 30)]


def cal(spark, rows=CALENDAR):
    return spark.createDataFrame(rows, CAL_SCHEMA)


def codes(spark, values):
    return spark.createDataFrame([(v,) for v in values],
                                 T.StructType([T.StructField("c", T.LongType())]))


def test_lookups_and_shifts(spark):
    ids = {r.c: r.campaign_id for r in
           with_campaign_id(codes(spark, [201901, 209901, None]), cal(spark), "c").collect()}
    assert ids == {201901: 27, 209901: None, None: None}
    at = with_campaign(spark.createDataFrame([(27,)], "o long"), cal(spark), "o", 0).collect()
    assert at[0].other_campaign == 201901
    shifted = {(r.c): r.shifted for r in shift_campaign(
        codes(spark, [201826]), cal(spark), "c", 1).collect()}
    assert shifted == {201826: 201901}
    back = {(r.c): r.shifted for r in shift_campaign(
        codes(spark, [201901]), cal(spark), "c", -2).collect()}
    assert back == {201901: 201825}
    gap = shift_campaign(codes(spark, [201902]), cal(spark), "c", 1).collect()
    assert gap[0].shifted is None


def test_missing_code_can_fail(spark):
    with pytest.raises(Exception, match="no calendar period"):
        with_campaign_id(codes(spark, [209901]), cal(spark), "c", on_missing="error").collect()


def test_repeated_code_fails(spark):
    bad = cal(spark, CALENDAR + [(201901, 31)])
    with pytest.raises(Exception, match="repeats campaign 201901"):
        with_campaign_id(codes(spark, [201901]), bad, "c").collect()


def test_shared_ordinal_fails_only_lookups_by_ordinal(spark):
    shared = cal(spark, CALENDAR + [(209901, CALENDAR[0][1])])
    code, ordinal = CALENDAR[0]
    assert with_campaign_id(codes(spark, [code]), shared, "c", "n").first().n == ordinal
    with pytest.raises(Exception, match="repeats campaign_id"):
        shift_campaign(codes(spark, [code]), shared, "c", 0).collect()


def test_sql_functions_have_fixed_names(spark):
    from arbor.plans.periods import register_sql_functions

    cal(spark).createOrReplaceTempView("some_calendar")
    spark.createDataFrame([(201901, 1), (201901, 2)], "campaign bigint, generation int").createOrReplaceTempView("some_labels")
    register_sql_functions(spark, "some_calendar", "some_labels")
    code, ordinal = CALENDAR[0]
    row = spark.sql(f"SELECT get_campaign_id({code}), get_campaign({ordinal}, 0), gen_count_ar(1, 201901)").first()
    assert tuple(row) == (ordinal, code, 1)


def test_shift_round_trip(spark):
    rows = codes(spark, [c for c, _ in CALENDAR])
    there = shift_campaign(rows, cal(spark), "c", 2, "there")
    back = shift_campaign(there, cal(spark), "there", -2, "back")
    for r in back.collect():
        if r.there is not None:
            assert r.back == r.c


def test_match_periods(spark):
    vals = spark.createDataFrame([(1, 201826, 5), (1, 201901, 7), (2, 201901, 3)],
                                 "k long, p long, v long")
    got = {(r.k, r.p): (r.other_campaign, r.other_v)
           for r in match_periods(vals, cal(spark), ["k"], "p", -1, ["v"]).collect()}
    assert got == {(1, 201826): (201825, None), (1, 201901): (201826, 5),
                   (2, 201901): (201826, None)}


def test_partition_write_keeps_other_campaigns(spark, out_dir):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    first = spark.createDataFrame([(201901, 1, "a"), (201902, 2, "b"), (201902, 3, "c")],
                                  "campaign long, id long, v string")
    write_partitions(first, out_dir)
    write_partitions(spark.createDataFrame([(201901, 9, "z")], "campaign long, id long, v string"),
                     out_dir)
    got = sorted((r.campaign, r.id, r.v) for r in spark.read.parquet(out_dir).collect())
    assert got == [(201901, 9, "z"), (201902, 2, "b"), (201902, 3, "c")]


def test_table_lifecycle(spark):
    spark.sql("DROP TABLE IF EXISTS lifecycle_t")
    spark.createDataFrame([(1, "a")], "id long, v string").write.saveAsTable("lifecycle_t")
    assert truncate_table_if_exists(spark, "LIFECYCLE_T")
    assert spark.table("lifecycle_t").count() == 0
    assert spark.table("lifecycle_t").columns == ["id", "v"]
    assert drop_table_if_exists(spark, "Lifecycle_T")
    assert not spark.catalog.tableExists("lifecycle_t")
    assert not drop_table_if_exists(spark, "lifecycle_t")
    assert not truncate_table_if_exists(spark, "lifecycle_t")
    spark.createDataFrame([(1,)], "id long").createOrReplaceTempView("lifecycle_v")
    assert not drop_table_if_exists(spark, "lifecycle_v")
    assert not truncate_table_if_exists(spark, "lifecycle_v")
    assert spark.table("lifecycle_v").count() == 1


def test_positions_and_ranks_match_pandas(spark):
    rows = [(g, i, v) for g in range(3) for i, v in enumerate([5, 3, 5, None, 1, 3, 9][: 4 + g])]
    df = spark.createDataFrame(rows, "g long, i long, v long")
    pos = consecutive_positions(df, ["g"], [df["v"].desc_nulls_last(), df["i"]]).collect()
    pdf = df.toPandas()
    pdf["v2"] = pdf.v.fillna(-1)
    pdf = pdf.sort_values(["g", "v2", "i"], ascending=[True, False, True])
    pdf["p"] = pdf.groupby("g").cumcount() + 1
    assert {(r.g, r.i): r.position for r in pos} == {
        (r.g, r.i): r.p for r in pdf.itertuples()}
    ranks = rank_descending(df.where("v is not null"), ["g"], "v").collect()
    sub = df.where("v is not null").toPandas()
    sub["r"] = sub.groupby("g").v.rank(method="min", ascending=False).astype(int)
    assert {(r.g, r.i): r.rank for r in ranks} == {(r.g, r.i): r.r for r in sub.itertuples()}


def test_positions_when_a_group_spans_many_partitions(spark):
    import random
    rng = random.Random(3)
    # one group holds most rows, so the range sort splits it across partitions
    rows = [(0 if k % 10 else 1 + k % 3, k, rng.randint(0, 500)) for k in range(20000)]
    df = spark.createDataFrame(rows, "g long, i long, v long").repartition(7)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        sorted_parts = df.orderBy("g", df["v"].desc(), "i").rdd.getNumPartitions()
        assert sorted_parts > 1
        got = {(r.g, r.i): r.position
               for r in consecutive_positions(df, ["g"], [df["v"].desc(), df["i"]]).collect()}
        ranks = {(r.g, r.i): r.rank for r in rank_descending(df, ["g"], "v").collect()}
    finally:
        spark.conf.set(key, before)
    pdf = df.toPandas().sort_values(["g", "v", "i"], ascending=[True, False, True])
    pdf["p"] = pdf.groupby("g").cumcount() + 1
    assert got == {(r.g, r.i): r.p for r in pdf.itertuples()}
    pdf["r"] = pdf.groupby("g").v.rank(method="min", ascending=False).astype(int)
    assert ranks == {(r.g, r.i): r.r for r in pdf.itertuples()}


def test_lifecycle_reports(spark, small_dir):
    from arbor.plans.branches import branch_volume
    from arbor.plans.lifecycle import drop_if_exists, truncate_if_exists
    n = branch_volume(spark, small_dir).count()
    dropped = {r.kind: (r.acted, r.exists_after, r.rows_after)
               for r in drop_if_exists(spark, small_dir).collect()}
    assert dropped == {"view": (False, True, n), "missing": (False, False, None),
                       "table": (True, False, None)}
    emptied = {r.kind: (r.acted, r.exists_after, r.rows_after)
               for r in truncate_if_exists(spark, small_dir).collect()}
    assert emptied == {"view": (False, True, n), "missing": (False, False, None),
                       "table": (True, True, 0)}
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("arbor_")]


def test_each_partition_gets_few_files_however_many_tasks_write(spark, out_dir):
    from pathlib import Path
    write_partitions(spark.range(4000).selectExpr("id % 3 AS campaign", "id").repartition(16), out_dir)
    assert spark.read.parquet(out_dir).count() == 4000
    assert [len(list(Path(out_dir, f"campaign={c}").glob("*.parquet"))) for c in range(3)] == [1, 1, 1]


def test_ranks_of_groups_beyond_one_task(spark):
    rows = [(1, n, n // 7) for n in range(300)] + [(2, n, n % 4) for n in range(20)]
    df = spark.createDataFrame(rows, "g long, i long, v long")
    want = {(g, i): 1 + sum(1 for g2, _, w in rows if g2 == g and w > v) for g, i, v in rows}
    for limit in (10, 100, 1000):
        assert {(r.g, r.i): r.rank for r in rank_descending(df, ["g"], "v", whole_group_rows=limit).collect()} == want
