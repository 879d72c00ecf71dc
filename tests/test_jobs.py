"""Behaviour of the stored-table jobs, approximate reports and streaming jobs."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from arbor.functions.text import name_key_text, name_key_udf
from arbor.operators.labels import assign_toplines
from arbor.operators.versions import current_roster
from arbor.plans import quality, refresh
from arbor.plans.common import TOPLINES_SQL
from arbor.sources.tables import SCHEMAS, read_account_volume, read_calendar, read_rep_roster
from arbor.streaming.feeds import stream_branch_volume, stream_roster_labels, stream_volume_latest


def test_name_key():
    # made-up names exercising case, spacing and decomposed accents
    assert name_key_text("  ANA   María ") == "ana maría"
    assert name_key_text("Ana María") == name_key_text("ana maría")
    assert name_key_text("Straße") == "strasse"
    assert name_key_text(None) is None


def test_duplicate_registrations_brute_force(spark, data_root):
    d = f"{data_root}/sf0.1"
    got = {(r.campaign, r.sponsor_id, r.name_key): list(r.ids)
           for r in quality.duplicate_registrations(spark, d).collect()}
    cur = current_roster(read_rep_roster(spark, d)).where(
        "sponsor_id is not null and account_name is not null").toPandas()
    cur["k"] = cur.account_name.map(name_key_text)
    want = {}
    for key, grp in cur.groupby(["campaign", "sponsor_id", "k"]):
        ids = sorted(grp.id.tolist())
        if len(ids) >= 2:
            want[(int(key[0]), int(key[1]), key[2])] = ids
    assert got == want


def test_name_key_udf_matches_python(spark):
    names = ["  A  b ", None, "É́x", "ǅemal"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.k for r in df.select(name_key_udf()("n").alias("k")).collect()]
    assert got == [name_key_text(n) for n in names]


def test_approximate_reports_within_bounds(spark, small_dir):
    vol = read_account_volume(spark, small_dir)
    exact = {r.yyyycc: r.n for r in
             vol.groupBy("yyyycc").agg(F.count_distinct("account_key").alias("n")).collect()}
    for r in quality.approx_distinct_accounts(spark, small_dir).collect():
        assert abs(r.accounts - exact[r.yyyycc]) <= 0.05 * exact[r.yyyycc]
    reach = quality.approx_branch_reach(spark, small_dir).collect()
    labels = assign_toplines(current_roster(read_rep_roster(spark, small_dir))).toPandas()
    labels = labels[labels.topline_id.notna()]
    truth = labels.groupby("topline_id").agg(reach=("id", "nunique"),
                                             campaigns=("campaign", "nunique"))
    for r in reach:
        assert abs(r.reach - truth.loc[r.topline_id, "reach"]) <= 0.05 * truth.loc[r.topline_id, "reach"]
        assert r.campaigns == truth.loc[r.topline_id, "campaigns"]


def test_quantiles_within_rank_tolerance(spark, small_dir):
    from arbor.plans.branches import labelled_with_volume
    rows = labelled_with_volume(spark, small_dir).where(
        "generation is not null and own_qv_dtc is not null").toPandas()
    for r in quality.approx_volume_quantiles(spark, small_dir).collect():
        vals = sorted(float(v) for v in rows[(rows.campaign == r.campaign)
                                             & (rows.generation == r.generation)].own_qv_dtc)
        assert len(vals) == r.n
        slack = max(1, math.ceil(0.01 * r.n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * r.n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == float(got)]
            assert any(abs(k - target) <= slack for k in ranks)


def test_topline_refresh_replaces_only_chosen_campaigns(spark, small_dir, out_dir):
    first = refresh.topline_refresh(spark, small_dir, out_dir, campaigns=[201801, 201802])
    assert sorted(r.campaign for r in first.select("campaign").distinct().collect()) == [
        201801, 201802]
    before = first.where("campaign = 201802").toPandas().sort_values("id").reset_index(drop=True)
    again = refresh.topline_refresh(spark, small_dir, out_dir, campaigns=[201801, 201905])
    after = again.where("campaign = 201802").toPandas().sort_values("id").reset_index(drop=True)
    pd.testing.assert_frame_equal(before, after)
    assert again.select("campaign").distinct().count() == 3


def test_resumable_refresh_resumes(spark, small_dir, out_dir, duck):
    raw = read_rep_roster(spark, small_dir)
    assert not refresh.resumable_refresh(spark, raw, out_dir, batch_size=10, max_batches=2)
    assert len(refresh.finished_campaigns(spark, out_dir)) == 20
    assert refresh.resumable_refresh(spark, raw, out_dir, batch_size=10)
    got = spark.read.parquet(f"{out_dir}/labelled").count()
    assert got == duck.execute(f"SELECT count(*) FROM ({TOPLINES_SQL})").fetchone()[0]


def test_volume_merge_is_idempotent(spark, small_dir, out_dir):
    raw = read_account_volume(spark, small_dir)
    codes = read_calendar(spark, small_dir).select(F.col("campaign").alias("_code"))
    table = f"{out_dir}/volume"
    cutoff = dt.datetime(2019, 1, 1)
    refresh.merge_volume(spark, table, raw.where(F.col("loaded_at") <= cutoff), codes,
                         f"{out_dir}/q")
    later = raw.where(F.col("loaded_at") > cutoff)
    refresh.merge_volume(spark, table, later, codes, f"{out_dir}/q")
    once = spark.read.parquet(table).toPandas().sort_values(["account_key", "yyyycc"])
    refresh.merge_volume(spark, table, later, codes, f"{out_dir}/q")
    twice = spark.read.parquet(table).toPandas().sort_values(["account_key", "yyyycc"])
    quarantined = spark.read.parquet(f"{out_dir}/q")
    assert quarantined.where(F.col("loaded_at") > cutoff).count() == quarantined.where(
        F.col("loaded_at") > cutoff).distinct().count() > 0
    pd.testing.assert_frame_equal(once.reset_index(drop=True), twice.reset_index(drop=True))
    full = refresh.volume_ingest(spark, small_dir, f"{out_dir}/full").count()
    assert len(once) == full


def test_stored_table_jobs_accept_empty_tables(spark, small_dir, out_dir):
    empty = f"{out_dir}/empty"
    for name in ("rep_roster", "official_roster", "account_volume"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{empty}/{name}.parquet")
    read_calendar(spark, small_dir).write.parquet(f"{empty}/campaign_calendar.parquet")
    for job in (refresh.roster_ingest, refresh.volume_ingest, refresh.volume_merge,
                refresh.topline_refresh, refresh.generation_refresh, refresh.write_campaigns,
                refresh.incremental_topline_refresh, refresh.topline_refresh_resumable):
        assert job(spark, empty, f"{out_dir}/{job.__name__}").isEmpty(), job.__name__


def test_branch_volume_stream_starts_with_unknown_campaigns(spark, out_dir):
    # made-up loads: the first file holds only a campaign that the calendar lacks
    when = dt.datetime(2020, 1, 1)
    for n, rows in enumerate([[(9, 1, Decimal(5), when)], [(9, 202001, Decimal(7), when)]]):
        spark.createDataFrame(rows, SCHEMAS["account_volume"]).coalesce(1).write.parquet(f"{out_dir}/in/s{n}")
    calendar = spark.createDataFrame([(202001,)], "campaign long")
    labels = spark.createDataFrame([(202001, 1000, 9, 1000)], "campaign long, id long, account_key long, topline_id long")
    stream_branch_volume(spark, f"{out_dir}/in/s*/*.parquet", calendar, labels, f"{out_dir}/st").awaitTermination()
    assert [(r.topline_id, r.qv_dtc) for r in spark.read.parquet(f"{out_dir}/st/branches").collect()] == [(1000, 7)]


def _arrivals(rows, time_col, folder):
    years = sorted(r[0] for r in rows.select(F.year(time_col)).distinct().collect())
    for n, y in enumerate(years):
        rows.where(F.year(time_col) == y).coalesce(1).write.parquet(f"{folder}/s{n:03d}")
    return f"{folder}/s*/*.parquet"


def test_volume_stream_matches_batch_and_survives_restart(spark, small_dir, out_dir):
    src = _arrivals(read_account_volume(spark, small_dir), "loaded_at", f"{out_dir}/in")
    cal = read_calendar(spark, small_dir)
    stream_volume_latest(spark, src, cal, f"{out_dir}/st").awaitTermination()
    stream_volume_latest(spark, src, cal, f"{out_dir}/st").awaitTermination()
    want = refresh.volume_ingest(spark, small_dir, f"{out_dir}/batch")
    got = spark.read.schema(want.schema).parquet(f"{out_dir}/st/volume").select(want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_roster_label_stream_matches_batch(spark, small_dir, out_dir, duck):
    src = _arrivals(read_rep_roster(spark, small_dir), "extracted_at", f"{out_dir}/in")
    stream_roster_labels(spark, src, f"{out_dir}/st").awaitTermination()
    got = spark.read.parquet(f"{out_dir}/st/labelled").select(
        "campaign", "id", "topline_id", "generation").toPandas()
    want = duck.execute(f"SELECT campaign, id, topline_id, generation FROM ({TOPLINES_SQL})").df()
    key = ["campaign", "id"]
    merged = got.astype({"campaign": "int64"}).merge(want, on=key, how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged.topline_id_x.fillna(-1) == merged.topline_id_y.fillna(-1)).all()


@pytest.mark.parametrize("table", ["rep_roster", "account_volume"])
def test_odd_tables_run(spark, data_root, table):
    odd = f"{data_root}/odd"
    if table == "rep_roster":
        assert assign_toplines(current_roster(read_rep_roster(spark, odd))).count() > 0
    else:
        assert quality.volume_restatements(spark, odd).count() >= 0


def test_churn_model_learns_a_planted_signal(spark):
    import random
    from arbor.plans.churn import NUMERIC_FEATURES, fit_churn_model
    rng = random.Random(7)
    rows = []
    # made-up members: inactive ones with idle history mostly leave, the rest rarely
    for campaign in range(201701, 201721):
        for member in range(300):
            status = rng.choice(["ACTIVE", "INACTIVE", "NEW"])
            idle = float(rng.randint(0, 5))
            p = 0.7 if status == "INACTIVE" and idle >= 2 else 0.05
            feats = [float(rng.random() * 100), 0.0, 2.0, 1.0, 1.0, float(rng.randint(1, 9)), idle]
            rows.append((campaign, member, *feats, status, 1.0 if rng.random() < p else 0.0))
    schema = ("campaign long, id long, " + ", ".join(f"{c} double" for c in NUMERIC_FEATURES)
              + ", status_key string, label double")
    _, auc = fit_churn_model(spark.createDataFrame(rows, schema), holdout=5)
    assert auc > 0.75


def test_churn_scores_are_probabilities(spark, small_dir):
    from arbor.plans.churn import member_churn_model
    scored = member_churn_model(spark, small_dir).toPandas()
    assert len(scored) > 0
    assert scored.churn_probability.between(0, 1).all()
    assert 0 <= scored.holdout_auc.iloc[0] <= 1


def test_member_lists_follow_their_rules(spark, small_dir):
    from arbor.plans.member_lists import inactive_members, member_activity, newcomer_welcome
    act = member_activity(spark, small_dir).where("ordinal is not null").toPandas()
    streak = {}
    for mid, grp in act.sort_values("ordinal").groupby("id"):
        run, prev = 0, None
        for r in grp.itertuples():
            run = 0 if r.active else (run + 1 if prev is not None and r.ordinal == prev + 1
                                      else 1)
            streak[(r.campaign, mid)] = run
            prev = r.ordinal
    got = {(r.campaign, r.id): r.inactive_periods
           for r in inactive_members(spark, small_dir).collect()}
    assert got == {k: v for k, v in streak.items() if v >= 2}
    welcome = newcomer_welcome(spark, small_dir).toPandas()
    assert set(welcome.welcome_period) <= {1, 2}
    first = act.groupby("id").campaign.min()
    assert (welcome[welcome.welcome_period == 1].campaign.values
            == first.loc[welcome[welcome.welcome_period == 1].id].values).all()
