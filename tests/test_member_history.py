"""The history table is built in parts of bounded size, with one sort."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from arbor.operators.versions import latest_rows
from arbor.plans import spells
from arbor.sources.tables import REP_ROSTER_SCHEMA


def test_parts_follow_from_rows_and_rows_are_sorted_once(spark, out_dir, monkeypatch):
    rows = [(campaign, 1000 + n, None, None, f"m{n}", None, " B ", "s", dt.datetime(2019, 3, day))
            for campaign in (201901, 201902, 201903) for n in range(40) for day in (1, 2)]
    spark.createDataFrame(rows, REP_ROSTER_SCHEMA).write.parquet(f"{out_dir}/rep_roster.parquet")
    monkeypatch.setattr(spells, "ROWS_PER_TASK", 10, raising=False)
    history = spells.member_history(spark, out_dir, f"{out_dir}/job")
    assert {(r.campaigns, r.badge, r.is_open) for r in history.collect()} == {(3, "b", True)} and history.count() == 40
    assert len(list(Path(f"{out_dir}/job/history").glob("*.parquet"))) > 4

    roster = spark.read.schema(REP_ROSTER_SCHEMA).parquet(f"{out_dir}/rep_roster.parquet")
    members = latest_rows(roster.repartition(3, "id"), ["id", "campaign"], "extracted_at").withColumnRenamed("badge_title", "badge")
    plan = spells.spells(members, roster)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [id#") == 1
