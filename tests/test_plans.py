"""Physical-plan properties the reports rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from arbor.operators.subtree import descendant_totals
from arbor.operators.versions import current_roster
from arbor.sources.tables import read_rep_roster


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_version_dedup_prunes_columns_and_limits_before_shuffle(spark, small_dir, capsys):
    cur = current_roster(read_rep_roster(spark, small_dir)).select("campaign", "id", "sponsor_id")
    text = plan_text(cur.where(F.col("campaign").between(201819, 201907)), capsys)
    assert "ReadSchema: struct<campaign:bigint,id:bigint,sponsor_id:bigint,extracted_at:timestamp>" in text
    assert "GreaterThanOrEqual(campaign,201819)" in text
    assert "WindowGroupLimit" in text


def test_top_k_keeps_group_limit_before_exchange(spark, small_dir, capsys):
    from arbor.plans.branches import top_branches
    text = plan_text(top_branches(spark, small_dir), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_descendant_totals_aggregate_partially(spark, capsys):
    walk = spark.createDataFrame([(1, 5, [4, 3]), (1, 4, [3])],
                                 "campaign long, id long, up array<long>")
    text = plan_text(descendant_totals(walk), capsys)
    assert "partial_count" in text


def test_churn_features_read_each_table_once(spark, small_dir, capsys):
    from arbor.plans.churn import churn_examples
    assert plan_text(churn_examples(spark, small_dir), capsys).count("account_volume.parquet") == 1


def test_leg_dependency_compares_periods_of_stored_shares(spark, small_dir, capsys):
    from arbor.plans.structure import leg_dependency
    assert "Generate" not in plan_text(leg_dependency(spark, small_dir), capsys)
