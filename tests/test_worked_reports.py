"""Reports over made-up tables that are small enough to work out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from arbor.plans import branches, hierarchy, history, quality
from arbor.sources.tables import SCHEMAS


def _utc(month, day, hour=0):
    return dt.datetime(2018, month, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    """Four members over three periods: one stays, one pauses, one leaves, one joins last."""
    folder = tempfile.mkdtemp(prefix="arbor-test-worked-")
    present = [(201801, 1001, 1, "ACTIVE"), (201801, 1002, 2, "ACTIVE"),
               (201802, 1001, 1, "INACTIVE"), (201802, 1003, 3, "NEW"),
               (201803, 1001, 1, "ACTIVE"), (201803, 1002, 2, "ACTIVE"), (201803, 1004, None, "NEW")]
    rows = {
        "rep_roster": [(campaign, member, None, account, None, None, None, status, _utc(6, 1))
                       for campaign, member, account, status in present],
        # the second load of account 1 arrives just after the 14 days of grace
        "account_volume": [(1, 201801, Decimal(10), _utc(2, 3, 23)), (1, 201801, Decimal(99), _utc(2, 4)),
                           (2, 201801, Decimal(5), _utc(1, 10)),
                           (1, 201803, Decimal(7), _utc(3, 10)), (2, 201803, Decimal(7), _utc(3, 10))],
        "campaign_calendar": [(201800 + n, n, None, dt.date(2018, n, 1), dt.date(2018, n, 20)) for n in (1, 2, 3)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_membership_changes(spark, tables):
    got = history.membership_changes(spark, tables)
    assert _rows(got, "campaign", "members", "stayed", "joined", "returned", "left") == [
        (201801, 2, None, 2, 0, None), (201802, 2, 1, 1, 0, 1), (201803, 3, 1, 1, 1, 1)]


def test_retention_cohorts(spark, tables):
    got = history.retention_cohorts(spark, tables)
    assert _rows(got, "cohort", "k", "cohort_size", "retained") == [
        (201801, 0, 2, 2), (201801, 1, 2, 1), (201801, 2, 2, 2),
        (201802, 0, 1, 1), (201802, 1, 1, 0), (201803, 0, 1, 1)]


def test_status_transitions(spark, tables):
    got = history.status_transitions(spark, tables)
    assert _rows(got, "campaign", "previous_status", "status", "members") == [
        (201802, "ACTIVE", "INACTIVE", 1), (201803, "INACTIVE", "ACTIVE", 1)]


def test_volume_on_time_ignores_later_loads(spark, tables):
    got = quality.volume_on_time(spark, tables).where("yyyycc = 201801")
    assert _rows(got, "accounts", "qv_dtc") == [(2, 15)]


def test_top_branches_break_ties_by_id_and_keep_members_without_account(spark, tables):
    got = branches.top_branches(spark, tables).where("campaign = 201803")
    assert _rows(got, "rank", "topline_id", "qv_dtc") == [(1, 1001, 7), (2, 1002, 7), (3, 1004, 0)]


def test_output_needs_a_shared_folder_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(hierarchy, "checkpoint_dir", lambda _: None)
    assert hierarchy.output_folder(spark, "report")
    monkeypatch.setattr(hierarchy, "runs_in_one_process", lambda _: False)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        hierarchy.output_folder(spark, "report")
