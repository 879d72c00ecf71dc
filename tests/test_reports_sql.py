"""Every report against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd
import pytest

from arbor.plans import (branches, closing, hierarchy, history, intervals, payouts, periods, quality, recovery, refresh,
                         spells, structure)
from arbor.plans.common import TOPLINES_SQL

CASES = {
    "toplines": (hierarchy.toplines, TOPLINES_SQL),
    "topline_roster": (hierarchy.topline_roster, hierarchy.TOPLINE_ROSTER_SQL),
    "generations": (hierarchy.generations, hierarchy.GENERATIONS_SQL),
    "generation_count": (hierarchy.generation_count_report, hierarchy.GENERATION_COUNT_SQL),
    "generation_counts": (hierarchy.generation_counts_report, hierarchy.GENERATION_COUNTS_SQL),
    "official_generation_counts": (hierarchy.official_generation_counts,
                                   hierarchy.OFFICIAL_GENERATION_COUNTS_SQL),
    "generation_disagreement": (hierarchy.generation_disagreement,
                                hierarchy.GENERATION_DISAGREEMENT_SQL),
    "downline": (hierarchy.downline, hierarchy.DOWNLINE_SQL),
    "downline_by_status": (hierarchy.downline_by_status, hierarchy.DOWNLINE_BY_STATUS_SQL),
    "downline_sibling_order": (hierarchy.downline_sibling_order,
                               hierarchy.DOWNLINE_SIBLING_ORDER_SQL),
    "downline_sales_report": (hierarchy.downline_sales_report,
                              hierarchy.DOWNLINE_SALES_REPORT_SQL),
    "sales_lookup": (hierarchy.sales_lookup_report, hierarchy.SALES_LOOKUP_SQL),
    "downline_level_volume": (hierarchy.downline_level_volume,
                              hierarchy.DOWNLINE_LEVEL_VOLUME_SQL),
    "downline_size": (structure.downline_size, structure.DOWNLINE_SIZE_SQL),
    "group_volume": (structure.group_volume, structure.GROUP_VOLUME_SQL),
    "leg_summary": (structure.leg_summary, structure.LEG_SUMMARY_SQL),
    "leg_dependency": (structure.leg_dependency, structure.LEG_DEPENDENCY_SQL),
    "upline_chain": (structure.upline_chain, structure.UPLINE_CHAIN_SQL),
    "sponsor_cycles": (structure.sponsor_cycles, structure.SPONSOR_CYCLES_SQL),
    "orphan_members": (structure.orphan_members, structure.ORPHAN_MEMBERS_SQL),
    "branch_depth": (structure.branch_depth, structure.BRANCH_DEPTH_SQL),
    "badge_mix_by_branch": (structure.badge_mix_by_branch, structure.BADGE_MIX_BY_BRANCH_SQL),
    "campaign_id_lookup": (periods.campaign_id_lookup, periods.CAMPAIGN_ID_LOOKUP_SQL),
    "campaign_at_offset": (periods.campaign_at_offset, periods.CAMPAIGN_AT_OFFSET_SQL),
    "shift_campaign": (periods.shift_campaign, periods.SHIFT_CAMPAIGN_SQL),
    "match_periods": (periods.match_periods, periods.MATCH_PERIODS_SQL),
    "calendar_check": (periods.calendar_check, periods.CALENDAR_CHECK_SQL),
    "rolling_volume": (periods.rolling_volume, periods.ROLLING_VOLUME_SQL),
    "year_to_date_volume": (periods.year_to_date_volume, periods.YEAR_TO_DATE_VOLUME_SQL),
    "sql_functions": (periods.sql_functions, periods.SQL_FUNCTIONS_SQL),
    "branch_volume": (branches.branch_volume, branches.BRANCH_VOLUME_SQL),
    "generation_volume": (branches.generation_volume, branches.GENERATION_VOLUME_SQL),
    "top_branches": (branches.top_branches, branches.TOP_BRANCHES_SQL),
    "rank_in_branch": (branches.rank_in_branch, branches.RANK_IN_BRANCH_SQL),
    "branch_volume_change": (branches.branch_volume_change, branches.BRANCH_VOLUME_CHANGE_SQL),
    "campaign_summary": (branches.campaign_summary, branches.CAMPAIGN_SUMMARY_SQL),
    "newcomers": (branches.newcomers, branches.NEWCOMERS_SQL),
    "recruits_per_sponsor": (branches.recruits_per_sponsor, branches.RECRUITS_PER_SPONSOR_SQL),
    "topline_moves": (history.topline_moves, history.TOPLINE_MOVES_SQL),
    "sponsor_changes": (history.sponsor_changes, history.SPONSOR_CHANGES_SQL),
    "branch_transitions": (history.branch_transitions, history.BRANCH_TRANSITIONS_SQL),
    "branch_lineage": (history.branch_lineage, history.BRANCH_LINEAGE_SQL),
    "house_reassignments": (history.house_reassignments, history.HOUSE_REASSIGNMENTS_SQL),
    "status_transitions": (history.status_transitions, history.STATUS_TRANSITIONS_SQL),
    "membership_changes": (history.membership_changes, history.MEMBERSHIP_CHANGES_SQL),
    "retention_cohorts": (history.retention_cohorts, history.RETENTION_COHORTS_SQL),
    "member_tenure": (history.member_tenure, history.MEMBER_TENURE_SQL),
    "sponsor_reassignment_chains": (history.sponsor_reassignment_chains,
                                    history.SPONSOR_REASSIGNMENT_CHAINS_SQL),
    "roster_versions": (quality.roster_versions, quality.ROSTER_VERSIONS_SQL),
    "account_key_changes": (quality.account_key_changes, quality.ACCOUNT_KEY_CHANGES_SQL),
    "official_vs_roster": (quality.official_vs_roster, quality.OFFICIAL_VS_ROSTER_SQL),
    "unmatched_volume": (quality.unmatched_volume, quality.UNMATCHED_VOLUME_SQL),
    "volume_restatements": (quality.volume_restatements, quality.VOLUME_RESTATEMENTS_SQL),
    "late_volume": (quality.late_volume, quality.LATE_VOLUME_SQL),
    "volume_on_time": (quality.volume_on_time, quality.VOLUME_ON_TIME_SQL),
    "roster_ingest": (refresh.roster_ingest, refresh.ROSTER_INGEST_SQL),
    "volume_ingest": (refresh.volume_ingest, refresh.VOLUME_INGEST_SQL),
    "volume_merge": (refresh.volume_merge, refresh.VOLUME_MERGE_SQL),
    "topline_refresh": (refresh.topline_refresh, refresh.TOPLINE_REFRESH_SQL),
    "generation_refresh": (refresh.generation_refresh, refresh.GENERATION_REFRESH_SQL),
    "write_campaigns": (refresh.write_campaigns, refresh.WRITE_CAMPAIGNS_SQL),
    "incremental_topline_refresh": (refresh.incremental_topline_refresh,
                                    refresh.INCREMENTAL_TOPLINE_REFRESH_SQL),
    "topline_refresh_resumable": (refresh.topline_refresh_resumable,
                                  refresh.TOPLINE_REFRESH_RESUMABLE_SQL),
    "volume_recovery": (recovery.volume_recovery, recovery.VOLUME_RECOVERY_SQL),
    "branch_figures_bridge": (closing.branch_figures_bridge, closing.BRANCH_FIGURES_BRIDGE_SQL),
    "commission_run": (payouts.commission_run, payouts.COMMISSION_RUN_SQL),
    "member_history": (spells.member_history, spells.MEMBER_HISTORY_SQL),
    "downline_index": (intervals.downline_index, intervals.DOWNLINE_INDEX_SQL),
    "generation_growth": (periods.generation_growth, periods.GENERATION_GROWTH_SQL),
}


def _value(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (decimal.Decimal, float, int, np.integer, np.floating)):
        # Spark hands nullable integers to pandas as floats; compare all numbers as floats.
        return round(float(v), 4)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x) for x in list(v))
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_value(v) for v in row) for row in df.itertuples(index=False)),
                  key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, duck, small_dir, name):
    fn, sql = CASES[name]
    got = fn(spark, small_dir).toPandas()
    want = duck.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert rows_of(got) == rows_of(want)


DIRTY_SENSITIVE = ["toplines", "generations", "roster_versions", "volume_restatements",
                   "account_key_changes", "orphan_members", "unmatched_volume", "roster_ingest",
                   "volume_recovery", "branch_figures_bridge", "commission_run", "member_history",
                   "downline_index", "generation_growth"]


@pytest.fixture(scope="module")
def odd_duck(data_root):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["rep_roster", "official_roster", "account_volume", "campaign_calendar"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/odd/{t}.parquet'")
    yield con
    con.close()


@pytest.mark.parametrize("name", DIRTY_SENSITIVE)
def test_report_matches_reference_sql_on_dirty_tables(spark, odd_duck, data_root, name):
    fn, sql = CASES[name]
    got = fn(spark, f"{data_root}/odd").toPandas()
    want = odd_duck.execute(sql).df()
    assert rows_of(got) == rows_of(want)
