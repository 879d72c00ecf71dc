"""Operational member lists: inactive members and newcomers to welcome.

Both are per-campaign lists built from the current roster, the current
volume and the calendar.  Period order always goes through calendar
ordinals, so a cancelled period breaks a streak instead of being bridged.
Windows are per member; a member has at most one row per calendar period,
so no window partition outgrows the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.operators.labels import assign_toplines
from arbor.operators.periods import with_campaign_id
from arbor.plans.common import calendar, own_volume, roster_columns, volume
from arbor.session import cut_lineage

INACTIVE_PERIODS = 2
WELCOME_PERIODS = 2


def activity_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current roster with the columns that ``member_activity`` reports."""
    return roster_columns(spark, data_dir, "account_key", "account_name", "status", "qv")


def member_activity(spark: SparkSession, data_dir: str, members: DataFrame | None = None, chosen: DataFrame | None = None) -> DataFrame:
    """Current roster rows with topline, own volume, ordinal and an active flag.

    A member is active in a campaign when its own volume there is positive.
    ``chosen`` limits the result to some rows of ``members``; their labels
    still come from the whole roster.
    """
    members = activity_members(spark, data_dir) if members is None else members
    if chosen is None:
        rows = assign_toplines(members, carry=tuple(c for c in members.columns if c not in ("campaign", "id", "sponsor_id")))
    else:
        rows = chosen.join(assign_toplines(members).select("campaign", "id", "topline_id", "generation"), ["campaign", "id"], "inner")
    rows = own_volume(rows, volume(spark, data_dir))
    rows = with_campaign_id(rows, calendar(spark, data_dir), "campaign", "ordinal")
    return rows.withColumn("active", F.coalesce(F.col("own_qv_dtc") > 0, F.lit(False)))


def inactive_members(spark: SparkSession, data_dir: str,
                     min_periods: int = INACTIVE_PERIODS) -> DataFrame:
    """Members without own volume for at least ``min_periods`` consecutive periods.

    The streak counts consecutive calendar periods, ending with this one, in
    which the member was on the roster with no positive volume; a period off
    the roster or with volume ends it.  ``last_active_campaign`` is the latest
    earlier campaign with positive volume (null if none).
    """
    listed = cut_lineage(member_activity(spark, data_dir).where(F.col("ordinal").isNotNull()))
    # Names and the like are joined to the members found, so that the streaks sort narrow rows.
    rows = listed.select("campaign", "id", "ordinal", "active")
    by_member = Window.partitionBy("id").orderBy("ordinal")
    rows = rows.withColumn("_prev", F.lag("ordinal").over(by_member))
    starts_run = F.col("active") | F.col("_prev").isNull() | (F.col("ordinal") != F.col("_prev") + 1)
    rows = rows.withColumn("_run", F.sum(starts_run.cast("int")).over(
        by_member.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    in_run = Window.partitionBy("id", "_run").orderBy("ordinal")
    rows = rows.withColumn("_first_idle", F.min(F.when(~F.col("active"), F.col("ordinal")))
                           .over(in_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    rows = rows.withColumn(
        "inactive_periods",
        F.when(~F.col("active"), F.col("ordinal") - F.col("_first_idle") + 1).otherwise(0)
         .cast("int"))
    rows = rows.withColumn("last_active_campaign", F.max(F.when(F.col("active"), F.col("campaign")))
                           .over(by_member.rowsBetween(Window.unboundedPreceding, -1)))
    found = rows.where(F.col("inactive_periods") >= min_periods).select("campaign", "id", "inactive_periods", "last_active_campaign")
    return (listed.join(found, ["campaign", "id"])
                .select("campaign", "id", "sponsor_id", "topline_id", "account_name", "status",
                        "inactive_periods", "last_active_campaign"))


def newcomer_welcome(spark: SparkSession, data_dir: str,
                     periods: int = WELCOME_PERIODS) -> DataFrame:
    """Newcomers to call in each campaign: members in their first ``periods`` periods.

    A newcomer joined in its first roster campaign; it stays on the welcome
    list while this campaign's ordinal is less than ``periods`` after the
    first one.  The row carries the sponsor's name for the call.
    """
    members, periods_known = activity_members(spark, data_dir), calendar(spark, data_dir)
    first = members.groupBy("id").agg(F.min("campaign").alias("first_campaign"))
    first = with_campaign_id(first, periods_known, "first_campaign", "_first_ordinal")
    # Few rows are newcomers': they are picked before names and volume are joined.
    listed = with_campaign_id(members.select("campaign", "id"), periods_known, "campaign", "_ordinal").join(first, "id", "inner")
    period = F.col("_ordinal") - F.col("_first_ordinal") + 1
    listed = listed.where(period.between(1, periods)).select("campaign", "id", "first_campaign", period.cast("int").alias("welcome_period"))
    newcomers = cut_lineage(members.join(listed, ["campaign", "id"], "inner"))
    welcome = member_activity(spark, data_dir, members, newcomers)
    sponsors = newcomers.select("campaign", F.col("sponsor_id").alias("id")).distinct()
    names = members.select("campaign", "id", "account_name").join(sponsors, ["campaign", "id"], "left_semi").select(
        F.col("campaign").alias("_c"), F.col("id").alias("_sid"), F.col("account_name").alias("sponsor_name"))
    welcome = welcome.join(names, (welcome["campaign"] == names["_c"])
                           & (welcome["sponsor_id"] == names["_sid"]), "left")
    return welcome.select("campaign", "id", "account_name", "status", "sponsor_id",
                          "sponsor_name", "topline_id", "generation", "first_campaign",
                          "welcome_period", "own_qv_dtc")
