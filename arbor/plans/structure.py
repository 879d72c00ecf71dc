"""Structure reports: downline sizes and volume, legs, upline chains, cycles, orphans.

All of them rest on one upline walk of the current roster
(``arbor.operators.upline``) or on plain aggregations of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.operators.labels import assign_toplines
from arbor.operators.periods import match_periods
from arbor.operators.subtree import (cycle_members, descendant_totals, downline_values, leg_totals,
                                     recruit_counts, zero)
from arbor.operators.upline import upline
from arbor.plans.common import (CURRENT_ROSTER_SQL, CURRENT_VOLUME_SQL, TOPLINES_SQL, calendar,
                                own_volume, roster, roster_columns, volume)
from arbor.session import cut_lineage


def _walk(members: DataFrame) -> DataFrame:
    return upline(members.select("campaign", "id", "sponsor_id"))


# Every (member, ancestor) pair of the current roster with its distance,
# following sponsors within the campaign and stopping before a repeat.
UPLINE_PAIRS_SQL = f"""
WITH RECURSIVE cur AS ({CURRENT_ROSTER_SQL}),
e AS (SELECT campaign, id, sponsor_id FROM cur),
up(campaign, id, anc, dist, path) AS (
  SELECT e.campaign, e.id, p.id, 1, [e.id, p.id]
  FROM e JOIN e p ON p.campaign = e.campaign AND p.id = e.sponsor_id
  WHERE p.id <> e.id
  UNION ALL
  SELECT u.campaign, u.id, p.id, u.dist + 1, list_append(u.path, p.id)
  FROM up u JOIN e a ON a.campaign = u.campaign AND a.id = u.anc
            JOIN e p ON p.campaign = a.campaign AND p.id = a.sponsor_id
  WHERE NOT list_contains(u.path, p.id))
"""


def downline_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct recruits and descendants at any depth of every member."""
    members = roster(spark, data_dir).select("campaign", "id", "sponsor_id")
    walk = _walk(members)
    desc = descendant_totals(walk)
    rec = recruit_counts(members)
    return (members.select("campaign", "id")
                   .join(rec, ["campaign", "id"], "left")
                   .join(desc, ["campaign", "id"], "left")
                   .select("campaign", "id",
                           F.coalesce("recruits", F.lit(0)).cast("bigint").alias("recruits"),
                           F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants")))


DOWNLINE_SIZE_SQL = UPLINE_PAIRS_SQL + """
SELECT c.campaign, c.id, CAST(coalesce(r.n, 0) AS BIGINT) AS recruits,
       CAST(coalesce(d.n, 0) AS BIGINT) AS descendants
FROM e c
LEFT JOIN (SELECT campaign, sponsor_id AS id, count(*) AS n FROM e GROUP BY 1, 2) r
  ON c.campaign = r.campaign AND c.id = r.id
LEFT JOIN (SELECT campaign, anc AS id, count(*) AS n FROM up GROUP BY 1, 2) d
  ON c.campaign = d.campaign AND c.id = d.id
"""


def member_group_volume(members: DataFrame, current_vol: DataFrame) -> DataFrame:
    """campaign, id, sponsor_id, own_qv_dtc and group_qv_dtc of every member."""
    with_own = own_volume(members.select("campaign", "id", "sponsor_id", "account_key"),
                          current_vol)
    with_own = cut_lineage(with_own.withColumn(
        "own", F.coalesce(F.col("own_qv_dtc"), zero()).cast("decimal(28,2)")))
    below = downline_values(with_own, "own")
    return (with_own.join(below, ["campaign", "id"], "left")
                    .select("campaign", "id", "sponsor_id",
                            F.col("own").alias("own_qv_dtc"),
                            (F.col("own") + F.coalesce("below", zero())).cast("decimal(28,2)")
                            .alias("group_qv_dtc")))


def group_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own campaign volume plus the volume of the whole downline, per member."""
    result = member_group_volume(roster(spark, data_dir), volume(spark, data_dir))
    return result.select("campaign", "id", "own_qv_dtc", "group_qv_dtc")


_OWN_SQL = f""",
vol AS ({CURRENT_VOLUME_SQL}),
own AS (
  SELECT c.campaign, c.id, c.sponsor_id, CAST(coalesce(v.qv_dtc, 0) AS DECIMAL(28, 2)) AS own
  FROM cur c LEFT JOIN vol v ON c.account_key = v.account_key AND c.campaign = v.yyyycc),
grp AS (
  SELECT o.campaign, o.id, o.sponsor_id, o.own,
         CAST(o.own + coalesce((SELECT sum(d.own) FROM up u JOIN own d
                                ON d.campaign = u.campaign AND d.id = u.id
                                WHERE u.campaign = o.campaign AND u.anc = o.id), 0)
              AS DECIMAL(28, 2)) AS grp
  FROM own o)
"""

GROUP_VOLUME_SQL = UPLINE_PAIRS_SQL + _OWN_SQL + """
SELECT campaign, id, own AS own_qv_dtc, grp AS group_qv_dtc FROM grp
"""


def leg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs of every member with recruits: count, strongest leg and the rest."""
    members = roster_columns(spark, data_dir, "account_key")
    grp = member_group_volume(members, volume(spark, data_dir))
    legs = leg_totals(grp)
    present = members.select("campaign", "id")
    return (legs.join(present, ["campaign", "id"], "left_semi")
                .select("campaign", "id", F.col("legs").cast("bigint"), "top_leg_id",
                        "top_leg_qv_dtc", "other_legs_qv_dtc"))


LEG_SUMMARY_SQL = UPLINE_PAIRS_SQL + _OWN_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY campaign, sponsor_id ORDER BY grp DESC, id) AS r,
         count(*) OVER (PARTITION BY campaign, sponsor_id) AS legs,
         sum(grp) OVER (PARTITION BY campaign, sponsor_id) AS total
  FROM grp WHERE sponsor_id IS NOT NULL)
SELECT k.campaign, k.sponsor_id AS id, CAST(k.legs AS BIGINT) AS legs, k.id AS top_leg_id,
       k.grp AS top_leg_qv_dtc, CAST(k.total - k.grp AS DECIMAL(28, 2)) AS other_legs_qv_dtc
FROM ranked k WHERE k.r = 1
  AND EXISTS (SELECT 1 FROM cur c WHERE c.campaign = k.campaign AND c.id = k.sponsor_id)
"""


def leg_dependency(spark: SparkSession, data_dir: str, offset: int = -1) -> DataFrame:
    """How much each member's downline volume depends on its strongest leg.

    top_leg_share = strongest leg volume / volume of all legs (null when the
    legs have no volume), rounded to four places, next to the same member's
    share ``offset`` periods away through the calendar.
    """
    members = roster_columns(spark, data_dir, "account_key")
    grp = member_group_volume(members, volume(spark, data_dir))
    legs = leg_totals(grp).join(members.select("campaign", "id"), ["campaign", "id"], "left_semi")
    total = F.col("top_leg_qv_dtc") + F.col("other_legs_qv_dtc")
    shares = legs.select(
        "campaign", "id", F.col("legs").cast("bigint"), "top_leg_id",
        F.when(total > 0, F.round(F.col("top_leg_qv_dtc") / total, 4))
         .cast("decimal(10,4)").alias("top_leg_share"))
    # Both periods read the shares; stored, the downlines are summed only once.
    matched = match_periods(cut_lineage(shares), calendar(spark, data_dir), ["id"], "campaign", offset,
                            ["top_leg_share"])
    return matched.select("campaign", "id", "legs", "top_leg_id", "top_leg_share",
                          F.col("other_campaign").alias("previous_campaign"),
                          F.col("other_top_leg_share").alias("previous_top_leg_share"))


LEG_DEPENDENCY_SQL = f"""
WITH ls AS ({LEG_SUMMARY_SQL}),
sh AS (
  SELECT campaign, id, legs, top_leg_id,
         CASE WHEN top_leg_qv_dtc + other_legs_qv_dtc > 0 THEN
           CAST(round(top_leg_qv_dtc / (top_leg_qv_dtc + other_legs_qv_dtc), 4) AS DECIMAL(10, 4))
         END AS top_leg_share
  FROM ls)
SELECT sh.campaign, sh.id, sh.legs, sh.top_leg_id, sh.top_leg_share,
       o.campaign AS previous_campaign, p.top_leg_share AS previous_top_leg_share
FROM sh LEFT JOIN campaign_calendar c ON c.campaign = sh.campaign
LEFT JOIN campaign_calendar o ON o.campaign_id = c.campaign_id - 1
LEFT JOIN sh p ON p.campaign = o.campaign AND p.id = sh.id
"""


def upline_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered list of every member's upline sponsors, nearest first."""
    walk = _walk(roster(spark, data_dir))
    return walk.select("campaign", "id", "up",
                       F.size("up").cast("int").alias("upline_depth"),
                       F.when(F.size("up") > 0, F.element_at("up", -1)).alias("top_id")
                       ).withColumnRenamed("up", "upline")


UPLINE_CHAIN_SQL = UPLINE_PAIRS_SQL + """
SELECT c.campaign, c.id,
       coalesce(list(u.anc ORDER BY u.dist) FILTER (WHERE u.anc IS NOT NULL),
                CAST([] AS BIGINT[])) AS upline,
       CAST(count(u.anc) AS INTEGER) AS upline_depth,
       arg_max(u.anc, u.dist) AS top_id
FROM e c LEFT JOIN up u ON c.campaign = u.campaign AND c.id = u.id
GROUP BY c.campaign, c.id
"""


def sponsor_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members on sponsor loops with the loop's smallest id and length."""
    return cycle_members(_walk(roster(spark, data_dir)))


SPONSOR_CYCLES_SQL = UPLINE_PAIRS_SQL + """,
oncycle AS (
  SELECT DISTINCT e.campaign, e.id FROM e WHERE e.sponsor_id = e.id
  UNION
  SELECT DISTINCT u.campaign, u.id FROM up u JOIN e a ON a.campaign = u.campaign AND a.id = u.anc
  WHERE a.sponsor_id = u.id)
SELECT o.campaign, o.id, least(o.id, coalesce(min(u.anc), o.id)) AS cycle_id,
       CAST(count(u.anc) + 1 AS INTEGER) AS cycle_length
FROM oncycle o LEFT JOIN up u ON o.campaign = u.campaign AND o.id = u.id
GROUP BY o.campaign, o.id
"""


def orphan_members(spark: SparkSession, data_dir: str, house_max_id: int = 500) -> DataFrame:
    """Members whose member sponsor is absent from their campaign."""
    members = roster(spark, data_dir).select("campaign", "id", "sponsor_id")
    present = members.select(F.col("campaign").alias("_c"), F.col("id").alias("_id"))
    candidates = members.where(F.col("sponsor_id") > house_max_id)
    orphans = candidates.join(present, (candidates["campaign"] == present["_c"])
                              & (candidates["sponsor_id"] == present["_id"]), "left_anti")
    known = members.select(F.col("id").alias("_known")).distinct()
    return (orphans.join(known, orphans["sponsor_id"] == known["_known"], "left")
                   .select("campaign", "id", "sponsor_id",
                           F.col("_known").isNotNull().alias("sponsor_elsewhere")))


ORPHAN_MEMBERS_SQL = f"""
WITH cur AS ({CURRENT_ROSTER_SQL})
SELECT c.campaign, c.id, c.sponsor_id,
       EXISTS (SELECT 1 FROM cur o WHERE o.id = c.sponsor_id) AS sponsor_elsewhere
FROM cur c
WHERE c.sponsor_id > 500
  AND NOT EXISTS (SELECT 1 FROM cur p WHERE p.campaign = c.campaign AND p.id = c.sponsor_id)
"""


def branch_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and deepest generation of every branch per campaign."""
    labels = assign_toplines(roster(spark, data_dir))
    return (labels.where(F.col("topline_id").isNotNull())
                  .groupBy("campaign", "topline_id")
                  .agg(F.count(F.lit(1)).alias("members"),
                       F.max("generation").cast("int").alias("max_generation")))


BRANCH_DEPTH_SQL = f"""
WITH t AS ({TOPLINES_SQL})
SELECT campaign, topline_id, CAST(count(*) AS BIGINT) AS members,
       CAST(max(generation) AS INTEGER) AS max_generation
FROM t WHERE topline_id IS NOT NULL GROUP BY campaign, topline_id
"""


def badge_mix_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per badge title (case and surrounding spaces ignored) per branch."""
    members = roster_columns(spark, data_dir, "badge_title")
    labels = assign_toplines(members).select("campaign", "id", "topline_id")
    badges = members.select("campaign", "id", F.lower(F.trim("badge_title")).alias("badge"))
    return (labels.where(F.col("topline_id").isNotNull())
                  .join(badges, ["campaign", "id"], "inner")
                  .groupBy("campaign", "topline_id", "badge")
                  .agg(F.count(F.lit(1)).alias("members")))


BADGE_MIX_BY_BRANCH_SQL = f"""
WITH t AS ({TOPLINES_SQL}), cur AS ({CURRENT_ROSTER_SQL})
SELECT t.campaign, t.topline_id, lower(trim(c.badge_title)) AS badge,
       CAST(count(*) AS BIGINT) AS members
FROM t JOIN cur c ON t.campaign = c.campaign AND t.id = c.id
WHERE t.topline_id IS NOT NULL GROUP BY 1, 2, 3
"""
