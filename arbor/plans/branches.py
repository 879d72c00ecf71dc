"""Branch reports: size, volume, ranking and period-over-period change per topline,
plus campaign overviews, newcomer and recruiting counts.

Aggregations run on the topline labels; each is a ``groupBy`` whose partial
aggregation combines a large branch inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.operators.labels import assign_toplines
from arbor.operators.periods import match_periods
from arbor.operators.ranking import rank_descending
from arbor.operators.subtree import zero
from arbor.plans.common import (CURRENT_ROSTER_SQL, CURRENT_VOLUME_SQL, TOPLINES_SQL, calendar,
                                own_volume, roster, roster_columns, volume)
from arbor.session import cut_lineage
from arbor.sources.tables import read_rep_roster

TOP_BRANCHES = 10
CHANGE_OFFSET = -1


def labelled_with_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current roster members with topline_id, generation, qv and own_qv_dtc.

    Volume is attached before the roster is materialised and travels along
    with the labels, so nothing is joined to them afterwards.
    """
    members = roster(spark, data_dir).select("campaign", "id", "sponsor_id", "account_key", "qv")
    members = cut_lineage(own_volume(members, volume(spark, data_dir)))
    return assign_toplines(members, carry=("account_key", "qv", "own_qv_dtc")).drop("sponsor_id")


def branch_totals(labelled: DataFrame) -> DataFrame:
    """Members, roster volume and campaign volume per campaign and topline."""
    return (labelled.where(F.col("topline_id").isNotNull())
                    .groupBy("campaign", "topline_id")
                    .agg(F.count(F.lit(1)).alias("members"),
                         F.coalesce(F.sum("qv"), zero()).cast("decimal(28,2)").alias("qv"),
                         F.coalesce(F.sum("own_qv_dtc"), zero()).cast("decimal(28,2)")
                          .alias("qv_dtc")))


def branch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, roster volume and campaign volume of every branch per campaign."""
    return branch_totals(labelled_with_volume(spark, data_dir))


_LABELLED_SQL = f"""
WITH t AS ({TOPLINES_SQL}), cur AS ({CURRENT_ROSTER_SQL}), vol AS ({CURRENT_VOLUME_SQL}),
lv AS (
  SELECT c.campaign, c.id, c.sponsor_id, c.qv, t.topline_id, t.generation, v.qv_dtc AS own
  FROM cur c JOIN t ON t.campaign = c.campaign AND t.id = c.id
  LEFT JOIN vol v ON v.account_key = c.account_key AND v.yyyycc = c.campaign)
"""

_BRANCH_SQL = _LABELLED_SQL + """,
b AS (
  SELECT campaign, topline_id, CAST(count(*) AS BIGINT) AS members,
         CAST(coalesce(sum(qv), 0) AS DECIMAL(28, 2)) AS qv,
         CAST(coalesce(sum(own), 0) AS DECIMAL(28, 2)) AS qv_dtc
  FROM lv WHERE topline_id IS NOT NULL GROUP BY campaign, topline_id)
"""

BRANCH_VOLUME_SQL = _BRANCH_SQL + "SELECT * FROM b"


def generation_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and campaign volume per generation and campaign."""
    labelled = labelled_with_volume(spark, data_dir)
    return (labelled.where(F.col("generation").isNotNull())
                    .groupBy("campaign", "generation")
                    .agg(F.count(F.lit(1)).alias("members"),
                         F.coalesce(F.sum("own_qv_dtc"), zero()).cast("decimal(28,2)")
                          .alias("qv_dtc")))


GENERATION_VOLUME_SQL = _LABELLED_SQL + """
SELECT campaign, generation, CAST(count(*) AS BIGINT) AS members,
       CAST(coalesce(sum(own), 0) AS DECIMAL(28, 2)) AS qv_dtc
FROM lv WHERE generation IS NOT NULL GROUP BY campaign, generation
"""


def top_branches(spark: SparkSession, data_dir: str, top: int = TOP_BRANCHES) -> DataFrame:
    """The ``top`` branches by campaign volume in each campaign.

    The rank filter sits right above the window, so Spark keeps only each
    task's own top rows before the shuffle (a group limit), and no campaign
    is ever sorted whole in one task.
    """
    branches = branch_volume(spark, data_dir)
    w = Window.partitionBy("campaign").orderBy(F.col("qv_dtc").desc(), F.col("topline_id"))
    ranked = branches.withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= top)
                  .select("campaign", F.col("rank").cast("int"), "topline_id", "qv_dtc"))


TOP_BRANCHES_SQL = _BRANCH_SQL + f"""
SELECT campaign, CAST(rank AS INTEGER) AS rank, topline_id, qv_dtc FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY qv_dtc DESC, topline_id) AS rank
  FROM b) WHERE rank <= {TOP_BRANCHES}
"""


def rank_in_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every member within its branch by own campaign volume."""
    labelled = cut_lineage(labelled_with_volume(spark, data_dir)
                           .where(F.col("topline_id").isNotNull())
                           .select("campaign", "id", "topline_id",
                                   F.coalesce(F.col("own_qv_dtc"), zero()).cast("decimal(28,2)")
                                    .alias("own_qv_dtc")))
    ranked = rank_descending(labelled, ["campaign", "topline_id"], "own_qv_dtc", "rank")
    sizes = labelled.groupBy("campaign", "topline_id").agg(
        F.count(F.lit(1)).alias("branch_members"))
    return (ranked.join(sizes, ["campaign", "topline_id"], "inner")
                  .select("campaign", "id", "topline_id", "own_qv_dtc", "rank", "branch_members"))


RANK_IN_BRANCH_SQL = _LABELLED_SQL + """
SELECT campaign, id, topline_id, CAST(coalesce(own, 0) AS DECIMAL(28, 2)) AS own_qv_dtc,
       CAST(rank() OVER (PARTITION BY campaign, topline_id ORDER BY coalesce(own, 0) DESC) AS BIGINT)
         AS rank,
       CAST(count(*) OVER (PARTITION BY campaign, topline_id) AS BIGINT) AS branch_members
FROM lv WHERE topline_id IS NOT NULL
"""


def branch_volume_change(spark: SparkSession, data_dir: str,
                         offset: int = CHANGE_OFFSET) -> DataFrame:
    """Each branch's campaign volume next to the same branch ``offset`` periods away."""
    branches = branch_volume(spark, data_dir).select("campaign", "topline_id", "qv_dtc")
    matched = match_periods(branches, calendar(spark, data_dir), ["topline_id"], "campaign",
                            offset, ["qv_dtc"])
    return matched.select("campaign", "topline_id", "qv_dtc", "other_campaign", "other_qv_dtc")


BRANCH_VOLUME_CHANGE_SQL = _BRANCH_SQL + f"""
SELECT b.campaign, b.topline_id, b.qv_dtc, o.campaign AS other_campaign, p.qv_dtc AS other_qv_dtc
FROM b LEFT JOIN campaign_calendar c ON c.campaign = b.campaign
LEFT JOIN campaign_calendar o ON o.campaign_id = c.campaign_id + ({CHANGE_OFFSET})
LEFT JOIN b p ON p.campaign = o.campaign AND p.topline_id = b.topline_id
"""


def first_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """id and first_campaign: the smallest campaign with a roster row for the id."""
    return (read_rep_roster(spark, data_dir).groupBy("id")
            .agg(F.min("campaign").alias("first_campaign")))


_FIRST_SQL = "first AS (SELECT id, min(campaign) AS first_campaign FROM rep_roster GROUP BY id)"


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview line per roster campaign."""
    members = roster_columns(spark, data_dir, "qv")
    labels = assign_toplines(members).select("campaign", "id", "topline_id", "generation")
    base = members.select("campaign", "id", "qv").join(labels, ["campaign", "id"], "inner")
    per_campaign = base.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_distinct("topline_id").alias("toplines"),
        F.max("generation").cast("int").alias("max_generation"),
        F.coalesce(F.sum("qv"), zero()).cast("decimal(28,2)").alias("qv"))
    newcomers = (first_campaigns(spark, data_dir)
                 .groupBy(F.col("first_campaign").alias("campaign"))
                 .agg(F.count(F.lit(1)).alias("newcomers")))
    vol = (volume(spark, data_dir).groupBy(F.col("yyyycc").alias("campaign"))
           .agg(F.sum("qv_dtc").alias("_v")))
    return (per_campaign.join(newcomers, "campaign", "left").join(vol, "campaign", "left")
            .select("campaign", "members",
                    F.coalesce("newcomers", F.lit(0)).cast("bigint").alias("newcomers"),
                    F.col("toplines").cast("bigint"), "max_generation", "qv",
                    F.coalesce(F.col("_v"), zero()).cast("decimal(28,2)").alias("qv_dtc")))


CAMPAIGN_SUMMARY_SQL = f"""
WITH t AS ({TOPLINES_SQL}), cur AS ({CURRENT_ROSTER_SQL}), vol AS ({CURRENT_VOLUME_SQL}),
{_FIRST_SQL}
SELECT c.campaign, CAST(count(*) AS BIGINT) AS members,
       CAST((SELECT count(*) FROM first f WHERE f.first_campaign = c.campaign) AS BIGINT) AS newcomers,
       CAST(count(DISTINCT t.topline_id) AS BIGINT) AS toplines,
       CAST(max(t.generation) AS INTEGER) AS max_generation,
       CAST(coalesce(sum(c.qv), 0) AS DECIMAL(28, 2)) AS qv,
       CAST(coalesce((SELECT sum(v.qv_dtc) FROM vol v WHERE v.yyyycc = c.campaign), 0)
            AS DECIMAL(28, 2)) AS qv_dtc
FROM cur c JOIN t ON t.campaign = c.campaign AND t.id = c.id
GROUP BY c.campaign
"""


def newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newcomers (first roster campaign of the id) per campaign and branch."""
    labels = assign_toplines(roster(spark, data_dir)).select("campaign", "id", "topline_id")
    first = first_campaigns(spark, data_dir)
    new = labels.join(first, (labels["id"] == first["id"])
                      & (labels["campaign"] == first["first_campaign"]), "left_semi")
    return new.groupBy("campaign", "topline_id").agg(F.count(F.lit(1)).alias("newcomers"))


NEWCOMERS_SQL = f"""
WITH t AS ({TOPLINES_SQL}), {_FIRST_SQL}
SELECT t.campaign, t.topline_id, CAST(count(*) AS BIGINT) AS newcomers
FROM t JOIN first f ON f.id = t.id AND f.first_campaign = t.campaign
GROUP BY t.campaign, t.topline_id
"""


def recruits_per_sponsor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recruits of each sponsor per campaign and how many of them are new."""
    members = roster(spark, data_dir).select("campaign", "id", "sponsor_id")
    first = first_campaigns(spark, data_dir)
    flagged = members.join(first, "id", "left").withColumn(
        "_new", (F.col("first_campaign") == F.col("campaign")).cast("int"))
    return (flagged.where(F.col("sponsor_id").isNotNull())
                   .groupBy("campaign", "sponsor_id")
                   .agg(F.count(F.lit(1)).alias("recruits"),
                        F.sum("_new").cast("bigint").alias("new_recruits")))


RECRUITS_PER_SPONSOR_SQL = f"""
WITH cur AS ({CURRENT_ROSTER_SQL}), {_FIRST_SQL}
SELECT c.campaign, c.sponsor_id, CAST(count(*) AS BIGINT) AS recruits,
       CAST(sum(CASE WHEN f.first_campaign = c.campaign THEN 1 ELSE 0 END) AS BIGINT) AS new_recruits
FROM cur c JOIN first f ON f.id = c.id
WHERE c.sponsor_id IS NOT NULL GROUP BY c.campaign, c.sponsor_id
"""
