"""Repairs for links that broke: new sponsors for orphans, owners for unmatched volume.

Both look for the nearest period in which the link still held.  A member or an account has at
most one entry per reporting period, so what is searched for one of them is always small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.operators.upline import marked_upline
from arbor.plans.common import CURRENT_ROSTER_SQL, calendar, roster, roster_columns
from arbor.plans.quality import UNMATCHED_VOLUME_SQL, unmatched_volume
from arbor.session import cut_lineage


def sponsor_histories(members: DataFrame) -> DataFrame:
    """(member, history): each member's sponsor in every campaign, latest first."""
    entry = F.struct("campaign", "sponsor_id")
    return members.groupBy(F.col("id").alias("member")).agg(F.sort_array(F.collect_list(entry), asc=False).alias("history"))


def reattach(members: DataFrame, house_max_id: int = 500) -> DataFrame:
    """A new sponsor for every member whose member sponsor is absent from the campaign.

    The search climbs through time: each step takes the missing sponsor's latest row before
    the campaign and goes on from the sponsor named there, until that one is a house account
    (outcome ``house``) or still present (``member``).  It is in vain (``none``) when a sponsor
    has no earlier row, when the climb comes back to a sponsor it has already left, and when the
    member found belongs to the orphan's own group.  ``steps_up`` counts the rows taken.
    """
    links = members.select("campaign", "id", "sponsor_id")
    present = links.select("campaign", F.col("id").alias("found"), F.lit(True).alias("is_present"))
    histories = cut_lineage(sponsor_histories(links.where(F.col("id") > house_max_id)))
    absent = links.where(F.col("sponsor_id") > house_max_id).join(
        present.select("campaign", F.col("found").alias("sponsor_id")), ["campaign", "sponsor_id"], "left_anti")
    state = cut_lineage(absent.select("campaign", "id", "sponsor_id", F.col("sponsor_id").alias("at"), F.array("sponsor_id").alias("left"),
                                      F.lit(0).alias("steps_up")))
    done = None
    while not state.isEmpty():
        # Orphans of one sponsor and campaign share a step.
        steps = state.select("campaign", "at").distinct().join(histories, F.col("at") == F.col("member"), "left")
        earlier = F.get(F.filter("history", lambda h: h["campaign"] < F.col("campaign")), F.lit(0))
        steps = steps.select("campaign", "at", earlier.alias("row")).select(
            "campaign", "at", F.col("row").isNotNull().alias("has_row"), F.col("row.sponsor_id").alias("found"))
        steps = steps.join(present, ["campaign", "found"], "left")
        moved = state.join(steps, ["campaign", "at"])
        outcome = (F.when(~F.col("has_row"), "none")
                    .when(F.col("found").isNull() | (F.col("found") <= house_max_id), "house")
                    .when(F.col("is_present"), "member")
                    .when(F.array_contains("left", F.col("found")), "none"))
        moved = cut_lineage(moved.select("campaign", "id", "sponsor_id", "found", "left", outcome.alias("outcome"),
                                         (F.col("steps_up") + F.col("has_row").cast("int")).alias("steps_up")))
        ended = moved.where(F.col("outcome").isNotNull()).drop("left")
        done = ended if done is None else done.unionByName(ended)
        state = moved.where(F.col("outcome").isNull()).select(
            "campaign", "id", "sponsor_id", F.col("found").alias("at"), F.array_append("left", F.col("found")).alias("left"), "steps_up")
    if done is None:
        done = absent.select("campaign", "id", "sponsor_id", F.lit(None).cast("bigint").alias("found"),
                             F.lit("none").alias("outcome"), F.lit(0).alias("steps_up"))

    # An orphan ends its own group's chains, so the orphan on a chain tells the group.
    found = done.where("outcome = 'member'").select("campaign", F.col("found").alias("id")).distinct()
    campaigns = found.select("campaign").distinct()
    orphans = absent.select("campaign", "id", F.col("id").alias("orphan"))
    marked, _ = marked_upline(links.join(campaigns, "campaign", "left_semi").join(orphans, ["campaign", "id"], "left"), F.col("orphan"),
                              farthest=True, hot_max_id=house_max_id)
    tops = marked.select("campaign", F.col("id").alias("found"), F.col("mark").alias("top"))
    done = done.join(tops, ["campaign", "found"], "left")
    outcome = F.when((F.col("outcome") == "member") & (F.col("top") == F.col("id")), "none").otherwise(F.col("outcome"))
    return done.withColumn("outcome", outcome).select(
        "campaign", "id", "sponsor_id", F.when(F.col("outcome") != "none", F.col("found")).alias("proposed_sponsor_id"),
        "outcome", F.col("steps_up").cast("int").alias("steps_up"))


def orphan_reattachment(spark: SparkSession, data_dir: str, house_max_id: int = 500) -> DataFrame:
    """Propose for every orphan the nearest former upline who is still there."""
    return reattach(roster_columns(spark, data_dir), house_max_id)


def nearest_holders(wanted: DataFrame, holders: DataFrame, key: str, period: str) -> DataFrame:
    """``wanted`` with ``distance``, ``from_campaign`` and ``holder`` of the holder row nearest in time.

    ``holders`` has ``campaign`` and ``id``.  One pass in time order carries the last holder
    forward and the next one back, so no two periods are compared with each other.  Ties go to
    the smaller campaign, then the smaller id.
    """
    rows = holders.groupBy(key, period, "campaign").agg(F.min("id").alias("id"))
    entry = F.struct(F.col(period).alias("period"), "campaign", "id")
    both = wanted.select("*", F.lit(None).cast(rows.select(entry.alias("e")).schema["e"].dataType).alias("_held")).unionByName(
        rows.select(key, period, entry.alias("_held")), allowMissingColumns=True)
    order = Window.partitionBy(key).orderBy(period)
    before = F.last("_held", ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first("_held", ignorenulls=True).over(order.rangeBetween(Window.currentRow, Window.unboundedFollowing))

    def apart(name: str):
        return F.when(F.col(name).isNotNull(), F.struct(F.abs(F.col(f"{name}.period") - F.col(period)).alias("distance"),
                                                        F.col(f"{name}.campaign").alias("from_campaign"), F.col(f"{name}.id").alias("holder")))

    return (both.select("*", before.alias("_before"), after.alias("_after")).where(F.col("_held").isNull())
                .select(*wanted.columns, F.least(apart("_before"), apart("_after")).alias("_nearest"))
                .select(*wanted.columns, "_nearest.*"))


def volume_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely owner of volume that no member of its campaign can take."""
    periods = F.broadcast(calendar(spark, data_dir).select("campaign", "campaign_id"))
    members = roster_columns(spark, data_dir, "account_key")
    lost = unmatched_volume(spark, data_dir).where("reason = 'no_member'").drop("reason")
    lost = lost.join(periods.withColumnRenamed("campaign", "yyyycc"), "yyyycc")
    holders = members.where(F.col("account_key").isNotNull()).select("account_key", "campaign", "id").join(periods, "campaign")
    found = nearest_holders(lost, holders, "account_key", "campaign_id")
    present = members.select(F.col("campaign").alias("yyyycc"), F.col("id").alias("holder"), F.lit(True).alias("_present"))
    found = found.join(present, ["yyyycc", "holder"], "left")
    return found.select("account_key", "yyyycc", "qv_dtc", F.col("holder").alias("id"), "from_campaign", "distance",
                        F.when(F.col("holder").isNotNull(), F.coalesce("_present", F.lit(False))).alias("on_roster"))


VOLUME_RECOVERY_SQL = f"""
WITH lost AS (SELECT u.*, k.campaign_id FROM ({UNMATCHED_VOLUME_SQL}) u JOIN campaign_calendar k ON k.campaign = u.yyyycc
              WHERE u.reason = 'no_member'),
cur AS ({CURRENT_ROSTER_SQL}),
near AS (
  SELECT l.account_key, l.yyyycc, c.id, c.campaign, abs(k.campaign_id - l.campaign_id) AS distance,
         row_number() OVER (PARTITION BY l.account_key, l.yyyycc
                            ORDER BY abs(k.campaign_id - l.campaign_id), c.campaign, c.id) AS place
  FROM lost l JOIN cur c ON c.account_key = l.account_key JOIN campaign_calendar k ON k.campaign = c.campaign)
SELECT l.account_key, l.yyyycc, l.qv_dtc, n.id, n.campaign AS from_campaign, n.distance,
       CASE WHEN n.id IS NOT NULL THEN EXISTS (SELECT 1 FROM cur o WHERE o.campaign = l.yyyycc AND o.id = n.id) END AS on_roster
FROM lost l LEFT JOIN near n ON n.account_key = l.account_key AND n.yyyycc = l.yyyycc AND n.place = 1
"""
