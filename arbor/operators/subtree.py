"""Subtree aggregates computed from the upline walk.

A member y is a descendant of x exactly when x is on y's upline (members of
a cycle are each other's descendants).  Exploding each upline into
(ancestor, member) pairs and aggregating by ancestor therefore gives
descendant counts and downline volume for every member at once, with no
per-level loop.  The aggregation is partial on the map side, so a large
branch (one ancestor shared by many members) is combined inside each task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.operators.upline import upline
from arbor.session import cut_lineage


def zero() -> "F.Column":
    """Decimal zero in the type of volume sums."""
    return F.lit(0).cast("decimal(28,2)")


def descendant_totals(walk: DataFrame, value_col: str | None = None) -> DataFrame:
    """Per (campaign, id): number of descendants and, optionally, the sum of
    ``value_col`` over them.  Members without descendants have no row."""
    cols = ["campaign", F.explode("up").alias("ancestor")]
    if value_col:
        cols.append(F.col(value_col))
    pairs = walk.select(*cols)
    aggs = [F.count(F.lit(1)).alias("descendants")]
    if value_col:
        aggs.append(F.sum(value_col).alias("descendant_value"))
    return pairs.groupBy("campaign", F.col("ancestor").alias("id")).agg(*aggs)


def downline_values(members: DataFrame, value_col: str) -> DataFrame:
    """Per (campaign, id) with recruits: the sum of ``value_col`` over the whole downline, as ``below``.

    Every member of a downline is a direct recruit of its top or of another member in it.  So the
    recruits' values are summed per sponsor first, and only members with recruits are paired with
    their ancestors.  On a sponsor loop a member is its own downline's recruit; it does not count.
    """
    direct = (members.where(F.col("sponsor_id").isNotNull()).groupBy("campaign", F.col("sponsor_id").alias("id"))
                     .agg(F.sum(value_col).alias("_direct")))
    leading = cut_lineage(members.select("campaign", "id", "sponsor_id", value_col).join(direct, ["campaign", "id"]))
    walk = upline(leading.select("campaign", "id", "sponsor_id")).drop("sponsor_id").join(leading.drop("sponsor_id"), ["campaign", "id"])
    pairs = walk.select("campaign", "id", "tail", value_col, "_direct", F.posexplode(F.concat(F.array("id"), "up")).alias("_hops", "_above"))
    itself = F.when((F.col("_hops") == 0) & (F.col("tail") == F.col("id")), F.col(value_col)).otherwise(zero())
    return pairs.groupBy("campaign", F.col("_above").alias("id")).agg(F.sum(F.col("_direct") - itself).alias("below"))


def recruit_counts(members: DataFrame) -> DataFrame:
    """Per (campaign, sponsor_id): number of members naming that sponsor."""
    return (members.where(F.col("sponsor_id").isNotNull())
                   .groupBy("campaign", F.col("sponsor_id").alias("id"))
                   .agg(F.count(F.lit(1)).alias("recruits")))


def cycle_members(walk: DataFrame) -> DataFrame:
    """Members lying on a sponsor cycle, with the cycle's smallest id and length.

    Following sponsors from a cycle member returns to it, so its walk ends
    on itself (``tail == id``) and its upline is the rest of the cycle.
    """
    on_cycle = walk.where(F.col("tail") == F.col("id"))
    return on_cycle.select(
        "campaign", "id",
        F.when(F.size("up") == 0, F.col("id"))
         .otherwise(F.least(F.col("id"), F.array_min("up"))).alias("cycle_id"),
        (F.size("up") + 1).cast("int").alias("cycle_length"))


def leg_totals(recruits: DataFrame) -> DataFrame:
    """Legs of every sponsor from its recruits' ``group_qv_dtc``.

    ``recruits`` holds campaign, id, sponsor_id and group_qv_dtc per member.
    Returns per (campaign, sponsor): legs, top_leg_id (greatest leg volume,
    ties to the smaller id), top_leg_qv_dtc and other_legs_qv_dtc.
    """
    order = F.struct(F.col("group_qv_dtc"), (-F.col("id")).alias("_neg_id"))
    legs = (recruits.where(F.col("sponsor_id").isNotNull())
                    .groupBy("campaign", F.col("sponsor_id").alias("id"))
                    .agg(F.count(F.lit(1)).alias("legs"),
                         F.max_by("id", order).alias("top_leg_id"),
                         F.max_by("group_qv_dtc", order).alias("top_leg_qv_dtc"),
                         F.sum("group_qv_dtc").alias("_all")))
    return legs.select("campaign", "id", "legs", "top_leg_id",
                       F.col("top_leg_qv_dtc").cast("decimal(28,2)").alias("top_leg_qv_dtc"),
                       (F.col("_all") - F.col("top_leg_qv_dtc")).cast("decimal(28,2)")
                       .alias("other_legs_qv_dtc"))
