"""Interval numbers of a sponsor forest: every downline becomes one range of positions.

Members are numbered in depth-first order, so a member's whole downline stands directly
behind it.  The end of each range comes from neighbouring rows: where the next member stands
no deeper than this one, the branches between their levels end here.  Each member is closed
by exactly one row, so the work grows with the members and not with (ancestor, member) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.operators.ranking import consecutive_positions


def interval_numbers(walk: DataFrame) -> DataFrame:
    """campaign, id, ``level``, ``position`` and ``last_position`` of every row of an upline walk.

    Trees are ordered by their first member's sponsor (nulls last) and id, recruits by id.
    Members on a sponsor loop and everyone below them have null numbers.
    """
    chain = F.concat(F.array("id"), F.col("up"))
    rows = walk.select("campaign", "id", "tail", chain.alias("chain"))
    loops = F.coalesce(F.array_contains("chain", F.col("tail")), F.lit(False))
    # The numbering has stored its rows: reading them twice costs less than storing the chains again.
    numbered = consecutive_positions(
        rows.where(~loops).withColumn("level", F.size("chain")), ["campaign"], [F.col("tail").asc_nulls_last(), F.reverse("chain")])
    following = numbered.select("campaign", (F.col("position") - 1).alias("position"), F.col("level").alias("next_level"))
    ended = F.col("level") - F.coalesce("next_level", F.lit(1)) + 1
    ends = (numbered.join(following, ["campaign", "position"], "left").where(ended > 0)
                    .select("campaign", F.explode(F.slice("chain", F.lit(1), ended)).alias("id"), F.col("position").alias("last_position")))
    empty = F.lit(None)
    return (numbered.select("campaign", "id", "level", "position").join(ends, ["campaign", "id"])
                    .unionByName(rows.where(loops).select("campaign", "id", empty.cast("int").alias("level"), empty.cast("bigint").alias("position"),
                                                          empty.cast("bigint").alias("last_position"))))


def downline_range(index: DataFrame, campaign: int, member_id: int) -> DataFrame:
    """The whole downline of one member, read from the index as a range; empty if it has no numbers."""
    start = index.where((F.col("campaign") == campaign) & (F.col("id") == member_id)).select(
        F.col("position").alias("_from"), F.col("last_position").alias("_to"))
    return (index.where(F.col("campaign") == campaign)
                 .join(F.broadcast(start), (F.col("position") > F.col("_from")) & (F.col("position") <= F.col("_to"))).drop("_from", "_to"))
