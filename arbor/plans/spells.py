"""The history table: one row per spell in which a member's sponsor, badge and status stayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.operators.versions import latest_rows
from arbor.plans.common import CURRENT_ROSTER_SQL
from arbor.plans.hierarchy import output_folder
from arbor.sources.storage import write_table
from arbor.sources.tables import read_rep_roster

# Rows that one task sorts at once.
ROWS_PER_TASK = 500_000
KEPT = ["sponsor_id", "badge", "status"]


def spells(members: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The longest runs of neighbouring ``campaigns`` in which a member's ``KEPT`` columns are equal.

    A member has one row per reporting period, so a window over a member stays small.  It goes by
    the campaign, as the places do: rows that come by member and campaign are not sorted again.
    """
    numbered = campaigns.select("campaign").distinct().select(
        "campaign", F.row_number().over(Window.orderBy("campaign")).alias("_place"), F.max("campaign").over(Window.partitionBy()).alias("_newest"))
    rows = members.join(F.broadcast(numbered), "campaign")
    order = Window.partitionBy("id").orderBy("campaign")
    same = F.lag("_place").over(order) == F.col("_place") - 1
    for name in KEPT:
        same = same & F.lag(name).over(order).eqNullSafe(F.col(name))
    opened = rows.withColumn("_opens", (~F.coalesce(same, F.lit(False))).cast("int"))
    grouped = opened.withColumn("_spell", F.sum("_opens").over(order)).groupBy("id", "_spell", *KEPT)
    return (grouped.agg(F.min("campaign").alias("from_campaign"), F.max("campaign").alias("to_campaign"), F.count("*").alias("campaigns"),
                        F.max(F.col("campaign") == F.col("_newest")).alias("is_open"))
                   .select("id", "from_campaign", "to_campaign", "campaigns", *KEPT, "is_open"))


def member_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the history table of all members and store it; open spells reach the newest campaign."""
    out = out_dir or output_folder(spark, "member-history")
    extracts = read_rep_roster(spark, data_dir)
    # All steps go by member, so the rows are dealt and sorted once, in parts that don't grow with the roster.
    parts = max(spark.sparkContext.defaultParallelism, extracts.count() // ROWS_PER_TASK + 1)
    current = latest_rows(extracts.repartition(parts, "id"), ["id", "campaign"], "extracted_at")
    members = current.select("campaign", "id", "sponsor_id", F.lower(F.trim("badge_title")).alias("badge"), "status")
    history = spells(members, extracts)
    write_table(history, f"{out}/history", None)
    return spark.read.schema(history.schema).parquet(f"{out}/history")


MEMBER_HISTORY_SQL = f"""
WITH cur AS (SELECT campaign, id, sponsor_id, lower(trim(badge_title)) AS badge, status FROM ({CURRENT_ROSTER_SQL})),
place AS (SELECT campaign, row_number() OVER (ORDER BY campaign) AS n FROM (SELECT DISTINCT campaign FROM rep_roster)),
runs AS (SELECT c.*, p.n - row_number() OVER (PARTITION BY id, sponsor_id, badge, status ORDER BY p.n) AS run
         FROM cur c JOIN place p USING (campaign))
SELECT id, min(campaign) AS from_campaign, max(campaign) AS to_campaign, count(*) AS campaigns, sponsor_id, badge, status,
       max(campaign) = (SELECT max(campaign) FROM rep_roster) AS is_open
FROM runs GROUP BY id, sponsor_id, badge, status, run
"""
