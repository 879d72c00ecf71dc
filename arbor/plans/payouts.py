"""The pay-out run: members earn shares of the volume of their first downline levels."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.operators.subtree import zero
from arbor.plans.common import CURRENT_ROSTER_SQL, CURRENT_VOLUME_SQL, own_volume, roster, volume
from arbor.plans.hierarchy import output_folder
from arbor.plans.refresh import read_stored
from arbor.session import cut_lineage
from arbor.sources.storage import write_partitions

RATES = (Decimal("0.05"), Decimal("0.03"), Decimal("0.01"))


def near_uplines(members: DataFrame, levels: int) -> DataFrame:
    """``members`` with ``earners``: their sponsor, its sponsor and so on, up to ``levels`` of them.

    A sponsor must be present in the campaign.  On a loop each one counts once, at its nearest
    level, and never the member itself.
    """
    links = members.select("campaign", F.col("id").alias("_next"), F.col("sponsor_id").alias("_above"), F.lit(True).alias("_present"))
    rows = members.withColumns({"_next": F.col("sponsor_id"), "earners": F.array().cast("array<bigint>")})
    for _ in range(levels):
        # Without a next sponsor there is nothing to look up, and null keys would meet in one task.
        found = rows.where(F.col("_next").isNotNull()).join(links, ["campaign", "_next"], "left")
        grows = F.coalesce("_present", F.lit(False)) & ~F.array_contains(F.concat(F.array("id"), "earners"), F.col("_next"))
        grown = found.select(*members.columns, F.when(grows, F.col("_above")).alias("_next"),
                             F.when(grows, F.array_append("earners", F.col("_next"))).otherwise(F.col("earners")).alias("earners"))
        rows = grown.unionByName(rows.where(F.col("_next").isNull()))
    return rows.drop("_next")


def payouts(members: DataFrame, rates: tuple[Decimal, ...] = RATES, house_max_id: int = 500) -> tuple[DataFrame, DataFrame]:
    """(pay-outs per earner, the lines behind them) from members with ``own_qv_dtc``."""
    up = near_uplines(members.select("campaign", "id", "sponsor_id", "own_qv_dtc"), len(rates))
    lines = cut_lineage(up.select("campaign", F.col("id").alias("source_id"), "own_qv_dtc", F.posexplode("earners").alias("level", "id"))
                          .where(F.col("id") > house_max_id)
                          .select("campaign", "id", "source_id", (F.col("level") + 1).alias("level"),
                                  F.coalesce("own_qv_dtc", zero()).cast("decimal(18,2)").alias("qv_dtc")))
    sums = [F.coalesce(F.sum(F.when(F.col("level") == n, F.col("qv_dtc"))), zero()).cast("decimal(28,2)").alias(f"level{n}_qv_dtc")
            for n in range(1, len(rates) + 1)]
    earned = sum((F.col(f"level{n}_qv_dtc").cast("decimal(24,2)") * F.lit(rate) for n, rate in enumerate(rates, 1)), F.lit(Decimal(0)))
    paid = (lines.groupBy("campaign", "id").agg(F.min("level").alias("nearest"), *sums).where("nearest = 1").drop("nearest")
                 .withColumn("payout", F.round(earned, 2).cast("decimal(28,2)")))
    return paid, lines.where("qv_dtc != 0")


def commission_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, campaigns=None,
                   rates: tuple[Decimal, ...] = RATES) -> DataFrame:
    """Pay out chosen campaigns (default all) and store pay-outs and lines by campaign.

    Running a campaign again replaces what is stored for it; other campaigns stay.
    """
    out = out_dir or output_folder(spark, "commission-run")
    members = roster(spark, data_dir).select("campaign", "id", "sponsor_id", "account_key")
    if campaigns is not None:
        members = members.where(F.col("campaign").isin(list(campaigns)))
    paid, lines = payouts(cut_lineage(own_volume(members, volume(spark, data_dir))), rates)
    write_partitions(lines, f"{out}/lines", replaced=campaigns)
    write_partitions(paid, f"{out}/payouts", replaced=campaigns)
    return read_stored(spark, f"{out}/payouts", paid.schema).select(paid.columns)


COMMISSION_RUN_SQL = f"""
WITH cur AS ({CURRENT_ROSTER_SQL}), vol AS ({CURRENT_VOLUME_SQL}),
m AS (SELECT c.campaign, c.id, c.sponsor_id, coalesce(v.qv_dtc, 0) AS own FROM cur c
      LEFT JOIN vol v ON v.account_key = c.account_key AND v.yyyycc = c.campaign),
l1 AS (SELECT e.campaign, e.id, s.id AS source, s.own, 1 AS level FROM m e
       JOIN m s ON s.campaign = e.campaign AND s.sponsor_id = e.id WHERE s.id <> e.id),
l2 AS (SELECT l.campaign, l.id, s.id AS source, s.own, 2 AS level FROM l1 l
       JOIN m s ON s.campaign = l.campaign AND s.sponsor_id = l.source WHERE s.id <> l.id),
l3 AS (SELECT l.campaign, l.id, s.id AS source, s.own, 3 AS level FROM l2 l
       JOIN m s ON s.campaign = l.campaign AND s.sponsor_id = l.source WHERE s.id <> l.id),
every AS (SELECT campaign, id, source, any_value(own) AS own, min(level) AS level
          FROM (FROM l1 UNION ALL FROM l2 UNION ALL FROM l3) WHERE id > 500 GROUP BY campaign, id, source),
sums AS (SELECT campaign, id, coalesce(sum(own) FILTER (level = 1), 0) AS a, coalesce(sum(own) FILTER (level = 2), 0) AS b,
                coalesce(sum(own) FILTER (level = 3), 0) AS c FROM every GROUP BY campaign, id HAVING min(level) = 1)
SELECT campaign, id, CAST(a AS DECIMAL(28, 2)) AS level1_qv_dtc, CAST(b AS DECIMAL(28, 2)) AS level2_qv_dtc,
       CAST(c AS DECIMAL(28, 2)) AS level3_qv_dtc,
       CAST(round(CAST(a * 5 + b * 3 + c AS DECIMAL(30, 2)) * CAST(0.01 AS DECIMAL(3, 2)), 2) AS DECIMAL(28, 2)) AS payout
FROM sums
"""
