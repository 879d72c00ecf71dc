"""Branch figures as they were known when a campaign closed, next to today's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.operators.labels import assign_toplines
from arbor.operators.subtree import zero
from arbor.operators.versions import current_roster, current_volume
from arbor.plans.common import CURRENT_ROSTER_SQL, CURRENT_VOLUME_SQL, TOPLINES_SQL, calendar, own_volume
from arbor.session import cut_lineage
from arbor.sources.tables import read_account_volume, read_rep_roster

CLOSING_DAYS = 14
_FIGURE = "decimal(28,2)"


def closings(calendar_rows: DataFrame, days: int) -> DataFrame:
    """(campaign, closes_at): the start of the day after the last ``days`` days; ends must be known."""
    closes_at = F.date_add("end_date", days + 1).cast("timestamp")
    return F.broadcast(calendar_rows.where(F.col("end_date").isNotNull()).select("campaign", closes_at.alias("closes_at")))


def known_at_closing(rows: DataFrame, closes: DataFrame, campaign_col: str, time_col: str) -> DataFrame:
    """The rows that had arrived before their own campaign closed."""
    joined = rows.join(closes.withColumnRenamed("campaign", "_closing"), F.col(campaign_col) == F.col("_closing"))
    return joined.where(F.col(time_col) < F.col("closes_at")).select(rows.columns)


def _branch_figures(members: DataFrame, *volumes: DataFrame) -> DataFrame:
    """Per campaign and branch the members' volume after each of ``volumes``, as figure_0, figure_1 ..."""
    for n, volume in enumerate(volumes):
        members = own_volume(members, volume).withColumnRenamed("own_qv_dtc", f"figure_{n}")
    members = cut_lineage(members)
    figures = tuple(f"figure_{n}" for n in range(len(volumes)))
    labelled = assign_toplines(members, carry=figures).where(F.col("topline_id").isNotNull())
    return labelled.groupBy("campaign", "topline_id").agg(*[F.coalesce(F.sum(c), zero()).cast(_FIGURE).alias(c) for c in figures])


def branch_figures_bridge(spark: SparkSession, data_dir: str, days: int = CLOSING_DAYS) -> DataFrame:
    """From each branch's volume at closing to today's: changed volume, then changed roster rows."""
    closes = closings(calendar(spark, data_dir), days)
    wanted = ["campaign", "id", "sponsor_id", "account_key"]
    feed, loads = read_rep_roster(spark, data_dir).select(*wanted, "extracted_at"), read_account_volume(spark, data_dir)
    feed = feed.join(closes.select("campaign"), "campaign", "left_semi")
    today = current_volume(loads)
    closed = current_roster(known_at_closing(feed, closes, "campaign", "extracted_at")).select(wanted)
    then = _branch_figures(closed, current_volume(known_at_closing(loads, closes, "yyyycc", "loaded_at")), today)
    now = _branch_figures(current_roster(feed).select(wanted), today).withColumnRenamed("figure_0", "current")
    figures = then.join(now, ["campaign", "topline_id"], "full")
    figures = figures.withColumns({c: F.coalesce(c, zero()) for c in ("figure_0", "figure_1", "current")})
    return figures.select("campaign", "topline_id", F.col("figure_0").cast(_FIGURE).alias("closed_qv_dtc"),
                          (F.col("figure_1") - F.col("figure_0")).cast(_FIGURE).alias("volume_effect"),
                          (F.col("current") - F.col("figure_1")).cast(_FIGURE).alias("roster_effect"),
                          F.col("current").cast(_FIGURE).alias("current_qv_dtc"))


def _figures_sql(roster: str, volume: str) -> str:
    labels, members = (sql.replace("rep_roster", roster) for sql in (TOPLINES_SQL, CURRENT_ROSTER_SQL))
    return f"""SELECT t.campaign, t.topline_id, coalesce(sum(v.qv_dtc), 0) AS figure
  FROM ({labels}) t JOIN ({members}) c ON c.campaign = t.campaign AND c.id = t.id
  LEFT JOIN ({CURRENT_VOLUME_SQL.replace("account_volume", volume)}) v ON v.account_key = c.account_key AND v.yyyycc = c.campaign
  WHERE t.topline_id IS NOT NULL GROUP BY ALL"""


BRANCH_FIGURES_BRIDGE_SQL = f"""
WITH closes AS (SELECT campaign, CAST(end_date AS TIMESTAMP) + INTERVAL {CLOSING_DAYS + 1} DAY AS closes_at
                FROM campaign_calendar WHERE end_date IS NOT NULL),
all_rows AS (SELECT r.* FROM rep_roster r JOIN closes USING (campaign)),
closed_rows AS (SELECT r.* FROM rep_roster r JOIN closes c USING (campaign) WHERE CAST(r.extracted_at AS TIMESTAMP) < c.closes_at),
closed_loads AS (SELECT v.* FROM account_volume v JOIN closes c ON c.campaign = v.yyyycc WHERE CAST(v.loaded_at AS TIMESTAMP) < c.closes_at),
a AS ({_figures_sql("closed_rows", "closed_loads")}), b AS ({_figures_sql("closed_rows", "account_volume")}),
c AS ({_figures_sql("all_rows", "account_volume")}),
k AS (SELECT campaign, topline_id FROM a UNION SELECT campaign, topline_id FROM c)
SELECT k.campaign, k.topline_id, CAST(coalesce(a.figure, 0) AS DECIMAL(28, 2)) AS closed_qv_dtc,
       CAST(coalesce(b.figure, 0) - coalesce(a.figure, 0) AS DECIMAL(28, 2)) AS volume_effect,
       CAST(coalesce(c.figure, 0) - coalesce(b.figure, 0) AS DECIMAL(28, 2)) AS roster_effect,
       CAST(coalesce(c.figure, 0) AS DECIMAL(28, 2)) AS current_qv_dtc
FROM k LEFT JOIN a USING (campaign, topline_id) LEFT JOIN b USING (campaign, topline_id) LEFT JOIN c USING (campaign, topline_id)
"""
