"""Inputs shared by the reports: current roster, labels and current volume.

Every report reads the raw tables from a data folder and rebuilds what it
needs from them, so each report can run on its own.  The SQL fragments are
the same definitions written for DuckDB; the reports' reference SQL is built
from them and checked against the Spark results in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.operators.versions import current_roster, current_volume
from arbor.session import cut_lineage
from arbor.sources.tables import read_account_volume, read_calendar, read_rep_roster

# Latest extract per (campaign, id) of the working roster.
CURRENT_ROSTER_SQL = """
SELECT * EXCLUDE (_v) FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign, id ORDER BY extracted_at DESC) AS _v
  FROM rep_roster) WHERE _v = 1
"""

# Latest load per (account_key, yyyycc) of the volume feed.
CURRENT_VOLUME_SQL = """
SELECT * EXCLUDE (_v) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_key, yyyycc ORDER BY loaded_at DESC) AS _v
  FROM account_volume) WHERE _v = 1
"""

# Topline labels over the current roster: walk down from every seed (a member
# whose sponsor is null or a house account), keep the deepest label; an
# unreached root labels itself.
TOPLINES_SQL = f"""
WITH RECURSIVE cur AS ({CURRENT_ROSTER_SQL}),
walk(campaign, id, topline_id, generation) AS (
  SELECT campaign, id, id, 1 FROM cur
  WHERE id > 500 AND (sponsor_id IS NULL OR sponsor_id <= 500)
  UNION ALL
  SELECT c.campaign, c.id, w.topline_id, w.generation + 1
  FROM cur c JOIN walk w ON c.campaign = w.campaign AND c.sponsor_id = w.id
),
deepest AS (
  SELECT campaign, id, arg_max(topline_id, generation) AS topline_id,
         max(generation) AS generation
  FROM walk GROUP BY campaign, id
)
SELECT c.campaign, c.id, c.sponsor_id,
       coalesce(d.topline_id, CASE WHEN c.sponsor_id IS NULL OR c.sponsor_id <= 500
                                   THEN c.id END) AS topline_id,
       CAST(coalesce(d.generation, CASE WHEN c.sponsor_id IS NULL OR c.sponsor_id <= 500
                                        THEN 1 END) AS INTEGER) AS generation
FROM cur c LEFT JOIN deepest d ON c.campaign = d.campaign AND c.id = d.id
"""


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current working roster of ``data_dir``."""
    return current_roster(read_rep_roster(spark, data_dir))


def roster_columns(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Current roster restricted to ``cols``, materialised once.

    Reports that label members and then join member columns back read the
    current roster twice; materialising the narrow projection once saves
    running the version shuffle again for the second read.
    """
    wanted = list(dict.fromkeys(["campaign", "id", "sponsor_id", *cols]))
    return cut_lineage(roster(spark, data_dir).select(*wanted))


def volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current volume (latest load per account and campaign) of ``data_dir``."""
    return current_volume(read_account_volume(spark, data_dir))


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_calendar(spark, data_dir)


def own_volume(members: DataFrame, vol: DataFrame) -> DataFrame:
    """Members with ``own_qv_dtc``: their current campaign volume, null when none.

    Members without an account key cannot match; they bypass the join so
    that their null keys do not all hash into one shuffle partition.
    """
    v = vol.select(F.col("account_key").alias("_ak"), F.col("yyyycc").alias("_c"),
                   F.col("qv_dtc").alias("own_qv_dtc"))
    keyed = members.where(F.col("account_key").isNotNull())
    unkeyed = members.where(F.col("account_key").isNull()).withColumn(
        "own_qv_dtc", F.lit(None).cast("decimal(18,2)"))
    matched = (keyed.join(v, (keyed["account_key"] == v["_ak"])
                          & (keyed["campaign"] == v["_c"]), "left")
                    .drop("_ak", "_c"))
    return matched.unionByName(unkeyed)
