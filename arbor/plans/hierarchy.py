"""Hierarchy reports: branch labels, generations and downline listings.

Each function takes the session and the folder holding the tables and
returns a DataFrame; parameters have defaults so every report can run as is.
The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables (registered as views under their names) and serve as the reports'
reference in the tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.operators.downline import downline as expand_downline
from arbor.operators.downline import indent, lineage_text, sibling_order_key
from arbor.operators.labels import (assign_generations, assign_toplines, generation_count,
                                    generation_counts)
from arbor.operators.ranking import consecutive_positions
from arbor.plans.common import (CURRENT_ROSTER_SQL, CURRENT_VOLUME_SQL, TOPLINES_SQL, roster,
                                roster_columns, volume)
from arbor.session import checkpoint_dir, runs_in_one_process
from arbor.sources.tables import read_account_volume, read_official_roster

# Report parameters used when none are given.
REPORT_CAMPAIGNS = (201819, 201907)
REPORT_START_COUNT = 3
REPORT_MAX_LEVEL = 4
REPORT_STATUSES = ("ACTIVE", "NEW")
COUNT_CAMPAIGN = 201905
COUNT_GENERATION = 2


def output_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output.

    It lies under the configured checkpoint folder, which a cluster must set
    because all executors write there.  A session that runs in one process
    may go without one and uses its warehouse folder.
    """
    base = checkpoint_dir(spark)
    if base is None:
        if not runs_in_one_process(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/arbor-output/{name}-{uuid.uuid4().hex}"


# ---------------------------------------------------------------- labels

def toplines(spark: SparkSession, data_dir: str, house_max_id: int = 500) -> DataFrame:
    """Branch root and depth of every current roster member in each campaign."""
    return assign_toplines(roster(spark, data_dir), house_max_id)


def topline_roster(spark: SparkSession, data_dir: str, house_max_id: int = 500) -> DataFrame:
    """Members of member-led branches (topline above the house range) with badge title."""
    members = roster_columns(spark, data_dir, "badge_title")
    labels = assign_toplines(members, house_max_id)
    badges = members.select("campaign", "id", "badge_title")
    return (labels.where(F.col("topline_id") > house_max_id)
                  .join(badges, ["campaign", "id"], "inner")
                  .select("campaign", "id", "sponsor_id", "badge_title", "topline_id",
                          "generation"))


TOPLINE_ROSTER_SQL = f"""
WITH t AS ({TOPLINES_SQL}), cur AS ({CURRENT_ROSTER_SQL})
SELECT t.campaign, t.id, t.sponsor_id, cur.badge_title, t.topline_id, t.generation
FROM t JOIN cur ON t.campaign = cur.campaign AND t.id = cur.id
WHERE t.topline_id > 500
"""


def official_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official roster with exact repeated rows removed."""
    return read_official_roster(spark, data_dir).dropDuplicates()


def generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official generation of every official-roster member (first label wins)."""
    return assign_generations(official_members(spark, data_dir))


# Official generations: named house accounts 0, unsponsored rows and rows
# sponsored by 0, 1 or 21 get 1, then unlabelled rows take sponsor + 1.
GENERATIONS_SQL = """
WITH RECURSIVE o AS (SELECT DISTINCT campaign, id, sponsor_id FROM official_roster),
s AS (
  SELECT *, CASE WHEN sponsor_id IN (0, 1, 21) THEN 1
                 WHEN id IN (1, 21) THEN 0
                 WHEN sponsor_id IS NULL THEN 1 END AS g0
  FROM o),
walk(campaign, id, generation) AS (
  SELECT campaign, id, g0 FROM s WHERE g0 IS NOT NULL
  UNION ALL
  SELECT c.campaign, c.id, w.generation + 1
  FROM s c JOIN walk w ON c.campaign = w.campaign AND c.sponsor_id = w.id
  WHERE c.g0 IS NULL AND w.generation >= 1)
SELECT o.campaign, o.id, o.sponsor_id, CAST(w.generation AS INTEGER) AS generation
FROM o LEFT JOIN walk w ON o.campaign = w.campaign AND o.id = w.id
"""


def generation_count_report(spark: SparkSession, data_dir: str, campaign: int = COUNT_CAMPAIGN,
                            generation: int = COUNT_GENERATION) -> DataFrame:
    """Head count of one topline generation in one campaign (one row, 0 when none)."""
    labels = assign_toplines(roster(spark, data_dir).where(F.col("campaign") == campaign))
    return generation_count(labels, campaign, generation)


GENERATION_COUNT_SQL = f"""
WITH t AS ({TOPLINES_SQL})
SELECT CAST({COUNT_CAMPAIGN} AS BIGINT) AS campaign, CAST({COUNT_GENERATION} AS INTEGER) AS generation,
       CAST(count(*) AS BIGINT) AS members
FROM t WHERE campaign = {COUNT_CAMPAIGN} AND generation = {COUNT_GENERATION}
"""


def generation_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count of every topline generation in every campaign."""
    return generation_counts(toplines(spark, data_dir))


GENERATION_COUNTS_SQL = f"""
WITH t AS ({TOPLINES_SQL})
SELECT campaign, generation, CAST(count(*) AS BIGINT) AS members
FROM t WHERE generation IS NOT NULL GROUP BY campaign, generation
"""


def official_generation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count of every official generation (0 included) in every closed campaign."""
    return generation_counts(generations(spark, data_dir))


OFFICIAL_GENERATION_COUNTS_SQL = f"""
WITH g AS ({GENERATIONS_SQL})
SELECT campaign, generation, CAST(count(DISTINCT id) AS BIGINT) AS members
FROM g WHERE generation IS NOT NULL GROUP BY campaign, generation
"""


def generation_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose official generation differs from their working-roster generation."""
    official = generations(spark, data_dir).select(
        "campaign", "id", F.col("generation").alias("official_generation"))
    working = toplines(spark, data_dir).select(
        "campaign", "id", F.col("generation").alias("roster_generation"))
    both = official.join(working, ["campaign", "id"], "inner")
    return both.where(~F.col("official_generation").eqNullSafe(F.col("roster_generation")))


GENERATION_DISAGREEMENT_SQL = f"""
WITH g AS ({GENERATIONS_SQL}), t AS ({TOPLINES_SQL})
SELECT g.campaign, g.id, g.generation AS official_generation, t.generation AS roster_generation
FROM g JOIN t ON g.campaign = t.campaign AND g.id = t.id
WHERE g.generation IS DISTINCT FROM t.generation
"""


# ---------------------------------------------------------------- downline

def busiest_sponsors(members: DataFrame, count: int = REPORT_START_COUNT,
                     house_max_id: int = 500) -> DataFrame:
    """The ``count`` member sponsors with the most recruit rows (ties: smaller id).

    Used as default start members of the downline reports: the busiest
    sponsors usually recruit one another, so their subtrees overlap.
    """
    return (members.where(F.col("sponsor_id") > house_max_id)
                   .groupBy("sponsor_id").agg(F.count(F.lit(1)).alias("_n"))
                   .orderBy(F.col("_n").desc(), F.col("sponsor_id"))
                   .limit(count)
                   .select(F.col("sponsor_id").alias("id")))


BUSIEST_SPONSORS_SQL = f"""
SELECT sponsor_id AS id FROM ({CURRENT_ROSTER_SQL})
WHERE sponsor_id > 500 GROUP BY sponsor_id ORDER BY count(*) DESC, sponsor_id
LIMIT {REPORT_START_COUNT}
"""


def _walk_sql(max_level: int | None, extra: str = "", campaigns: tuple[int, int] | None = REPORT_CAMPAIGNS) -> str:
    chosen = "" if campaigns is None else "WHERE campaign BETWEEN {} AND {}".format(*campaigns)
    depth = "" if max_level is None else f"AND w.level < {max_level}"
    return f"""
WITH RECURSIVE cur AS ({CURRENT_ROSTER_SQL}),
starts AS ({BUSIEST_SPONSORS_SQL}),
m AS (SELECT * FROM cur {chosen}),
walk(campaign, start_id, id, sponsor_id, account_name, account_key, qv, status,
     level, sponsor_name, root_name, path) AS (
  SELECT campaign, id, id, sponsor_id, account_name, account_key, qv, status, 1,
         CAST(NULL AS VARCHAR), account_name, [id]
  FROM m WHERE id IN (SELECT id FROM starts)
  UNION ALL
  SELECT m.campaign, w.start_id, m.id, m.sponsor_id, m.account_name, m.account_key, m.qv,
         m.status, w.level + 1, w.account_name, w.root_name, list_append(w.path, m.id)
  FROM m JOIN walk w ON m.campaign = w.campaign AND m.sponsor_id = w.id
  WHERE NOT list_contains(w.path, m.id) {depth})
{extra}"""


def downline(spark: SparkSession, data_dir: str, start_ids=None,
             campaign_range: tuple[int, int] = REPORT_CAMPAIGNS,
             max_level: int | None = None) -> DataFrame:
    """Downline of chosen members in every campaign of a range, with lineage."""
    members = roster(spark, data_dir)
    starts = busiest_sponsors(members) if start_ids is None else start_ids
    rows = expand_downline(members, starts, campaign_range, max_level)
    return rows.select("campaign", "start_id", "id", "sponsor_id", "account_name", "level",
                       "sponsor_name", "root_name", lineage_text(F.col("path")).alias("lineage"))


DOWNLINE_SQL = _walk_sql(None, """
SELECT campaign, start_id, id, sponsor_id, account_name, CAST(level AS INTEGER) AS level,
       sponsor_name, root_name, '/' || array_to_string(path, '/') AS lineage
FROM walk""")


def downline_by_status(spark: SparkSession, data_dir: str, statuses=REPORT_STATUSES,
                       start_ids=None, campaign_range: tuple[int, int] = REPORT_CAMPAIGNS,
                       max_level: int | None = None) -> DataFrame:
    """Downline rows of chosen statuses; the filter runs after the walk, so the
    descendants of a removed member stay with their full lineage."""
    members = roster(spark, data_dir)
    starts = busiest_sponsors(members) if start_ids is None else start_ids
    rows = expand_downline(members, starts, campaign_range, max_level, carry=("status",),
                           where=F.col("status").isin(list(statuses)))
    return rows.select("campaign", "start_id", "id", "status", "level", "sponsor_name",
                       "root_name", lineage_text(F.col("path")).alias("lineage"))


DOWNLINE_BY_STATUS_SQL = _walk_sql(None, f"""
SELECT campaign, start_id, id, status, CAST(level AS INTEGER) AS level, sponsor_name, root_name,
       '/' || array_to_string(path, '/') AS lineage
FROM walk WHERE status IN ({", ".join(f"'{s}'" for s in REPORT_STATUSES)})""")


def downline_sibling_order(spark: SparkSession, data_dir: str, start_ids=None,
                           campaign_range: tuple[int, int] = REPORT_CAMPAIGNS,
                           max_level: int | None = None) -> DataFrame:
    """Downline rows numbered per campaign in depth-first order, siblings sorted."""
    members = roster(spark, data_dir)
    starts = busiest_sponsors(members) if start_ids is None else start_ids
    rows = expand_downline(members, starts, campaign_range, max_level)
    keyed = rows.select("campaign", "start_id", "id", "level",
                        sibling_order_key(F.col("root_sponsor_id"), F.col("path")).alias("_key"))
    return (consecutive_positions(keyed, ["campaign"], [F.col("_key")])
            .select("campaign", "start_id", "id", "level", "position"))


DOWNLINE_SIBLING_ORDER_SQL = _walk_sql(None, """,
roots AS (SELECT campaign, id AS start_id, sponsor_id AS start_sponsor FROM m)
SELECT w.campaign, w.start_id, w.id, CAST(w.level AS INTEGER) AS level,
       CAST(row_number() OVER (PARTITION BY w.campaign
            ORDER BY r.start_sponsor NULLS LAST, w.start_id, w.path) AS BIGINT) AS position
FROM walk w JOIN roots r ON w.campaign = r.campaign AND w.start_id = r.start_id""")


def downline_sales(members: DataFrame, current_vol: DataFrame, start_ids,
                   campaign_range: tuple[int, int], max_level: int = REPORT_MAX_LEVEL) -> DataFrame:
    """Downline joined to campaign volume, indented; members without volume drop out."""
    lo, hi = campaign_range
    rows = expand_downline(members, start_ids, campaign_range, max_level,
                           carry=("account_key", "qv"))
    vol = (current_vol.where(F.col("yyyycc").between(lo, hi))
                      .select(F.col("account_key").alias("_ak"), F.col("yyyycc").alias("_c"),
                              "qv_dtc"))
    joined = rows.join(vol, (rows["account_key"] == vol["_ak"]) & (rows["campaign"] == vol["_c"]),
                       "inner")
    return joined.select(
        "campaign", "id", "account_key",
        indent(F.col("account_name"), F.col("level")).alias("nom"),
        "qv", "sponsor_id", "sponsor_name", F.col("root_name").alias("root_sponsor_name"),
        F.col("start_id").alias("topline_calculated"),
        lineage_text(F.col("path")).alias("lineage_ids"),
        F.col("level").alias("niveau"), "qv_dtc")


REPORT_ORDER = ["campaign", "topline_calculated", "niveau", "id"]


def downline_sales_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          start_ids=None, campaign_range: tuple[int, int] = REPORT_CAMPAIGNS,
                          max_level: int = REPORT_MAX_LEVEL) -> DataFrame:
    """Write the downline sales report, ordered, to ``out_dir`` and return it read back."""
    members = roster(spark, data_dir)
    starts = busiest_sponsors(members) if start_ids is None else start_ids
    report = downline_sales(members, volume(spark, data_dir), starts, campaign_range, max_level)
    target = out_dir or output_folder(spark, "downline-sales-report")
    report.orderBy(*REPORT_ORDER).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).orderBy(*REPORT_ORDER)


DOWNLINE_SALES_REPORT_SQL = _walk_sql(REPORT_MAX_LEVEL, f""",
vol AS ({CURRENT_VOLUME_SQL})
SELECT w.campaign, w.id, w.account_key, repeat(' ', 2 * w.level) || coalesce(w.account_name, '') AS nom,
       w.qv, w.sponsor_id, w.sponsor_name, w.root_name AS root_sponsor_name,
       w.start_id AS topline_calculated, '/' || array_to_string(w.path, '/') AS lineage_ids,
       CAST(w.level AS INTEGER) AS niveau, v.qv_dtc
FROM walk w JOIN vol v ON w.account_key = v.account_key AND w.campaign = v.yyyycc
ORDER BY campaign, topline_calculated, niveau, id""")


def downline_level_volume(spark: SparkSession, data_dir: str, start_ids=None,
                          campaign_range: tuple[int, int] | None = None,
                          max_level: int | None = None) -> DataFrame:
    """Volume profile of chosen members' downlines by level.

    Per campaign, start member and level: members reached, how many of them
    have campaign volume, and their total volume.  Unlike the sales report,
    members without volume are counted, not dropped.
    """
    members = roster(spark, data_dir)
    starts = busiest_sponsors(members) if start_ids is None else start_ids
    rows = expand_downline(members, starts, campaign_range, max_level, carry=("account_key",), name_col=None)
    vol = (volume(spark, data_dir)
           .select(F.col("account_key").alias("_ak"), F.col("yyyycc").alias("_c"), "qv_dtc"))
    joined = rows.join(vol, (rows["account_key"] == vol["_ak"]) & (rows["campaign"] == vol["_c"]),
                       "left")
    return joined.groupBy("campaign", "start_id", "level").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("qv_dtc").alias("members_with_volume"),
        F.coalesce(F.sum("qv_dtc"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
         .alias("qv_dtc"))


DOWNLINE_LEVEL_VOLUME_SQL = _walk_sql(None, f""",
vol AS ({CURRENT_VOLUME_SQL})
SELECT w.campaign, w.start_id, CAST(w.level AS INTEGER) AS level, CAST(count(*) AS BIGINT) AS members,
       CAST(count(v.qv_dtc) AS BIGINT) AS members_with_volume,
       CAST(coalesce(sum(v.qv_dtc), 0) AS DECIMAL(28, 2)) AS qv_dtc
FROM walk w LEFT JOIN vol v ON w.account_key = v.account_key AND w.campaign = v.yyyycc
GROUP BY 1, 2, 3""", campaigns=None)


# ---------------------------------------------------------------- spot check

def sales_lookup(volume_rows: DataFrame, account_key, yyyycc) -> DataFrame:
    """Every stored load of one account in one campaign, repeats included."""
    return volume_rows.where((F.col("account_key") == account_key)
                             & (F.col("yyyycc") == yyyycc))


def most_loaded_pair(volume_rows: DataFrame) -> DataFrame:
    """The (account_key, yyyycc) with the most loads (ties: smallest key, then campaign)."""
    return (volume_rows.groupBy("account_key", "yyyycc").agg(F.count(F.lit(1)).alias("_n"))
                       .orderBy(F.col("_n").desc(), "account_key", "yyyycc").limit(1)
                       .select(F.col("account_key").alias("_ak"), F.col("yyyycc").alias("_c")))


def sales_lookup_report(spark: SparkSession, data_dir: str, account_key: int | None = None,
                        yyyycc: int | None = None) -> DataFrame:
    """Spot check of one account and campaign; by default the most reloaded pair."""
    rows = read_account_volume(spark, data_dir)
    if account_key is not None and yyyycc is not None:
        return sales_lookup(rows, account_key, yyyycc)
    key = F.broadcast(most_loaded_pair(rows))
    return (rows.join(key, (rows["account_key"] == key["_ak"]) & (rows["yyyycc"] == key["_c"]),
                      "left_semi"))


SALES_LOOKUP_SQL = """
WITH k AS (SELECT account_key, yyyycc FROM account_volume GROUP BY 1, 2
           ORDER BY count(*) DESC, account_key, yyyycc LIMIT 1)
SELECT a.* FROM account_volume a JOIN k USING (account_key, yyyycc)
"""
