"""Data-quality reports over the raw feeds, plus approximate counts.

These read the raw tables (repeats, re-extracts and restatements included)
and report what a data team has to look at: versions, shared keys, likely
double registrations, reconciliation gaps, late and unmatched volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.functions.text import name_key_udf
from arbor.operators.labels import assign_toplines
from arbor.operators.subtree import zero
from arbor.operators.versions import latest_rows
from arbor.plans.branches import labelled_with_volume
from arbor.plans.hierarchy import official_members
from arbor.plans.common import CURRENT_ROSTER_SQL, CURRENT_VOLUME_SQL, calendar, roster, volume
from arbor.sources.tables import read_account_volume, read_rep_roster

LATE_DAYS = 30
ON_TIME_DAYS = 14
# Relative standard deviation asked of the distinct-count sketches.
SKETCH_RSD = 0.01
# Size of a full branch-reach sketch (2^14 buckets, error about 0.8 %); sketches of
# small branches hold only the members they have seen.
REACH_SKETCH_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def roster_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members extracted more than once for a campaign with different content."""
    rows = read_rep_roster(spark, data_dir).dropDuplicates()
    versions = rows.groupBy("campaign", "id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.count_distinct(F.struct("sponsor_id")).alias("_sponsors"))
    return (versions.where(F.col("versions") >= 2)
                    .select("campaign", "id", F.col("versions").cast("bigint"),
                            "first_extracted_at", "last_extracted_at",
                            (F.col("_sponsors") > 1).alias("sponsor_changed")))


ROSTER_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM rep_roster)
SELECT campaign, id, CAST(count(*) AS BIGINT) AS versions,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
       count(DISTINCT coalesce(CAST(sponsor_id AS VARCHAR), 'null')) > 1 AS sponsor_changed
FROM d GROUP BY campaign, id HAVING count(*) >= 2
"""


def account_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with several account keys, and account keys shared by several members."""
    pairs = (read_rep_roster(spark, data_dir).where(F.col("account_key").isNotNull())
             .select("id", "account_key").distinct())
    members = (pairs.groupBy("id").agg(F.array_sort(F.collect_list("account_key")).alias("linked"))
                    .where(F.size("linked") >= 2)
                    .select(F.lit("member").alias("kind"), F.col("id").alias("value"), "linked"))
    accounts = (pairs.groupBy("account_key").agg(F.array_sort(F.collect_list("id")).alias("linked"))
                     .where(F.size("linked") >= 2)
                     .select(F.lit("account").alias("kind"), F.col("account_key").alias("value"),
                             "linked"))
    return members.unionByName(accounts)


ACCOUNT_KEY_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT id, account_key FROM rep_roster WHERE account_key IS NOT NULL)
SELECT 'member' AS kind, id AS value, list_sort(list(account_key)) AS linked
FROM p GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'account', account_key, list_sort(list(id)) FROM p GROUP BY account_key HAVING count(*) >= 2
"""


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of one campaign with the same sponsor and the same normalised name."""
    members = (roster(spark, data_dir)
               .where(F.col("sponsor_id").isNotNull() & F.col("account_name").isNotNull())
               .select("campaign", "sponsor_id", "id", name_key_udf()("account_name").alias("name_key")))
    groups = (members.groupBy("campaign", "sponsor_id", "name_key")
                     .agg(F.array_sort(F.collect_list("id")).alias("ids")))
    return groups.where(F.size("ids") >= 2)


def official_vs_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the official and the working roster, campaign by campaign."""
    official = official_members(spark, data_dir)
    covered = F.broadcast(official.select("campaign").distinct())
    working = (roster(spark, data_dir).select("campaign", "id", "sponsor_id")
               .join(covered, "campaign", "left_semi"))
    o = official.select("campaign", "id", F.col("sponsor_id").alias("official_sponsor_id"),
                        F.lit(True).alias("_in_o"))
    w = working.select("campaign", "id", F.col("sponsor_id").alias("roster_sponsor_id"),
                       F.lit(True).alias("_in_w"))
    both = o.join(w, ["campaign", "id"], "full")
    kind = (F.when(F.col("_in_w").isNull(), F.lit("only_official"))
             .when(F.col("_in_o").isNull(), F.lit("only_roster"))
             .when(~F.col("official_sponsor_id").eqNullSafe(F.col("roster_sponsor_id")),
                   F.lit("sponsor_differs")))
    return (both.withColumn("kind", kind).where(F.col("kind").isNotNull())
                .select("campaign", "id", "kind", "official_sponsor_id", "roster_sponsor_id"))


OFFICIAL_VS_ROSTER_SQL = f"""
WITH o AS (SELECT DISTINCT campaign, id, sponsor_id FROM official_roster),
cur AS ({CURRENT_ROSTER_SQL}),
w AS (SELECT campaign, id, sponsor_id FROM cur WHERE campaign IN (SELECT campaign FROM o))
SELECT coalesce(o.campaign, w.campaign) AS campaign, coalesce(o.id, w.id) AS id,
       CASE WHEN w.id IS NULL THEN 'only_official' WHEN o.id IS NULL THEN 'only_roster'
            ELSE 'sponsor_differs' END AS kind,
       o.sponsor_id AS official_sponsor_id, w.sponsor_id AS roster_sponsor_id
FROM o FULL JOIN w ON o.campaign = w.campaign AND o.id = w.id
WHERE w.id IS NULL OR o.id IS NULL OR o.sponsor_id IS DISTINCT FROM w.sponsor_id
"""


def unmatched_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current volume that no current roster member of its campaign can take."""
    vol = volume(spark, data_dir).select("account_key", "yyyycc", "qv_dtc")
    members = (roster(spark, data_dir).where(F.col("account_key").isNotNull())
               .select(F.col("account_key").alias("_ak"), F.col("campaign").alias("_c")))
    unmatched = vol.join(members, (vol["account_key"] == members["_ak"])
                         & (vol["yyyycc"] == members["_c"]), "left_anti")
    codes = F.broadcast(calendar(spark, data_dir).select(F.col("campaign").alias("_code")))
    return (unmatched.join(codes, unmatched["yyyycc"] == codes["_code"], "left")
                     .select("account_key", "yyyycc", "qv_dtc",
                             F.when(F.col("_code").isNull(), F.lit("unknown_campaign"))
                              .otherwise(F.lit("no_member")).alias("reason")))


UNMATCHED_VOLUME_SQL = f"""
WITH v AS ({CURRENT_VOLUME_SQL}), cur AS ({CURRENT_ROSTER_SQL})
SELECT v.account_key, v.yyyycc, v.qv_dtc,
       CASE WHEN v.yyyycc IN (SELECT campaign FROM campaign_calendar) THEN 'no_member'
            ELSE 'unknown_campaign' END AS reason
FROM v WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.account_key = v.account_key
                         AND c.campaign = v.yyyycc)
"""


def volume_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume figures loaded more than once, with the first and the final figure."""
    rows = read_account_volume(spark, data_dir).dropDuplicates()
    agg = rows.groupBy("account_key", "yyyycc").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min_by("qv_dtc", "loaded_at").alias("first_qv_dtc"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max_by("qv_dtc", "loaded_at").alias("last_qv_dtc"),
        F.max("loaded_at").alias("last_loaded_at"))
    return (agg.where(F.col("loads") >= 2)
               .select("account_key", "yyyycc", F.col("loads").cast("bigint"), "first_qv_dtc",
                       "first_loaded_at", "last_qv_dtc", "last_loaded_at"))


VOLUME_RESTATEMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_volume)
SELECT account_key, yyyycc, CAST(count(*) AS BIGINT) AS loads,
       arg_min_null(qv_dtc, loaded_at) AS first_qv_dtc, min(loaded_at) AS first_loaded_at,
       arg_max_null(qv_dtc, loaded_at) AS last_qv_dtc, max(loaded_at) AS last_loaded_at
FROM d GROUP BY account_key, yyyycc HAVING count(*) >= 2
"""


def _with_end_date(rows: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    cal = F.broadcast(calendar(spark, data_dir)
                      .where(F.col("end_date").isNotNull())
                      .select(F.col("campaign").alias("_code"), F.col("end_date").alias("_end")))
    return rows.join(cal, rows["yyyycc"] == cal["_code"], "inner").drop("_code")


def late_volume(spark: SparkSession, data_dir: str, days: int = LATE_DAYS) -> DataFrame:
    """Volume rows loaded more than ``days`` days after their campaign ended."""
    rows = _with_end_date(read_account_volume(spark, data_dir).dropDuplicates(), spark, data_dir)
    # Whole UTC days since the epoch, independent of the session time zone.
    utc_day = F.floor(F.unix_seconds("loaded_at") / 86400)
    late = rows.withColumn("days_late", (utc_day - F.unix_date("_end")).cast("int"))
    return (late.where(F.col("days_late") > days)
                .select("account_key", "yyyycc", "qv_dtc", "loaded_at", "days_late"))


LATE_VOLUME_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM account_volume)
SELECT d.account_key, d.yyyycc, d.qv_dtc, d.loaded_at,
       CAST(date_diff('day', c.end_date, CAST(d.loaded_at AS DATE)) AS INTEGER) AS days_late
FROM d JOIN campaign_calendar c ON c.campaign = d.yyyycc
WHERE c.end_date IS NOT NULL
  AND date_diff('day', c.end_date, CAST(d.loaded_at AS DATE)) > {LATE_DAYS}
"""


def volume_on_time(spark: SparkSession, data_dir: str, days: int = ON_TIME_DAYS) -> DataFrame:
    """Campaign volume as it stood ``days`` days after each campaign ended."""
    rows = _with_end_date(read_account_volume(spark, data_dir), spark, data_dir)
    # Start of day end_date + days + 1 in UTC, as seconds since the epoch.
    cutoff = (F.unix_date("_end") + days + 1) * 86400
    counted = rows.where(F.unix_seconds("loaded_at") < cutoff)
    latest = latest_rows(counted, ["account_key", "yyyycc"], "loaded_at")
    return latest.groupBy("yyyycc").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("qv_dtc"), zero()).cast("decimal(28,2)").alias("qv_dtc"))


VOLUME_ON_TIME_SQL = f"""
WITH r AS (
  SELECT a.* FROM account_volume a JOIN campaign_calendar c ON c.campaign = a.yyyycc
  WHERE c.end_date IS NOT NULL
    AND a.loaded_at < CAST(c.end_date + INTERVAL {ON_TIME_DAYS + 1} DAY AS TIMESTAMPTZ)),
l AS (SELECT * EXCLUDE (_v) FROM (SELECT *, row_number() OVER (
        PARTITION BY account_key, yyyycc ORDER BY loaded_at DESC) AS _v FROM r) WHERE _v = 1)
SELECT yyyycc, CAST(count(*) AS BIGINT) AS accounts,
       CAST(coalesce(sum(qv_dtc), 0) AS DECIMAL(28, 2)) AS qv_dtc
FROM l GROUP BY yyyycc
"""


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct accounts with volume rows per campaign code."""
    return (read_account_volume(spark, data_dir).groupBy("yyyycc")
            .agg(F.approx_count_distinct("account_key", SKETCH_RSD).cast("bigint")
                  .alias("accounts")))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of own volume per generation and campaign."""
    rows = (labelled_with_volume(spark, data_dir)
            .where(F.col("generation").isNotNull() & F.col("own_qv_dtc").isNotNull()))
    agg = rows.groupBy("campaign", "generation").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("own_qv_dtc", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
    return agg.select("campaign", "generation", F.col("n").cast("bigint"),
                      F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                      F.col("_q")[1].cast("decimal(18,2)").alias("p90"))


def approx_branch_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct members ever in each branch, and the campaigns it led."""
    labels = assign_toplines(roster(spark, data_dir)).where(F.col("topline_id").isNotNull())
    return labels.groupBy("topline_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(REACH_SKETCH_LG_K))).cast("bigint").alias("reach"),
        F.count_distinct("campaign").cast("bigint").alias("campaigns"))
