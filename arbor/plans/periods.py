"""Period reports: calendar lookups and shifts, period matching, rolling and
year-to-date volume, calendar validation and SQL-callable period functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.operators.labels import assign_toplines
from arbor.operators.periods import (checked_calendar, match_periods as match_rows,
                                     shift_campaign as shift_rows, with_campaign,
                                     with_campaign_id)
from arbor.plans.common import CURRENT_VOLUME_SQL, TOPLINES_SQL, calendar, roster, volume
from arbor.sources.tables import read_account_volume, read_rep_roster

OFFSET = 4
SHIFT = -2
MATCH_OFFSET = -1
ROLLING_PERIODS = 6


def campaign_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar ordinal of every campaign code found in the volume feed."""
    codes = read_account_volume(spark, data_dir).select("yyyycc").distinct()
    return with_campaign_id(codes, calendar(spark, data_dir), "yyyycc", "campaign_id")


CAMPAIGN_ID_LOOKUP_SQL = """
SELECT v.yyyycc, c.campaign_id
FROM (SELECT DISTINCT yyyycc FROM account_volume) v
LEFT JOIN campaign_calendar c ON c.campaign = v.yyyycc
"""


def campaign_at_offset(spark: SparkSession, data_dir: str, offset: int = OFFSET) -> DataFrame:
    """For every calendar row, the code ``offset`` ordinals away (null across a gap)."""
    cal = calendar(spark, data_dir)
    rows = checked_calendar(cal)
    return with_campaign(rows, cal, "campaign_id", offset, "other_campaign")


CAMPAIGN_AT_OFFSET_SQL = f"""
SELECT c.campaign, c.campaign_id, o.campaign AS other_campaign
FROM campaign_calendar c LEFT JOIN campaign_calendar o ON o.campaign_id = c.campaign_id + ({OFFSET})
"""


def shift_campaign(spark: SparkSession, data_dir: str, n: int = SHIFT) -> DataFrame:
    """Every roster campaign shifted by ``n`` reporting periods."""
    codes = read_rep_roster(spark, data_dir).select("campaign").distinct()
    return shift_rows(codes, calendar(spark, data_dir), "campaign", n, "shifted")


SHIFT_CAMPAIGN_SQL = f"""
SELECT r.campaign, o.campaign AS shifted
FROM (SELECT DISTINCT campaign FROM rep_roster) r
LEFT JOIN campaign_calendar c ON c.campaign = r.campaign
LEFT JOIN campaign_calendar o ON o.campaign_id = c.campaign_id + ({SHIFT})
"""


def match_periods(spark: SparkSession, data_dir: str, offset: int = MATCH_OFFSET) -> DataFrame:
    """Each account's current volume next to its volume ``offset`` periods away."""
    vol = volume(spark, data_dir).select("account_key", "yyyycc", "qv_dtc")
    matched = match_rows(vol, calendar(spark, data_dir), ["account_key"], "yyyycc", offset,
                         ["qv_dtc"])
    return matched.select("account_key", "yyyycc", "qv_dtc", "other_campaign", "other_qv_dtc")


MATCH_PERIODS_SQL = f"""
WITH v AS ({CURRENT_VOLUME_SQL})
SELECT v.account_key, v.yyyycc, v.qv_dtc, o.campaign AS other_campaign, w.qv_dtc AS other_qv_dtc
FROM v LEFT JOIN campaign_calendar c ON c.campaign = v.yyyycc
LEFT JOIN campaign_calendar o ON o.campaign_id = c.campaign_id + ({MATCH_OFFSET})
LEFT JOIN v w ON w.account_key = v.account_key AND w.yyyycc = o.campaign
"""


def calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings that make period arithmetic unsafe: ordinal gaps, shared
    ordinals, missing dates and malformed codes."""
    cal = calendar(spark, data_dir)
    # The calendar is a fixed dimension, so ordering all of it in one window is bounded.
    ordered = Window.orderBy("campaign")
    gaps = (cal.withColumn("_next", F.lead("campaign_id").over(ordered))
               .where(F.col("_next").isNotNull() & ((F.col("_next") - F.col("campaign_id")) != 1))
               .select(F.lit("ordinal_gap").alias("check"), "campaign",
                       (F.col("_next") - F.col("campaign_id")).cast("string").alias("detail")))
    shared = (cal.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("campaign_id")))
                 .where(F.col("_n") > 1)
                 .select(F.lit("shared_ordinal").alias("check"), "campaign",
                         F.col("campaign_id").cast("string").alias("detail")))
    dates = (cal.where(F.col("start_date").isNull() | F.col("end_date").isNull())
                .select(F.lit("missing_dates").alias("check"), "campaign",
                        F.lit(None).cast("string").alias("detail")))
    year = F.floor(F.col("campaign") / 100)
    bad = (cal.where((F.col("campaign") % 100 == 0) | (year < 1900) | (year > 2100))
              .select(F.lit("bad_code").alias("check"), "campaign",
                      F.lit(None).cast("string").alias("detail")))
    return gaps.unionByName(shared).unionByName(dates).unionByName(bad)


CALENDAR_CHECK_SQL = """
WITH o AS (SELECT *, lead(campaign_id) OVER (ORDER BY campaign) AS nxt FROM campaign_calendar)
SELECT 'ordinal_gap' AS "check", campaign, CAST(nxt - campaign_id AS VARCHAR) AS detail
FROM o WHERE nxt IS NOT NULL AND nxt - campaign_id <> 1
UNION ALL
SELECT 'shared_ordinal', campaign, CAST(campaign_id AS VARCHAR) FROM campaign_calendar
WHERE campaign_id IN (SELECT campaign_id FROM campaign_calendar GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'missing_dates', campaign, NULL FROM campaign_calendar
WHERE start_date IS NULL OR end_date IS NULL
UNION ALL
SELECT 'bad_code', campaign, NULL FROM campaign_calendar
WHERE campaign % 100 = 0 OR campaign // 100 < 1900 OR campaign // 100 > 2100
"""


def _calendar_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current volume of calendar campaigns, with the campaign's ordinal."""
    vol = volume(spark, data_dir).select("account_key", "yyyycc", "qv_dtc")
    with_id = with_campaign_id(vol, calendar(spark, data_dir), "yyyycc", "_ordinal")
    return with_id.where(F.col("_ordinal").isNotNull())


def rolling_volume(spark: SparkSession, data_dir: str, periods: int = ROLLING_PERIODS) -> DataFrame:
    """Each account's volume over its last ``periods`` reporting periods.

    The window is per account; an account has at most one row per calendar
    period, so no window partition outgrows the calendar.
    """
    rows = _calendar_volume(spark, data_dir)
    w = (Window.partitionBy("account_key").orderBy("_ordinal")
               .rangeBetween(-(periods - 1), 0))
    return rows.select(
        "account_key", "yyyycc",
        F.sum(F.coalesce(F.col("qv_dtc"), F.lit(0))).over(w).cast("decimal(28,2)")
         .alias("rolling_qv_dtc"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("periods"))


ROLLING_VOLUME_SQL = f"""
WITH v AS ({CURRENT_VOLUME_SQL}),
k AS (SELECT v.*, c.campaign_id FROM v JOIN campaign_calendar c ON c.campaign = v.yyyycc)
SELECT a.account_key, a.yyyycc, CAST(sum(coalesce(b.qv_dtc, 0)) AS DECIMAL(28, 2)) AS rolling_qv_dtc,
       CAST(count(*) AS BIGINT) AS periods
FROM k a JOIN k b ON a.account_key = b.account_key
  AND b.campaign_id BETWEEN a.campaign_id - {ROLLING_PERIODS - 1} AND a.campaign_id
GROUP BY a.account_key, a.yyyycc
"""


def year_to_date_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's cumulative volume within the calendar year."""
    rows = _calendar_volume(spark, data_dir).withColumn("_year", F.floor(F.col("yyyycc") / 100))
    w = (Window.partitionBy("account_key", "_year").orderBy("yyyycc")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select("account_key", "yyyycc",
                       F.sum(F.coalesce(F.col("qv_dtc"), F.lit(0))).over(w)
                        .cast("decimal(28,2)").alias("ytd_qv_dtc"))


YEAR_TO_DATE_VOLUME_SQL = f"""
WITH v AS ({CURRENT_VOLUME_SQL}),
k AS (SELECT v.* FROM v JOIN campaign_calendar c ON c.campaign = v.yyyycc)
SELECT a.account_key, a.yyyycc, CAST(sum(coalesce(b.qv_dtc, 0)) AS DECIMAL(28, 2)) AS ytd_qv_dtc
FROM k a JOIN k b ON a.account_key = b.account_key AND a.yyyycc // 100 = b.yyyycc // 100
  AND b.yyyycc <= a.yyyycc
GROUP BY a.account_key, a.yyyycc
"""


def register_sql_functions(spark: SparkSession, calendar_view: str, labels_view: str) -> None:
    """Make the period lookups and the generation head count callable from SQL.

    Creates or replaces three temporary SQL functions over the given views:
    ``get_campaign_id(code)``, ``get_campaign(ordinal, diff)`` and
    ``gen_count_ar(generation, campaign)``.  Each is a scalar subquery, which
    the optimizer turns into a join when it is applied to a table.
    """
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION get_campaign_id(code BIGINT)
                  RETURNS BIGINT
                  RETURN SELECT max(campaign_id) FROM {calendar_view} WHERE campaign = code""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION get_campaign(ordinal BIGINT, diff BIGINT)
                  RETURNS BIGINT
                  RETURN SELECT max(campaign) FROM {calendar_view}
                         WHERE campaign_id = ordinal + diff""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION gen_count_ar(gen INT, code BIGINT)
                  RETURNS BIGINT
                  RETURN SELECT count(1) FROM {labels_view}
                         WHERE generation = gen AND campaign = code""")


def _register_over(spark: SparkSession, data_dir: str) -> None:
    """The three functions over the calendar and current labels of ``data_dir``."""
    # The views are checked for unique codes and ordinals, so max() above
    # only ever sees one value.
    checked_calendar(calendar(spark, data_dir)).createOrReplaceTempView("period_lookup")
    labels = assign_toplines(roster(spark, data_dir)).select("campaign", "id", "generation")
    labels.createOrReplaceTempView("generation_labels")
    register_sql_functions(spark, "period_lookup", "generation_labels")


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL-callable period and head-count functions and evaluate them over the calendar."""
    _register_over(spark, data_dir)
    return spark.sql("""
        SELECT campaign, get_campaign_id(campaign) AS campaign_id,
               get_campaign(get_campaign_id(campaign), 1) AS next_campaign,
               gen_count_ar(1, campaign) AS first_generation
        FROM period_lookup""")


SQL_FUNCTIONS_SQL = f"""
WITH t AS ({TOPLINES_SQL})
SELECT c.campaign, c.campaign_id, n.campaign AS next_campaign,
       CAST((SELECT count(*) FROM t WHERE t.campaign = c.campaign AND t.generation = 1) AS BIGINT)
         AS first_generation
FROM campaign_calendar c LEFT JOIN campaign_calendar n ON n.campaign_id = c.campaign_id + 1
"""


def generation_growth(spark: SparkSession, data_dir: str, offset: int = -1) -> DataFrame:
    """Head count of each generation next to the one ``offset`` periods away, in SQL over the three functions."""
    _register_over(spark, data_dir)
    return spark.sql("""
        WITH generations AS (SELECT DISTINCT campaign, generation FROM generation_labels WHERE generation IS NOT NULL),
        periods AS (SELECT campaign, get_campaign(get_campaign_id(campaign), :offset) AS other_campaign
                    FROM (SELECT DISTINCT campaign FROM generations))
        SELECT g.campaign, g.generation, gen_count_ar(g.generation, g.campaign) AS members, p.other_campaign,
               CASE WHEN p.other_campaign IS NOT NULL THEN gen_count_ar(g.generation, p.other_campaign) END AS other_members
        FROM generations g JOIN periods p ON p.campaign = g.campaign""", {"offset": offset})


GENERATION_GROWTH_SQL = f"""
WITH t AS ({TOPLINES_SQL}),
n AS (SELECT campaign, generation, count(*) AS members FROM t WHERE generation IS NOT NULL GROUP BY ALL)
SELECT n.campaign, n.generation, n.members, o.campaign AS other_campaign,
       CASE WHEN o.campaign IS NOT NULL THEN coalesce(m.members, 0) END AS other_members
FROM n LEFT JOIN campaign_calendar c ON c.campaign = n.campaign
       LEFT JOIN campaign_calendar o ON o.campaign_id = c.campaign_id - 1
       LEFT JOIN n m ON m.campaign = o.campaign AND m.generation = n.generation
"""
