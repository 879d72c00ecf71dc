"""History reports: what changed for members between reporting periods.

The previous period of a campaign is found through the calendar ordinal
(ordinal - 1); across a cancelled period there is no previous period.  A
member's row is put next to its row of the previous period with one join on
(previous campaign, id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.operators.labels import assign_toplines
from arbor.operators.upline import upline
from arbor.operators.periods import checked_calendar, previous_campaign, with_campaign_id
from arbor.plans.branches import first_campaigns
from arbor.plans.common import CURRENT_ROSTER_SQL, TOPLINES_SQL, calendar, roster
from arbor.sources.tables import read_rep_roster

RETENTION_PERIODS = 26

_PREV_SQL = """
prevcal AS (
  SELECT c.campaign, p.campaign AS previous_campaign
  FROM campaign_calendar c JOIN campaign_calendar p ON p.campaign_id = c.campaign_id - 1)
"""


def with_previous(rows: DataFrame, cal: DataFrame, cols: list[str]) -> DataFrame:
    """Rows present in their campaign and the previous one, with ``previous_<col>``."""
    shifted = previous_campaign(rows, cal, "campaign", "previous_campaign")
    prev = rows.select(F.col("campaign").alias("_pc"), F.col("id").alias("_pid"),
                       *[F.col(c).alias(f"previous_{c}") for c in cols])
    joined = shifted.join(prev, (shifted["previous_campaign"] == prev["_pc"])
                          & (shifted["id"] == prev["_pid"]), "inner")
    return joined.drop("_pc", "_pid")


def topline_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose branch changed since the previous reporting period."""
    labels = assign_toplines(roster(spark, data_dir)).select("campaign", "id", "topline_id")
    both = with_previous(labels, calendar(spark, data_dir), ["topline_id"])
    return (both.where(~F.col("topline_id").eqNullSafe(F.col("previous_topline_id")))
                .select("campaign", "id", "previous_campaign", "previous_topline_id",
                        "topline_id"))


TOPLINE_MOVES_SQL = f"""
WITH t AS ({TOPLINES_SQL}), {_PREV_SQL}
SELECT t.campaign, t.id, pc.previous_campaign, p.topline_id AS previous_topline_id, t.topline_id
FROM t JOIN prevcal pc ON pc.campaign = t.campaign
JOIN t p ON p.campaign = pc.previous_campaign AND p.id = t.id
WHERE t.topline_id IS DISTINCT FROM p.topline_id
"""


def branch_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members moving between branches from one period to the next.

    One row per campaign, previous topline and new topline (null is its own
    value) for members present in both periods whose topline changed:
    members moved, the previous branch's size among members present in both
    periods, and the moved share of it, rounded to four places.  Large
    shares show a branch splitting off under a new topline.
    """
    labels = assign_toplines(roster(spark, data_dir)).select("campaign", "id", "topline_id")
    both = with_previous(labels, calendar(spark, data_dir), ["topline_id"])
    sizes = both.groupBy("campaign", "previous_topline_id").agg(
        F.count(F.lit(1)).alias("previous_branch_members"))
    moved = (both.where(~F.col("topline_id").eqNullSafe(F.col("previous_topline_id")))
                 .groupBy("campaign", "previous_topline_id", "topline_id")
                 .agg(F.count(F.lit(1)).alias("members")))
    joined = moved.join(sizes, [moved["campaign"] == sizes["campaign"],
                                moved["previous_topline_id"].eqNullSafe(
                                    sizes["previous_topline_id"])], "inner")
    return joined.select(
        moved["campaign"], moved["previous_topline_id"], moved["topline_id"],
        moved["members"], sizes["previous_branch_members"],
        F.round(moved["members"] / sizes["previous_branch_members"], 4)
         .cast("decimal(10,4)").alias("moved_share"))


BRANCH_TRANSITIONS_SQL = f"""
WITH t AS ({TOPLINES_SQL}), {_PREV_SQL},
both_periods AS (
  SELECT t.campaign, p.topline_id AS previous_topline_id, t.topline_id
  FROM t JOIN prevcal pc ON pc.campaign = t.campaign
  JOIN t p ON p.campaign = pc.previous_campaign AND p.id = t.id),
sizes AS (
  SELECT campaign, previous_topline_id, count(*) AS n FROM both_periods GROUP BY 1, 2),
moved AS (
  SELECT campaign, previous_topline_id, topline_id, count(*) AS members FROM both_periods
  WHERE topline_id IS DISTINCT FROM previous_topline_id GROUP BY 1, 2, 3)
SELECT m.campaign, m.previous_topline_id, m.topline_id, CAST(m.members AS BIGINT) AS members,
       CAST(s.n AS BIGINT) AS previous_branch_members,
       CAST(round(m.members / s.n, 4) AS DECIMAL(10, 4)) AS moved_share
FROM moved m JOIN sizes s ON s.campaign = m.campaign
  AND s.previous_topline_id IS NOT DISTINCT FROM m.previous_topline_id
"""


def branch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every branch came from, traced back through earlier branches.

    A branch's first campaign is the first campaign in which its topline
    leads at least one member.  Its origin is the previous-period branch that
    most of its members present in both periods belonged to (ties to the
    smaller topline; null when none of them was there).  Origins always
    started earlier, so following them ends; the chain is computed with the
    same pointer-doubling walk as sponsor chains.
    """
    labels = assign_toplines(roster(spark, data_dir)).select("campaign", "id", "topline_id")
    led = labels.where(F.col("topline_id").isNotNull())
    first = led.groupBy("topline_id").agg(F.min("campaign").alias("first_campaign"))
    both = with_previous(led, calendar(spark, data_dir), ["topline_id"])
    entering = both.join(first, (both["topline_id"] == first["topline_id"])
                         & (both["campaign"] == first["first_campaign"]), "left_semi")
    counts = (entering.where(F.col("previous_topline_id").isNotNull())
              .groupBy("topline_id", "previous_topline_id").agg(F.count(F.lit(1)).alias("_n")))
    order = F.struct(F.col("_n"), (-F.col("previous_topline_id")).alias("_neg"))
    origins = counts.groupBy("topline_id").agg(
        F.max_by("previous_topline_id", order).alias("origin_topline_id"))
    branches = first.join(origins, "topline_id", "left")
    walk = upline(branches.select(F.lit(0).alias("_all"), F.col("topline_id").alias("id"),
                                  F.col("origin_topline_id").alias("sponsor_id")),
                  group_cols=("_all",), hot_max_id=None)
    return (branches.join(walk.select(F.col("id").alias("topline_id"), "up"), "topline_id", "inner")
                    .select("topline_id", "first_campaign", "origin_topline_id",
                            F.col("up").alias("lineage"),
                            F.size("up").cast("int").alias("lineage_depth")))


BRANCH_LINEAGE_SQL = f"""
WITH RECURSIVE t AS ({TOPLINES_SQL}), {_PREV_SQL},
led AS (SELECT campaign, id, topline_id FROM t WHERE topline_id IS NOT NULL),
first AS (SELECT topline_id, min(campaign) AS first_campaign FROM led GROUP BY 1),
entering AS (
  SELECT l.topline_id, p.topline_id AS previous_topline_id
  FROM led l JOIN first f ON f.topline_id = l.topline_id AND f.first_campaign = l.campaign
  JOIN prevcal pc ON pc.campaign = l.campaign
  JOIN led p ON p.campaign = pc.previous_campaign AND p.id = l.id),
counts AS (SELECT topline_id, previous_topline_id, count(*) AS n FROM entering GROUP BY 1, 2),
origins AS (
  SELECT topline_id, previous_topline_id AS origin_topline_id FROM (
    SELECT *, row_number() OVER (PARTITION BY topline_id
                                 ORDER BY n DESC, previous_topline_id) AS r FROM counts)
  WHERE r = 1),
b AS (SELECT f.topline_id, f.first_campaign, o.origin_topline_id
      FROM first f LEFT JOIN origins o ON o.topline_id = f.topline_id),
chain(topline_id, anc, dist) AS (
  SELECT b.topline_id, b.origin_topline_id, 1 FROM b
  WHERE b.origin_topline_id IN (SELECT topline_id FROM b)
  UNION ALL
  SELECT c.topline_id, b.origin_topline_id, c.dist + 1 FROM chain c JOIN b ON b.topline_id = c.anc
  WHERE b.origin_topline_id IN (SELECT topline_id FROM b))
SELECT b.topline_id, b.first_campaign, b.origin_topline_id,
       coalesce((SELECT list(anc ORDER BY dist) FROM chain c WHERE c.topline_id = b.topline_id),
                CAST([] AS BIGINT[])) AS lineage,
       CAST((SELECT count(*) FROM chain c WHERE c.topline_id = b.topline_id) AS INTEGER)
         AS lineage_depth
FROM b
"""


def sponsor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose sponsor changed since the previous reporting period."""
    members = roster(spark, data_dir).select("campaign", "id", "sponsor_id")
    both = with_previous(members, calendar(spark, data_dir), ["sponsor_id"])
    return (both.where(~F.col("sponsor_id").eqNullSafe(F.col("previous_sponsor_id")))
                .select("campaign", "id", "previous_sponsor_id", "sponsor_id"))


SPONSOR_CHANGES_SQL = f"""
WITH cur AS ({CURRENT_ROSTER_SQL}), {_PREV_SQL}
SELECT c.campaign, c.id, p.sponsor_id AS previous_sponsor_id, c.sponsor_id
FROM cur c JOIN prevcal pc ON pc.campaign = c.campaign
JOIN cur p ON p.campaign = pc.previous_campaign AND p.id = c.id
WHERE c.sponsor_id IS DISTINCT FROM p.sponsor_id
"""


def house_reassignments(spark: SparkSession, data_dir: str, house_max_id: int = 500) -> DataFrame:
    """Members moved from a member sponsor to a house account since the previous period."""
    members = roster(spark, data_dir).select("campaign", "id", "sponsor_id")
    both = with_previous(members, calendar(spark, data_dir), ["sponsor_id"])
    moved = both.where((F.col("previous_sponsor_id") > house_max_id)
                       & (F.col("sponsor_id").isNull() | (F.col("sponsor_id") <= house_max_id)))
    present = members.select(F.col("campaign").alias("_c"), F.col("id").alias("_present"))
    return (moved.join(present, (moved["campaign"] == present["_c"])
                       & (moved["previous_sponsor_id"] == present["_present"]), "left")
                 .select("campaign", "id", "previous_sponsor_id", "sponsor_id",
                         F.col("_present").isNotNull().alias("previous_sponsor_present")))


HOUSE_REASSIGNMENTS_SQL = f"""
WITH cur AS ({CURRENT_ROSTER_SQL}), {_PREV_SQL}
SELECT c.campaign, c.id, p.sponsor_id AS previous_sponsor_id, c.sponsor_id,
       EXISTS (SELECT 1 FROM cur s WHERE s.campaign = c.campaign AND s.id = p.sponsor_id)
         AS previous_sponsor_present
FROM cur c JOIN prevcal pc ON pc.campaign = c.campaign
JOIN cur p ON p.campaign = pc.previous_campaign AND p.id = c.id
WHERE p.sponsor_id > 500 AND (c.sponsor_id IS NULL OR c.sponsor_id <= 500)
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member counts per (previous status, status) between consecutive periods."""
    members = roster(spark, data_dir).select("campaign", "id", "status")
    both = with_previous(members, calendar(spark, data_dir), ["status"])
    return (both.groupBy("campaign", "previous_status", "status")
                .agg(F.count(F.lit(1)).alias("members")))


STATUS_TRANSITIONS_SQL = f"""
WITH cur AS ({CURRENT_ROSTER_SQL}), {_PREV_SQL}
SELECT c.campaign, p.status AS previous_status, c.status, CAST(count(*) AS BIGINT) AS members
FROM cur c JOIN prevcal pc ON pc.campaign = c.campaign
JOIN cur p ON p.campaign = pc.previous_campaign AND p.id = c.id
GROUP BY 1, 2, 3
"""


def _presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (campaign, id) pairs of the roster."""
    return read_rep_roster(spark, data_dir).select("campaign", "id").distinct()


def membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: members, and how many stayed, joined, returned and left."""
    pres = _presence(spark, data_dir)
    cal = calendar(spark, data_dir)
    first = first_campaigns(spark, data_dir)
    campaigns = previous_campaign(pres.select("campaign").distinct(), cal, "campaign",
                                  "previous_campaign")
    flagged = pres.join(first, "id", "inner")
    counts = flagged.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum((F.col("first_campaign") == F.col("campaign")).cast("int")).alias("joined"),
        F.sum((F.col("first_campaign") < F.col("campaign")).cast("int")).alias("_seen"))
    with_prev = previous_campaign(pres, cal, "campaign", "previous_campaign")
    prev = pres.select(F.col("campaign").alias("_pc"), F.col("id").alias("_pid"))
    stayed = (with_prev.join(prev, (with_prev["previous_campaign"] == prev["_pc"])
                             & (with_prev["id"] == prev["_pid"]), "left_semi")
              .groupBy("campaign").agg(F.count(F.lit(1)).alias("_stayed")))
    sizes = counts.select(F.col("campaign").alias("_pc"), F.col("members").alias("_prev_members"))
    out = (campaigns.join(counts, "campaign", "inner")
                    .join(stayed, "campaign", "left")
                    .join(sizes, campaigns["previous_campaign"] == sizes["_pc"], "left"))
    has_prev = F.col("previous_campaign").isNotNull()
    stayed_n = F.coalesce(F.col("_stayed"), F.lit(0))
    prev_n = F.coalesce(F.col("_prev_members"), F.lit(0))
    return out.select(
        "campaign", F.col("members").cast("bigint"),
        F.when(has_prev, stayed_n).cast("bigint").alias("stayed"),
        F.col("joined").cast("bigint"),
        (F.col("_seen") - F.when(has_prev, stayed_n).otherwise(F.lit(0))).cast("bigint")
         .alias("returned"),
        F.when(has_prev, prev_n - stayed_n).cast("bigint").alias("left"))


MEMBERSHIP_CHANGES_SQL = f"""
WITH p AS (SELECT DISTINCT campaign, id FROM rep_roster),
first AS (SELECT id, min(campaign) AS first_campaign FROM rep_roster GROUP BY id),
{_PREV_SQL},
camps AS (SELECT DISTINCT p.campaign, pc.previous_campaign FROM p
          LEFT JOIN prevcal pc ON pc.campaign = p.campaign)
SELECT c.campaign,
  CAST((SELECT count(*) FROM p WHERE p.campaign = c.campaign) AS BIGINT) AS members,
  CAST(CASE WHEN c.previous_campaign IS NOT NULL THEN
    (SELECT count(*) FROM p JOIN p q ON q.id = p.id AND q.campaign = c.previous_campaign
     WHERE p.campaign = c.campaign) END AS BIGINT) AS stayed,
  CAST((SELECT count(*) FROM p JOIN first f ON f.id = p.id
        WHERE p.campaign = c.campaign AND f.first_campaign = c.campaign) AS BIGINT) AS joined,
  CAST((SELECT count(*) FROM p JOIN first f ON f.id = p.id
        WHERE p.campaign = c.campaign AND f.first_campaign < c.campaign
          AND NOT EXISTS (SELECT 1 FROM p q WHERE q.id = p.id
                          AND q.campaign = c.previous_campaign)) AS BIGINT) AS returned,
  CAST(CASE WHEN c.previous_campaign IS NOT NULL THEN
    (SELECT count(*) FROM p q WHERE q.campaign = c.previous_campaign
       AND NOT EXISTS (SELECT 1 FROM p WHERE p.campaign = c.campaign AND p.id = q.id)) END
    AS BIGINT) AS "left"
FROM camps c
"""


def retention_cohorts(spark: SparkSession, data_dir: str,
                      periods: int = RETENTION_PERIODS) -> DataFrame:
    """Of each starting cohort, how many members are on the roster k periods later."""
    pres = _presence(spark, data_dir)
    cal = checked_calendar(calendar(spark, data_dir))
    first = first_campaigns(spark, data_dir)
    last_campaign = pres.agg(F.max("campaign")).first()[0]
    sizes = first.groupBy(F.col("first_campaign").alias("cohort")).agg(
        F.count(F.lit(1)).alias("cohort_size"))
    cal_o = F.broadcast(cal.select(F.col("campaign").alias("_cc"),
                                   F.col("campaign_id").alias("_co")))
    # One row per cohort and k: at most (calendar periods) x (periods + 1) rows.
    targets = (sizes.join(cal_o, sizes["cohort"] == cal_o["_cc"], "inner")
                    .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(periods))))
                    .withColumn("_to", F.col("_co") + F.col("k"))
                    .drop("_cc"))
    cal_t = F.broadcast(cal.select(F.col("campaign").alias("_target"),
                                   F.col("campaign_id").alias("_tid")))
    targets = (targets.join(cal_t, targets["_to"] == cal_t["_tid"], "inner")
                      .where(F.col("_target") <= F.lit(last_campaign)))
    member_rows = pres.join(first, "id", "inner")
    member_rows = member_rows.join(cal_t, member_rows["campaign"] == cal_t["_target"], "inner")
    member_rows = member_rows.join(
        F.broadcast(cal.select(F.col("campaign").alias("_fc"), F.col("campaign_id").alias("_fid"))),
        member_rows["first_campaign"] == F.col("_fc"), "inner")
    retained = (member_rows.withColumn("k", F.col("_tid") - F.col("_fid"))
                           .where((F.col("k") >= 0) & (F.col("k") <= periods))
                           .groupBy(F.col("first_campaign").alias("cohort"), "k")
                           .agg(F.count(F.lit(1)).alias("retained")))
    return (targets.join(retained, ["cohort", "k"], "left")
                   .select("cohort", F.col("k").cast("int"), F.col("cohort_size").cast("bigint"),
                           F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained")))


RETENTION_COHORTS_SQL = f"""
WITH p AS (SELECT DISTINCT campaign, id FROM rep_roster),
first AS (SELECT id, min(campaign) AS first_campaign FROM rep_roster GROUP BY id),
sizes AS (SELECT first_campaign AS cohort, count(*) AS cohort_size FROM first GROUP BY 1),
t AS (
  SELECT s.cohort, k.k, s.cohort_size, tc.campaign AS target
  FROM sizes s JOIN campaign_calendar c ON c.campaign = s.cohort
  CROSS JOIN range(0, {RETENTION_PERIODS} + 1) k(k)
  JOIN campaign_calendar tc ON tc.campaign_id = c.campaign_id + k.k
  WHERE tc.campaign <= (SELECT max(campaign) FROM p))
SELECT t.cohort, CAST(t.k AS INTEGER) AS k, CAST(t.cohort_size AS BIGINT) AS cohort_size,
       CAST((SELECT count(*) FROM first f JOIN p ON p.id = f.id
             WHERE f.first_campaign = t.cohort AND p.campaign = t.target) AS BIGINT) AS retained
FROM t
"""


def member_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last campaign, campaigns on the roster and calendar periods missed."""
    pres = _presence(spark, data_dir)
    cal_codes = calendar(spark, data_dir).select(F.col("campaign").alias("code")).distinct()
    roster_codes = pres.select(F.col("campaign").alias("code")).distinct()
    # Every code that occurs anywhere, with its position among calendar codes.
    # The set of codes is fixed by the calendar and the roster's campaigns.
    codes = (roster_codes.join(cal_codes.withColumn("is_cal", F.lit(1)), "code", "full")
                         .withColumn("is_cal", F.coalesce("is_cal", F.lit(0))))
    running = Window.orderBy("code").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    codes = codes.withColumn("cal_le", F.sum("is_cal").over(running))
    per_id = (pres.join(F.broadcast(codes.select(F.col("code").alias("campaign"), "is_cal")),
                        "campaign", "inner")
                  .groupBy("id")
                  .agg(F.min("campaign").alias("first_campaign"),
                       F.max("campaign").alias("last_campaign"),
                       F.count(F.lit(1)).alias("campaigns"),
                       F.sum("is_cal").alias("_cal_rows")))
    first_c = F.broadcast(codes.select(F.col("code").alias("_f"), F.col("cal_le").alias("_f_le"),
                                       F.col("is_cal").alias("_f_cal")))
    last_c = F.broadcast(codes.select(F.col("code").alias("_l"), F.col("cal_le").alias("_l_le"),
                                      F.col("is_cal").alias("_l_cal")))
    j = (per_id.join(first_c, per_id["first_campaign"] == first_c["_f"], "inner")
               .join(last_c, per_id["last_campaign"] == last_c["_l"], "inner"))
    between = (F.col("_l_le") - F.col("_l_cal")) - F.col("_f_le")
    own_between = F.col("_cal_rows") - F.col("_f_cal") - F.col("_l_cal")
    missed = F.when(F.col("first_campaign") == F.col("last_campaign"), F.lit(0)).otherwise(
        between - own_between)
    return j.select("id", "first_campaign", "last_campaign",
                    F.col("campaigns").cast("bigint"), missed.cast("bigint").alias("missed"))


MEMBER_TENURE_SQL = """
WITH p AS (SELECT DISTINCT campaign, id FROM rep_roster),
t AS (SELECT id, min(campaign) AS f, max(campaign) AS l, count(*) AS n FROM p GROUP BY id)
SELECT t.id, t.f AS first_campaign, t.l AS last_campaign, CAST(t.n AS BIGINT) AS campaigns,
       CAST((SELECT count(*) FROM campaign_calendar c
             WHERE c.campaign > t.f AND c.campaign < t.l
               AND NOT EXISTS (SELECT 1 FROM p WHERE p.id = t.id AND p.campaign = c.campaign))
            AS BIGINT) AS missed
FROM t
"""


def sponsor_reassignment_chains(spark: SparkSession, data_dir: str,
                                house_max_id: int = 500) -> DataFrame:
    """Spells a member spent under house accounts between two member sponsors.

    A member's roster rows, in calendar order, form runs with a house sponsor
    (null or up to ``house_max_id``) or a member sponsor.  Every house run with
    a member run before and after it is one row: the sponsor it left, the
    first house sponsor, the first campaign under the house, the campaign of
    its placement under a member again, the new sponsor, how many calendar
    periods passed and how many roster rows the spell has.  Windows are per
    member, so none outgrows the calendar.
    """
    rows = with_campaign_id(roster(spark, data_dir).select("campaign", "id", "sponsor_id"),
                            calendar(spark, data_dir), "campaign", "ordinal")
    rows = rows.where(F.col("ordinal").isNotNull()).withColumn(
        "house", F.col("sponsor_id").isNull() | (F.col("sponsor_id") <= house_max_id))
    by_member = Window.partitionBy("id").orderBy("ordinal")
    rows = rows.withColumn("_prev_house", F.lag("house").over(by_member))
    starts = (F.col("_prev_house").isNull() | (F.col("_prev_house") != F.col("house"))).cast("int")
    rows = rows.withColumn("_run", F.sum(starts).over(
        by_member.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = rows.groupBy("id", "_run").agg(
        F.first("house").alias("house"),
        F.min("ordinal").alias("first_ordinal"),
        F.min("campaign").alias("first_campaign"),
        F.count(F.lit(1)).alias("rows_in_run"),
        F.min_by("sponsor_id", "ordinal").alias("first_sponsor"),
        F.max_by("sponsor_id", "ordinal").alias("last_sponsor"))
    by_run = Window.partitionBy("id").orderBy("_run")
    runs = (runs.withColumn("_prev_sponsor", F.lag("last_sponsor").over(by_run))
                .withColumn("_prev_run", F.lag("_run").over(by_run))
                .withColumn("_next_run", F.lead("_run").over(by_run))
                .withColumn("_next_sponsor", F.lead("first_sponsor").over(by_run))
                .withColumn("_next_campaign", F.lead("first_campaign").over(by_run))
                .withColumn("_next_ordinal", F.lead("first_ordinal").over(by_run)))
    spells = runs.where(F.col("house") & F.col("_prev_run").isNotNull()
                        & F.col("_next_run").isNotNull())
    return spells.select(
        "id", F.col("_prev_sponsor").alias("left_sponsor_id"),
        F.col("first_sponsor").alias("house_sponsor_id"),
        F.col("first_campaign").alias("first_house_campaign"),
        F.col("_next_campaign").alias("placed_campaign"),
        F.col("_next_sponsor").alias("new_sponsor_id"),
        (F.col("_next_ordinal") - F.col("first_ordinal")).cast("bigint").alias("periods_under_house"),
        F.col("rows_in_run").cast("bigint").alias("rows_under_house"))


SPONSOR_REASSIGNMENT_CHAINS_SQL = f"""
WITH cur AS ({CURRENT_ROSTER_SQL}),
r AS (
  SELECT c.campaign, c.id, c.sponsor_id, k.campaign_id AS ordinal,
         (c.sponsor_id IS NULL OR c.sponsor_id <= 500) AS house
  FROM cur c JOIN campaign_calendar k ON k.campaign = c.campaign),
p AS (SELECT *, lag(house) OVER (PARTITION BY id ORDER BY ordinal) AS prev_house FROM r),
s AS (
  SELECT *, sum(CASE WHEN prev_house IS NULL OR prev_house <> house THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY ordinal ROWS UNBOUNDED PRECEDING) AS run
  FROM p),
runs AS (
  SELECT id, run, bool_and(house) AS house, min(ordinal) AS first_ordinal,
         min(campaign) AS first_campaign, count(*) AS n,
         arg_min_null(sponsor_id, ordinal) AS first_sponsor,
         arg_max_null(sponsor_id, ordinal) AS last_sponsor
  FROM s GROUP BY id, run),
nb AS (
  SELECT *, lag(last_sponsor) OVER v AS prev_sponsor, lag(run) OVER v AS prev_run,
         lead(run) OVER v AS next_run, lead(first_sponsor) OVER v AS next_sponsor,
         lead(first_campaign) OVER v AS next_campaign, lead(first_ordinal) OVER v AS next_ordinal
  FROM runs WINDOW v AS (PARTITION BY id ORDER BY run))
SELECT id, prev_sponsor AS left_sponsor_id, first_sponsor AS house_sponsor_id,
       first_campaign AS first_house_campaign, next_campaign AS placed_campaign,
       next_sponsor AS new_sponsor_id, CAST(next_ordinal - first_ordinal AS BIGINT)
         AS periods_under_house, CAST(n AS BIGINT) AS rows_under_house
FROM nb WHERE house AND prev_run IS NOT NULL AND next_run IS NOT NULL
"""
