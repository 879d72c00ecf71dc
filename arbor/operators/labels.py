"""Branch labels: topline (branch root) and generation (depth).

Two labelling rules are in use and they differ on purpose.

Topline labelling (working roster)
    A *root* has no sponsor or a company house sponsor (id <= house_max_id).
    Roots with a member id (> house_max_id) are *seeds*; each seed's walk
    labels its whole downline with the seed as topline and the depth below
    it as generation (the seed itself is 1).  When several walks reach a
    member the deepest label wins, so a house account sponsored by a member
    joins that member's branch and its own recruits are relabelled beneath
    it.  Roots no walk reaches label themselves ``(id, 1)``; everything else
    (orphans, detached cycles, their descendants) stays null.  A walk that
    returns to its own seed has no answer and fails the job.

    On the upline chain ``[id] + up`` this is: the *farthest* seed on the
    chain is the topline, and its position + 1 is the generation.

Generation labelling (official roster)
    The named house accounts (1 and 21) get 0; every other row without a
    sponsor, and every row sponsored by 0, 1 or 21, gets 1; then an
    unlabelled row gets its sponsor's generation + 1 and a label never
    changes (the first label wins).

    On the upline chain this is: the *nearest* labelled seed, plus the
    distance to it.

Both are found by the same walk (``arbor.operators.upline.marked_upline``),
which carries single values and not the chains.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbor.operators.upline import chain_columns, marked_upline, upline

HOUSE_MAX_ID = 500
# Company house accounts that carry generation 0 in the official roster.
NAMED_HOUSE_IDS = (1, 21)
# Sponsor values meaning "no real sponsor" in the official roster.
NO_SPONSOR_IDS = (0,)


def fail_when(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Fail the job on any row meeting ``condition``.

    The check is a filter, so column pruning cannot remove it.
    """
    return df.where(F.when(condition, F.raise_error(message)).otherwise(F.lit(True)))


def unique_members(edges: DataFrame) -> DataFrame:
    """Fail the job when a (campaign, id) key is null or appears more than once.

    Labels of a repeated member would depend on which row a walk meets first.
    After a version dedup the rows are already partitioned on this key, so
    the check adds no shuffle there.
    """
    counted = edges.withColumn(
        "_key_rows", F.count(F.lit(1)).over(Window.partitionBy("campaign", "id")))
    bad = F.col("campaign").isNull() | F.col("id").isNull() | (F.col("_key_rows") > 1)
    message = F.concat(F.lit("member key is null or repeated: campaign "),
                       F.coalesce(F.col("campaign").cast("string"), F.lit("null")),
                       F.lit(" id "), F.coalesce(F.col("id").cast("string"), F.lit("null")))
    return fail_when(counted, bad, message).drop("_key_rows")


def topline_columns(house_max_id: int = HOUSE_MAX_ID) -> tuple[Column, Column]:
    """(topline_id, generation) from the upline columns ``id, sponsor_id, up, tail``."""
    chain, sponsors = chain_columns()
    seeds = F.zip_with(chain, sponsors,
                       lambda c, s: (c > house_max_id) & (s.isNull() | (s <= house_max_id)))
    from_end = F.array_position(F.reverse(seeds), True).cast("int")
    n = F.size(chain)
    is_root = F.col("sponsor_id").isNull() | (F.col("sponsor_id") <= house_max_id)
    topline = (F.when(from_end > 0, F.element_at(chain, n - from_end + 1))
                .when(is_root, F.col("id")))
    generation = (F.when(from_end > 0, n - from_end + 1)
                   .when(is_root, F.lit(1))).cast("int")
    return topline, generation


def loop_message(seed: Column) -> Column:
    return F.concat(F.lit("sponsor cycle through seed "), seed.cast("string"), F.lit(" in campaign "), F.col("campaign").cast("string"))


def seed_cycle_check(df: DataFrame, house_max_id: int = HOUSE_MAX_ID) -> DataFrame:
    """Fail when a seed sits on a sponsor cycle (its walk would never end)."""
    is_seed = (F.col("id") > house_max_id) & (
        F.col("sponsor_id").isNull() | (F.col("sponsor_id") <= house_max_id))
    on_cycle = F.col("tail").isNotNull() & (F.col("tail") == F.col("id"))
    return fail_when(df, is_seed & on_cycle, loop_message(F.col("id")))


def toplines_from_upline(walk: DataFrame, house_max_id: int = HOUSE_MAX_ID) -> DataFrame:
    """Topline labels from an upline walk: campaign, id, sponsor_id, topline_id, generation."""
    topline, generation = topline_columns(house_max_id)
    checked = seed_cycle_check(walk, house_max_id)
    return checked.select("campaign", "id", "sponsor_id",
                          topline.alias("topline_id"), generation.alias("generation"))


def assign_toplines(members: DataFrame, house_max_id: int = HOUSE_MAX_ID,
                    campaigns: Iterable[int] | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Label each member of ``members`` (one row per campaign and id).

    Returns campaign, id, sponsor_id, topline_id, generation and the columns named in ``carry``.
    A few narrow columns are cheaper to carry than to join to the labels.  Store a result with
    carried columns when it is read more than once.
    """
    edges = members.select("campaign", "id", "sponsor_id", *carry)
    if campaigns is not None:
        edges = edges.where(F.col("campaign").isin(list(campaigns)))
    is_root = F.col("sponsor_id").isNull() | (F.col("sponsor_id") <= house_max_id)
    seed = F.when((F.col("id") > house_max_id) & is_root, F.col("id"))
    found, looped = marked_upline(unique_members(edges), seed, True, house_max_id, carry, edges)
    reached = F.col("mark").isNotNull()
    found = fail_when(found, reached & F.coalesce(F.col("tail") == F.col("id"), F.lit(False)), loop_message(F.col("mark")))
    labels = found.select("campaign", "id", "sponsor_id", F.when(reached, F.col("mark")).when(is_root, F.col("id")).alias("topline_id"),
                          F.when(reached, F.col("distance") + 1).when(is_root, 1).cast("int").alias("generation"), *carry)
    if looped is None:
        return labels
    # Whether a loop holds a seed, and what lies before it, takes the whole chain of these few.
    chained = toplines_from_upline(upline(looped, hot_max_id=house_max_id), house_max_id)
    return labels.unionByName(chained.join(looped.select("campaign", "id", *carry), ["campaign", "id"]) if carry else chained)


def assign_generations(members: DataFrame, house_ids: tuple[int, ...] = NAMED_HOUSE_IDS,
                       no_sponsor_ids: tuple[int, ...] = NO_SPONSOR_IDS,
                       campaigns: Iterable[int] | None = None,
                       hot_max_id: int = HOUSE_MAX_ID) -> DataFrame:
    """Official generations: campaign, id, sponsor_id, generation.

    ``members`` must hold one row per (campaign, id).
    """
    edges = members.select("campaign", "id", "sponsor_id")
    if campaigns is not None:
        edges = edges.where(F.col("campaign").isin(list(campaigns)))
    first = (F.when(F.col("sponsor_id").isin([*no_sponsor_ids, *house_ids]), 1)
              .when(F.col("id").isin(list(house_ids)), 0)
              .when(F.col("sponsor_id").isNull(), 1))
    found, looped = marked_upline(unique_members(edges), first, False, hot_max_id, sponsors=edges)
    # A chain that runs in a loop and has met no label never will.
    labels = found.select("campaign", "id", "sponsor_id", (F.col("mark") + F.col("distance")).cast("int").alias("generation"))
    return labels if looped is None else labels.unionByName(looped.select("*", F.lit(None).cast("int").alias("generation")))


def generation_counts(labelled: DataFrame) -> DataFrame:
    """Head count per campaign and non-null generation."""
    return (labelled.where(F.col("generation").isNotNull())
                    .groupBy("campaign", "generation")
                    .agg(F.count(F.lit(1)).alias("members")))


def generation_count(labelled: DataFrame, campaign: int, generation: int) -> DataFrame:
    """Exactly one row: the head count of one generation in one campaign (0 when none)."""
    hits = labelled.where((F.col("campaign") == campaign) & (F.col("generation") == generation))
    return hits.agg(F.count(F.lit(1)).alias("members")).select(
        F.lit(campaign).cast("bigint").alias("campaign"),
        F.lit(generation).cast("int").alias("generation"),
        F.col("members").cast("bigint").alias("members"))
