"""Upline walk: every member's chain of sponsors, computed by pointer doubling.

A sponsor forest is stored as an adjacency list: ``sponsor_id`` points at the
parent's ``id`` within the same campaign.  Almost every hierarchy question
(branch root, generation, cycles, descendant counts, group volume) is a
function of a member's *upline*: the sponsors met by following those links
upward.  This module computes all uplines at once.

Algorithm (pointer doubling)
----------------------------
Each row holds ``up`` (the ancestors found so far, nearest first) and
``tail`` (the sponsor of the last member of ``[id] + up``, i.e. where the
chain continues).  One round joins every unfinished row with the row of its
``tail`` and appends that row's own ``up``.  Because all rows advance
together, a chain of depth D is complete after about log2(D) rounds, rather
than the D rounds a level-by-level walk needs.  Cycles end exactly: an
appended id that is already on the chain (or is the member itself) stops it.

Scale
-----
* Only three narrow columns travel through the loop; wide member columns are
  joined back once by the caller, if at all.
* Every link of a chain has a recruit, so only members with recruits take part
  in the rounds.  All others take over their sponsor's result at the end, in
  one join.
* Each round joins unfinished rows (keyed by ``tail``) with all rows (keyed
  by ``id``).  Company house accounts (ids up to ``hot_max_id``) sponsor a
  large share of all members but are few, so their rows are sent to every
  task.  Any other hot sponsor is split by adaptive execution's skew-join
  handling.
* Every round stores its rows, so a lost executor replays one round, not the
  loop.  Whole chains are long, so finished ones are not written again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbor.session import cut_lineage


def with_leads(rows: DataFrame, group_cols: list[str], edges: DataFrame | None = None) -> DataFrame:
    """``rows``, materialised, with ``leads``: whether the member has recruits in its group.

    The sponsors come from ``edges``, the same members before any checks and further columns,
    so that these are not worked out twice.
    """
    sponsors = (rows if edges is None else edges).where(F.col("sponsor_id").isNotNull()).select(*group_cols, F.col("sponsor_id").alias("id")).distinct()
    named = rows.join(sponsors.withColumn("leads", F.lit(True)), [*group_cols, "id"], "left")
    return cut_lineage(named.select(*rows.columns, F.coalesce("leads", F.lit(False)).alias("leads")))


def together(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def as_target(rows: DataFrame) -> DataFrame:
    """``rows`` as the side that ``join_next`` looks up."""
    return rows.select([F.col(c).alias(f"_t_{c}") for c in rows.columns if c != "sponsor_id"])


def _extend(joined: DataFrame, keep_cols: list[str]) -> DataFrame:
    """New (up, tail, done) after appending the target row's chain.

    The position of the first repeated id is computed once in its own
    projection; the lambda that finds it is interpreted, so it must not be
    repeated in every output expression.
    """
    cand = F.concat(F.array(F.col("_t_id")), F.col("_t_up"))
    seen = F.concat(F.array(F.col("id")), F.col("up"))
    staged = joined.select(
        *keep_cols, "up", "tail", "_t_id", "_t_up", "_t_tail", "_t_done",
        cand.alias("_cand"), seen.alias("_seen"))
    # Repeats only occur on sponsor cycles; the compiled overlap test skips
    # the interpreted position search for every other row.
    first_repeat = F.array_position(
        F.transform("_cand", lambda e: F.array_contains(F.col("_seen"), e)), True).cast("int")
    staged = staged.withColumn(
        "_hit", F.when(F.arrays_overlap("_cand", "_seen"), first_repeat).otherwise(F.lit(0)))
    staged = staged.withColumn(
        "_keep", F.when(F.col("_hit") == 0, F.size("_cand")).otherwise(F.col("_hit") - 1))
    matched = F.col("_t_id").isNotNull()
    new_up = F.when(matched, F.concat(F.col("up"), F.slice("_cand", 1, F.col("_keep")))
                    ).otherwise(F.col("up"))
    new_tail = (F.when(~matched | (F.col("_keep") == 0), F.col("tail"))
                 .otherwise(F.element_at(F.concat(F.col("_t_up"), F.array(F.col("_t_tail"))),
                                         F.col("_keep"))))
    new_done = F.when(matched, (F.col("_hit") > 0) | F.col("_t_done")).otherwise(F.lit(True))
    return staged.select(*keep_cols, new_up.alias("up"), new_tail.alias("tail"),
                         new_done.alias("done"))


def join_next(pending: DataFrame, target: DataFrame, group_cols: list[str], hot_max_id: int | None) -> DataFrame:
    """Left join of each pending row to the row its ``tail`` points at.

    Columns of ``target`` start with ``_t_``.  House accounts are pointed at by so many rows
    that theirs, few in each group, go to every task.
    """
    def cond(left: DataFrame, right: DataFrame) -> Column:
        c = left["tail"] == right["_t_id"]
        for col in group_cols:
            c = c & (left[col] == right[f"_t_{col}"])
        return c

    if hot_max_id is None:
        return pending.join(target, cond(pending, target), "left")
    house = F.broadcast(target.where(F.col("_t_id") <= hot_max_id))
    others = target.where(F.col("_t_id") > hot_max_id)
    hot, cold = pending.where(F.col("tail") <= hot_max_id), pending.where(F.col("tail") > hot_max_id)
    return hot.join(house, cond(hot, house), "left").unionByName(cold.join(others, cond(cold, others), "left"))


def marked_upline(edges: DataFrame, mark: Column, farthest: bool, hot_max_id: int | None = 500,
                  carry: tuple[str, ...] = (), sponsors: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """The nearest or farthest marked member on each chain ``[id] + up``, without the chain.

    ``mark`` is a value, null on unmarked rows.  Returns (rows with ``mark``, ``distance``, the
    hops to the member that has it, and ``tail``; rows left over).  A row carries four values
    through the rounds, however deep it stands: the mark, its distance, where its chain goes on
    and after how many hops.

    A row whose chain leads back to itself stands on a loop and is finished (``tail`` is its own
    id); a mark it has found is on the loop too.  Hops double, so this shows loops of one, two,
    four ... members.  Every round finishes some of the rows that can end: when none did, the
    rest are other loops and what hangs below them, left over with their whole chains.

    ``carry`` names further columns of ``edges`` that both results keep.  They stay out of the
    rounds.  The last step, which most members take, is then not stored.
    ``sponsors`` may give the same members as ``edges`` in a cheaper form.
    """
    kept = ["campaign", "id", "sponsor_id", *carry]
    ends = F.col("tail").isNull() | (F.col("tail") == F.col("id"))
    if not farthest:
        ends = ends | F.col("mark").isNotNull()
    rows = edges.select(*kept, mark.alias("mark"), F.lit(0).alias("distance"),
                        F.col("sponsor_id").alias("tail"), F.lit(1).alias("hops")).withColumn("done", ends)
    columns = [c for c in rows.columns if c not in carry]
    rows = with_leads(rows, ["campaign"], sponsors)

    def advanced(pending: DataFrame, target: DataFrame) -> DataFrame:
        joined = join_next(pending, as_target(target), ["campaign"], hot_max_id)
        found, beyond = F.col("_t_id").isNotNull(), F.col("_t_mark").isNotNull()
        takes = beyond if farthest else beyond & F.col("mark").isNull()
        comes_back = F.coalesce(F.col("_t_tail") == F.col("id"), F.lit(False))
        return joined.select(
            *[c for c in kept if c in pending.columns], F.when(takes, F.col("_t_mark")).otherwise(F.col("mark")).alias("mark"),
            F.when(takes, F.col("hops") + F.col("_t_distance")).otherwise(F.col("distance")).alias("distance"),
            F.when(found, F.col("_t_tail")).otherwise(F.col("tail")).alias("tail"),
            (F.col("hops") + F.coalesce("_t_hops", F.lit(0))).alias("hops"), (comes_back | F.coalesce("_t_done", F.lit(True))).alias("done"))

    state, others = rows.where("leads").select(columns), rows.where("NOT leads").drop("leads")
    left, before = state.where("NOT done").count(), None
    while left and left != before:
        # One table holds all members with recruits, so a round reads a single table however many went before.
        state = cut_lineage(state.where("done").unionByName(advanced(state.where("NOT done"), state)))
        before, left = left, state.where("NOT done").count()
    last = advanced(others.where("NOT done"), state)
    if left or not carry:
        last = cut_lineage(last)
    if carry:
        state = state.join(rows.where("leads").select("campaign", "id", *carry), ["campaign", "id"])
    found = together([part.where("done") for part in (state, others, last)]).select(*kept, "mark", "distance", "tail")
    return found, together([state, last]).where("NOT done").select(kept) if left else None


def upline(edges: DataFrame, group_cols: tuple[str, ...] = ("campaign",),
           id_col: str = "id", parent_col: str = "sponsor_id",
           hot_max_id: int | None = 500, max_rounds: int = 64) -> DataFrame:
    """Upline of every row of ``edges``.

    ``edges`` must hold one row per (group, id).  Returns the group columns,
    ``id``, ``sponsor_id``, ``up`` (array of ancestor ids, nearest first,
    stopping before a sponsor that is not a row of the group or that is
    already on the chain) and ``tail`` (the sponsor of the chain's last
    member: null, an id with no row, or the repeated id of a cycle).
    """
    g = list(group_cols)
    rows = with_leads(edges.select(*g, F.col(id_col).cast("bigint").alias("id"), F.col(parent_col).cast("bigint").alias("sponsor_id")), g)
    rows = rows.select("*", F.array().cast(T.ArrayType(T.LongType())).alias("up"), F.col("sponsor_id").alias("tail"),
                       F.col("sponsor_id").isNull().alias("done"))
    leading, others = rows.where("leads").drop("leads"), rows.where("NOT leads").drop("leads")
    finished, pending = [leading.where("done")], leading.where("NOT done")
    for _ in range(max_rounds):
        if pending.isEmpty():
            break
        joined = join_next(pending, as_target(together([*finished, pending])), g, hot_max_id)
        moved = cut_lineage(_extend(joined, [*g, "id", "sponsor_id"]))
        finished, pending = [*finished, moved.where("done")], moved.where("NOT done")
    else:
        raise RuntimeError(f"upline walk did not finish within {max_rounds} rounds")
    # Nobody's chain leads through a member without recruits, so nothing can repeat here.
    joined = join_next(others.where("NOT done"), as_target(together(finished)), g, hot_max_id)
    found = F.col("_t_id").isNotNull()
    last = joined.select(*g, "id", "sponsor_id", F.when(found, F.concat(F.array("_t_id"), "_t_up")).otherwise(F.col("up")).alias("up"),
                         F.when(found, F.col("_t_tail")).otherwise(F.col("tail")).alias("tail"))
    kept = [*g, "id", "sponsor_id", "up", "tail"]
    return together([part.select(kept) for part in (*finished, others.where("done"), cut_lineage(last))])


def chain_columns(up: str = "up", tail: str = "tail", id_col: str = "id") -> tuple[Column, Column]:
    """``chain`` = [id] + up and ``sponsors`` = the sponsor of each chain member."""
    chain = F.concat(F.array(F.col(id_col)), F.col(up))
    sponsors = F.concat(F.col(up), F.array(F.col(tail)))
    return chain, sponsors
