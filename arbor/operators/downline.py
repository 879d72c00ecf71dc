"""Downline expansion: chosen members and everyone below them, level by level.

For each campaign and each start member the walk emits one row per member
reached, with its level (the start is 1), its sponsor's name (null on the
start row), the start row's values and the lineage path from the start.
Start members need not be roots; when one start lies below another, its
subtree is listed once for each of them.

The walk goes down one level per round.  Each round joins the current
frontier (small: the rows reached at the last level) with the campaign's
sponsor edges; adaptive execution measures the frontier at run time and
broadcasts it when it is small, so the large edge side is never shuffled for
a small frontier, and a very large sponsor group is split by skew handling
when it is not.  The campaign range is applied to the scan, before the walk.

Meeting a member that is already on its own path means a sponsor cycle; the
walk fails instead of looping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbor.operators.labels import fail_when
from arbor.session import cut_lineage


def _starts_frame(members: DataFrame, start_ids) -> DataFrame:
    spark = members.sparkSession
    if isinstance(start_ids, DataFrame):
        return start_ids.select(F.col(start_ids.columns[0]).cast("bigint").alias("_start")).distinct()
    ids = sorted({int(i) for i in start_ids})
    schema = T.StructType([T.StructField("_start", T.LongType())])
    return spark.createDataFrame([(i,) for i in ids], schema)


def downline(members: DataFrame, start_ids, campaign_range: tuple[int, int] | None = None,
             max_level: int | None = None, carry: tuple[str, ...] = (),
             name_col: str | None = "account_name", prior_cols: tuple[str, ...] = (),
             root_cols: tuple[str, ...] = (), where: Column | None = None) -> DataFrame:
    """Expand the downline of ``start_ids`` in every campaign of ``campaign_range``.

    ``members`` holds one row per (campaign, id).  ``start_ids`` is a list of
    ids or a one-column DataFrame of ids.  ``carry`` names extra member
    columns to keep on every row.  Returns campaign, start_id, id,
    sponsor_id, ``name_col``, level, sponsor_name, root_name,
    root_sponsor_id (the start row's sponsor), path (array of ids from the
    start to the row) and the carried columns.  For each column of
    ``prior_cols`` a ``prior_<col>`` column holds the parent row's value (null
    on start rows), and for each of ``root_cols`` a ``root_<col>`` column holds
    the start row's value.  ``where`` filters rows after the walk, so a
    removed member's descendants stay, with their full lineage.  With
    ``name_col`` None no names are carried, and the three name columns are
    left out.
    """
    if max_level is not None and max_level < 1:
        raise ValueError("max_level must be at least 1")
    named = [] if name_col is None else [name_col]
    cols = ["campaign", "id", "sponsor_id", *named, *carry, *prior_cols, *root_cols]
    m = members.select(*dict.fromkeys(cols))
    if campaign_range is not None:
        lo, hi = campaign_range
        m = m.where(F.col("campaign").between(lo, hi))
    m = cut_lineage(m)
    starts = _starts_frame(members, start_ids)
    # The start list is small in practice but comes from the caller, so the
    # join strategy is left to Spark's size-checked planning.
    extra = list(dict.fromkeys([*carry, *prior_cols, *root_cols]))
    frontier = (m.join(starts, m["id"] == starts["_start"], "left_semi")
                 .select("campaign", F.col("id").alias("start_id"), "id", "sponsor_id",
                         *named, *[c for c in extra if c != name_col],
                         *[F.lit(None).cast(m.schema[c].dataType).alias(f"prior_{c}")
                           for c in prior_cols],
                         *[F.col(c).alias(f"root_{c}") for c in root_cols],
                         F.lit(1).alias("level"),
                         *[F.lit(None).cast("string").alias("sponsor_name") for _ in named],
                         *[F.col(c).alias("root_name") for c in named],
                         F.col("sponsor_id").alias("root_sponsor_id"),
                         F.array(F.col("id")).alias("path")))
    frontier = cut_lineage(frontier)
    levels = [frontier]
    level = 1
    while max_level is None or level < max_level:
        if frontier.isEmpty():
            break
        parent = frontier.select(
            F.col("campaign").alias("_p_campaign"), F.col("id").alias("_p_id"),
            F.col("start_id"), *[F.col(c).alias("_p_name") for c in named],
            *["root_name" for _ in named], F.col("root_sponsor_id"), F.col("path").alias("_p_path"),
            *[F.col(c).alias(f"_p_{c}") for c in prior_cols],
            *[F.col(f"root_{c}") for c in root_cols])
        child = m.join(parent, (m["campaign"] == parent["_p_campaign"])
                       & (m["sponsor_id"] == parent["_p_id"]), "inner")
        on_path: Column = F.array_contains(F.col("_p_path"), F.col("id"))
        message = F.concat(F.lit("sponsor cycle at member "), F.col("id").cast("string"),
                           F.lit(" in campaign "), F.col("campaign").cast("string"))
        child = fail_when(child, on_path, message)
        level += 1
        frontier = cut_lineage(child.select(
            "campaign", "start_id", "id", "sponsor_id", *named,
            *[c for c in extra if c != name_col],
            *[F.col(f"_p_{c}").alias(f"prior_{c}") for c in prior_cols],
            *[F.col(f"root_{c}") for c in root_cols],
            F.lit(level).alias("level"), *[F.col("_p_name").alias("sponsor_name") for _ in named],
            *["root_name" for _ in named], "root_sponsor_id",
            F.concat(F.col("_p_path"), F.array(F.col("id"))).alias("path")))
        levels.append(frontier)
    result = levels[0]
    for part in levels[1:]:
        result = result.unionByName(part)
    result = result.withColumn("level", F.col("level").cast("int"))
    return result if where is None else result.where(where)


def lineage_text(path: Column) -> Column:
    """Render a path of ids as '/id1/id2/...'."""
    return F.concat(F.lit("/"), F.array_join(path.cast("array<string>"), "/"))


def indent(name: Column, level: Column) -> Column:
    """Two spaces per level followed by the name; a null name leaves the spaces."""
    return F.concat(F.repeat(F.lit(" "), level * 2), F.coalesce(name, F.lit("")))


def sibling_order_key(level_one_sponsor: Column, path: Column) -> Column:
    """Sort key giving depth-first order with siblings sorted.

    Start rows sort by their sponsor (nulls last) then id; below them the
    path of ids sorts children by id, and a parent sorts before its subtree.
    """
    elem = T.StructType([T.StructField("k0", T.IntegerType()),
                         T.StructField("k1", T.LongType()),
                         T.StructField("k2", T.LongType())])
    head = F.struct(F.when(level_one_sponsor.isNull(), 1).otherwise(0).alias("k0"),
                    F.coalesce(level_one_sponsor, F.lit(0)).cast("bigint").alias("k1"),
                    F.element_at(path, 1).alias("k2"))
    rest = F.transform(F.slice(path, 2, F.greatest(F.size(path) - 1, F.lit(0))),
                       lambda i: F.struct(F.lit(0).alias("k0"), F.lit(0).cast("bigint").alias("k1"),
                                          i.alias("k2")))
    return F.concat(F.array(head), rest).cast(T.ArrayType(elem))
