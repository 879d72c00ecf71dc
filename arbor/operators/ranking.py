"""Consecutive numbering and ranking without putting a group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sends every row of
a group to one task.  When one group can hold a large share of all rows (a
whole campaign, a large branch) that task becomes the job.  Here the rows are
range-partitioned on ``(g, k)`` instead, so a large group spreads over many
tasks, and the numbering is stitched together from per-partition counts:

1. global sort on (g, k): range partitioning, then a sort inside each task;
2. tag each row with its partition and its index inside the partition;
3. count rows per (group, partition) - a table no larger than
   groups x partitions - and turn the counts into starting offsets;
4. join the offsets back and add the index inside the partition.  The
   offsets table is small next to the rows but grows with the number of
   groups, so the join strategy is left to Spark.  The table is stored first:
   Spark then knows its size when it plans, and need not shuffle the rows
   before it finds that the offsets can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbor.session import cut_lineage

_ROW_BITS = 33
# Rows of a group that one task may sort by itself.
WHOLE_GROUP_ROWS = 100_000


def consecutive_positions(df: DataFrame, group_cols: list[str], order: list[Column],
                          out: str = "position") -> DataFrame:
    """Add ``out`` = 1, 2, 3 ... per group in the given order.

    Ties in ``order`` are numbered in an arbitrary but consistent order.
    """
    sorted_df = df.orderBy(*[F.col(c) for c in group_cols], *order)
    # Materialised once: the ids depend on the sampled range boundaries, so the
    # counts and the rows they are joined back to must come from the same run.
    tagged = cut_lineage(sorted_df.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = (tagged.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
                    .withColumn("_row", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)))
    counts = (tagged.groupBy(*group_cols, "_part")
                    .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")))
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    offsets = cut_lineage(offsets.select(*group_cols, "_part", "_first", "_offset"))
    joined = tagged.join(offsets, [*group_cols, "_part"], "inner")
    return (joined.withColumn(out, (F.col("_offset") + F.col("_row") - F.col("_first") + 1)
                              .cast("bigint"))
                  .drop("_mid", "_part", "_row", "_first", "_offset"))


def rank_descending(df: DataFrame, group_cols: list[str], value_col: str,
                    out: str = "rank", whole_group_rows: int = WHOLE_GROUP_ROWS) -> DataFrame:
    """Add ``out`` = 1 + number of rows of the group with a strictly greater value.

    Equal values share a rank (SQL ``rank()``), nulls rank last.  Groups of up to
    ``whole_group_rows`` rows are ranked by a window; only larger ones are spread
    over several tasks, which takes more shuffles.  ``df`` is read more than once.
    """
    df = df.dropna(subset=group_cols)
    window = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc_nulls_last())
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    large = cut_lineage(sizes.where(F.col("_n") > whole_group_rows).drop("_n"))
    if large.isEmpty():
        return df.withColumn(out, F.rank().over(window).cast("bigint"))
    small = df.join(F.broadcast(large), group_cols, "left_anti").withColumn(out, F.rank().over(window).cast("bigint"))
    spread = _rank_spread(df.join(F.broadcast(large), group_cols, "left_semi"), group_cols, value_col, out)
    return small.unionByName(spread)


def _rank_spread(df: DataFrame, group_cols: list[str], value_col: str, out: str) -> DataFrame:
    """The same ranks for groups too large for one task."""
    # Ties take any order, so a hash of the whole row breaks them: rows with
    # equal values then spread over several range partitions instead of one.
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    numbered = consecutive_positions(df, group_cols, [F.col(value_col).desc_nulls_last(), tiebreak],
                                     "_pos")
    keys = [*group_cols, value_col]
    firsts = (numbered.groupBy(*keys).agg(F.min("_pos").alias(out))
                      .select(*[F.col(k).alias(f"_r_{k}") for k in keys], out))
    cond = [numbered[k].eqNullSafe(firsts[f"_r_{k}"]) for k in keys]
    return (numbered.join(firsts, cond, "inner")
                    .select(*df.columns, F.col(out).cast("bigint").alias(out)))
