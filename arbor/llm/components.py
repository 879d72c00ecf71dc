"""Connected components of a link table, without a driver-side union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.storage import stored


def _hook(pairs: DataFrame) -> DataFrame:
    """(node, least): the smallest id among each node's neighbours and itself."""
    return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Give each id of ``links(a, b)`` the smallest id it is linked with, directly or not.

    Alternates two star contractions: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows.  The links turn into
    stars around the smallest ids in about log(size) rounds, and a node with
    very many links is only ever aggregated, never collected.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u > v").distinct(), "links")
    state = None
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_hook(both), "u").where("v > u")
                     .select(F.col("v").alias("u"), F.col("least").alias("v")))
        large = large.where("u > v").distinct()
        hooks = _hook(large)
        small = (large.join(hooks, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                      .union(hooks.select("u", F.col("least").alias("v"))))
        edges = stored(small.where("u > v").distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first()
        if seen == state:
            roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
        state = seen
    raise RuntimeError(f"links did not settle in {max_rounds} rounds")
