"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches 0.75; a group is a connected component of links.

*Signatures.*  Ordinary banding needs fresh minhashes for every table.  Here
``COLLECTIONS`` small collections of ``PER_COLLECTION`` minhashes are computed
once, and every *pair* of collections forms a table key: 16 collections of 3 give
120 tables of 6 minhashes from 48 minhashes instead of 720.  A pair at
similarity 0.75 agrees on two collections or more with probability 0.998, at
0.85 with 0.99999.

*Groups of any size.*  Equal shingle sets are folded into one class first, and the classes of
a table bucket form a star around one of them (see ``linking``): one comparison per class
settles groups of near copies, and what stays apart is compared completely.  No bucket is
capped or skipped.

*Confirmation.*  Every link is confirmed on the full shingle sets.

Defined cases: null, empty or wordless texts have no shingles and are linked
with nothing; a text of fewer than five words is one shingle, its whole sequence;
rows that repeat an
id are one document and share its result; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.llm.linking import SAME_SET, hashed_sets, similar_links, with_groups
from arbor.llm.segments import mix
from arbor.llm.storage import read_table, stored

SIMILARITY_PERCENT = 75
COLLECTIONS = 16
PER_COLLECTION = 3

_RANDOM = np.random.default_rng(11)
_FLIP, _FACTOR = (_RANDOM.integers(1, 1 << 63, (COLLECTIONS, PER_COLLECTION), dtype=np.uint64)
                  for _ in range(2))
_FACTOR |= np.uint64(1)


def _collections(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One value per (row, collection), equal when all its minhashes are equal."""
    out = np.zeros((len(starts), COLLECTIONS), np.uint64)
    for i in range(COLLECTIONS):
        for flip, factor in zip(_FLIP[i], _FACTOR[i]):
            least = np.minimum.reduceat((hashes ^ flip) * factor, starts)
            out[:, i] = mix(out[:, i] + least)
    return out


def _buckets(classes: DataFrame) -> DataFrame:
    """(id, key) for every pair of collections that both occur in another class too."""
    single = classes.select("id", F.posexplode("signature").alias("i", "value"))
    shared = single.groupBy("i", "value").count().where("count > 1").drop("count")
    held = (single.join(shared, ["i", "value"]).groupBy("id")
                  .agg(F.sort_array(F.collect_list(F.struct("i", "value"))).alias("held")))
    keys = F.flatten(F.transform("held", lambda x: F.transform(
        F.filter("held", lambda y: y["i"] > x["i"]),
        lambda y: F.xxhash64(x["i"], y["i"], x["value"], y["value"]))))
    return held.where(F.size("held") > 1).select("id", F.explode(keys).alias("key"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept``.

    ``kept`` holds for one document of each group, the one with the smallest id.
    """
    signed = stored(hashed_sets(docs, id_col, text_col, _collections, COLLECTIONS), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy(*SAME_SET)
                           .agg(F.min("id").alias("id"), F.first("signature").alias("signature")), "classes")
    rows = stored(_buckets(classes), "buckets")
    hubs = rows.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").drop("last")
    stars = stored(rows.join(hubs, "key").where("id > hub").select("id", "hub").distinct(), "stars")
    links = similar_links(stars, docs, id_col, text_col, SIMILARITY_PERCENT)
    return with_groups(signed, classes, links, id_col).withColumn("kept", F.col(id_col) == F.col("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicate documents and keep one of each group."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
