"""Remove boilerplate lines that spread over many sites.

Each line hash gathers a HyperLogLog sketch of the sites it stands on.  Sketches
merge by aggregation, so a line on a third of all pages is still cheap.  Lines
whose estimate is too close to the threshold to call are counted exactly.

Copied documents carry their lines to many sites too, but that is no boilerplate.
Two rules keep them apart, and the sites are counted over what they leave:

* documents with the same set of lines count as one document on one site;
* a document counts only if at least ``OWN_SHARE`` of its text stands in lines that
  are not spread widely, as pages do that have a text of their own around the boilerplate.

Removing copies is left to document-level deduplication.

Only DataFrame functions run here; no row passes through Python.  Defined cases:
null texts stay null; blank lines and lines on unnamed (null) sites are never
counted; repeated lines inside one document count once; very long texts are one row of
line hashes; repeated rows are copies.  A document of one boilerplate line ends up with an
empty text but is never dropped; one of several boilerplate lines and nothing else is a
copied text and stays whole.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.llm.storage import read_table, stored

MIN_SITES = 10
# Least share of a page's text that must be its own for the page to count.
OWN_SHARE = 0.1
SKETCH_BITS = 10
# Three standard errors of a sketch with 2**SKETCH_BITS registers.
_DOUBT = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def document_lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """One row per distinct line of each document: its hash and length, and of the document
    the site, a hash of its set of lines, their number and their total length."""
    filled = F.filter(F.split(text_col, "\n"), lambda x: F.trim(x) != "")
    hashed = F.array_sort(F.array_distinct(F.transform(
        filled, lambda x: F.struct(_line_hash(x).alias("line"), F.length(F.trim(x)).alias("length")))))
    return (docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"), hashed.alias("lines"))
                .select("id", "site", F.xxhash64("lines").alias("page"), F.size("lines").alias("page_lines"),
                        F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["length"]).alias("page_length"),
                        F.explode("lines").alias("entry"))
                .select("id", "site", "page", "page_lines", "page_length", "entry.*"))


def _widely_spread(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, sites) of the lines whose sketch does not rule out ``min_sites`` sites."""
    return (lines.where("site is not null").groupBy("line")
                 .agg(F.count("*").alias("rows"), F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))
                 .where(F.col("rows") >= min_sites)
                 .select("line", F.hll_sketch_estimate("sketch").alias("sites"))
                 .where(F.col("sites") >= min_sites * (1 - _DOUBT)))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines that stand on at least ``min_sites`` sites, copies left out."""
    shared = lines.where("site is not null").join(_widely_spread(lines, min_sites), "line", "left_semi")
    pages = (shared.groupBy("id", "site", "page", "page_length")
                   .agg(F.sum("length").alias("shared_length"), F.collect_set("line").alias("lines"))
                   .where(F.col("shared_length") <= (1 - OWN_SHARE) * F.col("page_length")))
    # Any row of a group of copies has the same lines; the first site stands for all.
    single = pages.groupBy("page").agg(F.min(F.struct("site", "lines")).alias("one"))
    counted = stored(single.select("one.site", F.explode("one.lines").alias("line")), "page-lines")
    spread = stored(_widely_spread(counted, min_sites), "line-spread")
    doubtful = spread.where(F.col("sites") <= min_sites * (1 + _DOUBT)).select("line")
    exact = (counted.join(doubtful, "line", "left_semi").groupBy("line")
                    .agg(F.countDistinct("site").alias("sites")).where(F.col("sites") >= min_sites))
    return spread.where(F.col("sites") > min_sites * (1 + _DOUBT)).select("line").union(exact.select("line"))


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                       min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines cut from the text and ``lines_removed`` added."""
    lines = stored(document_lines(docs, id_col, text_col, site_col), "lines")
    doomed = (lines.join(boilerplate_lines(lines, min_sites), "line", "left_semi")
                   .groupBy(F.col("id").alias(id_col), "page")
                   .agg(F.collect_set("line").alias("_doomed"), F.first("page_lines").alias("_lines"))
                   .where((F.col("_lines") == 1) | (F.size("_doomed") < F.col("_lines")))
                   .groupBy(id_col).agg(F.array_distinct(F.flatten(F.collect_list("_doomed"))).alias("_doomed")))
    every = F.split(text_col, "\n")
    kept = F.filter(every, lambda x: ~F.array_contains("_doomed", _line_hash(x)))
    return (docs.drop("lines_removed").join(doomed, id_col, "left")
                .withColumn("_kept", F.when(F.col("_doomed").isNotNull(), kept))
                .withColumn("lines_removed", F.coalesce(F.size(every) - F.size("_kept"), F.lit(0)))
                .withColumn(text_col, F.when(F.col("_kept").isNull(), F.col(text_col)).otherwise(F.array_join("_kept", "\n")))
                .select(*[c for c in docs.columns if c != "lines_removed"], "lines_removed"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that many sites share cut out."""
    docs = read_table(spark, data_dir, "documents")
    return remove_boilerplate(docs).select("doc_id", "source", "text", "lines_removed")
