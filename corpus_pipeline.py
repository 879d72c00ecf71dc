"""Turn the raw documents table into encoded training data.

Each stage takes the documents that the one before kept, and its result is written as
Parquet before the next one starts, so a stopped run resumes from whole tables and a
lost executor costs one stage at most.

1. ``quality_rules``      drop documents that the rules or the learnt trees reject
2. ``line_dedup``         cut lines that many sites share
3. ``near_dedup``         keep one document of each group of near copies
4. ``decontamination``    drop documents that hold benchmark passages
5. ``piece_encoding``     encode the texts, with the closest alternative segmentations
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.llm import decontaminate, line_dedup, near_dedup, pieces, quality
from arbor.llm.storage import read_table, stored


def _plain(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` under names that no operator uses for its results, and those names."""
    names = {c: f"_column{n}" for n, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    trees = quality.train(docs, read_table(spark, data_dir, "labels"))
    plain, names = _plain(docs)
    return quality.apply_rules(plain, trees, names["text"]).where("kept").select(plain.columns).toDF(*docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    plain, names = _plain(docs)
    cut = line_dedup.remove_boilerplate(plain, names["doc_id"], names["text"], names["source"])
    cut = cut.select(plain.columns).toDF(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    copies = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    found = decontaminate.contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pieces.encode(docs, pieces.default_vocabulary())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
