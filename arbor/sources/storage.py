"""Writing labelled tables safely, and table lifecycle helpers.

Parquet tables have no UPDATE.  Relabelling some campaigns means replacing
exactly those campaign partitions and leaving every other partition as it
was.  ``write_partitions`` does that with Spark's dynamic partition
overwrite, set on the write itself so a static session default cannot erase
the rest of the table.  The write goes through Spark's commit protocol, so a
failed job leaves the table as it was.

``drop_table_if_exists`` and ``truncate_table_if_exists`` act on catalog
tables only (managed or external), never on views, and report whether they
did anything.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.session import cut_lineage

TABLE_TYPES = {"MANAGED", "EXTERNAL"}


def write_partitions(df: DataFrame, path: str, partition_col: str = "campaign", replaced: Iterable | None = None) -> None:
    """Replace the partitions present in ``df`` at ``path``; keep all others.

    ``replaced`` names partitions that ``df`` stands for as a whole: those without rows in it
    become empty.  Rows are brought together by partition first, a large one in several parts;
    otherwise every task would write a file into every partition.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))
    if replaced is None:
        return
    chosen = F.col(partition_col).isin(list(replaced))
    held = {r[0] for r in df.where(chosen).select(partition_col).distinct().collect()}
    empty_partitions(df, path, partition_col, [value for value in replaced if value not in held])


def empty_partitions(df: DataFrame, path: str, partition_col: str, values: Iterable) -> None:
    """Leave no rows in the partitions ``values`` of the table at ``path``, whose columns are those of ``df``."""
    values, spark = list(values), df.sparkSession
    if not values:
        return
    try:
        stored = spark.read.parquet(path).where(F.col(partition_col).isin(values)).select(partition_col).distinct().collect()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        stored = []
    for value in sorted(r[0] for r in stored):
        df.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def replace_in_table(df: DataFrame, name: str) -> None:
    """Replace the partitions of catalog table ``name`` that ``df`` has rows of; keep all others.

    ``df`` may come from the table itself: it is computed and stored in full before the table
    is touched, and the new files take their place only when all of them are written.
    """
    spark = df.sparkSession
    rows = cut_lineage(df.select(spark.table(name).columns))
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        rows.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(setting, before)
    spark.catalog.refreshTable(name)


def write_table(df: DataFrame, path: str, partition_col: str | None = "campaign") -> None:
    """Write ``df`` as the whole table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def catalog_table(spark: SparkSession, name: str):
    """The table of that name in any case, or None; views don't count."""
    if not spark.catalog.tableExists(name):
        return None
    table = spark.catalog.getTable(name)
    if table.tableType not in TABLE_TYPES or table.isTemporary:
        return None
    return table


def drop_table_if_exists(spark: SparkSession, name: str) -> bool:
    """Drop catalog table ``name`` (any case, optionally qualified) if it exists.

    Views are left alone.  Returns whether a table was dropped.
    """
    if catalog_table(spark, name) is None:
        return False
    spark.sql("DROP TABLE IDENTIFIER(:t)", args={"t": name})
    return True


def truncate_table_if_exists(spark: SparkSession, name: str) -> bool:
    """Remove all rows of catalog table ``name`` if it exists, keeping its schema.

    Views are left alone.  Returns whether a table was emptied.
    """
    if catalog_table(spark, name) is None:
        return False
    spark.sql("TRUNCATE TABLE IDENTIFIER(:t)", args={"t": name})
    return True
