"""Table lifecycle reports: drop or empty a catalog table only if it exists.

Each report stores the current branch volume as a managed table under a
fresh name, then applies the operation three ways: to a view over the
table (views are never dropped or emptied), to a name that does not exist,
and to the table named in a different letter case.  One row per target
tells whether the operation acted and what is left afterwards.  The table
the report created is dropped at the end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arbor.plans.branches import branch_volume
from arbor.sources.storage import drop_table_if_exists, truncate_table_if_exists

OUTCOME_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("acted", T.BooleanType()),
    T.StructField("exists_after", T.BooleanType()),
    T.StructField("rows_after", T.LongType()),
])


def _rows(spark: SparkSession, name: str) -> int | None:
    return spark.table(name).count() if spark.catalog.tableExists(name) else None


def _lifecycle(spark: SparkSession, data_dir: str, operation) -> DataFrame:
    suffix = uuid.uuid4().hex[:12]
    table, view, missing = f"arbor_branches_{suffix}", f"arbor_view_{suffix}", f"arbor_none_{suffix}"
    branch_volume(spark, data_dir).write.saveAsTable(table)
    spark.table(table).createOrReplaceTempView(view)
    outcomes = []
    try:
        for target, kind in ((view, "view"), (missing, "missing"), (table.upper(), "table")):
            acted = operation(spark, target)
            outcomes.append((target, kind, acted, spark.catalog.tableExists(target),
                             _rows(spark, target)))
    finally:
        spark.catalog.dropTempView(view)
        drop_table_if_exists(spark, table)
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)


def drop_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a table named in any case if it exists; missing names and views are no-ops."""
    return _lifecycle(spark, data_dir, drop_table_if_exists)


def truncate_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty a table named in any case if it exists, keeping its schema."""
    return _lifecycle(spark, data_dir, truncate_table_if_exists)
