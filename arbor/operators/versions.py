"""Current versions of re-extracted or restated rows.

Both feeds deliver corrections by sending a newer row for the same key: the
roster re-extracts a (campaign, id) pair, the volume feed reloads an
(account_key, yyyycc) pair.  The current version is the row with the newest
timestamp; exact repeats are the same row and collapse into one.

The window is partitioned by the business key, which has at most a handful
of versions, so no task ever holds a large group.  The exchange it plans is
hash partitioned on that key and is reused by later joins on the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbor.sources.tables import read_account_volume, read_rep_roster


def latest_rows(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Keep, per ``keys``, the row with the greatest ``order_col``.

    Rows tied on the keys and ``order_col`` are copies of one another, so
    which of them is kept does not change the result.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (df.withColumn("_version", F.row_number().over(w))
              .where(F.col("_version") == 1)
              .drop("_version"))


def current_roster(roster: DataFrame) -> DataFrame:
    """Latest extract per (campaign, id) of the working roster."""
    return latest_rows(roster, ["campaign", "id"], "extracted_at")


def current_volume(volume: DataFrame) -> DataFrame:
    """Latest load per (account_key, yyyycc) of the volume feed."""
    return latest_rows(volume, ["account_key", "yyyycc"], "loaded_at")


def read_current_roster(spark, data_dir: str) -> DataFrame:
    return current_roster(read_rep_roster(spark, data_dir))


def read_current_volume(spark, data_dir: str) -> DataFrame:
    return current_volume(read_account_volume(spark, data_dir))
