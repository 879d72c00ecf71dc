"""Reporting-period arithmetic through the campaign calendar.

A campaign code ``YYYYCC`` cannot be shifted by arithmetic: years have 25 or
26 periods and a cancelled period leaves a gap.  The calendar pairs every
code with an ordinal (``campaign_id``); moving N periods means adding N to
the ordinal and looking the code up again.  A missing target is a miss
(null), never the next existing period.

The calendar is a fixed dimension of a few hundred rows that does not grow
with the data, so every lookup broadcasts it.  Lookups first check that
the key they look up is unique, failing rather than duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbor.operators.labels import fail_when


def checked_calendar(calendar: DataFrame, keys: tuple[str, ...] = ("campaign", "campaign_id")) -> DataFrame:
    """campaign and campaign_id of the calendar; the job fails if one of ``keys`` repeats."""
    cal = calendar.select("campaign", "campaign_id")
    for key in keys:
        counted = cal.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(key)))
        message = F.concat(F.lit(f"campaign calendar repeats {key} "), F.col(key).cast("string"))
        cal = fail_when(counted, (F.col("_rows") > 1) & F.col(key).isNotNull(), message).drop("_rows")
    return cal.select("campaign", "campaign_id")


def with_campaign_id(df: DataFrame, calendar: DataFrame, col: str, out: str = "campaign_id",
                     on_missing: str = "null") -> DataFrame:
    """Add ``out`` = the calendar ordinal of the code in ``col`` (null when unknown)."""
    cal = F.broadcast(checked_calendar(calendar, ("campaign",)).select(
        F.col("campaign").alias("_code"), F.col("campaign_id").alias(out)))
    joined = df.join(cal, df[col] == cal["_code"], "left").drop("_code")
    return _on_missing(joined, F.col(col), F.col(out), on_missing)


def with_campaign(df: DataFrame, calendar: DataFrame, id_col: str, offset: int | str = 0,
                  out: str = "other_campaign", on_missing: str = "null") -> DataFrame:
    """Add ``out`` = the code whose ordinal is ``id_col`` + ``offset``.

    ``offset`` is a number or the name of a column holding one.
    """
    step = F.col(offset) if isinstance(offset, str) else F.lit(offset)
    cal = F.broadcast(checked_calendar(calendar, ("campaign_id",)).select(
        F.col("campaign_id").alias("_ordinal"), F.col("campaign").alias(out)))
    joined = df.join(cal, (df[id_col] + step) == cal["_ordinal"], "left").drop("_ordinal")
    return _on_missing(joined, F.col(id_col), F.col(out), on_missing)


def shift_campaign(df: DataFrame, calendar: DataFrame, col: str, offset: int,
                   out: str = "shifted") -> DataFrame:
    """Add ``out`` = the code ``offset`` reporting periods away from ``col``."""
    with_id = with_campaign_id(df, calendar, col, "_shift_ordinal")
    return with_campaign(with_id, calendar, "_shift_ordinal", offset, out).drop("_shift_ordinal")


def match_periods(df: DataFrame, calendar: DataFrame, keys: list[str], period_col: str,
                  offset: int, value_cols: list[str], how: str = "left") -> DataFrame:
    """Put next to each row the values of the row with the same keys ``offset`` periods away.

    ``df`` must hold one row per (keys, period).  Adds ``other_campaign`` and
    ``other_<col>`` for every value column.
    """
    shifted = shift_campaign(df, calendar, period_col, offset, "other_campaign")
    other = df.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                      F.col(period_col).alias("_k_period"),
                      *[F.col(c).alias(f"other_{c}") for c in value_cols])
    cond = shifted["other_campaign"] == other["_k_period"]
    for k in keys:
        cond = cond & (shifted[k] == other[f"_k_{k}"])
    joined = shifted.join(other, cond, how)
    return joined.drop(*[f"_k_{k}" for k in keys], "_k_period")


def previous_campaign(df: DataFrame, calendar: DataFrame, col: str = "campaign",
                      out: str = "previous_campaign") -> DataFrame:
    """Add ``out`` = the period one ordinal earlier (null across a gap)."""
    return shift_campaign(df, calendar, col, -1, out)


def _on_missing(df: DataFrame, key: Column, found: Column, on_missing: str) -> DataFrame:
    if on_missing == "null":
        return df
    if on_missing != "error":
        raise ValueError("on_missing must be 'null' or 'error'")
    message = F.concat(F.lit("no calendar period for "), key.cast("string"))
    return fail_when(df, found.isNull(), message)
