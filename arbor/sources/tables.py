"""Declared schemas and readers for the sales-organisation tables.

Every reader takes the folder (or table path) as an argument and applies
the declared schema, so a file that drifts from it fails fast instead of
silently changing types.  Only the columns a query selects are read:
Parquet column pruning and filter pushdown happen in the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Working roster: one extract row per member per campaign.
REP_ROSTER_SCHEMA = T.StructType([
    T.StructField("campaign", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("sponsor_id", T.LongType()),
    T.StructField("account_key", T.LongType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("qv", MONEY),
    T.StructField("badge_title", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
])

# Official (closed-campaign) roster used for generation reporting.
OFFICIAL_ROSTER_SCHEMA = T.StructType([
    T.StructField("campaign", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("sponsor_id", T.LongType()),
])

# Volume feed: one row per load of an account's campaign volume.
ACCOUNT_VOLUME_SCHEMA = T.StructType([
    T.StructField("account_key", T.LongType()),
    T.StructField("yyyycc", T.LongType()),
    T.StructField("qv_dtc", MONEY),
    T.StructField("loaded_at", T.TimestampType()),
])

# Reporting-period calendar: campaign code and its ordinal.
CALENDAR_SCHEMA = T.StructType([
    T.StructField("campaign", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

# Website and billing activity per member and campaign.
MEMBER_ACTIVITY_SCHEMA = T.StructType([
    T.StructField("campaign", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("logins", T.LongType()),
    T.StructField("brochures", T.LongType()),
    T.StructField("overdue", MONEY),
])

SCHEMAS = {
    "rep_roster": REP_ROSTER_SCHEMA,
    "official_roster": OFFICIAL_ROSTER_SCHEMA,
    "account_volume": ACCOUNT_VOLUME_SCHEMA,
    "campaign_calendar": CALENDAR_SCHEMA,
    "member_activity": MEMBER_ACTIVITY_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_rep_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rep_roster")


def read_official_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "official_roster")


def read_account_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_volume")


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_calendar")


def read_member_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_activity")
