"""Batch jobs that build and maintain stored tables.

* ``roster_ingest`` / ``volume_ingest``: raw feeds to clean tables, bad rows
  quarantined with a reason.
* ``volume_merge``: upsert newly arrived loads, rewriting only the campaign
  partitions they touch.
* ``topline_refresh`` / ``generation_refresh``: label chosen campaigns and
  replace only their partitions.
* ``write_campaigns``: relabel chosen campaigns of an existing table.
* ``incremental_topline_refresh``: relabel only campaigns with extracts newer
  than the stored watermark.
* ``topline_refresh_resumable``: label campaigns batch by batch, recording
  each finished batch, so a stopped run resumes where it stopped.

Every job takes the data folder and an output folder and returns the stored
table read back.  Writes go through Spark's commit protocol, so a failing
job (a sponsor cycle through a seed, say) leaves the stored table unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbor.operators.labels import assign_generations, assign_toplines
from arbor.operators.versions import current_roster, current_volume
from arbor.plans.common import CURRENT_ROSTER_SQL, TOPLINES_SQL
from arbor.plans.hierarchy import GENERATIONS_SQL, output_folder
from arbor.session import cut_lineage
from arbor.sources.storage import catalog_table, empty_partitions, replace_in_table, write_partitions, write_table
from arbor.sources.tables import (ACCOUNT_VOLUME_SCHEMA, REP_ROSTER_SCHEMA, read_account_volume,
                                  read_calendar, read_official_roster, read_rep_roster)

ROSTER_COLUMNS = [f.name for f in REP_ROSTER_SCHEMA.fields]
LABEL_COLUMNS = ["campaign", "id", "sponsor_id", "topline_id", "generation"]
LABELLED_SCHEMA = T.StructType([*REP_ROSTER_SCHEMA.fields, T.StructField("topline_id", T.LongType()),
                                T.StructField("generation", T.IntegerType())])
VOLUME_COLUMNS = ["account_key", "yyyycc", "qv_dtc", "loaded_at"]
# Cut-off times used by the incremental jobs when none is given.
MERGE_CUTOFF = dt.datetime(2020, 1, 1)
EXTRACT_CUTOFF = dt.datetime(2019, 7, 1)
REFRESH_CAMPAIGNS = (201805, 201906, 202010)
RESUME_BATCH = 16


def _calendar_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return F.broadcast(read_calendar(spark, data_dir).select(F.col("campaign").alias("_code")))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet.

    A table that exists but cannot be read is an error, not a missing table.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` with its declared schema; no rows where nothing was written."""
    if _read_or_none(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------- ingest

def clean_roster(raw: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current roster of good rows, quarantined rows with ``reason``)."""
    tagged = raw.join(codes, raw["campaign"] == codes["_code"], "left")
    reason = (F.when(F.col("_code").isNull(), F.lit("unknown_campaign"))
               .when(F.col("id") <= 0, F.lit("bad_id")))
    tagged = tagged.withColumn("reason", reason).drop("_code")
    bad = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return current_roster(good).select(*ROSTER_COLUMNS), bad


def roster_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw roster extracts to a clean campaign-partitioned roster."""
    out = out_dir or output_folder(spark, "roster-ingest")
    good, bad = clean_roster(read_rep_roster(spark, data_dir), _calendar_codes(spark, data_dir))
    write_table(bad, f"{out}/quarantine", None)
    write_table(good, f"{out}/roster", "campaign")
    return _roster_back(spark, f"{out}/roster")


def _roster_back(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, REP_ROSTER_SCHEMA).select(*ROSTER_COLUMNS)


def known_loads(raw: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(all loads of known campaigns, quarantined rows)."""
    tagged = raw.join(codes, raw["yyyycc"] == codes["_code"], "left")
    bad = (tagged.where(F.col("_code").isNull()).drop("_code")
                 .withColumn("reason", F.lit("unknown_campaign")))
    return tagged.where(F.col("_code").isNotNull()).select(*VOLUME_COLUMNS), bad


def clean_volume(raw: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest load per account and campaign of known campaigns, quarantined rows)."""
    good, bad = known_loads(raw, codes)
    return current_volume(good), bad


def _volume_back(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, ACCOUNT_VOLUME_SCHEMA).select(*VOLUME_COLUMNS)


def volume_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Volume feed to a clean table partitioned by campaign code."""
    out = out_dir or output_folder(spark, "volume-ingest")
    good, bad = clean_volume(read_account_volume(spark, data_dir), _calendar_codes(spark, data_dir))
    write_table(bad, f"{out}/quarantine", None)
    write_table(good, f"{out}/volume", "yyyycc")
    return _volume_back(spark, f"{out}/volume")


def merge_volume(spark: SparkSession, table: str, arrived: DataFrame, codes: DataFrame,
                 quarantine: str, quarantine_mode: str = "append") -> None:
    """Upsert ``arrived`` loads into the volume table at ``table``.

    Only the campaign partitions that received loads are read and rewritten;
    within them the latest load per (account_key, yyyycc) wins.  Merging the
    same loads again changes nothing.  Rows with unknown campaigns go to
    ``quarantine`` (appended where they are new, or overwritten when each
    batch has its own quarantine folder).
    """
    loads, bad = known_loads(arrived, codes)
    held = _read_or_none(spark, quarantine) if quarantine_mode == "append" else None
    if held is not None:
        bad = bad.subtract(held.select(bad.columns))
    bad.write.mode(quarantine_mode).parquet(quarantine)
    existing = _read_or_none(spark, table)
    if existing is None:
        write_partitions(current_volume(loads), table, "yyyycc")
        return
    # One code per reporting period at most; as values they spare reading the other partitions.
    touched = [r[0] for r in loads.select("yyyycc").distinct().collect()]
    stored = existing.where(F.col("yyyycc").isin(touched)).select(*VOLUME_COLUMNS)
    # Materialise first: the write replaces partitions this plan reads.
    write_partitions(cut_lineage(current_volume(stored.unionByName(loads))), table, "yyyycc")


def volume_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """Build the volume table from loads up to ``cutoff``, then merge the later loads."""
    out = out_dir or output_folder(spark, "volume-merge")
    raw = read_account_volume(spark, data_dir)
    codes = _calendar_codes(spark, data_dir)
    before = raw.where(F.col("loaded_at") <= F.lit(cutoff))
    good, bad = clean_volume(before, codes)
    write_table(bad, f"{out}/quarantine", None)
    write_table(good, f"{out}/volume", "yyyycc")
    merge_volume(spark, f"{out}/volume", raw.where(F.col("loaded_at") > F.lit(cutoff)), codes,
                 f"{out}/quarantine")
    return _volume_back(spark, f"{out}/volume")


# ---------------------------------------------------------------- labelling

def label_roster(members: DataFrame, house_max_id: int = 500) -> DataFrame:
    """Current roster rows with topline_id and generation added."""
    labels = assign_toplines(members, house_max_id).select(
        "campaign", "id", "topline_id", "generation")
    return members.join(labels, ["campaign", "id"], "inner").select(
        *ROSTER_COLUMNS, "topline_id", "generation")


def _labelled_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return read_stored(spark, path, LABELLED_SCHEMA).select(*columns)


def refresh_toplines(spark: SparkSession, roster_rows: DataFrame, table: str,
                     campaigns=None) -> None:
    """Label the current roster of ``campaigns`` (all when None) and replace
    those campaign partitions of ``table``.

    Campaigns are chosen before the version dedup, so only their rows are
    shuffled.
    """
    if isinstance(campaigns, DataFrame):
        # One code per reporting period at most.
        campaigns = [r[0] for r in campaigns.distinct().collect()]
    if campaigns is not None:
        roster_rows = roster_rows.where(F.col("campaign").isin(list(campaigns)))
    labelled = label_roster(current_roster(roster_rows))
    write_partitions(labelled, table, "campaign")
    if campaigns is not None:
        # Every member gets a row, so the campaigns without one are those without members.
        held = {r[0] for r in roster_rows.select("campaign").distinct().collect()}
        empty_partitions(labelled, table, "campaign", [c for c in campaigns if c not in held])


def refresh_table_labels(spark: SparkSession, name: str, campaigns=None, house_max_id: int = 500) -> None:
    """Give the members of catalog table ``name`` their topline_id and generation, in that table.

    The table holds one row per campaign and member and is partitioned by campaign; its other
    columns and the campaigns not chosen stay as they are.  A missing table is an error and
    creates none; when labelling fails, the table is untouched.
    """
    if catalog_table(spark, name) is None:
        raise ValueError(f"there is no table {name}")
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    if partitions != ["campaign"]:
        raise ValueError(f"table {name} must be partitioned by campaign")
    members = spark.table(name)
    if campaigns is not None:
        members = members.where(F.col("campaign").isin(list(campaigns)))
    labels = assign_toplines(members, house_max_id).select("campaign", "id", "topline_id", "generation")
    replace_in_table(members.drop("topline_id", "generation").join(labels, ["campaign", "id"]), name)


def topline_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    campaigns=None) -> DataFrame:
    """Label chosen campaigns of the raw roster and store them by campaign."""
    out = out_dir or output_folder(spark, "topline-refresh")
    refresh_toplines(spark, read_rep_roster(spark, data_dir), f"{out}/labelled", campaigns)
    return _labelled_back(spark, f"{out}/labelled", [*ROSTER_COLUMNS, "topline_id", "generation"])


def generation_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       campaigns=None) -> DataFrame:
    """Official generations of chosen campaigns, stored by campaign."""
    out = out_dir or output_folder(spark, "generation-refresh")
    official = read_official_roster(spark, data_dir).dropDuplicates()
    if campaigns is not None:
        official = official.where(F.col("campaign").isin(list(campaigns)))
    write_partitions(cut_lineage(assign_generations(official)), f"{out}/generations", "campaign", campaigns)
    return _labelled_back(spark, f"{out}/generations",
                          ["campaign", "id", "sponsor_id", "generation"])


def write_campaigns(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    campaigns=REFRESH_CAMPAIGNS) -> DataFrame:
    """Relabel chosen campaigns in a table holding every campaign unlabelled."""
    out = out_dir or output_folder(spark, "write-campaigns")
    table = f"{out}/labels"
    members = current_roster(read_rep_roster(spark, data_dir))
    blank = members.select("campaign", "id", "sponsor_id",
                           F.lit(None).cast("bigint").alias("topline_id"),
                           F.lit(None).cast("int").alias("generation"))
    write_table(blank, table, "campaign")
    chosen = members.where(F.col("campaign").isin(list(campaigns)))
    write_partitions(assign_toplines(chosen), table, "campaign")
    return _labelled_back(spark, table, LABEL_COLUMNS)


# ---------------------------------------------------------------- incremental

WATERMARK_SCHEMA = T.StructType([T.StructField("extracted_up_to", T.TimestampType())])


def read_watermark(spark: SparkSession, folder: str):
    """The newest extraction time already labelled, or None before the first run."""
    mark = _read_or_none(spark, f"{folder}/_watermark")
    if mark is None:
        return None
    row = mark.agg(F.max("extracted_up_to")).first()
    return row[0] if row else None


def write_watermark(spark: SparkSession, folder: str, value) -> None:
    spark.createDataFrame([(value,)], WATERMARK_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/_watermark")


def incremental_refresh(spark: SparkSession, roster_rows: DataFrame, folder: str) -> None:
    """Relabel only campaigns with extracts newer than the stored watermark.

    The touched campaigns are found with one aggregation and passed to the
    labelling as a small DataFrame; campaigns without new extracts are never
    rewritten.  The watermark moves forward only after the write succeeded.
    """
    mark = read_watermark(spark, folder)
    fresh = roster_rows if mark is None else roster_rows.where(F.col("extracted_at") > F.lit(mark))
    newest = fresh.agg(F.max("extracted_at")).first()[0]
    if newest is None:
        return
    touched = fresh.select("campaign").distinct()
    refresh_toplines(spark, roster_rows, f"{folder}/labelled", touched)
    write_watermark(spark, folder, newest)


def incremental_topline_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                cutoff: dt.datetime = EXTRACT_CUTOFF) -> DataFrame:
    """Label extracts up to ``cutoff``, then relabel only campaigns with later extracts."""
    out = out_dir or output_folder(spark, "incremental-topline-refresh")
    raw = read_rep_roster(spark, data_dir)
    incremental_refresh(spark, raw.where(F.col("extracted_at") <= F.lit(cutoff)), out)
    incremental_refresh(spark, raw, out)
    return _labelled_back(spark, f"{out}/labelled", LABEL_COLUMNS)


PROGRESS_SCHEMA = T.StructType([T.StructField("campaign", T.LongType())])


def finished_campaigns(spark: SparkSession, folder: str) -> set[int]:
    done = _read_or_none(spark, f"{folder}/_progress")
    # At most one code per reporting period comes back to the driver.
    return set() if done is None else {r[0] for r in done.distinct().collect()}


def resumable_refresh(spark: SparkSession, roster_rows: DataFrame, folder: str,
                      batch_size: int = RESUME_BATCH, max_batches: int | None = None) -> bool:
    """Label campaigns in batches, recording each finished batch.

    A restarted run skips campaigns already recorded.  Each batch is one
    atomic partition write followed by its progress record; a stop between
    the two only means the batch is written again, with the same rows.
    Returns True when every campaign is done.
    """
    # The driver plans the batches from the campaign codes alone (one per period).
    campaigns = sorted(r[0] for r in roster_rows.select("campaign").distinct().collect())
    done = finished_campaigns(spark, folder)
    todo = [c for c in campaigns if c not in done]
    for n, start in enumerate(range(0, len(todo), batch_size)):
        if max_batches is not None and n >= max_batches:
            return False
        batch = todo[start:start + batch_size]
        refresh_toplines(spark, roster_rows, f"{folder}/labelled", batch)
        spark.createDataFrame([(c,) for c in batch], PROGRESS_SCHEMA).write.mode(
            "append").parquet(f"{folder}/_progress")
    return True


def topline_refresh_resumable(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              batch_size: int = RESUME_BATCH) -> DataFrame:
    """Label every campaign batch by batch; a restart resumes after the last batch."""
    out = out_dir or output_folder(spark, "topline-refresh-resumable")
    resumable_refresh(spark, read_rep_roster(spark, data_dir), out, batch_size)
    return _labelled_back(spark, f"{out}/labelled", LABEL_COLUMNS)


# ---------------------------------------------------------------- reference SQL

_CURRENT_GOOD_ROSTER = """
SELECT * EXCLUDE (_v) FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign, id ORDER BY extracted_at DESC) AS _v
  FROM rep_roster
  WHERE campaign IN (SELECT campaign FROM campaign_calendar) AND id > 0) WHERE _v = 1
"""

ROSTER_INGEST_SQL = _CURRENT_GOOD_ROSTER

VOLUME_INGEST_SQL = """
SELECT account_key, yyyycc, qv_dtc, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY account_key, yyyycc ORDER BY loaded_at DESC) AS _v
  FROM account_volume WHERE yyyycc IN (SELECT campaign FROM campaign_calendar)) WHERE _v = 1
"""

VOLUME_MERGE_SQL = VOLUME_INGEST_SQL

TOPLINE_REFRESH_SQL = f"""
WITH t AS ({TOPLINES_SQL}), cur AS ({CURRENT_ROSTER_SQL})
SELECT c.*, t.topline_id, t.generation
FROM cur c JOIN t ON t.campaign = c.campaign AND t.id = c.id
"""

GENERATION_REFRESH_SQL = GENERATIONS_SQL

INCREMENTAL_TOPLINE_REFRESH_SQL = TOPLINES_SQL

TOPLINE_REFRESH_RESUMABLE_SQL = TOPLINES_SQL

WRITE_CAMPAIGNS_SQL = f"""
WITH t AS ({TOPLINES_SQL})
SELECT campaign, id, sponsor_id,
       CASE WHEN campaign IN ({", ".join(str(c) for c in REFRESH_CAMPAIGNS)}) THEN topline_id END
         AS topline_id,
       CASE WHEN campaign IN ({", ".join(str(c) for c in REFRESH_CAMPAIGNS)}) THEN generation END
         AS generation
FROM t
"""
