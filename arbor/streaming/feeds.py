"""Streaming maintenance of the volume table, branch volume and topline labels.

Each job reads arriving files with Structured Streaming and applies every
micro-batch with ``foreachBatch``:

* ``stream_volume_latest``: upsert the batch's loads into the volume table
  (latest load per account and campaign wins; unknown campaigns quarantined).
* ``stream_branch_volume``: the same upsert, then recompute the branch
  totals of the campaigns the batch touched.
* ``stream_roster_labels``: add the batch's extracts to the seen roster,
  then relabel the campaigns the batch touched from all rows seen for them.

Progress lives in the query's checkpoint folder, so a restarted query
continues after the last committed batch.  Every batch operation is
idempotent (a replayed batch yields the same tables; quarantined rows and
seen extracts are kept per batch id and overwritten on replay), so a batch that ran but was
not yet recorded as committed can safely run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arbor.operators.subtree import zero
from arbor.plans.common import own_volume
from arbor.plans.refresh import merge_volume, read_stored, refresh_toplines
from arbor.sources.storage import write_partitions
from arbor.sources.tables import ACCOUNT_VOLUME_SCHEMA, REP_ROSTER_SCHEMA


def _start(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    return writer.start()


def _source(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def stream_volume_latest(spark: SparkSession, source_dir: str, calendar: DataFrame,
                         folder: str, files_per_batch: int | None = 1) -> StreamingQuery:
    """Keep ``folder``/volume current as volume files arrive in ``source_dir``."""
    codes = calendar.select(F.col("campaign").alias("_code"))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_volume(spark, f"{folder}/volume", batch, F.broadcast(codes),
                     f"{folder}/quarantine/epoch={epoch_id}", "overwrite")

    stream = _source(spark, source_dir, ACCOUNT_VOLUME_SCHEMA, files_per_batch)
    return _start(stream, apply, f"{folder}/_checkpoint")


def branch_totals_for(labels: DataFrame, volume_table: DataFrame) -> DataFrame:
    """Campaign volume per (campaign, topline) from labels and the volume table."""
    with_vol = own_volume(labels, volume_table)
    return (with_vol.where(F.col("topline_id").isNotNull())
                    .groupBy("campaign", "topline_id")
                    .agg(F.coalesce(F.sum("own_qv_dtc"), zero()).cast("decimal(28,2)")
                          .alias("qv_dtc")))


def stream_branch_volume(spark: SparkSession, source_dir: str, calendar: DataFrame,
                         labels: DataFrame, folder: str,
                         files_per_batch: int | None = 1) -> StreamingQuery:
    """Keep per-branch campaign volume current as volume files arrive.

    ``labels`` (campaign, id, account_key, topline_id) is the static side.
    The branch table starts with every branch at zero; each batch upserts
    the volume table and recomputes only the campaigns it touched.
    """
    codes = calendar.select(F.col("campaign").alias("_code"))
    branches_path = f"{folder}/branches"
    if not _exists(spark, branches_path):
        branches = labels.where(F.col("topline_id").isNotNull()).select("campaign", "topline_id").distinct()
        write_partitions(branches.withColumn("qv_dtc", zero()), branches_path, "campaign")

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_volume(spark, f"{folder}/volume", batch, F.broadcast(codes),
                     f"{folder}/quarantine/epoch={epoch_id}", "overwrite")
        # One code per reporting period at most; as values they spare reading other campaigns' volume.
        touched = [r[0] for r in batch.select("yyyycc").distinct().collect()]
        vol = read_stored(spark, f"{folder}/volume", ACCOUNT_VOLUME_SCHEMA).where(F.col("yyyycc").isin(touched))
        part = labels.where(F.col("campaign").isin(touched))
        write_partitions(branch_totals_for(part, vol), branches_path, "campaign")

    stream = _source(spark, source_dir, ACCOUNT_VOLUME_SCHEMA, files_per_batch)
    return _start(stream, apply, f"{folder}/_checkpoint")


def stream_roster_labels(spark: SparkSession, source_dir: str, folder: str,
                         files_per_batch: int | None = 1) -> StreamingQuery:
    """Relabel the campaigns touched by each batch of arriving roster extracts."""
    seen_path = f"{folder}/seen"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("campaign").parquet(f"{seen_path}/epoch={epoch_id}")
        touched = batch.select("campaign").distinct()
        seen = spark.read.schema(REP_ROSTER_SCHEMA).parquet(seen_path).select(batch.columns)
        refresh_toplines(spark, seen.join(F.broadcast(touched), "campaign", "left_semi"),
                         f"{folder}/labelled", touched)

    stream = _source(spark, source_dir, REP_ROSTER_SCHEMA, files_per_batch)
    return _start(stream, apply, f"{folder}/_checkpoint")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except Exception:
        return False
