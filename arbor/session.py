"""Spark session settings and lineage cutting shared by every job.

The hierarchy walks are iterative: each round joins the previous round's
state.  Two things keep that safe on a large cluster:

* adaptive execution with skew-join splitting, so a sponsor with a very large
  share of the rows is split across tasks instead of landing in one;
* rounds stored in the folder the cluster names in ``spark.checkpoint.dir``,
  so a lost executor does not replay the whole loop.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on; applied by ``configure`` without overriding
# anything the cluster administrator already set explicitly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "arbor",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the walks need to an existing session."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster configured, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def runs_in_one_process(spark: SparkSession) -> bool:
    """Whether driver and executors are one process, so that they share local folders."""
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is set.

    Meant for tests and local runs: on a cluster ``spark.checkpoint.dir``
    names a shared folder and ``fallback`` is ignored.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and cut its lineage.

    With a checkpoint folder configured the rows are written there once, as
    Parquet: they survive lost executors, take a fraction of the space of
    checkpointed rows, and later steps read only the columns they need.  Like
    other checkpoints they stay until that folder is cleared.  Without one the
    rows are persisted to memory and disk; the lineage is then kept so lost
    blocks can still be recomputed.
    """
    folder = checkpoint_dir(df.sparkSession)
    if folder:
        path = f"{folder.rstrip('/')}/rows-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
