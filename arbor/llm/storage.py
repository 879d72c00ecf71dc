"""Reading the text tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from arbor.session import checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the text tables.

    Texts can be very long, so fewer rows than usual go to Python at once.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share: the session's checkpoint folder.

    A session that runs in one process (a local master) may go without one;
    it gets a temporary folder.  On a cluster the setting is required.
    """
    folder = checkpoint_dir(spark)
    if folder is None:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="arbor-checkpoint-"))
        folder = checkpoint_dir(spark)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet on shared storage and read it back.

    Used where a result is read more than once: it cuts the lineage, survives
    lost executors and keeps later reads to the columns they need.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
