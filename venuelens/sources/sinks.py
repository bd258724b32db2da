"""Table sinks and the job workspace.

Written tables live under the shared folder the cluster names in
``spark.checkpoint.dir``: that folder is reachable from every executor, so
jobs that cut lineage or materialise a layer survive executor loss.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def workspace(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the checkpoint
    folder registered with the context); jobs write there."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for the "
            "tables they write"
        )
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the workspace for one job run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(workspace(spark), "runs", f"{label}-{stamp}-{uuid.uuid4().hex[:10]}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole content of the Parquet table at ``path`` and
    return the table as read back, so later steps start from stored data."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path`` (no upsert, no dedup)."""
    df.write.mode("append").parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(target) and fs.getFileStatus(target).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it with
    a short lineage; a lost executor then does not recompute the history.

    The input is persisted while the checkpoint is written: a reliable
    checkpoint runs one job to evaluate the data and another to write it, and
    without the persisted copy the second job would compute everything
    again.  The copy is released once the files are written."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(workspace(spark), "checkpoints"))
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
