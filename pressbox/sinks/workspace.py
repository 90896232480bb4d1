"""Shared folders for job output and lineage cuts.

Jobs write their tables and checkpoints below the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that is shared storage (HDFS, object
store), so a lost executor never takes written state with it.  When the
setting is absent (a laptop session), a folder below the SQL warehouse is
used and registered as the checkpoint folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, registering a fallback only if none is set."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            root = existing.rstrip("/").rsplit("/", 1)[0]
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_pressbox_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint folder."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/pressbox/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_through(table: DataFrame, job: str) -> DataFrame:
    """Write ``table`` to a fresh folder of ``job`` and read it back: computed once, and safe from lost executors."""
    path = new_run_folder(table.sparkSession, job)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
