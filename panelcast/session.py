"""Session helpers: shared folders for checkpoints and stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream state write below it, so they survive the loss
    of an executor. On a cluster the setting must be present; a local session without
    it gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session has no other executors to share files with, so a
        # fresh local folder serves as its checkpoint folder.
        root = tempfile.mkdtemp(prefix="panelcast-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
        if not spark.conf.get("spark.checkpoint.dir", None):
            root = sc.getCheckpointDir()  # later calls find this folder again
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet into the shared checkpoint folder and read back.

    Later steps read only the columns they need instead of repeating the plan, and the
    planner knows the table's measured size.
    """
    folder = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder, computing it only once.

    A reliable checkpoint writes the data in a second job after the first; persisting
    first lets that second job read the cached blocks instead of recomputing the plan.
    The cache is dropped once the checkpoint files exist.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
