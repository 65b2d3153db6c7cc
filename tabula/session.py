"""Session helpers: reading input tables, spreading small ones, and finding a shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of ``df`` to one partition per core if it has fewer; otherwise leave it alone.

    A small table is often a single Parquet row group, which one task reads.
    Iterative fits would then run on one core. ``df`` should come straight from
    a scan, because counting the partitions of a later plan may run part of it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def shared_dir(spark: SparkSession) -> str:
    """Return the folder shared by all executors for checkpoints and written tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder of its own; a cluster
    session without it is an error, because a machine-local folder would not
    be visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="tabula-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    # setCheckpointDir adds a per-application subfolder; keep our outputs beside it.
    return current


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark).rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")
