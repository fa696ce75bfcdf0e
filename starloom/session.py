"""Session helpers: recommended settings and the shared workspace for written tables.

Jobs that write tables (star builds, lookup tables, incremental state) need a folder every
executor can reach. On a cluster that is the shared folder named by ``spark.checkpoint.dir``;
the library reads it from the session and never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from runtime sizes,
# splits skewed shuffle partitions and coalesces small ones. Partition overwrite stays static
# (a rebuild replaces the whole table); backfills ask for dynamic overwrite per write.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply ``RECOMMENDED_CONF`` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shuffle_tasks(spark: SparkSession) -> int:
    """Tasks for a shuffle whose number of partitions must be named: the number that adaptive
    execution starts from, where it is set, else ``spark.sql.shuffle.partitions``."""
    sized = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    return max(1, int(sized or spark.conf.get("spark.sql.shuffle.partitions")))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session has none, because a job that writes intermediate
    tables must not silently use a folder only one machine can see.
    """
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a remote session has no local SparkContext; use the setting alone
    root = context.getCheckpointDir() if context is not None else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root and context is not None:
            context.setCheckpointDir(root)
            root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/starloom/{job}-{uuid.uuid4().hex[:12]}"
