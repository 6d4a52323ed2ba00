"""Spark session settings the jobs rely on, and where they keep their work."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution with skew-join
# splitting, UTC session time, and the Spark UI off.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    b = SparkSession.builder.master(master).appName("stockroom")
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                 **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_root(spark: SparkSession, sub: str) -> str:
    """A folder for this library's durable intermediate tables.

    It lies under the checkpoint folder or, where none is named, under Spark's warehouse folder. On a
    cluster that must not be a folder of one machine.
    """
    root = checkpoint_root(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors reach")
    return os.path.join(root.rstrip("/"), "stockroom", sub)
