"""Session construction and the shared work area for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here is written for: UTC session clock, adaptive
# execution with skew splitting, Arrow for the pandas paths.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  shuffle_partitions: int | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so
    one shuffle partition holds roughly 128-256 MB; adaptive execution then
    coalesces small partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables, snapshots and stream checkpoints live below it, so every
    executor sees them.  Only a local session may get a folder of its own
    when the setting is missing; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor "
            "can reach before running jobs that write tables")
    root = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of a job, below the checkpoint root."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def unique_name(prefix: str) -> str:
    """A catalog identifier that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
