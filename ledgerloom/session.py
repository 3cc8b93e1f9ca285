"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerloom") -> SparkSession:
    """A session configured the way the jobs expect: adaptive execution with skew
    splitting, UTC time, and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints and run folders live there so that every executor can reach them. When the
    setting is absent and the session runs in local mode, the session's checkpoint folder is
    used, or a fresh local one; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="ledgerloom-"))
    return (root or sc.getCheckpointDir()).rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder, unique to this call, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerloom-runs/{label}-{uuid.uuid4().hex}"
