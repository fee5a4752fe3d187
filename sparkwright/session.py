"""Session helpers: a tuned local session for scripts and tests, and the work folder.

Jobs that write tables, checkpoints or quarantine lists put them under the folder
named by ``spark.checkpoint.dir``. On a cluster that setting must name shared
storage; the library only invents a folder when it is unset and the master is local.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app_name: str = "sparkwright",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Rows holding whole files (archives) go to Python in batches of at most 64 MiB.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Folder for tables, checkpoints and quarantine lists written by the jobs.

    Taken from ``spark.checkpoint.dir``. When that is unset and Spark runs in local
    mode, a fresh folder is created once per application and also registered as the
    checkpoint directory. On a cluster an unset value is an error: a machine-local
    folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    registered = sc.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_WORK_DIRS:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="sparkwright-")
        sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
        _LOCAL_WORK_DIRS[app] = folder
    return _LOCAL_WORK_DIRS[app]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`work_root`, e.g. ``work_path(spark, "titles", "csv")``."""
    return "/".join([work_root(spark), "sparkwright", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under :func:`work_path` for one run's output.

    Writers never overwrite: each run gets its own folder, so nothing written
    earlier (or by someone else) is removed.
    """
    return work_path(spark, *parts, f"run-{uuid.uuid4().hex}")
