"""Session settings the operators rely on.

All day and hour arithmetic is done in UTC, so the session time zone must be
UTC. ``use_utc`` sets it on an existing session; ``build_session`` makes a
session for local runs and tests with the settings used throughout.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (a runtime setting)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "wagerlake", driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution, UTC and the UI off."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return use_utc(spark)


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one job run's outputs, under the shared
    checkpoint folder of the session (``spark.checkpoint.dir``).

    On a cluster that setting names shared storage and must be set. Only a
    local-mode session without it falls back to a new folder under the local
    temporary directory, which is then also set as its checkpoint folder."""
    import tempfile
    import uuid

    base = checkpoint_folder(spark)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="wagerlake-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
