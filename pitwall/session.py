"""Session helpers: building a session and finding the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pitwall",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, no web UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    Intermediate tables, model bundles and stream checkpoints are written below it. When the
    setting is absent and the session is local, a fresh folder is created and registered; on a
    cluster an absent setting is an error, because a machine-local folder would lose data when
    an executor goes away.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="pitwall-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def store_dir(spark: SparkSession) -> str:
    """The folder for what outlives an application: model bundles, kept tables and stream checkpoints.

    It is named by ``spark.pitwall.store``, or else lies beside the applications' own checkpoint folders in
    ``spark.checkpoint.dir``. A local session without either keeps things for as long as it lives.
    """
    named = spark.conf.get("spark.pitwall.store", None)
    if named:
        return named.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    return f"{shared.rstrip('/')}/pitwall-store" if shared else f"{shared_dir(spark)}/pitwall-store"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/pitwall/{purpose}/{uuid.uuid4().hex}"
