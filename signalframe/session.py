"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "signalframe", **conf: str) -> SparkSession:
    """Return a session configured the way the jobs expect.

    AQE is on so that shuffle partition counts follow the data; the session
    time zone is UTC because every table carries zone-less timestamps. Spark
    deletes checkpoints that nothing refers to any more, which keeps
    long-running streams from filling the shared folder.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it so that lineage can be
    cut and lost executors do not lose work. When the setting is absent and the
    session is local, a fresh private folder is created and registered;
    on a cluster an absent setting is an error, because a machine-local
    folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # ``spark.checkpoint.dir`` cannot be changed on a running session; the
        # context's checkpoint folder can, and later calls find it there.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="signalframe-"))
        path = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A folder below the shared folder for one job's output tables."""
    return f"{shared_dir(spark)}/signalframe/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder, for one run of a job."""
    return f"{job_dir(spark, name)}/run-{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one derived table feeds several branches of a plan, so the
    upstream shuffles run once; a lost executor re-reads the checkpoint files
    instead of recomputing the lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
