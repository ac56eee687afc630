"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "cadenza", conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on.

    The jobs work under ANSI mode and assume UTC for every cast between timestamp types.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage, keep streaming checkpoints or write intermediate tables put them
    here, because every executor can reach it.  The setting is read from the session; it is the
    deployment's job to set it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the whole cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder.

    Every run writes to a new location, so a run never overwrites a path that another run (or
    the same run) is still reading.
    """
    return f"{shared_dir(spark)}/cadenza/{job}/{uuid.uuid4().hex}"
