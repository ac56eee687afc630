"""Versioned outputs: a run writes a complete new version, then commits it.

Stored files are never rewritten or deleted.  A job writes its outputs under a fresh version
folder and, once every write has succeeded, appends the version id to the ``_versions``
log.  Readers take the latest committed version, so a run that fails half-way leaves the
previous version in force, and a reader never sees a half-written one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG = "_versions"


def new_version() -> str:
    """A version id that sorts in creation order."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, root: str, version: str) -> None:
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(f"{root}/{LOG}")


def committed(spark: SparkSession, root: str) -> list[str]:
    """Committed version ids, oldest first (one row per run, so the list stays small)."""
    try:
        rows = spark.read.parquet(f"{root}/{LOG}").select("version").distinct().collect()
    except AnalysisException:
        return []
    return sorted(r.version for r in rows)


def latest(spark: SparkSession, root: str) -> str | None:
    versions = committed(spark, root)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, table: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}/v={version}")


def read_batches(spark: SparkSession, root: str, table: str, versions: list[str]) -> DataFrame:
    """An append-only table stored as one folder per committed batch."""
    return (spark.read.option("basePath", f"{root}/{table}").parquet(f"{root}/{table}/batch=*")
            .where(F.col("batch").isin(versions)).drop("batch"))
