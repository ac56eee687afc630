"""Access to the stored operational tables.

Each table is a Parquet dataset ``<base>/<name>.parquet`` (a single file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever file system holds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with every column."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy handle on the tables under one folder: ``Tables(spark, base).listens``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.base, name)

    def __getitem__(self, name: str) -> DataFrame:
        return load(self.spark, self.base, name)


def distinct_listens(listens: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per listen_id.

    The feed re-delivers some listens as exact copies, so any copy may stand for the listen.
    Selecting the needed columns first keeps the shuffle narrow; the shuffle is hashed on
    listen_id and the partial aggregate collapses copies map-side, so a listen delivered many
    times never lands whole in one task.
    """
    if columns is not None:
        cols = ["listen_id"] + [c for c in columns if c != "listen_id"]
        listens = listens.select(*cols)
    return listens.dropDuplicates(["listen_id"])


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_seq (re-delivered changes are identical copies)."""
    return changes.dropDuplicates(["change_seq"])


def valid_listens(listens: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct listens with a known user and time (the population of per-user orderings)."""
    filtered = listens.where(F.col("user_id").isNotNull() & F.col("listened_at").isNotNull())
    return distinct_listens(filtered, columns)


def with_source_file(df: DataFrame) -> DataFrame:
    """Each row with the file (and so the partition folder) it was read from."""
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def generate_series(spark: SparkSession, n: int, start: int = 1) -> DataFrame:
    """n consecutive integers from ``start``, as column ``i``, split across tasks."""
    return spark.range(start, start + n).withColumnRenamed("id", "i")
