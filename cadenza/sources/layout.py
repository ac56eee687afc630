"""Partitioned copies and shards of stored tables.

Each layout writes a derived partition column and ``partitionBy`` on it, so a filter on the
partition value prunes folders at planning time.  Lookups that filter on the source column
add the derived predicate themselves (``scan_pruned``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def year_ranges(col: str, years: list[int]) -> Column:
    """Label '<year>' for values in [<year>-01-01, <year+1>-01-01); null outside every range."""
    expr = None
    for y in years:
        cond = (F.col(col) >= F.lit(f"{y}-01-01").cast("timestamp_ntz")) & (
            F.col(col) < F.lit(f"{y + 1}-01-01").cast("timestamp_ntz"))
        expr = F.when(cond, F.lit(str(y))) if expr is None else expr.when(cond, F.lit(str(y)))
    return expr


def list_partition(col: str, lists: dict[str, list[str]], default: str) -> Column:
    """Label by explicit value lists, with a default partition for everything else."""
    expr = None
    for label, values in lists.items():
        cond = F.col(col).isin(values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def remainder_bucket(col: str, buckets: int) -> Column:
    """Bucket number in [0, buckets) by the key's remainder: rows of one key share a bucket, and a search knows which."""
    return F.pmod(F.col(col), F.lit(buckets)).cast("int")


def write_partitioned(df: DataFrame, label: Column, name: str, path: str) -> None:
    """Write ``df`` with the derived partition column ``name``; rows with a null label are not written."""
    df.withColumn(name, label).where(F.col(name).isNotNull()).write.partitionBy(name).parquet(path)


def partition_counts(spark: SparkSession, path: str, name: str, labels: list[str]) -> DataFrame:
    """Rows per partition of a written copy, 0 for partitions with no rows."""
    counts = spark.read.parquet(path).groupBy(name).agg(F.count(F.lit(1)).alias("rows"))
    every = spark.createDataFrame([(x,) for x in labels], f"{name} string")
    return every.join(counts, name, "left").fillna(0, subset=["rows"])


def scan_pruned(spark: SparkSession, path: str, name: str, labels: list[str]) -> DataFrame:
    """Read only the partitions whose label is in ``labels`` (a partition filter prunes folders)."""
    return spark.read.parquet(path).where(F.col(name).isin(labels))


# Shards own half-open key ranges: (name, low, high).
ShardSpec = list[tuple[str, int, int]]


def shard_of(col: str, shards: ShardSpec) -> Column:
    """The shard owning each key, or null when no range holds it."""
    expr = None
    for name, lo, hi in shards:
        cond = (F.col(col) >= lo) & (F.col(col) < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def write_shards(df: DataFrame, col: str, shards: ShardSpec, path: str) -> DataFrame:
    """Write each shard's rows to its own folder; return the rows no shard owns (rejected)."""
    labelled = df.withColumn("shard", shard_of(col, shards))
    labelled.where(F.col("shard").isNotNull()).write.partitionBy("shard").parquet(path)
    return labelled.where(F.col("shard").isNull()).drop("shard")


def read_shards(spark: SparkSession, path: str, col: str, shards: ShardSpec, lo: int | None = None,
                hi: int | None = None) -> DataFrame:
    """One logical table over the shards, reading only shards whose range meets [lo, hi)."""
    wanted = [name for name, a, b in shards if (hi is None or a < hi) and (lo is None or b > lo)]
    df = spark.read.parquet(path).where(F.col("shard").isin(wanted))
    if lo is not None:
        df = df.where(F.col(col) >= lo)
    if hi is not None:
        df = df.where(F.col(col) < hi)
    return df
