"""Micro-batch sinks that survive restarts.

Each batch writes its outputs under a fresh attempt folder and then appends
``(batch_id, attempt)`` to the commit log.  Readers only see committed attempts.  When the engine
replays the last batch after a restart, a batch id that is already committed is executed again, so
that the engine can commit its state, but its output is discarded.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from cadenza.schema import TABLES
from cadenza.sources.tables import is_folder, table_path

_COMMIT = "batch_id long, attempt string, changed array<int>"


def table_stream(spark: SparkSession, folder: str, pattern: str | None = None, schema=None,
                 max_files: int | None = None) -> DataFrame:
    """A file stream over a stored table: a folder of Parquet files, optionally filtered by name."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def stored_table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """The stored table ``<base>/<name>.parquet``, a file or a folder of files, read as a stream with its declared schema."""
    path = table_path(base, name)
    if is_folder(spark, path):
        return table_stream(spark, path, schema=TABLES[name], max_files=max_files)
    return table_stream(spark, base, f"{name}.parquet", TABLES[name], max_files)


def bucket_of(key: str | Column, buckets: int) -> Column:
    """The bucket of a row; null keys have one too."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class BatchStore:
    """Outputs of a streaming job, committed batch by batch under ``root``.

    A table that batches change in places is kept in buckets by key, and each batch writes only the
    buckets it changes.  The first commit that names buckets writes all of them and so fixes their number.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempts: dict[int, str] | None = None
        #: The attempt that last wrote each bucket.
        self._holders: dict[int, str] = {}

    def _log(self) -> dict[int, str]:
        """The attempt of each committed batch.  The job is its store's only writer, so the log is read once."""
        if self._attempts is None:
            try:
                rows = self.spark.read.schema(_COMMIT).parquet(f"{self.root}/_commits").orderBy("batch_id").collect()
            except AnalysisException:
                rows = []
            self._attempts = {r.batch_id: r.attempt for r in rows}
            for r in rows:
                self._holders.update(dict.fromkeys(r.changed or [], r.attempt))
        return self._attempts

    def committed(self) -> list[tuple[int, str]]:
        return sorted(self._log().items())

    def done(self, batch_id: int) -> bool:
        return batch_id in self._log()

    def replayed(self, batch: DataFrame, batch_id: int) -> bool:
        """Whether the batch was committed before; if so it is run through without output."""
        if not self.done(batch_id):
            return False
        batch.write.format("noop").mode("overwrite").save()
        return True

    def begin(self) -> str:
        return uuid.uuid4().hex

    def put(self, attempt: str, name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.root}/{name}/attempt={attempt}")

    def buckets(self) -> int:
        """The number of buckets of the store's bucketed tables; 0 before the first of them is committed."""
        self._log()
        return len(self._holders)

    def put_buckets(self, attempt: str, name: str, df: DataFrame, key: str, buckets: int, within: tuple[str, ...] = ()) -> None:
        """Write ``df`` by bucket of ``key``, one file for each, or for each value of the columns ``within`` it."""
        (df.withColumn("bucket", bucket_of(key, buckets)).repartition("bucket")
         .write.partitionBy("bucket", *within).parquet(f"{self.root}/{name}/attempt={attempt}"))

    def commit(self, batch_id: int, attempt: str, changed: list[int] | None = None) -> None:
        """Commit a batch, with the buckets that it wrote anew."""
        log = self._log()
        self.spark.createDataFrame([(batch_id, attempt, changed)], _COMMIT).write.mode("append").parquet(f"{self.root}/_commits")
        log[batch_id] = attempt
        self._holders.update(dict.fromkeys(changed or [], attempt))

    def latest(self, name: str) -> DataFrame | None:
        """A table that every batch replaces: its version in the latest committed batch."""
        done = self._log()
        return self.spark.read.parquet(f"{self.root}/{name}/attempt={done[max(done)]}") if done else None

    def in_buckets(self, name: str, schema: StructType, buckets: list[int] | None = None) -> DataFrame:
        """The current rows of a bucketed table, or of some of its ``buckets``."""
        self._log()
        held: dict[str, list[int]] = {}
        for bucket in self._holders if buckets is None else buckets:
            if bucket in self._holders:
                held.setdefault(self._holders[bucket], []).append(bucket)
        if not held:
            return self.spark.createDataFrame([], schema)
        current = reduce(Column.__or__, [(F.col("attempt") == a) & F.col("bucket").isin(b) for a, b in held.items()])
        # An attempt without rows has no files to tell the partition columns from.
        partitions = [StructField("attempt", StringType()), StructField("bucket", IntegerType())]
        rows = self._attempts_of(name, StructType([*schema, *partitions]), list(held))
        return rows.where(current).drop("attempt", "bucket")

    def _attempts_of(self, name: str, schema, attempts: list[str]) -> DataFrame:
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}")
                .parquet(*[f"{self.root}/{name}/attempt={a}" for a in attempts]))

    def appended(self, name: str, schema) -> DataFrame:
        """A table that batches append to: the rows of every committed batch."""
        attempts = [a for _, a in self.committed()]
        if not attempts:
            return self.spark.createDataFrame([], schema)
        return self._attempts_of(name, schema, attempts).drop("attempt")


def run_available(query_builder, checkpoint: str) -> None:
    """Run a stream over everything available now, in as many batches as the source yields."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def event_time(col: str):
    """A TIMESTAMP column for watermarks, from a TIMESTAMP_NTZ column, independent of the session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(col)))
