"""Tables stored by month, changed month by month.

Each write puts the months it holds into a folder of its own, and a log says which folder holds each month now.
So old months leave by a line in the log, and a change within a month rewrites that month only.
Stored files are never changed or deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cadenza.sources.versions import new_version

_LOG = "version string, month int, held boolean"
#: The month of rows without a time.
TIMELESS = 0


def month_of(time: str | Column) -> Column:
    """The month as yyyymm; ``TIMELESS`` for a missing time."""
    return F.coalesce(F.year(time) * 100 + F.month(time), F.lit(TIMELESS))


class MonthlyTable:
    """A table under ``root`` whose rows lie in the month of their ``time`` column.  It has one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, time: str):
        self.spark, self.root, self.time = spark, root.rstrip("/"), time

    def months(self) -> dict[int, str]:
        """The version that holds each month.  The log has one line for each month that a write changed."""
        try:
            log = self.spark.read.schema(_LOG).parquet(f"{self.root}/_months").orderBy("version").collect()
        except AnalysisException:
            return {}
        last = {r.month: r for r in log}
        return {month: r.version for month, r in sorted(last.items()) if r.held}

    def _commit(self, version: str, held: list[int], dropped: list[int]) -> None:
        lines = [(version, month, True) for month in held] + [(version, month, False) for month in dropped]
        if lines:
            self.spark.createDataFrame(lines, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_months")

    def replace_months(self, rows: DataFrame, emptied: list[int] = []) -> None:
        """Store ``rows`` as the whole content of the months they fall in; ``emptied`` months are dropped if they get none."""
        version = new_version()
        path = f"{self.root}/data/version={version}"
        # Large months are split over tasks, small ones share a task.
        keyed = rows.withColumn("month", month_of(self.time)).hint("rebalance", F.col("month"))
        keyed.write.partitionBy("month").parquet(path)
        held = [r.month for r in self.spark.read.schema(keyed.schema).parquet(path).select("month").distinct().collect()]
        self._commit(version, held, [m for m in emptied if m not in held])

    def read(self, months: list[int] | None = None) -> DataFrame | None:
        """The current rows with their ``month``, or those of some months; None if there are none."""
        held = self.months()
        chosen = [m for m in held if months is None or m in months]
        if not chosen:
            return None
        paths = [f"{self.root}/data/version={held[m]}/month={m}" for m in chosen]
        return self.spark.read.option("basePath", f"{self.root}/data").parquet(*paths).drop("version")

    def purge(self, before: dt.datetime) -> int:
        """Remove the rows from ``before`` that time; rows without a time stay.  Returns how many left.

        Whole months leave without being rewritten, and later months are not touched.
        """
        edge = before.year * 100 + before.month
        held = self.months()
        old = [m for m in held if TIMELESS < m < edge]
        gone = self.read(old).count() if old else 0
        border = self.read([edge]) if edge in held else None
        if border is not None:
            late = border.where(F.col(self.time) < F.lit(before)).count()
            gone += late
            if late:
                self.replace_months(border.drop("month").where(F.col(self.time) >= F.lit(before)), [edge])
        if old:
            self._commit(new_version(), [], old)
        return gone
