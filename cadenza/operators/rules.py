"""Validation rules applied to whole batches.

A rule never aborts at the first bad row: each check returns the offending rows with the
reasons, so accepted rows and rejects can be written apart.  A strict flag turns any reject
into an error before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RejectedRows(ValueError):
    """Raised in strict mode when a batch holds rejected rows."""


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose condition (a failure test) is true, in order."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))


def too_long(col: str, limit: int) -> Column:
    """Longer than ``limit`` Unicode characters (a null is never too long)."""
    return F.length(F.col(col)) > limit


def out_of_range(col: str, lo, hi) -> Column:
    """Not null and outside [lo, hi]."""
    return F.col(col).isNotNull() & ~F.col(col).between(lo, hi)


def duplicate_values(df: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` held by more than one row (nulls never collide), with their count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def orphans(child: DataFrame, child_key: str, fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct (child key, foreign key) pairs whose non-null foreign key names no parent row."""
    keys = parent.select(F.col(parent_key).alias(fk)).where(F.col(fk).isNotNull())
    return (child.where(F.col(fk).isNotNull()).select(child_key, fk)
            .join(keys, fk, "left_anti").distinct())


def guard(df: DataFrame, accepted: Column, reason: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (accepted rows, rejected rows with a reason).

    In strict mode the whole batch is refused when any row is rejected.
    """
    ok = F.coalesce(accepted, F.lit(False))
    rejected = df.where(~ok).withColumn("reason", F.lit(reason))
    if strict and not rejected.isEmpty():
        raise RejectedRows(f"batch refused: rows break the rule '{reason}'")
    return df.where(ok), rejected
