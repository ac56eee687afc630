"""Bucket lookup over sorted bounds whose generated code does not grow with their number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_index(value: Column, bounds: Column, count: int) -> Column:
    """How many of the ``count`` ascending ``bounds`` (an array column) are at or below ``value``.

    A binary search over one array: each step tries to move right by a power of two, so a lookup
    costs log2(count) comparisons.  A null value gives 0.
    """
    steps = [1 << k for k in reversed(range(max(count, 1).bit_length()))]

    def move(position: Column, step: Column) -> Column:
        target = position + step
        fits = target <= F.lit(count)
        return F.when(fits & (F.get(bounds, target - 1) <= value), target).otherwise(position)

    return F.aggregate(F.lit(steps), F.lit(0), move) if count else F.lit(0)
