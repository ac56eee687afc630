"""Points, circles and ranges stored as structs.

Points are ``struct<x, y>`` on a flat plane; ranges are half-open ``struct<lo, hi>``.  Every
test is a plain comparison on struct fields, which Parquet can push down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def planar_distance(point: str, x0: float, y0: float) -> Column:
    dx = F.col(f"{point}.x") - F.lit(x0)
    dy = F.col(f"{point}.y") - F.lit(y0)
    return F.sqrt(dx * dx + dy * dy)


def in_circle(point: str, x0: float, y0: float, r: float) -> Column:
    """Point within distance r of (x0, y0), boundary included.

    The bounding box comes first so the scan can skip row groups before the exact test.
    """
    box = (F.col(f"{point}.x").between(x0 - r, x0 + r) & F.col(f"{point}.y").between(y0 - r, y0 + r))
    return F.col(point).isNotNull() & box & (planar_distance(point, x0, y0) <= F.lit(r))


def range_contains(rng: str, value) -> Column:
    """``[lo, hi) @> value``; empty ranges contain nothing."""
    v = F.lit(value)
    return F.col(rng).isNotNull() & (F.col(f"{rng}.lo") <= v) & (v < F.col(f"{rng}.hi"))


def range_overlaps(rng: str, lo, hi) -> Column:
    """``[lo, hi) && [a, b)``: touching ends and empty ranges do not overlap."""
    return (F.col(rng).isNotNull() & (F.col(f"{rng}.lo") < F.col(f"{rng}.hi")) & (F.lit(lo) < F.lit(hi))
            & (F.col(f"{rng}.lo") < F.lit(hi)) & (F.col(f"{rng}.hi") > F.lit(lo)))
