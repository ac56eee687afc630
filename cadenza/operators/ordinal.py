"""Positions in a total order without funnelling a group (or the whole table) into one task.

A window with no partition, or one partitioned by a hot key, runs in a single task.  Here
every row gets a bucket number that grows with its place in the order: a sample of the rows
(its size set by the bucket count, not by the data) gives the bucket bounds, and a binary
decision tree of comparisons with those bounds places each row.  Windows partitioned by
(bucket, group) split a large group across many tasks; a small table with at most a couple of
rows per bucket (its first and last group and their totals) turns the per-bucket answers into
global ones through a broadcast join whose size is bounded by the bucket count.

The bucket is a function of the row alone, so every branch of a plan, and every recomputation
after a lost executor, places a row in the same bucket.  (The task index after a
``repartitionByRange`` does not have that property: its bounds come from a sample that is
seeded anew whenever the exchange is recomputed.)
"""

from __future__ import annotations

import math
from functools import cmp_to_key

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PID = "__pid"
# Sampled rows per bucket when choosing bounds, and the seed of the sample's random tags.
SAMPLES_PER_BUCKET = 20
SAMPLE_SEED = 7


def _parts(df: DataFrame, parts: int | None) -> int:
    if parts:
        return parts
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class Descending:
    """An ordering column sorted from high to low, nulls last (as ``F.desc`` sorts)."""

    def __init__(self, col: str | Column):
        self.col = F.col(col) if isinstance(col, str) else col


def descending(col: str | Column) -> Descending:
    return Descending(col)


def _order_cols(order: list) -> list[Column]:
    """The ordering as window sort expressions."""
    out = []
    for o in order:
        if isinstance(o, Descending):
            out.append(o.col.desc_nulls_last())
        else:
            out.append(F.col(o) if isinstance(o, str) else o)
    return out


def _key_parts(keys: list[str], order: list) -> list[tuple[Column, bool]]:
    """(expression, descending) for the group keys followed by the ordering."""
    parts = [(F.col(k), False) for k in keys]
    for o in order:
        if isinstance(o, Descending):
            parts.append((o.col, True))
        else:
            parts.append((F.col(o) if isinstance(o, str) else o, False))
    return parts


def _orderable(col: Column, dtype: T.DataType) -> Column:
    """The column as a value whose order is the column's and whose literal is exact."""
    if isinstance(dtype, T.TimestampNTZType):
        # Microseconds from the epoch of the wall-clock value itself; a cast through the session
        # time zone would reorder the times that a daylight-saving change skips.
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col)
    if isinstance(dtype, T.DateType):
        return F.unix_date(col)
    return col


def _precedes(fields: list[Column], bound: Column, desc: list[bool]) -> Column:
    """Whether a row's key sorts strictly before the struct ``bound`` (ascending nulls first,
    descending nulls last, field by field)."""
    before = F.lit(False)
    # From the last field to the first: before_i or (same_i and before_rest).
    for i, (x, d) in reversed(list(enumerate(zip(fields, desc)))):
        v = bound[f"k{i}"]
        first = F.coalesce(x > v, x.isNotNull() & v.isNull()) if d else F.coalesce(x < v, x.isNull() & v.isNotNull())
        before = first | (x.eqNullSafe(v) & before)
    return before


def _compare_values(a, b) -> int:
    """Spark's ascending order for two non-null values of one column (NaN above all numbers)."""
    a_nan = isinstance(a, float) and math.isnan(a)
    b_nan = isinstance(b, float) and math.isnan(b)
    if a_nan or b_nan:
        return int(a_nan) - int(b_nan)
    return (a > b) - (a < b)


def _compare(a: tuple, b: tuple, desc: list[bool]) -> int:
    """Compare two sampled keys as the window orders them."""
    for x, y, d in zip(a, b, desc):
        if x is None or y is None:
            c = (x is not None) - (y is not None)
            c = -c if d else c
        else:
            c = _compare_values(x, y)
            c = -c if d else c
        if c:
            return c
    return 0


def with_buckets(df: DataFrame, key: list[tuple[Column, bool]], parts: int) -> DataFrame:
    """Add ``__pid``: a bucket number in ``[0, parts)`` that never decreases along ``key``.

    ``key`` lists (expression, descending) pairs.  Rows equal on it share a bucket.  Choosing
    the bounds costs one pass that samples ``SAMPLES_PER_BUCKET * parts`` rows; the bounds
    reach the executors inside the plan.
    """
    types = [f.dataType for f in df.select(*[c for c, _ in key]).schema.fields]
    names = [f"__bk{i}" for i in range(len(key))]
    keyed = df.select("*", *[_orderable(c, t).alias(n) for (c, _), t, n in zip(key, types, names)])
    desc = [d for _, d in key]
    bounds: list[tuple] = []
    if parts > 1:
        # A uniform sample of fixed size in one pass: the rows with the smallest random tags.
        # Every task keeps at most that many rows, and no count of the input is needed.
        size = SAMPLES_PER_BUCKET * parts
        sample = [tuple(r)[:-1] for r in keyed.select(*names, F.rand(SAMPLE_SEED).alias("__r"))
                  .orderBy("__r").limit(size).collect()]
        sample.sort(key=cmp_to_key(lambda a, b: _compare(a, b, desc)))
        for i in range(1, parts):
            b = sample[(i * len(sample)) // parts] if sample else None
            if b is not None and (not bounds or b != bounds[-1]):
                bounds.append(b)
    if not bounds:
        return df.withColumn(PID, F.lit(0))
    fields = [F.col(n) for n in names]

    kinds = [f.dataType for f in keyed.select(*names).schema.fields]
    table = F.array(*[F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(b, kinds))]) for b in bounds])
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]

    def move(at: Column, step: Column) -> Column:
        # Right by ``step`` while the bound there is not above the row.
        inside = at + step <= len(bounds)
        return F.when(inside & ~_precedes(fields, F.get(table, at + step - 1), desc), at + step).otherwise(at)

    return keyed.withColumn(PID, F.aggregate(F.lit(steps), F.lit(0), move)).drop(*names)


def global_ordinal(df: DataFrame, order: list[str | Column], name: str = "row_num",
                   parts: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (which must be a total order).

    Buckets are contiguous slices of the order; a row's position is its index in its bucket plus
    the sizes of all earlier buckets.  The bucket sizes form one row per bucket, so the broadcast
    carrying them is bounded by the bucket count.
    """
    n = _parts(df, parts)
    bucketed = with_buckets(df, _key_parts([], order), n)
    local = bucketed.withColumn("__local", F.row_number().over(Window.partitionBy(PID).orderBy(*_order_cols(order))))
    sizes = bucketed.groupBy(PID).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col(PID).alias("__cpid"), F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    return (local.join(F.broadcast(offsets), F.col(PID) == F.col("__cpid"))
            .withColumn(name, F.col("__offset") + F.col("__local"))
            .drop("__offset", "__local", "__cpid", PID))


def ordinal_within(df: DataFrame, keys: list[str], order: list[str | Column], name: str = "position",
                   parts: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its ``keys`` group, in ``order``.

    ``order`` must break all ties inside a group.  Rows are bucketed on (keys, order): a hot
    group spreads over several consecutive buckets.  A window partitioned by (bucket, keys)
    numbers rows locally.  Only the first group of a bucket can have rows in earlier buckets,
    so the correction table holds at most one row per bucket.
    """
    n = _parts(df, parts)
    ranged = with_buckets(df, _key_parts(keys, order), n)
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy(PID, *keys).orderBy(*_order_cols(order))))

    # Size of the first and of the last group of every bucket (keys compare with nulls first,
    # the same way the range partitioning orders them).
    group_sizes = ranged.groupBy(PID, *keys).agg(F.count(F.lit(1)).alias("__n"))
    key_struct = F.struct(*[F.col(k) for k in keys])
    edges = group_sizes.groupBy(PID).agg(
        F.min(F.struct(key_struct.alias("k"), F.col("__n").alias("n"))).alias("first"),
        F.max(F.struct(key_struct.alias("k"), F.col("__n").alias("n"))).alias("last"))
    # A group's rows sit in consecutive buckets; in every bucket before the last one it reaches,
    # it is that bucket's last group.  So the rows of the first group of bucket p that lie in
    # earlier buckets are the sizes it has as "last group" in buckets before p: a running sum per
    # group over at most two rows per bucket.
    events = edges.select(PID, F.col("first.k").alias("k"), F.lit(0).alias("__kind"), F.lit(0).cast("long").alias("__v")) \
        .unionByName(edges.select(PID, F.col("last.k").alias("k"), F.lit(1).alias("__kind"), F.col("last.n").cast("long").alias("__v")))
    running = Window.partitionBy("k").orderBy(PID, "__kind").rowsBetween(Window.unboundedPreceding, 0)
    first_keys = (events.withColumn("__offset", F.sum("__v").over(running))
                  .where((F.col("__kind") == 0) & (F.col("__offset") > 0))
                  .select(F.col(PID).alias("__cpid"), "__offset", *[F.col(f"k.{k}").alias(f"__fk_{k}") for k in keys]))

    # The correction's columns get names of their own, so the join cannot confuse them with
    # the columns of ``local`` that they were derived from.
    cond = F.col(PID) == F.col("__cpid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__fk_{k}"))
    joined = local.join(F.broadcast(first_keys), cond, "left")
    return (joined.withColumn(name, F.col("__local") + F.coalesce(F.col("__offset"), F.lit(0)))
            .drop("__local", "__offset", PID, "__cpid", *[f"__fk_{k}" for k in keys]))


def last_before_within(df: DataFrame, keys: list[str], order: list[str | Column], value: Column, name: str,
                       parts: int | None = None) -> DataFrame:
    """Add, for every row, the last non-null ``value`` among the earlier rows of its group.

    The running "last value" of a window partitioned by a hot key would run in one task.  As
    in ``ordinal_within``, rows are bucketed on (keys, order) and each bucket computes its local
    answer; the first group of a bucket takes the value it carried out of earlier buckets from a
    table of at most two rows per bucket.  ``order`` must break ties within a group.
    """
    n = _parts(df, parts)
    ranged = with_buckets(df, _key_parts(keys, order), n).withColumn("__val", value)
    earlier = Window.partitionBy(PID, *keys).orderBy(*_order_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.last("__val", ignorenulls=True).over(earlier))

    order_struct = F.struct(*_order_cols(order))
    per_group = ranged.groupBy(PID, *keys).agg(
        F.max_by("__val", F.when(F.col("__val").isNotNull(), order_struct)).alias("__lastv"))
    key_struct = F.struct(*[F.col(k) for k in keys])
    edges = per_group.groupBy(PID).agg(F.min(key_struct).alias("first"),
                                      F.max(F.struct(key_struct.alias("k"), F.col("__lastv").alias("v"))).alias("last"))
    events = (edges.select(PID, F.col("first").alias("k"), F.lit(0).alias("__kind"), F.lit(None).alias("__v"))
              .unionByName(edges.select(PID, F.col("last.k").alias("k"), F.lit(1).alias("__kind"), F.col("last.v").alias("__v"))))
    before = Window.partitionBy("k").orderBy(PID, "__kind").rowsBetween(Window.unboundedPreceding, -1)
    carry = (events.withColumn("__carry", F.last("__v", ignorenulls=True).over(before))
             .where((F.col("__kind") == 0) & F.col("__carry").isNotNull())
             .select(F.col(PID).alias("__cpid"), "__carry", *[F.col(f"k.{k}").alias(f"__fk_{k}") for k in keys]))
    cond = F.col(PID) == F.col("__cpid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__fk_{k}"))
    joined = local.join(F.broadcast(carry), cond, "left")
    return (joined.withColumn(name, F.coalesce("__local", "__carry"))
            .drop("__local", "__carry", "__val", PID, "__cpid", *[f"__fk_{k}" for k in keys]))


def running_sums_within(df: DataFrame, keys: list[str], order: list[str | Column], sums: dict[str, Column],
                        parts: int | None = None) -> DataFrame:
    """Add, for every row, the sums of each ``sums`` column over its group's rows up to and including it.

    The running sum of a window partitioned by a hot key would run in one task.  Rows are
    bucketed on (keys, order) instead; each bucket sums its own rows, and the first group of a
    bucket adds the totals its group reached in earlier buckets, from a table of at most two
    rows per bucket.  ``order`` must break ties within a group.
    """
    n = _parts(df, parts)
    ranged = with_buckets(df, _key_parts(keys, order), n)
    for name, value in sums.items():
        ranged = ranged.withColumn(f"__v_{name}", value)
    upto = Window.partitionBy(PID, *keys).orderBy(*_order_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged
    for name in sums:
        local = local.withColumn(f"__l_{name}", F.coalesce(F.sum(f"__v_{name}").over(upto), F.lit(0)))

    totals = ranged.groupBy(PID, *keys).agg(
        *[F.coalesce(F.sum(f"__v_{name}"), F.lit(0)).alias(name) for name in sums])
    key_struct = F.struct(*[F.col(k) for k in keys])
    total_struct = F.struct(*[F.col(name) for name in sums])
    edges = totals.groupBy(PID).agg(F.min(key_struct).alias("first"),
                                    F.max(F.struct(key_struct.alias("k"), total_struct.alias("t"))).alias("last"))
    # A group's rows sit in consecutive buckets and it is the last group of every bucket but the
    # final one it reaches, so what it carries into bucket p is the sum of its "last group"
    # totals in buckets before p.
    zero = F.struct(*[F.lit(0).cast("long").alias(name) for name in sums])
    events = (edges.select(PID, F.col("first").alias("k"), F.lit(0).alias("__kind"), zero.alias("t"))
              .unionByName(edges.select(PID, F.col("last.k").alias("k"), F.lit(1).alias("__kind"),
                                        F.struct(*[F.col(f"last.t.{name}").cast("long").alias(name) for name in sums]).alias("t"))))
    running = Window.partitionBy("k").orderBy(PID, "__kind").rowsBetween(Window.unboundedPreceding, 0)
    carry = events
    for name in sums:
        carry = carry.withColumn(f"__c_{name}", F.sum(f"t.{name}").over(running))
    carry = (carry.where(F.col("__kind") == 0)
             .select(F.col(PID).alias("__cpid"), *[f"__c_{name}" for name in sums],
                     *[F.col(f"k.{k}").alias(f"__fk_{k}") for k in keys]))
    # The carry's columns get names of their own, so the join cannot confuse them with the
    # columns of ``local`` that they were derived from.
    cond = F.col(PID) == F.col("__cpid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__fk_{k}"))
    out = local.join(F.broadcast(carry), cond, "left")
    for name in sums:
        out = out.withColumn(name, F.col(f"__l_{name}") + F.coalesce(F.col(f"__c_{name}"), F.lit(0)))
    return out.drop(PID, "__cpid", *[f"__fk_{k}" for k in keys],
                    *[f"__{p}_{name}" for name in sums for p in ("v", "l", "c")])
