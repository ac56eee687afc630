"""Counters, rates and gauges over sampled series, and request-log analytics.

A counter series is ``(series, ts, value)``: a cumulative count sampled on a fixed grid.
The grid is built per series by exploding a sequence, so its size is series x samples,
independent of the data; windows over it are partitioned by series and bounded by the grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.relational import top_k


def _micros(col: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)


def sample_counters(events: DataFrame, series: str, ts: str, ident: str, start: str, end: str,
                    step_seconds: int, names: DataFrame | None = None) -> DataFrame:
    """Cumulative distinct-``ident`` counters per series, sampled every step from start to end.

    Series are those of ``names`` (a column ``series``), or else all that occur, with a time or without.

    ``value`` at sample t counts distinct ids of the series with ``ts <= t``.  Events are
    reduced to per-(series, sample) increments before the grid is joined, so the work on
    raw rows is one partial aggregate.
    """
    step = step_seconds * 1_000_000
    t0 = F.lit(start).cast("timestamp_ntz")
    n = (int((_to_epoch(end) - _to_epoch(start)) // step_seconds)) + 1
    e = events.where(F.col(series).isNotNull() & F.col(ts).isNotNull())
    offset = _micros(F.col(ts)) - _micros(t0)
    k = F.greatest(F.ceil(offset / F.lit(step)), F.lit(0)).cast("long")
    incr = (e.where(offset <= F.lit((n - 1) * step)).groupBy(F.col(series).alias("series"), k.alias("k"))
            .agg(F.count_distinct(ident).alias("__inc")))
    if names is None:
        names = events.where(F.col(series).isNotNull()).select(F.col(series).alias("series")).distinct()
    grid = names.select("series", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("k"))
    running = Window.partitionBy("series").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    counts = grid.join(incr, ["series", "k"], "left").withColumn(
        "value", F.sum(F.coalesce("__inc", F.lit(0))).over(running).cast("bigint"))
    stamp = F.timestamp_add("SECOND", F.col("k") * step_seconds, t0)
    return counts.select("series", stamp.alias("ts"), "value")


def _to_epoch(text: str) -> float:
    import datetime as dt
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp()


def counter_rate(samples: DataFrame, window_seconds: int, step_seconds: int) -> DataFrame:
    """Per-second growth of each counter over the trailing window, at every sample.

    A drop between samples is a counter reset: the new value counts as the increase.  No
    extrapolation to the window edges; the window spans window/step sample intervals.
    """
    lags = window_seconds // step_seconds
    by_series = Window.partitionBy("series").orderBy("ts")
    prev = F.lag("value").over(by_series)
    delta = F.when(prev.isNull(), F.lit(None)).when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value"))
    d = samples.withColumn("__delta", delta)
    frame = by_series.rowsBetween(-(lags - 1), 0)
    r = d.withColumn("__inc", F.sum("__delta").over(frame)).withColumn("__n", F.count("__delta").over(frame))
    return r.where(F.col("__n") == lags).select("series", "ts", (F.col("__inc") / F.lit(float(window_seconds))).alias("rate"))


def latest_gauge(samples: DataFrame, step_seconds: int) -> DataFrame:
    """The latest sampled value of each series in every step-long window."""
    w = F.window("ts", f"{step_seconds} seconds")
    g = samples.groupBy("series", w.alias("w")).agg(F.max_by("value", "ts").alias("value"))
    return g.select("series", F.col("w.start").cast("timestamp_ntz").alias("step_start"), "value")


def top_clients(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k client addresses with the most requests."""
    counts = logs.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, [F.desc("requests"), F.asc("ip")], k)


STATUS_CLASSES = ["2xx", "4xx", "5xx"]


def status_class_shares(logs: DataFrame) -> DataFrame:
    """Share of 2xx, 4xx and 5xx responses among all requests (always three rows)."""
    cls = F.concat((F.col("status_code") / 100).cast("int").cast("string"), F.lit("xx"))
    total = logs.select(F.count(F.lit(1))).scalar()
    counts = logs.groupBy(cls.alias("status_class")).agg(F.count(F.lit(1)).alias("requests"))
    every = logs.sparkSession.createDataFrame([(c,) for c in STATUS_CLASSES], "status_class string")
    return (every.join(counts, "status_class", "left").fillna(0, subset=["requests"])
            .select("status_class", "requests", (F.col("requests") * 100.0 / total).cast("double").alias("pct")))


def top_url(logs: DataFrame) -> DataFrame:
    """The most requested URL and the mean size of its responses."""
    per_url = logs.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("response_size").cast("double").alias("avg_size"))
    return top_k(per_url, [F.desc("requests"), F.asc("url")], 1)


def peak_error_hour(logs: DataFrame) -> DataFrame:
    """The hour of day with the most server errors (5xx)."""
    errors = logs.where((F.col("status_code") >= 500) & (F.col("status_code") < 600) & F.col("log_time").isNotNull())
    per_hour = errors.groupBy(F.hour("log_time").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("errors"))
    return top_k(per_hour, [F.desc("errors"), F.asc("hour")], 1)


VERBS = ["select", "insert", "update", "delete"]


def statements_by_verb(log: DataFrame) -> DataFrame:
    """Calls and rows per leading verb of logged statements (select/insert/update/delete/other)."""
    first = F.lower(F.regexp_extract(F.ltrim(F.col("query")), r"^(\w+)", 1))
    verb = F.when(first.isin(VERBS), first).otherwise(F.lit("other"))
    return log.groupBy(verb.alias("verb")).agg(F.sum("calls").cast("bigint").alias("calls"),
                                              F.sum("rows").cast("bigint").alias("rows"))
