"""Monitoring jobs: listen counters sampled through a day, their rates and gauges.

The counters stand for the cumulative per-platform listen counts a metrics exporter would
expose; they are computed from the listens table and sampled every 15 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.metrics import counter_rate, latest_gauge, sample_counters
from cadenza.sources.tables import Tables

DAY_START = "2024-06-01 00:00:00"
DAY_END = "2024-06-01 23:59:45"
STEP = 15


def platform_counters(listens: DataFrame, start: str, end: str, step: int = STEP,
                      names: DataFrame | None = None) -> DataFrame:
    return sample_counters(listens, "platform", "listened_at", "listen_id", start, end, step, names)


def _shifted(start: str, seconds: int) -> str:
    import datetime as dt
    return (dt.datetime.fromisoformat(start) - dt.timedelta(seconds=seconds)).isoformat(sep=" ")


def listen_counter_rate(spark: SparkSession, base: str, window: int = 30) -> DataFrame:
    """The 30-second listen rate per platform at every 15-second sample of the day."""
    samples = platform_counters(Tables(spark, base).listens, _shifted(DAY_START, window), DAY_END)
    rates = counter_rate(samples, window, STEP).where(F.col("ts") >= F.lit(DAY_START).cast("timestamp_ntz"))
    return rates.select(F.col("series").alias("platform"), "ts", "rate")


LISTEN_COUNTER_RATE_SQL = """
WITH l AS (SELECT DISTINCT listen_id, platform, listened_at FROM listens WHERE platform IS NOT NULL AND listened_at IS NOT NULL),
     p AS (SELECT DISTINCT platform FROM listens WHERE platform IS NOT NULL),
     t AS (SELECT unnest(generate_series(TIMESTAMP '2024-06-01 00:00:00', TIMESTAMP '2024-06-01 23:59:45', INTERVAL 15 SECOND)) AS ts)
SELECT p.platform, t.ts, (SELECT count(*) FROM l WHERE l.platform = p.platform AND l.listened_at > t.ts - INTERVAL 30 SECOND
                          AND l.listened_at <= t.ts) / 30.0 AS rate
FROM p, t
"""


def avg_listen_counter_rate(spark: SparkSession, base: str, window: int = 300) -> DataFrame:
    """1000 x the mean over platforms of the five-minute listen rate, every 15 seconds."""
    rates = listen_counter_rate(spark, base, window)
    return rates.groupBy("ts").agg((F.avg("rate") * 1000).cast("double").alias("avg_rate_x1000"))


AVG_LISTEN_COUNTER_RATE_SQL = """
WITH l AS (SELECT DISTINCT listen_id, platform, listened_at FROM listens WHERE platform IS NOT NULL AND listened_at IS NOT NULL),
     p AS (SELECT DISTINCT platform FROM listens WHERE platform IS NOT NULL),
     t AS (SELECT unnest(generate_series(TIMESTAMP '2024-06-01 00:00:00', TIMESTAMP '2024-06-01 23:59:45', INTERVAL 15 SECOND)) AS ts),
     r AS (SELECT p.platform, t.ts, (SELECT count(*) FROM l WHERE l.platform = p.platform
                 AND l.listened_at > t.ts - INTERVAL 300 SECOND AND l.listened_at <= t.ts) / 300.0 AS rate FROM p, t)
SELECT ts, avg(rate) * 1000 AS avg_rate_x1000 FROM r GROUP BY ts
"""


def latest_counter_gauge(spark: SparkSession, base: str, series: str = "web", step: int = 300) -> DataFrame:
    """The last sampled listen counter of one platform in every five-minute step of the day."""
    listens = Tables(spark, base).listens.where(F.col("platform") == series)
    only = spark.range(1).select(F.lit(series).alias("series"))
    g = latest_gauge(platform_counters(listens, DAY_START, DAY_END, names=only), step)
    return g.select("step_start", "value")


LATEST_COUNTER_GAUGE_SQL = """
WITH l AS (SELECT DISTINCT listen_id, listened_at FROM listens WHERE platform = 'web' AND listened_at IS NOT NULL),
     s AS (SELECT unnest(generate_series(TIMESTAMP '2024-06-01 00:00:00', TIMESTAMP '2024-06-01 23:55:00', INTERVAL 5 MINUTE)) AS step_start)
SELECT step_start, (SELECT count(*) FROM l WHERE listened_at <= step_start + INTERVAL 285 SECOND) AS value FROM s
"""
