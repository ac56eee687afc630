"""The natural-key listening mart: four dimensions, a month-partitioned fact, a daily summary.

The mart is rebuilt in full on every run, into a new version folder that is committed once
every table is written.  The fact is range-partitioned on its sort key before writing, so each
task writes a sorted slice of one month: a busy month becomes many files, not one task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.dates import date_key, day_name, is_weekend, round_half_up
from cadenza.functions.tsv import tsv_line
from cadenza.plans.star import dim_date_rows, genre_rows, track_rows, user_rows
from cadenza.session import run_dir
from cadenza.sources import versions
from cadenza.sources.tables import Tables, distinct_listens

FACT_ORDER = ["month", "full_date", "genre_id", "user_id", "listening_id"]


def mart_fact(t: Tables) -> DataFrame:
    """One row per distinct listen with a time and a known track; unknown users and genres stay."""
    listens = distinct_listens(t.listens.where(F.col("listened_at").isNotNull()),
                               ["user_id", "track_id", "listened_at", "device", "platform", "completed", "quality"])
    completed = F.coalesce("completed", F.lit(True))
    return (listens.join(t.tracks.select("track_id", "genre_id"), "track_id")
            .select(F.col("listen_id").alias("listening_id"), date_key(F.to_date("listened_at")).alias("date_key"),
                    "user_id", "track_id", "genre_id", "listened_at", "device", "platform",
                    F.coalesce("quality", F.lit("normal")).alias("quality"), completed.alias("completed"),
                    F.lit(1).alias("listen_count"), F.when(completed, 1).otherwise(0).alias("completed_count")))


def daily_summary(fact: DataFrame) -> DataFrame:
    """Per calendar date: listens, distinct known users and completion percentage."""
    d = F.to_date("listened_at")
    agg = fact.groupBy(d.alias("full_date")).agg(
        F.count(F.lit(1)).alias("total_listens"), F.count_distinct("user_id").alias("unique_users"),
        F.sum("completed_count").alias("__done"))
    return agg.select("full_date", day_name(F.col("full_date")).alias("day_name"),
                      is_weekend(F.col("full_date")).alias("is_weekend"), "total_listens", "unique_users",
                      round_half_up(F.col("__done") * 100 / F.col("total_listens"), 1).alias("completion_pct"))


def write_month_sorted(fact: DataFrame, path: str) -> None:
    """Write the fact partitioned by yyyyMM of listened_at, sorted by date, genre, user and id."""
    keyed = fact.withColumn("month", F.date_format(F.to_date("listened_at"), "yyyyMM")).withColumn(
        "full_date", F.to_date("listened_at"))
    n = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The range bounds come from a sample of the fact; keeping the fact avoids computing its
    # dedup and join twice (once for the sample, once for the write).
    keyed = keyed.persist()
    (keyed.repartitionByRange(n, *FACT_ORDER).sortWithinPartitions(*FACT_ORDER).drop("full_date")
     .write.partitionBy("month").parquet(path))
    keyed.unpersist()


def rebuild_mart(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Rebuild every mart table under ``root`` as a new version and return the daily summary."""
    t = Tables(spark, base)
    version = versions.new_version()
    out = f"{root}/v={version}"
    fact = mart_fact(t)
    dates = t.listens.select(F.to_date("listened_at").alias("full_date")).unionByName(
        t.listeners.select(F.col("date_joined").alias("full_date")))
    writes = [lambda: dim_date_rows(dates).write.parquet(f"{out}/dim_date"),
              lambda: user_rows(t).write.parquet(f"{out}/dim_user"),
              lambda: track_rows(t, extra=True).write.parquet(f"{out}/dim_track"),
              lambda: genre_rows(t).write.parquet(f"{out}/dim_genre"),
              lambda: write_month_sorted(fact, f"{out}/fact_listening")]
    # The five tables are independent; their jobs run concurrently on the cluster.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(w) for w in writes]:
            f.result()
    stored = spark.read.parquet(f"{out}/fact_listening")
    daily_summary(stored).write.parquet(f"{out}/mart_daily_listens")
    versions.commit(spark, root, version)
    return spark.read.parquet(f"{out}/mart_daily_listens")


def rebuild_listening_mart(spark: SparkSession, base: str) -> DataFrame:
    return rebuild_mart(spark, base, run_dir(spark, "mart"))


REBUILD_LISTENING_MART_SQL = """
WITH f AS (SELECT DISTINCT l.listen_id, l.user_id, l.listened_at, coalesce(l.completed, true) AS completed
           FROM listens l JOIN tracks t ON l.track_id = t.track_id WHERE l.listened_at IS NOT NULL)
SELECT listened_at::DATE AS full_date, strftime(listened_at::DATE, '%A') AS day_name,
       isodow(listened_at::DATE) >= 6 AS is_weekend, count(*) AS total_listens, count(DISTINCT user_id) AS unique_users,
       round((100.0 * count(*) FILTER (WHERE completed) / count(*))::DECIMAL(18,6), 1)::DOUBLE AS completion_pct
FROM f GROUP BY 1, 2, 3
"""

TSV_COLUMNS = ["listening_id", "date_key", "user_id", "track_id", "genre_id", "listened_at", "device", "platform",
               "quality", "completed", "listen_count", "completed_count"]


def fact_tsv_lines(fact: DataFrame) -> DataFrame:
    """The fact as tab-separated lines in the mart's bulk-load encoding."""
    return fact.select(tsv_line(fact.schema, TSV_COLUMNS).alias("line"))


def export_fact(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Write the fact's lines as text files under ``path`` and return them."""
    lines = fact_tsv_lines(mart_fact(Tables(spark, base)))
    lines.write.text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def export_fact_tsv(spark: SparkSession, base: str) -> DataFrame:
    return export_fact(spark, base, run_dir(spark, "fact_tsv"))


EXPORT_FACT_TSV_SQL = """
WITH f AS (SELECT DISTINCT l.listen_id, l.user_id, l.track_id, t.genre_id, l.listened_at, l.device, l.platform,
                  coalesce(l.quality, 'normal') AS quality, coalesce(l.completed, true) AS completed
           FROM listens l JOIN tracks t ON l.track_id = t.track_id WHERE l.listened_at IS NOT NULL),
     e AS (SELECT *, replace(replace(replace(replace(device, '\\', '\\\\'), chr(9), '\\t'), chr(10), '\\n'), chr(13), '\\r') AS d,
                  replace(replace(replace(replace(platform, '\\', '\\\\'), chr(9), '\\t'), chr(10), '\\n'), chr(13), '\\r') AS p,
                  replace(replace(replace(replace(quality, '\\', '\\\\'), chr(9), '\\t'), chr(10), '\\n'), chr(13), '\\r') AS q
           FROM f)
SELECT concat_ws(chr(9), listen_id::VARCHAR, strftime(listened_at, '%Y%m%d'), coalesce(user_id::VARCHAR, '\\N'),
                 track_id::VARCHAR, coalesce(genre_id::VARCHAR, '\\N'), strftime(listened_at, '%Y-%m-%d %H:%M:%S'),
                 coalesce(d, '\\N'), coalesce(p, '\\N'), coalesce(q, '\\N'), CASE WHEN completed THEN '1' ELSE '0' END,
                 '1', CASE WHEN completed THEN '1' ELSE '0' END) AS line
FROM e
"""
