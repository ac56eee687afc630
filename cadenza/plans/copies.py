"""Searches through partitioned and sharded copies, each reading only the partitions that can hold a match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans.ingest import COPY_YEARS, LIKE_BUCKETS, TRACK_SHARDS, refresh_copies
from cadenza.session import run_dir
from cadenza.sources.layout import read_shards, scan_pruned, write_shards
from cadenza.sources.periods import MonthlyTable, month_of
from cadenza.sources.tables import Tables, distinct_listens


def search_copies(spark: SparkSession, root: str, *, start: str, end: str, genre: tuple[str, str], user: int,
                  tracks: list[int]) -> dict[str, DataFrame]:
    """Matches (``id``, ``partition``) by search in the copies under ``root``.

    ``year``: listens from ``start`` to ``end``, both included; ``genre``: tracks by (genre name, its partition); ``user``: one listener's
    likes; ``track``: tracks by id, from the shards that own the ids.
    """
    years = [str(y) for y in COPY_YEARS if int(start[:4]) <= y <= int(end[:4])]
    time = F.col("listened_at").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
    owned = read_shards(spark, f"{root}/tracks", "track_id", TRACK_SHARDS, min(tracks), max(tracks) + 1)
    return {
        "year": scan_pruned(spark, f"{root}/listens_by_year", "year", years).where(time)
                .select(F.col("listen_id").alias("id"), F.col("year").cast("string").alias("partition")),
        "genre": scan_pruned(spark, f"{root}/tracks_by_genre", "genre_list", [genre[1]]).where(F.col("genre_name") == genre[0])
                 .select(F.col("track_id").alias("id"), F.col("genre_list").alias("partition")),
        "user": scan_pruned(spark, f"{root}/likes_by_user", "user_bucket", [user % LIKE_BUCKETS]).where(F.col("user_id") == user)
                .select(F.col("like_id").alias("id"), F.concat(F.lit("p"), F.col("user_bucket")).alias("partition")),
        "track": owned.where(F.col("track_id").isin(tracks)).select(F.col("track_id").alias("id"), F.col("shard").alias("partition")),
    }


def search_partitioned_copies(spark: SparkSession, base: str) -> DataFrame:
    """Write the partitioned copies and the track shards, then search them."""
    t, root = Tables(spark, base), run_dir(spark, "copies")
    refresh_copies(spark, t.listens, t.tracks, t.genres, t.likes, root)
    write_shards(t.tracks, "track_id", TRACK_SHARDS, f"{root}/tracks")
    found = search_copies(spark, root, start="2024-01-01 00:00:00", end="2024-12-31 00:00:00", genre=("Rock", "rock"), user=7,
                          tracks=[2, 700, 70000])
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("search"), "id", "partition") for name, df in found.items()])


SEARCH_PARTITIONED_COPIES_SQL = """
SELECT DISTINCT 'year' AS search, listen_id AS id, '2024' AS partition FROM listens
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listened_at BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-12-31'
UNION ALL SELECT 'genre', t.track_id, 'rock' FROM tracks t JOIN genres g ON g.genre_id = t.genre_id WHERE g.name = 'Rock'
UNION ALL SELECT 'user', like_id, 'p3' FROM likes WHERE user_id = 7 AND track_id IS NOT NULL
UNION ALL SELECT 'track', track_id, CASE WHEN track_id < 50000 THEN 'shard_1' ELSE 'shard_2' END FROM tracks WHERE track_id IN (2, 700, 70000)
"""


def launch_listens(albums: DataFrame, tracks: DataFrame, listens: DataFrame, days: int = 30) -> DataFrame:
    """Listens of each album in its first ``days`` days; ``listens`` is stored by ``month``.

    The months in which some album's launch falls are found when the job runs, and only they are read.
    """
    end = F.date_add("release_date", days)
    launched = albums.where(F.col("release_date").isNotNull()).select("album_id", "release_date")
    months = launched.select(F.explode(F.sequence(F.trunc("release_date", "month"), F.date_add(end, -1), F.expr("INTERVAL 1 MONTH"))).alias("first"))
    # As many rows as there are months with a launch, so small whatever the number of albums.
    months = months.select(month_of("first").alias("month")).distinct().where("month > 0")
    near = listens.join(F.broadcast(months), "month").select("listen_id", "user_id", "track_id", "listened_at")
    of_album = tracks.where(F.col("album_id").isNotNull()).select("track_id", "album_id").join(launched, "album_id")
    at = F.to_date("listened_at")
    heard = near.join(of_album, "track_id").where((at >= F.col("release_date")) & (at < end))
    return heard.groupBy("album_id", "release_date").agg(
        F.count("*").alias("launch_listens"), F.count_distinct("user_id").alias("launch_listeners"),
        F.count_if(at == F.col("release_date")).alias("first_day_listens"))


def album_launch_listens(spark: SparkSession, base: str) -> DataFrame:
    """Store the listens by month, then measure the albums' launches."""
    t = Tables(spark, base)
    stored = MonthlyTable(spark, run_dir(spark, "listens_by_month"), "listened_at")
    stored.replace_months(distinct_listens(t.listens.where("listened_at is not null"), ["user_id", "track_id", "listened_at"]))
    listens = stored.read()
    if listens is None:
        listens = t.listens.limit(0).withColumn("month", F.lit(0))
    return launch_listens(t.albums, t.tracks, listens)


ALBUM_LAUNCH_LISTENS_SQL = """
WITH l AS (SELECT DISTINCT listen_id, user_id, track_id, listened_at FROM listens)
SELECT a.album_id, a.release_date, count(*) AS launch_listens, count(DISTINCT l.user_id) AS launch_listeners,
       count(*) FILTER (WHERE l.listened_at::DATE = a.release_date) AS first_day_listens
FROM albums a JOIN tracks t ON t.album_id = a.album_id JOIN l ON l.track_id = t.track_id
WHERE l.listened_at >= a.release_date AND l.listened_at < a.release_date + INTERVAL 30 DAY GROUP BY a.album_id, a.release_date
"""
