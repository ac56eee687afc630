"""The surrogate-key star: type-1 dimensions, an observed-date dimension, an insert-only fact.

Fact rows are the distinct listens with a time, a known listener, a known track and a known
genre of that track.  Surrogate keys are stable: keys already stored never change, and new
natural ids are numbered after the current maximum in natural-id order (a distributed
ordinal, never a single-task numbering).  The reports read the star.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.dates import date_key, day_name, iso_weekday, is_weekend, month_name, round_half_up
from cadenza.operators.ordinal import global_ordinal
from cadenza.operators.relational import top_k
from cadenza.session import run_dir
from cadenza.sources import versions
from cadenza.sources.tables import Tables, distinct_listens


@dataclass
class Star:
    dim_user: DataFrame
    dim_track: DataFrame
    dim_genre: DataFrame
    dim_date: DataFrame
    fact: DataFrame


def dim_date_rows(dates: DataFrame) -> DataFrame:
    """Calendar attributes for a column ``full_date`` of distinct non-null dates."""
    d = F.col("full_date")
    return dates.where(d.isNotNull()).distinct().select(
        date_key(d).alias("date_key"), d.alias("full_date"), iso_weekday(d).alias("day_of_week"),
        day_name(d).alias("day_name"), F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.month(d).cast("smallint").alias("month_number"), month_name(d).alias("month_name"),
        F.quarter(d).cast("smallint").alias("quarter_number"), F.year(d).cast("smallint").alias("year_number"),
        is_weekend(d).alias("is_weekend"))


def user_rows(t: Tables) -> DataFrame:
    plans = t.plans.select("plan_id", F.col("name").alias("subscription_name"))
    return t.listeners.join(plans, "plan_id", "left").select(
        "user_id", "username", "country", "subscription_name", "date_joined")


def track_rows(t: Tables, extra: bool = False) -> DataFrame:
    artists = t.artists.select("artist_id", F.col("name").alias("artist_name"))
    albums = t.albums.select("album_id", F.col("title").alias("album_title"))
    cols = ["track_id", "title", "artist_name", "album_title", "duration_seconds"] + (["genre_id", "mood"] if extra else [])
    return t.tracks.join(artists, "artist_id", "left").join(albums, "album_id", "left").select(*cols)


def genre_rows(t: Tables) -> DataFrame:
    return t.genres.select("genre_id", F.col("name").alias("genre_name"))


def surrogate_dimension(current: DataFrame, natural: str, key: str, stored: DataFrame | None,
                        dense: bool = True) -> DataFrame:
    """Type-1 upsert keeping surrogate keys: attributes come from ``current``, keys from ``stored``.

    Stored rows whose natural id has disappeared upstream stay, so old fact rows keep their
    dimension row.  ``dense=False`` keys a star that is never stored by its natural ids.
    """
    if not dense:
        return current.select(F.col(natural).alias(key), *current.columns)
    if stored is None:
        return global_ordinal(current, [natural], name=key).select(key, *current.columns)
    keys = stored.select(natural, key)
    kept = current.join(keys, natural)
    top = stored.select(F.coalesce(F.max(key), F.lit(0))).scalar()
    fresh = global_ordinal(current.join(keys, natural, "left_anti"), [natural], name="__n")
    fresh = fresh.withColumn(key, top + F.col("__n")).drop("__n")
    gone = stored.join(current.select(natural), natural, "left_anti")
    cols = [key] + current.columns
    return kept.select(*cols).unionByName(fresh.select(*cols)).unionByName(gone.select(*cols))


def star_population(t: Tables) -> DataFrame:
    """Distinct listens with a time, a known listener, a known track and a known genre."""
    listens = distinct_listens(t.listens.where(F.col("listened_at").isNotNull()),
                               ["user_id", "track_id", "listened_at", "device", "platform", "completed", "quality"])
    genres = t.genres.select("genre_id")
    tracks = t.tracks.select("track_id", "genre_id").join(genres, "genre_id", "left_semi")
    return (listens.join(t.listeners.select("user_id"), "user_id", "left_semi")
            .join(tracks, "track_id"))


def observed_dates(t: Tables) -> DataFrame:
    """All dates on which somebody listened, also to tracks that the star leaves out."""
    return t.listens.select(F.to_date("listened_at").alias("full_date")).where("full_date is not null").distinct()


def date_dimension(listen_dates: DataFrame, t: Tables, stored: DataFrame | None) -> DataFrame:
    """Observed listen dates (column ``full_date``) and join dates, added to the stored dimension."""
    new_dates = dim_date_rows(listen_dates.unionByName(t.listeners.select(F.col("date_joined").alias("full_date"))))
    if stored is None:
        return new_dates
    return stored.unionByName(new_dates.join(stored.select("date_key"), "date_key", "left_anti"))


def build_dimensions(t: Tables, stored: Star | None = None, dense: bool = True, dates: bool = True) -> dict[str, DataFrame]:
    """The next state of the dimensions.  ``dense=False`` keys them by natural ids."""
    dims = {
        "dim_user": surrogate_dimension(user_rows(t), "user_id", "user_key", stored.dim_user if stored else None, dense),
        "dim_track": surrogate_dimension(track_rows(t), "track_id", "track_key", stored.dim_track if stored else None, dense),
        "dim_genre": surrogate_dimension(genre_rows(t), "genre_id", "genre_key", stored.dim_genre if stored else None, dense),
    }
    if dates:
        dims["dim_date"] = date_dimension(observed_dates(t), t, stored.dim_date if stored else None)
    return dims


def _fact_columns(rows: DataFrame) -> DataFrame:
    """Fact rows from listens that carry their ``user_key``, ``track_key`` and ``genre_key``."""
    completed = F.coalesce("completed", F.lit(True))
    return rows.select(F.col("listen_id").alias("listening_id"), date_key(F.to_date("listened_at")).alias("date_key"),
                       "user_key", "track_key", "genre_key", "device", "platform",
                       F.coalesce("quality", F.lit("normal")).alias("quality"), completed.alias("completed"),
                       F.lit(1).alias("listen_count"), F.when(completed, 1).otherwise(0).alias("completed_count"))


def build_fact(t: Tables, dims: dict[str, DataFrame], stored_fact: DataFrame | None = None) -> DataFrame:
    """Fact rows not yet stored, keyed through the dimensions."""
    fact = _fact_columns(star_population(t).join(dims["dim_user"].select("user_id", "user_key"), "user_id")
                         .join(dims["dim_track"].select("track_id", "track_key"), "track_id")
                         .join(dims["dim_genre"].select("genre_id", "genre_key"), "genre_id"))
    if stored_fact is not None:
        fact = fact.join(stored_fact.select("listening_id"), "listening_id", "left_anti")
    return fact


DIMENSIONS = ["dim_user", "dim_track", "dim_genre", "dim_date"]


def read_star(spark: SparkSession, root: str) -> Star | None:
    done = versions.committed(spark, root)
    if not done:
        return None
    last = done[-1]
    dims = {d: versions.read_version(spark, root, d, last) for d in DIMENSIONS}
    return Star(fact=versions.read_batches(spark, root, "fact_listening", done), **dims)


def load_star(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Load the star under ``root`` incrementally and return the whole stored fact.

    Dimensions are written as a new version; new fact rows are appended as a new batch, so
    stored fact rows are never rewritten.  A rerun over the same input adds an empty batch.
    """
    stored = read_star(spark, root)
    t = Tables(spark, base)
    dims = build_dimensions(t, stored, dates=False)
    version = versions.new_version()
    keyed = ["dim_user", "dim_track", "dim_genre"]
    # These dimensions are independent: write them concurrently, then key the fact through the
    # written copies, so the surrogate numbering runs once.
    with ThreadPoolExecutor(max_workers=len(keyed)) as pool:
        list(pool.map(lambda d: dims[d].write.parquet(f"{root}/{d}/v={version}"), keyed))
    written = {d: versions.read_version(spark, root, d, version) for d in keyed}
    batch = f"{root}/fact_listening/batch={version}"
    build_fact(t, written, stored.fact if stored else None).write.parquet(batch)
    date_dimension(observed_dates(t), t, stored.dim_date if stored else None).write.parquet(f"{root}/dim_date/v={version}")
    versions.commit(spark, root, version)
    return read_star(spark, root).fact


def load_star_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Load a fresh star in the shared work folder and return its fact."""
    return load_star(spark, base, run_dir(spark, "star"))


def lazy_star(spark: SparkSession, base: str) -> Star:
    """The star as it would be loaded from scratch, without writing it.

    Reports only join the fact to its dimensions, so any one-to-one key mapping gives the
    same result; the natural ids serve, which spares the numbering jobs and the joins that
    would key the fact.
    """
    t = Tables(spark, base)
    keys = {f"{name}_key": F.col(f"{name}_id") for name in ("user", "track", "genre")}
    return Star(fact=_fact_columns(star_population(t).withColumns(keys)), **build_dimensions(t, dense=False))


def daily_listens(fact: DataFrame, dim_date: DataFrame | None = None) -> DataFrame:
    """Per date: listens, distinct users and the completion percentage (one decimal, half up).

    Without ``dim_date`` the date's attributes are taken from its key.
    """
    agg = fact.groupBy("date_key").agg(F.sum("listen_count").cast("bigint").alias("total_listens"),
                                       F.count_distinct("user_key").alias("unique_users"),
                                       F.sum("completed_count").alias("__done"))
    if dim_date is None:
        day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
        dated = agg.withColumns({"full_date": day, "day_name": day_name(day), "is_weekend": is_weekend(day)})
    else:
        dated = agg.join(dim_date, "date_key")
    return (dated
            .select("full_date", "day_name", "is_weekend", "total_listens", "unique_users",
                    round_half_up(F.col("__done") * 100 / F.col("total_listens"), 1).alias("completion_pct")))


def daily_listens_report(spark: SparkSession, base: str) -> DataFrame:
    return daily_listens(lazy_star(spark, base).fact)


_POP = """
WITH p AS (SELECT DISTINCT l.listen_id, l.user_id, l.track_id, l.listened_at, l.device, l.platform,
                  coalesce(l.completed, true) AS completed, t.genre_id
           FROM listens l JOIN tracks t ON l.track_id = t.track_id JOIN genres g ON g.genre_id = t.genre_id
           WHERE l.listened_at IS NOT NULL AND l.user_id IN (SELECT user_id FROM listeners))
"""

DAILY_LISTENS_REPORT_SQL = _POP + """
SELECT listened_at::DATE AS full_date, strftime(listened_at::DATE, '%A') AS day_name,
       isodow(listened_at::DATE) >= 6 AS is_weekend, count(*) AS total_listens, count(DISTINCT user_id) AS unique_users,
       round((100.0 * count(*) FILTER (WHERE completed) / count(*))::DECIMAL(18,6), 1)::DOUBLE AS completion_pct
FROM p GROUP BY 1, 2, 3
"""


def top_tracks(fact: DataFrame, dim_track: DataFrame, dim_genre: DataFrame, k: int = 10) -> DataFrame:
    """The k most listened (title, artist name, genre name) groups."""
    per_key = fact.groupBy("track_key", "genre_key").agg(F.sum("listen_count").alias("__n"))
    named = (per_key.join(dim_track.select("track_key", "title", "artist_name"), "track_key")
             .join(dim_genre.select("genre_key", "genre_name"), "genre_key"))
    groups = named.groupBy("title", "artist_name", "genre_name").agg(F.sum("__n").cast("bigint").alias("listens"))
    return top_k(groups, [F.desc("listens"), F.asc("title"), F.asc("artist_name"), F.asc("genre_name")], k)


def top_tracks_report(spark: SparkSession, base: str) -> DataFrame:
    s = lazy_star(spark, base)
    return top_tracks(s.fact, s.dim_track, s.dim_genre)


TOP_TRACKS_REPORT_SQL = _POP + """
SELECT t.title, a.name AS artist_name, g.name AS genre_name, count(*) AS listens
FROM p JOIN tracks t ON p.track_id = t.track_id LEFT JOIN artists a ON a.artist_id = t.artist_id
JOIN genres g ON g.genre_id = t.genre_id
GROUP BY 1, 2, 3 ORDER BY listens DESC, 1, 2, 3 LIMIT 10
"""


def genre_listens(fact: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Listens and distinct listeners per exact genre name."""
    return (fact.join(dim_genre.select("genre_key", "genre_name"), "genre_key").groupBy("genre_name")
            .agg(F.sum("listen_count").cast("bigint").alias("listens"),
                 F.count_distinct("user_key").alias("unique_listeners")))


def genre_listens_report(spark: SparkSession, base: str) -> DataFrame:
    s = lazy_star(spark, base)
    return genre_listens(s.fact, s.dim_genre)


GENRE_LISTENS_REPORT_SQL = _POP + """
SELECT g.name AS genre_name, count(*) AS listens, count(DISTINCT p.user_id) AS unique_listeners
FROM p JOIN genres g ON g.genre_id = p.genre_id GROUP BY 1
"""


def activity_by_segment(fact: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Per (country, plan name): active users, listens, listens per user and completion rate."""
    j = fact.join(dim_user.select("user_key", "country", "subscription_name"), "user_key")
    agg = j.groupBy("country", "subscription_name").agg(
        F.count_distinct("user_key").alias("users"), F.sum("listen_count").cast("bigint").alias("total_listens"),
        F.sum("completed_count").alias("__done"))
    return agg.select("country", "subscription_name", "users", "total_listens",
                      round_half_up(F.col("total_listens") / F.col("users"), 1).alias("avg_listens_per_user"),
                      round_half_up(F.col("__done") * 100 / F.col("total_listens"), 1).alias("completion_pct"))


def segment_activity_report(spark: SparkSession, base: str) -> DataFrame:
    s = lazy_star(spark, base)
    return activity_by_segment(s.fact, s.dim_user)


SEGMENT_ACTIVITY_REPORT_SQL = _POP + """
SELECT u.country, pl.name AS subscription_name, count(DISTINCT p.user_id) AS users, count(*) AS total_listens,
       round((count(*) / count(DISTINCT p.user_id))::DECIMAL(18,6), 1)::DOUBLE AS avg_listens_per_user,
       round((100.0 * count(*) FILTER (WHERE completed) / count(*))::DECIMAL(18,6), 1)::DOUBLE AS completion_pct
FROM p JOIN listeners u ON u.user_id = p.user_id LEFT JOIN plans pl ON pl.plan_id = u.plan_id GROUP BY 1, 2
"""


def device_platform_listens(fact: DataFrame) -> DataFrame:
    """Listens per raw (device, platform); nulls shown as 'unknown' but grouped apart from it."""
    g = fact.groupBy("device", "platform").agg(F.sum("listen_count").cast("bigint").alias("listens"))
    return g.select(F.coalesce("device", F.lit("unknown")).alias("device"),
                    F.coalesce("platform", F.lit("unknown")).alias("platform"), "listens")


def device_platform_report(spark: SparkSession, base: str) -> DataFrame:
    return device_platform_listens(lazy_star(spark, base).fact)


DEVICE_PLATFORM_REPORT_SQL = _POP + """
SELECT coalesce(device, 'unknown') AS device, coalesce(platform, 'unknown') AS platform, listens FROM
  (SELECT device, platform, count(*) AS listens FROM p GROUP BY device, platform)
"""
