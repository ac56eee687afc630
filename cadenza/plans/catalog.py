"""Catalogue queries: tracks, albums, artists, genres, plans and listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.relational import child_counts, compare_all, compare_any, with_child_counts
from cadenza.sources.tables import Tables


def artists_with_big_album(spark: SparkSession, base: str) -> DataFrame:
    """Artists owning at least one album with more than five tracks."""
    t = Tables(spark, base)
    big = child_counts(t.tracks, "album_id", "n").where(F.col("n") > 5).select("album_id")
    owners = t.albums.join(big, "album_id", "left_semi").select("artist_id")
    return t.artists.join(owners, "artist_id", "left_semi").select("artist_id", "name")


ARTISTS_WITH_BIG_ALBUM_SQL = """
SELECT a.artist_id, a.name FROM artists a
WHERE EXISTS (SELECT 1 FROM albums al WHERE al.artist_id = a.artist_id
              AND (SELECT count(*) FROM tracks t WHERE t.album_id = al.album_id) > 5)
"""


def peer_tracks(spark: SparkSession, base: str, anchor: int = 1) -> DataFrame:
    """Other tracks with the same genre and mood as the anchor track (row-value match)."""
    t = Tables(spark, base).tracks
    # The key is unique, so the anchor is at most one row: a bounded broadcast.
    a = t.where(F.col("track_id") == anchor).select(F.col("genre_id").alias("g"), F.col("mood").alias("m"))
    return (t.join(F.broadcast(a), (t.genre_id == a.g) & (t.mood == a.m))
            .where(F.col("track_id") != anchor)
            .select("track_id", "genre_id", "mood"))


PEER_TRACKS_SQL = """
SELECT t.track_id, t.genre_id, t.mood FROM tracks t
JOIN (SELECT genre_id AS g, mood AS m FROM tracks WHERE track_id = 1) a
  ON t.genre_id = a.g AND t.mood = a.m
WHERE t.track_id <> 1
"""


def artists_above_mean_duration(spark: SparkSession, base: str) -> DataFrame:
    """Artists whose mean track duration exceeds the mean over all tracks."""
    t = Tables(spark, base)
    overall = t.tracks.select(F.avg("duration_seconds"))
    per_artist = (t.tracks.groupBy("artist_id").agg(F.avg("duration_seconds").cast("double").alias("avg_duration"))
                  .join(t.artists.select("artist_id"), "artist_id", "left_semi"))
    return per_artist.where(F.col("avg_duration") > overall.scalar())


ARTISTS_ABOVE_MEAN_DURATION_SQL = """
SELECT artist_id, avg(duration_seconds)::DOUBLE AS avg_duration FROM tracks
WHERE artist_id IN (SELECT artist_id FROM artists) GROUP BY artist_id
HAVING avg(duration_seconds) > (SELECT avg(duration_seconds) FROM tracks)
"""


def avg_price_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Mean plan price of listeners per country (exact strings, null its own group)."""
    t = Tables(spark, base)
    priced = t.plans.where(F.col("price").isNotNull()).select("plan_id", "price")
    return (t.listeners.join(priced, "plan_id").groupBy("country")
            .agg(F.count(F.lit(1)).alias("listeners"),
                 (F.sum("price").cast("double") / F.count("price")).alias("avg_price")))


AVG_PRICE_BY_COUNTRY_SQL = """
SELECT l.country, count(*) AS listeners, avg(p.price)::DOUBLE AS avg_price
FROM listeners l JOIN plans p ON l.plan_id = p.plan_id
WHERE p.price IS NOT NULL GROUP BY l.country
"""


def listeners_per_country(spark: SparkSession, base: str) -> DataFrame:
    """Listener count per exact country string; a missing country is its own row."""
    return Tables(spark, base).listeners.groupBy("country").agg(F.count(F.lit(1)).alias("listeners"))


LISTENERS_PER_COUNTRY_SQL = "SELECT country, count(*) AS listeners FROM listeners GROUP BY country"


def plan_price_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, lowest and highest price over priced plans."""
    p = Tables(spark, base).plans.where(F.col("price").isNotNull())
    return p.agg((F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"))


PLAN_PRICE_STATS_SQL = """
SELECT avg(price)::DOUBLE AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM plans WHERE price IS NOT NULL
"""


def plan_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Subscribers and exact revenue per plan; each subscriber pays the price once."""
    t = Tables(spark, base)
    subs = child_counts(t.listeners, "plan_id", "subscribers")
    return (t.plans.join(subs, "plan_id")
            .select("plan_id", "name", "subscribers",
                    (F.col("price") * F.col("subscribers").cast("decimal(20,0)")).cast("decimal(25,2)").alias("revenue")))


PLAN_REVENUE_SQL = """
SELECT p.plan_id, p.name, count(*) AS subscribers,
       (p.price * count(*))::DECIMAL(25,2) AS revenue
FROM plans p JOIN listeners l ON l.plan_id = p.plan_id
GROUP BY p.plan_id, p.name, p.price
"""


def artist_duration_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Shortest and longest track of every artist that has tracks."""
    t = Tables(spark, base)
    ext = (t.tracks.where(F.col("artist_id").isNotNull()).groupBy("artist_id")
           .agg(F.min("duration_seconds").alias("min_duration"), F.max("duration_seconds").alias("max_duration")))
    return t.artists.join(ext, "artist_id").select("artist_id", "name", "min_duration", "max_duration")


ARTIST_DURATION_EXTREMES_SQL = """
SELECT a.artist_id, a.name, min(t.duration_seconds) AS min_duration, max(t.duration_seconds) AS max_duration
FROM artists a JOIN tracks t ON t.artist_id = a.artist_id GROUP BY a.artist_id, a.name
"""


def avg_duration_by_genre(spark: SparkSession, base: str) -> DataFrame:
    """Mean duration per genre with tracks, flagging means over 200 seconds."""
    t = Tables(spark, base)
    agg = (t.tracks.where(F.col("genre_id").isNotNull()).groupBy("genre_id")
           .agg(F.count(F.lit(1)).alias("track_count"), F.avg("duration_seconds").cast("double").alias("avg_duration")))
    return (t.genres.join(agg, "genre_id")
            .select("genre_id", "name", "track_count", "avg_duration", (F.col("avg_duration") > 200).alias("over_200")))


AVG_DURATION_BY_GENRE_SQL = """
SELECT g.genre_id, g.name, count(*) AS track_count, avg(t.duration_seconds)::DOUBLE AS avg_duration,
       avg(t.duration_seconds) > 200 AS over_200
FROM genres g JOIN tracks t ON t.genre_id = g.genre_id GROUP BY g.genre_id, g.name
"""


def artists_with_two_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Artists with at least two tracks."""
    t = Tables(spark, base)
    counts = child_counts(t.tracks, "artist_id", "track_count").where(F.col("track_count") >= 2)
    return t.artists.join(counts, "artist_id").select("artist_id", "name", "track_count")


ARTISTS_WITH_TWO_TRACKS_SQL = """
SELECT a.artist_id, a.name, count(*) AS track_count FROM artists a JOIN tracks t ON t.artist_id = a.artist_id
GROUP BY a.artist_id, a.name HAVING count(*) >= 2
"""


def album_title_lists(spark: SparkSession, base: str) -> DataFrame:
    """Per album, its track titles joined by ', ' in code-point order (ties by track id)."""
    t = Tables(spark, base)
    agg = (t.tracks.where(F.col("album_id").isNotNull()).groupBy("album_id")
           .agg(F.count(F.lit(1)).alias("track_count"),
                F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("title", "track_id"))),
                                         lambda s: s["title"]), ", ").alias("titles")))
    return agg.join(t.albums.select("album_id"), "album_id", "left_semi")


ALBUM_TITLE_LISTS_SQL = """
SELECT t.album_id, count(*) AS track_count, string_agg(t.title, ', ' ORDER BY t.title, t.track_id) AS titles
FROM tracks t WHERE t.album_id IN (SELECT album_id FROM albums) GROUP BY t.album_id
"""


def track_count_grouping_sets(spark: SparkSession, base: str) -> DataFrame:
    """Track counts by artist and, separately, by album; no grand total."""
    t = Tables(spark, base).tracks
    g = t.groupingSets([["artist_id"], ["album_id"]], "artist_id", "album_id").agg(
        F.count(F.lit(1)).alias("track_count"), F.grouping("album_id").alias("__by_artist"))
    return g.select(F.when(F.col("__by_artist") == 1, "artist").otherwise("album").alias("grouping_set"),
                    "artist_id", "album_id", "track_count")


TRACK_COUNT_GROUPING_SETS_SQL = """
SELECT CASE WHEN grouping(album_id) = 1 THEN 'artist' ELSE 'album' END AS grouping_set,
       artist_id, album_id, count(*) AS track_count
FROM tracks GROUP BY GROUPING SETS ((artist_id), (album_id))
"""


def duration_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Track count and total duration by genre then artist, with subtotals and a total."""
    t = Tables(spark, base).tracks
    g = t.rollup("genre_id", "artist_id").agg(
        F.count(F.lit(1)).alias("track_count"), F.sum("duration_seconds").cast("bigint").alias("total_duration"),
        F.grouping_id().alias("__gid"))
    level = F.when(F.col("__gid") == 0, "detail").when(F.col("__gid") == 1, "genre").otherwise("total")
    return g.select(level.alias("level"), "genre_id", "artist_id", "track_count", "total_duration")


DURATION_ROLLUP_SQL = """
SELECT CASE grouping_id(genre_id, artist_id) WHEN 0 THEN 'detail' WHEN 1 THEN 'genre' ELSE 'total' END AS level,
       genre_id, artist_id, count(*) AS track_count, sum(duration_seconds)::BIGINT AS total_duration
FROM tracks GROUP BY ROLLUP (genre_id, artist_id)
"""


def album_track_share(spark: SparkSession, base: str) -> DataFrame:
    """Every track with its album's track count (null albums form one group).

    The count is aggregated first and joined back, rather than a window partitioned by album,
    so a huge album (or the null group) is split by the join's skew handling instead of being
    buffered in one task.
    """
    t = Tables(spark, base).tracks
    counts = t.groupBy("album_id").agg(F.count(F.lit(1)).alias("album_track_count"))
    counts = counts.withColumnRenamed("album_id", "__a")
    return (t.join(counts, t.album_id.eqNullSafe(counts["__a"]))
            .select("track_id", "album_id", "album_track_count"))


ALBUM_TRACK_SHARE_SQL = """
SELECT track_id, album_id, count(*) OVER (PARTITION BY album_id) AS album_track_count FROM tracks
"""


def tracks_longer_than_average(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base).tracks
    mean = t.select(F.avg("duration_seconds")).scalar()
    return t.where(F.col("duration_seconds") > mean).select("track_id", "duration_seconds")


TRACKS_LONGER_THAN_AVERAGE_SQL = """
SELECT track_id, duration_seconds FROM tracks WHERE duration_seconds > (SELECT avg(duration_seconds) FROM tracks)
"""


def tracks_per_album(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    counts = child_counts(t.tracks, "album_id", "track_count")
    return with_child_counts(t.albums.select("album_id", "title"), "album_id", [counts], ["track_count"])


TRACKS_PER_ALBUM_SQL = """
SELECT a.album_id, a.title, (SELECT count(*) FROM tracks t WHERE t.album_id = a.album_id) AS track_count FROM albums a
"""


def _genre_tracks(t: Tables, name: str) -> DataFrame:
    gids = t.genres.where(F.col("name") == name).select("genre_id")
    return t.tracks.join(gids, "genre_id", "left_semi")


def longer_than_longest_rock(spark: SparkSession, base: str) -> DataFrame:
    """Tracks longer than the longest 'Rock' track; empty when there is none."""
    t = Tables(spark, base)
    longest = _genre_tracks(t, "Rock").select(F.max("duration_seconds")).scalar()
    return t.tracks.where(F.col("duration_seconds") > longest).select("track_id", "duration_seconds")


LONGER_THAN_LONGEST_ROCK_SQL = """
SELECT track_id, duration_seconds FROM tracks WHERE duration_seconds >
  (SELECT max(t.duration_seconds) FROM tracks t JOIN genres g ON t.genre_id = g.genre_id WHERE g.name = 'Rock')
"""


def longer_than_all_pop(spark: SparkSession, base: str) -> DataFrame:
    """``duration > ALL (Pop durations)``: every track qualifies when Pop has no tracks."""
    t = Tables(spark, base)
    pop = _genre_tracks(t, "Pop")
    n = pop.select(F.count(F.lit(1))).scalar()
    n_nonnull = pop.select(F.count("duration_seconds")).scalar()
    longest = pop.select(F.max("duration_seconds")).scalar()
    keep = compare_all(F.col("duration_seconds"), n, n_nonnull, longest, ">")
    return t.tracks.where(F.coalesce(keep, F.lit(False))).select("track_id", "duration_seconds")


LONGER_THAN_ALL_POP_SQL = """
SELECT track_id, duration_seconds FROM tracks WHERE duration_seconds > ALL
  (SELECT t.duration_seconds FROM tracks t JOIN genres g ON t.genre_id = g.genre_id WHERE g.name = 'Pop')
"""


def longer_than_any_of_artist(spark: SparkSession, base: str, artist_id: int = 1) -> DataFrame:
    """``duration > ANY (durations of the artist)``; empty when the artist has no tracks."""
    t = Tables(spark, base).tracks
    shortest = t.where(F.col("artist_id") == artist_id).select(F.min("duration_seconds")).scalar()
    return t.where(compare_any(F.col("duration_seconds"), shortest, ">")).select("track_id", "duration_seconds")


LONGER_THAN_ANY_OF_ARTIST_SQL = """
SELECT track_id, duration_seconds FROM tracks WHERE duration_seconds > ANY
  (SELECT duration_seconds FROM tracks WHERE artist_id = 1)
"""


def artists_in_busy_countries(spark: SparkSession, base: str, more_than: int = 3) -> DataFrame:
    """Artists from a country (exact string) with more than three listeners."""
    t = Tables(spark, base)
    busy = child_counts(t.listeners, "country", "n").where(F.col("n") > more_than).select("country")
    return t.artists.join(busy, "country", "left_semi").select("artist_id", "country")


ARTISTS_IN_BUSY_COUNTRIES_SQL = """
SELECT artist_id, country FROM artists WHERE country IN
  (SELECT country FROM listeners WHERE country IS NOT NULL GROUP BY country HAVING count(*) > 3)
"""


def genres_above_mean_count(spark: SparkSession, base: str) -> DataFrame:
    """Genres with more tracks than the mean over genres that have tracks."""
    t = Tables(spark, base)
    counts = t.genres.join(child_counts(t.tracks, "genre_id", "track_count"), "genre_id").select(
        "genre_id", "name", "track_count")
    mean = counts.select(F.avg("track_count")).scalar()
    return counts.where(F.col("track_count") > mean)


GENRES_ABOVE_MEAN_COUNT_SQL = """
WITH c AS (SELECT g.genre_id, g.name, count(*) AS track_count FROM genres g JOIN tracks t ON t.genre_id = g.genre_id
           GROUP BY g.genre_id, g.name)
SELECT * FROM c WHERE track_count > (SELECT avg(track_count) FROM c)
"""


def genres_with_tracks(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return t.genres.join(t.tracks.select("genre_id").distinct(), "genre_id", "left_semi").select("genre_id", "name")


GENRES_WITH_TRACKS_SQL = """
SELECT genre_id, name FROM genres g WHERE EXISTS (SELECT 1 FROM tracks t WHERE t.genre_id = g.genre_id)
"""


def tracks_of_followed_artists(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    followed = t.follows.where(F.col("artist_id").isNotNull()).select("artist_id").distinct()
    return t.tracks.join(followed, "artist_id", "left_semi").select("track_id", "artist_id")


TRACKS_OF_FOLLOWED_ARTISTS_SQL = """
SELECT track_id, artist_id FROM tracks WHERE artist_id IN (SELECT artist_id FROM follows)
"""


def listener_plan_status(spark: SparkSession, base: str) -> DataFrame:
    """Every listener with its plan name and whether the plan is paid (price > 0)."""
    t = Tables(spark, base)
    p = t.plans.select("plan_id", F.col("name").alias("plan_name"), "price")
    return (t.listeners.join(p, "plan_id", "left")
            .select("user_id", "plan_name", F.coalesce(F.col("price") > 0, F.lit(False)).alias("is_paid")))


LISTENER_PLAN_STATUS_SQL = """
SELECT l.user_id, p.name AS plan_name, coalesce(p.price > 0, false) AS is_paid
FROM listeners l LEFT JOIN plans p ON l.plan_id = p.plan_id
"""


def track_duration_category(spark: SparkSession, base: str) -> DataFrame:
    d = F.col("duration_seconds")
    cat = F.when(d < 180, "short").when((d >= 180) & (d <= 300), "medium").otherwise("long")
    return Tables(spark, base).tracks.select("track_id", "duration_seconds", cat.alias("category"))


TRACK_DURATION_CATEGORY_SQL = """
SELECT track_id, duration_seconds,
       CASE WHEN duration_seconds < 180 THEN 'short' WHEN duration_seconds BETWEEN 180 AND 300 THEN 'medium'
            ELSE 'long' END AS category
FROM tracks
"""


def artist_linked_listeners(spark: SparkSession, base: str) -> DataFrame:
    """Artists with their own listener account; the inner join drops the null keys early."""
    t = Tables(spark, base)
    a = t.artists.where(F.col("user_id").isNotNull()).select("artist_id", F.col("name").alias("artist_name"), "user_id")
    return a.join(t.listeners.select("user_id", "username"), "user_id").select(
        "artist_id", "artist_name", "user_id", "username")


ARTIST_LINKED_LISTENERS_SQL = """
SELECT a.artist_id, a.name AS artist_name, a.user_id, l.username FROM artists a JOIN listeners l ON a.user_id = l.user_id
"""


def genre_plan_pairs(spark: SparkSession, base: str) -> DataFrame:
    """The promotion matrix: every genre paired with every plan.

    Both inputs are fixed-size reference tables, so the product has a fixed size too; the plan
    side is broadcast.
    """
    t = Tables(spark, base)
    g = t.genres.select("genre_id", F.col("name").alias("genre_name"))
    p = t.plans.select("plan_id", F.col("name").alias("plan_name"), "price")
    return g.crossJoin(F.broadcast(p)).select("genre_id", "genre_name", "plan_id", "plan_name", "price")


GENRE_PLAN_PAIRS_SQL = """
SELECT g.genre_id, g.name AS genre_name, p.plan_id, p.name AS plan_name, p.price FROM genres g CROSS JOIN plans p
"""


def artist_catalog_counts(spark: SparkSession, base: str) -> DataFrame:
    """Albums, tracks and followers per artist, 0 where there are none."""
    t = Tables(spark, base)
    counts = [child_counts(t.albums, "artist_id", "album_count"),
              child_counts(t.tracks, "artist_id", "track_count"),
              child_counts(t.follows, "artist_id", "follower_count")]
    return with_child_counts(t.artists.select("artist_id"), "artist_id", counts,
                             ["album_count", "track_count", "follower_count"])


ARTIST_CATALOG_COUNTS_SQL = """
SELECT a.artist_id,
  (SELECT count(*) FROM albums x WHERE x.artist_id = a.artist_id) AS album_count,
  (SELECT count(*) FROM tracks x WHERE x.artist_id = a.artist_id) AS track_count,
  (SELECT count(*) FROM follows x WHERE x.artist_id = a.artist_id) AS follower_count
FROM artists a
"""


def first_album_per_artist(spark: SparkSession, base: str) -> DataFrame:
    """Each artist's earliest album (null dates last, ties by album id).

    A min over a struct is a partial aggregate, so one prolific artist costs one row per task.
    """
    a = Tables(spark, base).albums.where(F.col("artist_id").isNotNull())
    best = a.groupBy("artist_id").agg(F.min(F.struct(
        F.col("release_date").isNull().alias("nodate"), "release_date", "album_id", "title")).alias("b"))
    return best.select("artist_id", "b.album_id", "b.title", "b.release_date")


FIRST_ALBUM_PER_ARTIST_SQL = """
SELECT artist_id, album_id, title, release_date FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY release_date ASC NULLS LAST, album_id) AS rn
  FROM albums WHERE artist_id IS NOT NULL) WHERE rn = 1
"""


def tag_contains_search(spark: SparkSession, base: str, tags: tuple[str, ...] = ("rock",)) -> DataFrame:
    """Tracks whose tags contain every given tag (exact, case-sensitive)."""
    t = Tables(spark, base).tracks
    compact = F.array_compact("tags")
    cond = F.lit(True)
    for tag in tags:
        cond = cond & F.array_contains(compact, F.lit(tag))
    return t.where(F.col("tags").isNotNull() & cond).select("track_id")


TAG_CONTAINS_SEARCH_SQL = "SELECT track_id FROM tracks WHERE list_contains(tags, 'rock')"


def favorite_genre_overlap(spark: SparkSession, base: str, genres: tuple[int, ...] = (1, 5)) -> DataFrame:
    """Listeners whose favourite genres share a non-null element with the given set."""
    lst = Tables(spark, base).listeners
    wanted = F.array(*[F.lit(g) for g in genres])
    return lst.where(F.arrays_overlap(F.array_compact("favorite_genres"), wanted)).select("user_id")


FAVORITE_GENRE_OVERLAP_SQL = """
SELECT user_id FROM listeners WHERE list_has_any(list_filter(favorite_genres, lambda x: x IS NOT NULL), [1, 5])
"""


def subscriptions_active_on(spark: SparkSession, base: str, day: str = "2024-06-15") -> DataFrame:
    from cadenza.functions.geometry import range_contains
    lst = Tables(spark, base).listeners
    return lst.where(range_contains("subscription_period", F.lit(day).cast("date"))).select("user_id")


SUBSCRIPTIONS_ACTIVE_ON_SQL = """
SELECT user_id FROM listeners WHERE subscription_period IS NOT NULL
  AND subscription_period.lo <= DATE '2024-06-15' AND DATE '2024-06-15' < subscription_period.hi
"""


def months_since_join(spark: SparkSession, base: str, as_of: str = "2025-01-01") -> DataFrame:
    """Every month start from each listener's join month up to as_of's month."""
    lst = Tables(spark, base).listeners.where(F.col("date_joined").isNotNull())
    start = F.trunc("date_joined", "month")
    stop = F.trunc(F.lit(as_of).cast("date"), "month")
    months = F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))
    return (lst.where(start <= stop)
            .select("user_id", F.posexplode(months).alias("month_index", "month_start"))
            .select("user_id", "month_start", F.col("month_index").cast("int")))


MONTHS_SINCE_JOIN_SQL = """
SELECT user_id, m::DATE AS month_start,
       ((year(m) - year(date_joined)) * 12 + month(m) - month(date_joined))::INTEGER AS month_index
FROM listeners, unnest(generate_series(date_trunc('month', date_joined)::TIMESTAMP, TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS s(m)
WHERE date_joined IS NOT NULL AND date_trunc('month', date_joined) <= DATE '2025-01-01'
"""


def listeners_from_artist_country(spark: SparkSession, base: str, artist_id: int = 1) -> DataFrame:
    """Listeners whose country is exactly that of one artist; none if the artist or its country is missing."""
    t = Tables(spark, base)
    country = t.artists.where(F.col("artist_id") == artist_id).select(F.max("country"))
    return t.listeners.where(F.col("country") == country.scalar()).select("user_id", "username", "country")


LISTENERS_FROM_ARTIST_COUNTRY_SQL = """
SELECT user_id, username, country FROM listeners WHERE country = (SELECT country FROM artists WHERE artist_id = 1)
"""
