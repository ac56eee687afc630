"""Activity queries over listens, likes, comments, follows and playlists.

``listens`` is the largest table and is skewed (one track takes about a tenth of all plays).
Counts are aggregated before any join, so a shuffle carries partial aggregates rather than
rows; where rows must be joined, adaptive execution splits oversized join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.relational import child_counts, top_k, with_child_counts
from cadenza.operators.similarity import most_similar
from cadenza.session import run_dir, shared_dir
from cadenza.sources.tables import Tables, distinct_listens


def top_listeners(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k users with the most distinct listens."""
    counts = child_counts(Tables(spark, base).listens, "user_id", "listens", distinct="listen_id")
    return top_k(counts, [F.desc("listens"), F.asc("user_id")], k)


TOP_LISTENERS_SQL = """
SELECT user_id, count(DISTINCT listen_id) AS listens FROM listens WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY listens DESC, user_id LIMIT 10
"""


def recent_top_commenters(spark: SparkSession, base: str, as_of: str = "2025-01-01 00:00:00",
                          k: int = 10) -> DataFrame:
    """The k most active commenters in the calendar month before ``as_of``."""
    c = Tables(spark, base).comments
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.expr("INTERVAL 1 MONTH")
    recent = c.where((F.col("created_at") >= start) & (F.col("created_at") < end))
    counts = child_counts(recent, "user_id", "comment_count")
    return top_k(counts, [F.desc("comment_count"), F.asc("user_id")], k)


RECENT_TOP_COMMENTERS_SQL = """
SELECT user_id, count(*) AS comment_count FROM comments
WHERE created_at >= TIMESTAMP '2024-12-01 00:00:00' AND created_at < TIMESTAMP '2025-01-01 00:00:00'
  AND user_id IS NOT NULL
GROUP BY user_id ORDER BY comment_count DESC, user_id LIMIT 10
"""


def track_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Likes, distinct listens and comments per track, 0 where there are none."""
    t = Tables(spark, base)
    counts = [child_counts(t.likes, "track_id", "like_count"),
              child_counts(t.listens, "track_id", "listen_count", distinct="listen_id"),
              child_counts(t.comments, "track_id", "comment_count")]
    return with_child_counts(t.tracks.select("track_id"), "track_id", counts,
                             ["like_count", "listen_count", "comment_count"])


TRACK_ENGAGEMENT_SQL = """
SELECT t.track_id,
  (SELECT count(*) FROM likes x WHERE x.track_id = t.track_id) AS like_count,
  (SELECT count(DISTINCT listen_id) FROM listens x WHERE x.track_id = t.track_id) AS listen_count,
  (SELECT count(*) FROM comments x WHERE x.track_id = t.track_id) AS comment_count
FROM tracks t
"""


def listener_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Playlists owned, distinct listens and listening time (full track durations) per listener."""
    t = Tables(spark, base)
    listens = distinct_listens(t.listens.where(F.col("user_id").isNotNull()), ["user_id", "track_id"])
    durations = t.tracks.select("track_id", "duration_seconds")
    per_user = (listens.join(durations, "track_id", "left").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("listen_count"),
                     F.coalesce(F.sum("duration_seconds"), F.lit(0)).cast("bigint").alias("listening_seconds")))
    playlists = child_counts(t.playlists, "user_id", "playlist_count")
    out = with_child_counts(t.listeners.select("user_id"), "user_id", [playlists, per_user],
                            ["playlist_count", "listen_count", "listening_seconds"])
    return out.select("user_id", "playlist_count", "listen_count", "listening_seconds")


LISTENER_METRICS_SQL = """
WITH l AS (SELECT DISTINCT listen_id, user_id, track_id FROM listens WHERE user_id IS NOT NULL),
     u AS (SELECT l.user_id, count(*) AS listen_count, coalesce(sum(t.duration_seconds), 0) AS secs
           FROM l LEFT JOIN tracks t ON l.track_id = t.track_id GROUP BY l.user_id),
     p AS (SELECT user_id, count(*) AS n FROM playlists GROUP BY user_id)
SELECT x.user_id, coalesce(p.n, 0) AS playlist_count, coalesce(u.listen_count, 0) AS listen_count,
       coalesce(u.secs, 0)::BIGINT AS listening_seconds
FROM listeners x LEFT JOIN p ON p.user_id = x.user_id LEFT JOIN u ON u.user_id = x.user_id
"""


def user_liked_track_lookup(spark: SparkSession, base: str) -> DataFrame:
    """For every listened (user, track) pair, whether that user liked that track."""
    t = Tables(spark, base)
    pairs = t.listens.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull()) \
        .select("user_id", "track_id").distinct()
    liked = t.likes.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull()) \
        .select("user_id", "track_id").distinct().withColumn("liked", F.lit(True))
    return (pairs.join(liked, ["user_id", "track_id"], "left")
            .select("user_id", "track_id", F.coalesce("liked", F.lit(False)).alias("liked")))


USER_LIKED_TRACK_LOOKUP_SQL = """
SELECT p.user_id, p.track_id,
       EXISTS (SELECT 1 FROM likes k WHERE k.user_id = p.user_id AND k.track_id = p.track_id) AS liked
FROM (SELECT DISTINCT user_id, track_id FROM listens WHERE user_id IS NOT NULL AND track_id IS NOT NULL) p
"""


def track_title_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every track id referenced by listens with its title (null for unknown ids)."""
    t = Tables(spark, base)
    ids = t.listens.where(F.col("track_id").isNotNull()).select("track_id").distinct()
    return ids.join(t.tracks.select("track_id", "title"), "track_id", "left")


TRACK_TITLE_LOOKUP_SQL = """
SELECT i.track_id, t.title FROM (SELECT DISTINCT track_id FROM listens WHERE track_id IS NOT NULL) i
LEFT JOIN tracks t ON t.track_id = i.track_id
"""


def likes_per_listener(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    counts = child_counts(t.likes, "user_id", "like_count")
    return t.listeners.select("user_id", "username").join(counts, "user_id")


LIKES_PER_LISTENER_SQL = """
SELECT l.user_id, l.username, count(*) AS like_count FROM listeners l JOIN likes k ON k.user_id = l.user_id
GROUP BY l.user_id, l.username
"""


def comments_after_all_likes(spark: SparkSession, base: str) -> DataFrame:
    """Comments later than every like by the same author (``created_at > ALL (...)``).

    Likes are reduced to (count, non-null count, latest) per user before the join, so the
    correlated ALL costs one aggregate and one join.
    """
    t = Tables(spark, base)
    s = (t.likes.where(F.col("user_id").isNotNull()).groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("n"), F.count("created_at").alias("n_nonnull"),
              F.max("created_at").alias("latest")))
    c = t.comments.select("comment_id", "user_id", "created_at")
    j = c.join(s, "user_id", "left")
    empty = F.col("user_id").isNull() | F.col("n").isNull()
    later = F.col("created_at").isNotNull() & (F.col("n") == F.col("n_nonnull")) & (F.col("created_at") > F.col("latest"))
    return j.where(empty | later).select("comment_id", "user_id", "created_at")


COMMENTS_AFTER_ALL_LIKES_SQL = """
SELECT c.comment_id, c.user_id, c.created_at FROM comments c
WHERE c.created_at > ALL (SELECT k.created_at FROM likes k WHERE k.user_id = c.user_id)
   OR NOT EXISTS (SELECT 1 FROM likes k WHERE k.user_id = c.user_id)
"""


def listens_with_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct listen with a known track, enriched with its title and duration.

    The hot track makes one join key enormous.  The listens side is the streamed side of the
    join, which adaptive execution splits when a partition is far larger than the median; a
    small catalogue is broadcast by the planner's size check instead.
    """
    t = Tables(spark, base)
    listens = distinct_listens(t.listens.where(F.col("track_id").isNotNull()),
                               ["user_id", "track_id", "listened_at"])
    return (listens.join(t.tracks.select("track_id", "title", "duration_seconds"), "track_id")
            .select("listen_id", "user_id", "track_id", "listened_at", "title", "duration_seconds"))


LISTENS_WITH_TRACKS_SQL = """
SELECT l.listen_id, l.user_id, l.track_id, l.listened_at, t.title, t.duration_seconds
FROM (SELECT DISTINCT listen_id, user_id, track_id, listened_at FROM listens) l JOIN tracks t ON l.track_id = t.track_id
"""


def liked_track_titles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return (t.likes.select("like_id", "user_id", "track_id")
            .join(t.listeners.select("user_id", "username"), "user_id")
            .join(t.tracks.select("track_id", "title"), "track_id")
            .select("like_id", "username", "title"))


LIKED_TRACK_TITLES_SQL = """
SELECT k.like_id, l.username, t.title FROM likes k JOIN listeners l ON k.user_id = l.user_id
JOIN tracks t ON k.track_id = t.track_id
"""


def tracks_with_comments(spark: SparkSession, base: str) -> DataFrame:
    """Full outer pairing of tracks and comments on track id.

    A left join plus the tracks without comments, not a full join: a hot track's comments can then
    be split over tasks.
    """
    t = Tables(spark, base)
    tr = t.tracks.select("track_id", "title")
    cm = t.comments.select("comment_id", F.col("track_id").alias("__ct"))
    commented = cm.join(tr, tr.track_id == cm["__ct"], "left").select("track_id", "title", "comment_id")
    silent = tr.join(cm.select("__ct").distinct(), tr.track_id == F.col("__ct"), "left_anti")
    return commented.unionByName(silent.withColumn("comment_id", F.lit(None).cast("bigint")))


TRACKS_WITH_COMMENTS_SQL = """
SELECT t.track_id, t.title, c.comment_id FROM tracks t FULL OUTER JOIN comments c ON t.track_id = c.track_id
"""


def track_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Like and distinct-listen counts for tracks that have at least one of each."""
    t = Tables(spark, base)
    likes = child_counts(t.likes, "track_id", "like_count")
    plays = child_counts(t.listens, "track_id", "listen_count", distinct="listen_id")
    return (t.tracks.select("track_id", "title").join(likes, "track_id").join(plays, "track_id")
            .select("track_id", "title", "like_count", "listen_count"))


TRACK_POPULARITY_SQL = """
WITH k AS (SELECT track_id, count(*) AS like_count FROM likes GROUP BY track_id),
     l AS (SELECT track_id, count(DISTINCT listen_id) AS listen_count FROM listens GROUP BY track_id)
SELECT t.track_id, t.title, k.like_count, l.listen_count FROM tracks t JOIN k USING (track_id) JOIN l USING (track_id)
"""


def listened_or_liked_users(spark: SparkSession, base: str) -> DataFrame:
    """Set union of listening and liking users; null counts as one value."""
    t = Tables(spark, base)
    return t.listens.select("user_id").union(t.likes.select("user_id")).distinct()


LISTENED_OR_LIKED_USERS_SQL = "SELECT user_id FROM listens UNION SELECT user_id FROM likes"


def heard_and_liked_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Set intersection of listened and liked (user, track) pairs; nulls compare equal."""
    t = Tables(spark, base)
    return t.listens.select("user_id", "track_id").intersect(t.likes.select("user_id", "track_id"))


HEARD_AND_LIKED_PAIRS_SQL = "SELECT user_id, track_id FROM listens INTERSECT SELECT user_id, track_id FROM likes"


def listeners_never_liked(spark: SparkSession, base: str) -> DataFrame:
    """Set difference: users who listened but never liked (null handled as a value)."""
    t = Tables(spark, base)
    return t.listens.select("user_id").distinct().subtract(t.likes.select("user_id").distinct())


LISTENERS_NEVER_LIKED_SQL = "SELECT user_id FROM listens EXCEPT SELECT user_id FROM likes"


def tracks_never_heard(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    heard = t.listens.where(F.col("track_id").isNotNull()).select("track_id").distinct()
    return t.tracks.select("track_id").join(heard, "track_id", "left_anti")


TRACKS_NEVER_HEARD_SQL = """
SELECT track_id FROM tracks t WHERE NOT EXISTS (SELECT 1 FROM listens l WHERE l.track_id = t.track_id)
"""


def trailing_month_listens(spark: SparkSession, base: str) -> DataFrame:
    """Listens, distinct users and listened seconds since one calendar month before the latest listen."""
    l = Tables(spark, base).listens
    latest = l.select(F.max("listened_at")).scalar()
    recent = distinct_listens(l.where(F.col("listened_at") >= latest - F.expr("INTERVAL 1 MONTH")),
                              ["user_id", "listen_duration"])
    return recent.agg(F.count(F.lit(1)).alias("listens"), F.count_distinct("user_id").alias("unique_users"),
                      F.coalesce(F.sum(F.col("listen_duration.hi") - F.col("listen_duration.lo")), F.lit(0))
                      .cast("bigint").alias("listened_seconds"))


TRAILING_MONTH_LISTENS_SQL = """
WITH r AS (SELECT DISTINCT listen_id, user_id, listen_duration FROM listens
           WHERE listened_at >= (SELECT max(listened_at) FROM listens) - INTERVAL 1 MONTH)
SELECT count(*) AS listens, count(DISTINCT user_id) AS unique_users,
       coalesce(sum(listen_duration.hi - listen_duration.lo), 0)::BIGINT AS listened_seconds FROM r
"""


def follow_if_absent(spark: SparkSession, base: str, as_of: str = "2025-01-01 00:00:00",
                     out: str | None = None) -> DataFrame:
    """New follows for the artists of liked tracks, skipping pairs already stored.

    New ids continue after the current maximum, in (user, artist) order.  The extended follows
    table is written to ``out``, by default a new folder of the shared storage, never to the source.
    """
    from cadenza.operators.changes import append_with_new_ids

    t = Tables(spark, base)
    artists = t.tracks.where(F.col("artist_id").isNotNull()).select("track_id", "artist_id")
    candidates = (t.likes.where(F.col("user_id").isNotNull()).select("user_id", "track_id")
                  .join(artists, "track_id").select("user_id", "artist_id").distinct())
    stored = t.follows.select("user_id", "artist_id")
    fresh = candidates.join(stored, ["user_id", "artist_id"], "left_anti")
    new_rows = append_with_new_ids(t.follows, fresh, "follow_id", ["user_id", "artist_id"]).select(
        "follow_id", "user_id", "artist_id", F.lit(as_of).cast("timestamp_ntz").alias("created_at"))
    out = out or run_dir(spark, "follows")
    t.follows.unionByName(new_rows).write.mode("errorifexists").parquet(out)
    return new_rows


FOLLOW_IF_ABSENT_SQL = """
WITH c AS (SELECT DISTINCT k.user_id, t.artist_id FROM likes k JOIN tracks t ON k.track_id = t.track_id
           WHERE k.user_id IS NOT NULL AND t.artist_id IS NOT NULL),
     n AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM follows f WHERE f.user_id = c.user_id AND f.artist_id = c.artist_id))
SELECT ((SELECT max(follow_id) FROM follows) + row_number() OVER (ORDER BY user_id, artist_id))::BIGINT AS follow_id,
       user_id, artist_id, TIMESTAMP '2025-01-01 00:00:00' AS created_at FROM n
"""


def deduplicate_listens(spark: SparkSession, base: str) -> DataFrame:
    """The listens feed without re-delivered copies: rows equal in every column appear once.

    ``distinct`` aggregates map-side first, so a listen delivered many times costs one row per
    task in the shuffle.
    """
    return Tables(spark, base).listens.distinct()


DEDUPLICATE_LISTENS_SQL = "SELECT DISTINCT * FROM listens"


def listener_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """How many listeners who started in a given month still listen in each later month."""
    listens = Tables(spark, base).listens.where(F.col("user_id").isNotNull() & F.col("listened_at").isNotNull())
    months = listens.select("user_id", F.trunc(F.to_date("listened_at"), "month").alias("month")).distinct()
    starts = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    after = F.months_between("month", "cohort_month").cast("int")
    active = months.join(starts, "user_id").groupBy("cohort_month", after.alias("months_after")).agg(F.count("*").alias("active_listeners"))
    sizes = starts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "cohort_size", "active_listeners", (F.col("active_listeners") / F.col("cohort_size")).alias("retention"))


LISTENER_RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', listened_at)::DATE AS m FROM listens
           WHERE user_id IS NOT NULL AND listened_at IS NOT NULL),
     f AS (SELECT user_id, min(m) AS c FROM m GROUP BY user_id),
     n AS (SELECT c, count(*) AS size FROM f GROUP BY c)
SELECT f.c AS cohort_month, datediff('month', f.c, m.m)::INTEGER AS months_after, any_value(n.size) AS cohort_size,
       count(*) AS active_listeners, count(*) / any_value(n.size)::DOUBLE AS retention
FROM m JOIN f USING (user_id) JOIN n ON n.c = f.c GROUP BY 1, 2
"""


def comment_threads(spark: SparkSession, base: str) -> DataFrame:
    """The comment that started each comment's thread, and how deep the reply lies.

    Every comment points at its parent; each round replaces the pointer by where that one points, so
    chains halve.  A round after which no more comments have reached their root leaves only circles.
    """
    shared_dir(spark)
    comments = Tables(spark, base).comments.select("comment_id", "parent_id")
    known = comments.select(F.col("comment_id").alias("parent_id"), F.lit(True).alias("known"))
    at = comments.join(known, "parent_id", "left").select(
        "comment_id", F.when(F.col("known"), F.col("parent_id")).otherwise(F.col("comment_id")).alias("up"),
        F.when(F.col("known"), 1).otherwise(0).alias("depth"), F.col("known").isNull().alias("rooted")).checkpoint()
    lost, before = at.where("not rooted").count(), None
    while lost and lost != before:
        there = at.select(F.col("comment_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("rooted").alias("ends"))
        moved = at.where("not rooted").join(there, "up").select(
            "comment_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("rooted"))
        at = at.where("rooted").unionByName(moved).checkpoint()
        before, lost = lost, at.where("not rooted").count()
    return at.select("comment_id", F.when(F.col("rooted"), F.col("up")).alias("root_id"), F.when(F.col("rooted"), F.col("depth")).alias("depth"))


COMMENT_THREADS_SQL = """
WITH RECURSIVE t AS (
  SELECT comment_id, comment_id AS root_id, 0 AS depth FROM comments
  WHERE parent_id IS NULL OR parent_id NOT IN (SELECT comment_id FROM comments)
  UNION ALL SELECT c.comment_id, t.root_id, t.depth + 1 FROM comments c JOIN t ON c.parent_id = t.comment_id)
SELECT c.comment_id, t.root_id, t.depth FROM comments c LEFT JOIN t USING (comment_id)
"""


def similar_tracks(spark: SparkSession, base: str, k: int = 10, busy_from: int = 1000) -> DataFrame:
    """For each track the k tracks most alike by the listeners who liked both."""
    likes = Tables(spark, base).likes.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull())
    path = run_dir(spark, "similar_tracks")
    likes.select(F.col("user_id").alias("user"), F.col("track_id").alias("item")).distinct().write.parquet(path)
    found = most_similar(spark.read.parquet(path), k, busy_from)
    return found.select(F.col("item").alias("track_id"), F.col("similar").alias("similar_track_id"), "position",
                        F.col("common").alias("common_listeners"), "similarity")


SIMILAR_TRACKS_SQL = """
WITH p AS (SELECT DISTINCT user_id, track_id FROM likes WHERE user_id IS NOT NULL AND track_id IS NOT NULL),
     n AS (SELECT track_id, count(*) AS liked FROM p GROUP BY track_id),
     c AS (SELECT a.track_id, b.track_id AS similar_track_id, count(*) AS common_listeners
           FROM p a JOIN p b ON a.user_id = b.user_id AND a.track_id <> b.track_id GROUP BY ALL),
     s AS (SELECT c.*, common_listeners / (n.liked + m.liked - common_listeners) AS similarity
           FROM c JOIN n ON n.track_id = c.track_id JOIN n m ON m.track_id = c.similar_track_id)
SELECT track_id, similar_track_id, row_number() OVER (PARTITION BY track_id ORDER BY similarity DESC, similar_track_id)::INTEGER AS position,
       common_listeners, similarity FROM s QUALIFY position <= 10
"""
