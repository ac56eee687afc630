"""Window-style queries: running counters, positions, ranks, neighbours and moving frames.

None of them uses a window without a partition, or a window partitioned by a key that may
be hot, over the raw rows: positions come from the bucketed ordinals in
``cadenza.operators.ordinal``, per-group totals are aggregated and joined back, and moving
frames are differences of running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.ordinal import global_ordinal, ordinal_within, running_sums_within
from cadenza.operators.relational import child_counts, with_child_counts
from cadenza.sources.tables import Tables, distinct_listens, valid_listens

DAY_MICROS = 86_400_000_000


def _micros(col: str):
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")


def running_listen_count(spark: SparkSession, base: str) -> DataFrame:
    """Each listen's 1-based position in its user's (listened_at, listen_id) order."""
    listens = valid_listens(Tables(spark, base).listens, ["user_id", "listened_at"])
    out = ordinal_within(listens, ["user_id"], ["listened_at", "listen_id"], name="running_count")
    return out.select("listen_id", "user_id", "listened_at", F.col("running_count").cast("bigint"))


RUNNING_LISTEN_COUNT_SQL = """
SELECT listen_id, user_id, listened_at,
       row_number() OVER (PARTITION BY user_id ORDER BY listened_at, listen_id)::BIGINT AS running_count
FROM (SELECT DISTINCT listen_id, user_id, listened_at FROM listens WHERE user_id IS NOT NULL AND listened_at IS NOT NULL)
"""


def track_order_in_album(spark: SparkSession, base: str) -> DataFrame:
    """Number each album's tracks from shortest to longest (ties by track id)."""
    t = Tables(spark, base).tracks.where(F.col("album_id").isNotNull()).select("track_id", "album_id", "duration_seconds")
    out = ordinal_within(t, ["album_id"], ["duration_seconds", "track_id"], name="position")
    return out.select("track_id", "album_id", F.col("position").cast("int"))


TRACK_ORDER_IN_ALBUM_SQL = """
SELECT track_id, album_id, row_number() OVER (PARTITION BY album_id ORDER BY duration_seconds, track_id)::INTEGER AS position
FROM tracks WHERE album_id IS NOT NULL
"""


def oldest_listens_queue(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Per user, the n oldest listens (a FIFO pop) and how many remain queued."""
    listens = valid_listens(Tables(spark, base).listens, ["user_id", "listened_at"])
    pos = ordinal_within(listens, ["user_id"], ["listened_at", "listen_id"], name="position")
    head = F.when(F.col("position") <= n, F.struct("position", "listen_id"))
    agg = pos.groupBy("user_id").agg(F.count(F.lit(1)).alias("__n"), F.collect_list(head).alias("__head"))
    return agg.select("user_id", F.transform(F.array_sort("__head"), lambda s: s["listen_id"]).alias("popped"),
                      F.greatest(F.col("__n") - n, F.lit(0)).cast("bigint").alias("backlog"))


OLDEST_LISTENS_QUEUE_SQL = """
WITH p AS (SELECT listen_id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY listened_at, listen_id) AS pos
           FROM (SELECT DISTINCT listen_id, user_id, listened_at FROM listens WHERE user_id IS NOT NULL AND listened_at IS NOT NULL))
SELECT user_id, list(listen_id ORDER BY pos) FILTER (WHERE pos <= 3) AS popped,
       greatest(count(*) - 3, 0)::BIGINT AS backlog FROM p GROUP BY user_id
"""


def track_duration_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """All tracks in one (duration, track_id) order with row number, dense rank, neighbours and a 2-row sum.

    The row number is a distributed global ordinal; the previous and next rows are equi-joins
    on the row number (unique keys, so the shuffle is even); the dense rank numbers the
    distinct durations the same way and joins back.
    """
    t = Tables(spark, base).tracks.select("track_id", "duration_seconds")
    ranked = global_ordinal(t, ["duration_seconds", "track_id"], name="row_num")
    prev = ranked.select((F.col("row_num") + 1).alias("row_num"), F.col("duration_seconds").alias("__prev"))
    nxt = ranked.select((F.col("row_num") - 1).alias("row_num"), F.col("track_id").alias("next_track_id"))
    values = global_ordinal(t.select("duration_seconds").distinct(), ["duration_seconds"], name="dense_rank")
    out = (ranked.join(prev, "row_num", "left").join(nxt, "row_num", "left")
           .join(values, ranked.duration_seconds.eqNullSafe(values.duration_seconds), "left")
           .drop(values.duration_seconds))
    return out.select(
        "track_id", "duration_seconds", "row_num", F.col("dense_rank").cast("bigint"),
        (F.col("duration_seconds") - F.col("__prev")).cast("int").alias("delta_prev"),
        "next_track_id",
        (F.col("duration_seconds") + F.coalesce(F.col("__prev"), F.lit(0))).cast("bigint").alias("moving_sum_2"))


TRACK_DURATION_NEIGHBORS_SQL = """
SELECT track_id, duration_seconds,
  row_number() OVER w::BIGINT AS row_num,
  dense_rank() OVER (ORDER BY duration_seconds)::BIGINT AS dense_rank,
  (duration_seconds - lag(duration_seconds) OVER w)::INTEGER AS delta_prev,
  lead(track_id) OVER w AS next_track_id,
  sum(duration_seconds) OVER (w ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)::BIGINT AS moving_sum_2
FROM tracks WINDOW w AS (ORDER BY duration_seconds, track_id)
"""


def rank_tracks_by_likes(spark: SparkSession, base: str) -> DataFrame:
    """Rank tracks by like count with gaps: 1 + the number of tracks with more likes.

    The ranking runs over the distinct like counts.  Distinct counts c1 < c2 < ... need at
    least 0 + 1 + ... likes, so there are at most about sqrt(2 x likes) of them: the
    single-task window over them stays small while the per-track rows never leave their tasks.
    """
    t = Tables(spark, base)
    counts = with_child_counts(t.tracks.select("track_id"), "track_id",
                               [child_counts(t.likes, "track_id", "like_count")], ["like_count"])
    per_value = counts.groupBy("like_count").agg(F.count(F.lit(1)).alias("__tracks"))
    above = Window.orderBy(F.desc("like_count")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select("like_count", (F.coalesce(F.sum("__tracks").over(above), F.lit(0)) + 1)
                             .cast("bigint").alias("like_rank"))
    return counts.join(ranks, "like_count").select("track_id", "like_count", "like_rank")


RANK_TRACKS_BY_LIKES_SQL = """
WITH c AS (SELECT t.track_id, (SELECT count(*) FROM likes k WHERE k.track_id = t.track_id) AS like_count FROM tracks t)
SELECT track_id, like_count, rank() OVER (ORDER BY like_count DESC)::BIGINT AS like_rank FROM c
"""


def latest_listen_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Every listen with its user's latest listen time (aggregate, then join back)."""
    listens = valid_listens(Tables(spark, base).listens, ["user_id", "listened_at"])
    latest = listens.groupBy("user_id").agg(F.max("listened_at").alias("latest_listened_at"))
    return listens.join(latest, "user_id").select("listen_id", "user_id", "listened_at", "latest_listened_at")


LATEST_LISTEN_PER_USER_SQL = """
SELECT listen_id, user_id, listened_at, max(listened_at) OVER (PARTITION BY user_id) AS latest_listened_at
FROM (SELECT DISTINCT listen_id, user_id, listened_at FROM listens WHERE user_id IS NOT NULL AND listened_at IS NOT NULL)
"""


def daily_listens_trailing_week(spark: SparkSession, base: str) -> DataFrame:
    """Daily listen counts with the sum over that day and the seven before it.

    After the daily aggregate there is one row per calendar day, so the range frame runs over
    a table bounded by the calendar, not by the data.
    """
    l = Tables(spark, base).listens.where(F.col("listened_at").isNotNull())
    daily = (l.groupBy(F.to_date("listened_at").alias("listen_date"))
             .agg(F.count_distinct("listen_id").alias("daily_listens")))
    frame = Window.orderBy(F.unix_date("listen_date")).rangeBetween(-7, 0)
    return daily.select("listen_date", "daily_listens",
                        F.sum("daily_listens").over(frame).cast("bigint").alias("trailing_8_days"))


DAILY_LISTENS_TRAILING_WEEK_SQL = """
WITH d AS (SELECT listened_at::DATE AS listen_date, count(DISTINCT listen_id) AS daily_listens FROM listens
           WHERE listened_at IS NOT NULL GROUP BY 1)
SELECT listen_date, daily_listens,
       sum(daily_listens) OVER (ORDER BY listen_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS trailing_8_days
FROM d
"""


def centered_listen_duration_avg(spark: SparkSession, base: str) -> DataFrame:
    """For every listen, the mean track duration of its user's listens within one day either side.

    A moving frame over a window partitioned by user would put a heavy user's listens in one
    task.  Instead, a frame's sum and count are differences of the user's running totals: the
    totals of every listen up to ``t + 24h`` minus those of every listen before ``t - 24h``.
    Each listen adds two probe rows at those instants, with no weight, ordered just before
    (lower bound) or just after (upper bound) the listens of the same instant, and the running
    totals are computed by the bucketed scan of ``running_sums_within``, which splits a hot
    user across tasks.
    """
    t = Tables(spark, base)
    listens = valid_listens(t.listens, ["user_id", "track_id", "listened_at"])
    rows = (listens.join(t.tracks.select("track_id", "duration_seconds"), "track_id")
            .select("listen_id", "user_id", "duration_seconds", _micros("listened_at").alias("__us")))
    # kind orders the rows of one instant: lower probes (0), listens (1), upper probes (2).
    def event(at, kind: int, weight, duration):
        return F.struct(at.alias("at"), F.lit(kind).alias("kind"), weight.alias("n"),
                        duration.cast("int").alias("d"))
    us = F.col("__us")
    events = (rows.select("listen_id", "user_id", F.explode(F.array(
                  event(us - DAY_MICROS, 0, F.lit(0), F.lit(None)),
                  event(us, 1, F.col("duration_seconds").isNotNull().cast("int"), F.col("duration_seconds")),
                  event(us + DAY_MICROS, 2, F.lit(0), F.lit(None)))).alias("__e"))
              .select("listen_id", "user_id", F.col("__e.at").alias("__at"), F.col("__e.kind").alias("__kind"),
                      F.col("__e.n").alias("__n"), F.col("__e.d").alias("__d")))
    totals = running_sums_within(events, ["user_id"], ["__at", "__kind", "listen_id"],
                                 {"__cnt": F.col("__n"), "__sum": F.col("__d")})
    sign = F.when(F.col("__kind") == 2, F.lit(1)).otherwise(F.lit(-1))
    frames = (totals.where(F.col("__kind") != 1)
              .groupBy("listen_id", "user_id")
              .agg(F.sum(sign * F.col("__cnt")).alias("__cnt"), F.sum(sign * F.col("__sum")).alias("__sum")))
    # A frame whose durations are all unknown has no mean.
    mean = F.when(F.col("__cnt") > 0, F.col("__sum").cast("double") / F.col("__cnt"))
    return frames.select("listen_id", "user_id", mean.alias("avg_duration"))


CENTERED_LISTEN_DURATION_AVG_SQL = """
WITH l AS (SELECT DISTINCT x.listen_id, x.user_id, x.listened_at, t.duration_seconds
           FROM listens x JOIN tracks t ON x.track_id = t.track_id
           WHERE x.user_id IS NOT NULL AND x.listened_at IS NOT NULL)
SELECT listen_id, user_id, avg(duration_seconds) OVER (PARTITION BY user_id ORDER BY listened_at
       RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 24 HOURS FOLLOWING)::DOUBLE AS avg_duration FROM l
"""
