"""The streaming jobs.

Every job reads a stored table as a file stream, keeps its state in Spark's checkpointed
state store (or in a committed micro-batch store), and returns its final output once the
stream has consumed everything available.  Daily totals tolerate four days of lateness (the feed
promises at most three) and keep state that long and no longer.  Counter rates and sessions take
listens of any lateness, so they remember every listen id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cadenza.functions.dates import week_start
from cadenza.operators.changes import change_state, resolve_changes
from cadenza.operators.ordinal import last_before_within
from cadenza.plans.ingest import with_genre_list
from cadenza.plans.metrics import DAY_END, DAY_START, STEP
from cadenza.schema import IMAGE_COLUMNS
from cadenza.session import run_dir
from cadenza.sources.tables import Tables
from cadenza.streaming.store import BatchStore, bucket_of, event_time, run_available, stored_table_stream

LATENESS = "4 days"


def _deduped_listens(listens: DataFrame) -> DataFrame:
    """Listens with a time, each listen_id once within the lateness horizon."""
    return (listens.where(F.col("listened_at").isNotNull()).withColumn("__et", event_time("listened_at"))
            .withWatermark("__et", LATENESS).dropDuplicatesWithinWatermark(["listen_id"]))


def _upsert_batches(store: BatchStore, name: str, keys: list[str], also: Callable[[str, DataFrame | None], None] | None = None):
    """foreachBatch body: replace the rows of ``name`` whose keys the batch carries (nulls equal).

    ``also`` is called with the attempt and the table before it, once the new one is written and before it is committed.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        if store.replayed(batch, batch_id):
            return
        prev = store.latest(name)
        if prev is None:
            table = batch
        else:
            cond = None
            for k in keys:
                c = prev[k].eqNullSafe(batch[k])
                cond = c if cond is None else cond & c
            table = prev.join(batch, cond, "left_anti").unionByName(batch)
        attempt = store.begin()
        store.put(attempt, name, table)
        if also:
            also(attempt, prev)
        store.commit(batch_id, attempt)
    return merge


# Daily listen totals --------------------------------------------------------------------------

DAILY = "listen_date date, listens bigint, completed_listens bigint"


def daily_listen_counts(listens: DataFrame, root: str) -> DataFrame:
    """Daily totals from a listens stream; a day closes once listens four days younger have arrived.

    Each day's total is appended to the log ``closed`` in the batch that closes it, and again if a later batch still changes it.
    """
    spark = listens.sparkSession
    store = BatchStore(spark, f"{root}/store")

    def log_closed(attempt: str, before: DataFrame | None) -> None:
        now = spark.read.schema(DAILY).parquet(f"{root}/store/daily/attempt={attempt}")
        limit = lambda days: F.lit(days.select(F.max(F.date_sub("listen_date", 4))).first()[0]).cast("date")
        closed = now.where(F.col("listen_date") < limit(now))
        if before is not None:
            known = before.where(F.col("listen_date") < limit(before))
            closed = closed.join(known, now.columns, "left_anti")
        store.put(attempt, "closed", closed)

    counts = (_deduped_listens(listens)
              .groupBy(F.window("__et", "1 day"), F.to_date("listened_at").alias("listen_date"))
              .agg(F.count(F.lit(1)).alias("listens"),
                   F.count_if(F.coalesce("completed", F.lit(True))).alias("completed_listens"))
              .drop("window"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(_upsert_batches(store, "daily", ["listen_date"], log_closed)),
                  f"{root}/checkpoint")
    return store.latest("daily").select("listen_date", "listens", "completed_listens")


def stream_daily_listen_counts(spark: SparkSession, base: str) -> DataFrame:
    return daily_listen_counts(stored_table_stream(spark, base, "listens"), run_dir(spark, "daily_stream"))


STREAM_DAILY_LISTEN_COUNTS_SQL = """
SELECT listened_at::DATE AS listen_date, count(DISTINCT listen_id) AS listens,
       count(DISTINCT listen_id) FILTER (WHERE coalesce(completed, true)) AS completed_listens
FROM listens WHERE listened_at IS NOT NULL GROUP BY 1
"""


# Weekly new listeners -------------------------------------------------------------------------

def weekly_new_listeners(listeners: DataFrame, root: str) -> DataFrame:
    """Weekly counts of newly joined listeners from a listeners stream (join dates arrive in any order)."""
    store = BatchStore(listeners.sparkSession, f"{root}/store")
    weekly = (listeners.where(F.col("date_joined").isNotNull()).dropDuplicates(["user_id"])
              .groupBy(week_start(F.col("date_joined")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("new_listeners")))
    run_available(weekly.writeStream.outputMode("update").foreachBatch(_upsert_batches(store, "weekly", ["week_start"])),
                  f"{root}/checkpoint")
    return store.latest("weekly").select("week_start", "new_listeners")


def stream_weekly_new_listeners(spark: SparkSession, base: str) -> DataFrame:
    return weekly_new_listeners(stored_table_stream(spark, base, "listeners"), run_dir(spark, "weekly_stream"))


STREAM_WEEKLY_NEW_LISTENERS_SQL = """
SELECT (date_joined - (isodow(date_joined) - 1) * INTERVAL 1 DAY)::DATE AS week_start, count(DISTINCT user_id) AS new_listeners
FROM listeners WHERE date_joined IS NOT NULL GROUP BY 1
"""


# Counter rate ---------------------------------------------------------------------------------

def _sample_index(col: str, start: str, step: int):
    t0 = F.lit(start).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", t0, F.col(col))
    return F.ceil(micros / F.lit(step * 1_000_000)).cast("long")


def listen_counter_rate_stream(listens: DataFrame, root: str, window: int = 30) -> DataFrame:
    """The sliding 30-second listen rate per platform, every 15 seconds through the day.

    A listen counts towards the samples t with t - 30 s < listened_at <= t, which are the two
    sample times at or after it.  Counts per (platform, sample) are the state; listens outside
    the day keep only their platform (a null sample), so platforms with no listens that day
    still appear.
    """
    spark = listens.sparkSession
    store = BatchStore(spark, f"{root}/store")
    n = int((dt.datetime.fromisoformat(DAY_END) - dt.datetime.fromisoformat(DAY_START)).total_seconds() // STEP) + 1
    lags = window // STEP
    k = _sample_index("listened_at", DAY_START, STEP)
    ks = F.transform(F.sequence(F.lit(0), F.lit(lags - 1)), lambda i: k + i)
    in_day = F.filter(ks, lambda x: (x >= 0) & (x < n))
    samples = F.when(F.size(in_day) > 0, in_day).otherwise(F.array(F.lit(None).cast("long")))
    counts = (listens.where(F.col("platform").isNotNull()).dropDuplicates(["listen_id"])
              .select("platform", F.explode(samples).alias("k"))
              .groupBy("platform", "k").agg(F.count(F.lit(1)).alias("n")))
    run_available(counts.writeStream.outputMode("update").foreachBatch(_upsert_batches(store, "counts", ["platform", "k"])),
                  f"{root}/checkpoint")
    got = store.latest("counts")
    grid = got.select("platform").distinct().select(
        "platform", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("k"))
    t0 = F.lit(DAY_START).cast("timestamp_ntz")
    return (grid.join(got.where(F.col("k").isNotNull()), ["platform", "k"], "left")
            .select("platform", F.timestamp_add("SECOND", F.col("k") * STEP, t0).alias("ts"),
                    (F.coalesce("n", F.lit(0)) / F.lit(float(window))).alias("rate")))


def stream_listen_counter_rate(spark: SparkSession, base: str) -> DataFrame:
    return listen_counter_rate_stream(stored_table_stream(spark, base, "listens"), run_dir(spark, "rate_stream"))


STREAM_LISTEN_COUNTER_RATE_SQL = """
WITH l AS (SELECT DISTINCT listen_id, platform, listened_at FROM listens WHERE platform IS NOT NULL AND listened_at IS NOT NULL),
     p AS (SELECT DISTINCT platform FROM listens WHERE platform IS NOT NULL),
     t AS (SELECT unnest(generate_series(TIMESTAMP '2024-06-01 00:00:00', TIMESTAMP '2024-06-01 23:59:45', INTERVAL 15 SECOND)) AS ts)
SELECT p.platform, t.ts, (SELECT count(*) FROM l WHERE l.platform = p.platform AND l.listened_at > t.ts - INTERVAL 30 SECOND
                          AND l.listened_at <= t.ts) / 30.0 AS rate
FROM p, t
"""


# Listening sessions ---------------------------------------------------------------------------

def _gap():
    return F.expr("INTERVAL 30 MINUTES")


def merge_intervals(df: DataFrame) -> DataFrame:
    """Merge each user's overlapping [s, e) intervals, summing their listen counts."""
    w = Window.partitionBy("user_id").orderBy("s", "e")
    reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = df.withColumn("__new", F.when(reach.isNull() | (F.col("s") >= reach), 1).otherwise(0))
    groups = starts.withColumn("__g", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return groups.groupBy("user_id", "__g").agg(F.min("s").alias("session_start"), F.max("e").alias("expires_at"),
                                                F.sum("n").cast("bigint").alias("listens")).drop("__g")


SESSIONS = "user_id bigint, session_start timestamp_ntz, expires_at timestamp_ntz, listens bigint"


def listening_sessions(listens: DataFrame, root: str, buckets: int = 16) -> DataFrame:
    """Sessions of each user's listens that end after 30 idle minutes, kept up to date per batch.

    A session is stored as (start, expiry, count); a new or late listen is an interval
    [t, t + 30 min) merged with the stored sessions of its user, so late rows extend or bridge
    sessions exactly as a batch sessionisation would.  Sessions lie in ``buckets`` by user, and a batch writes only
    the buckets of its users.

    The latest listen so far is the stream's clock.  A session is appended to the log ``expired`` by the batch that
    moves the clock past its end, and again by a later batch that changes it.
    """
    spark = listens.sparkSession
    store = BatchStore(spark, f"{root}/store")
    timed = listens.where(F.col("user_id").isNotNull() & F.col("listened_at").isNotNull())
    fresh = timed.dropDuplicates(["listen_id"]).select("user_id", "listened_at")
    schema = spark.createDataFrame([], SESSIONS).schema
    count = store.buckets() or buckets

    def clock(sessions: DataFrame):
        return sessions.select(F.max(F.col("expires_at") - _gap())).first()[0]

    def merge(batch: DataFrame, batch_id: int) -> None:
        if store.replayed(batch, batch_id):
            return
        new = batch.select("user_id", F.col("listened_at").alias("s"), (F.col("listened_at") + _gap()).alias("e"),
                           F.lit(1).cast("bigint").alias("n"))
        before = store.in_buckets("sessions", schema)
        users = new.select("user_id").distinct()
        touched = list(range(count)) if not store.buckets() else [
            r.bucket for r in users.select(bucket_of("user_id", count).alias("bucket")).distinct().collect()]
        near = store.in_buckets("sessions", schema, touched)
        joined = near.join(users, "user_id", "left_semi").select(
            "user_id", F.col("session_start").alias("s"), F.col("expires_at").alias("e"), F.col("listens").alias("n"))
        attempt = store.begin()
        store.put_buckets(attempt, "sessions", near.join(users, "user_id", "left_anti").unionByName(merge_intervals(joined.unionByName(new))),
                          "user_id", count)
        written = spark.read.schema(schema).parquet(f"{root}/store/sessions/attempt={attempt}").select(*schema.names)
        rest = store.in_buckets("sessions", schema, [k for k in range(count) if k not in touched])
        was, at = clock(before), clock(written)
        now = max((t for t in (was, at) if t), default=None)
        ended = F.coalesce(F.col("expires_at") <= F.lit(was).cast("timestamp_ntz"), F.lit(False))
        newly = written.unionByName(rest).where(~ended & (F.col("expires_at") <= F.lit(now).cast("timestamp_ntz")))
        store.put(attempt, "expired", newly.unionByName(written.where(ended).join(near, schema.names, "left_anti")))
        store.commit(batch_id, attempt, touched)

    run_available(fresh.writeStream.foreachBatch(merge), f"{root}/checkpoint")
    return store.in_buckets("sessions", schema)


def listening_sessions_stream(spark: SparkSession, base: str) -> DataFrame:
    return listening_sessions(stored_table_stream(spark, base, "listens"), run_dir(spark, "sessions_stream"))


LISTENING_SESSIONS_STREAM_SQL = """
WITH l AS (SELECT DISTINCT listen_id, user_id, listened_at FROM listens WHERE user_id IS NOT NULL AND listened_at IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(listened_at) OVER w IS NULL OR listened_at - lag(listened_at) OVER w >= INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new FROM l WINDOW w AS (PARTITION BY user_id ORDER BY listened_at, listen_id)),
     s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY listened_at, listen_id) AS sid FROM g)
SELECT user_id, min(listened_at) AS session_start, max(listened_at) + INTERVAL 30 MINUTE AS expires_at, count(*) AS listens
FROM s GROUP BY user_id, sid
"""


# Replication ----------------------------------------------------------------------------------

def replicate_changes(snapshot: DataFrame, changes: DataFrame, root: str, bucket_rows: int = 100_000,
                      route: Callable[[DataFrame], DataFrame] = lambda rows: rows, within: tuple[str, ...] = ()) -> DataFrame:
    """Replicate a change stream into a target that starts as ``snapshot``.

    The streaming state holds the per-key change state (latest insert/delete, latest update,
    latest truncate).  State and target are stored in buckets of track ids; each batch merges the keys it
    changed and rewrites only their buckets (all of them after a truncate), then commits.  Buckets hold
    about ``bucket_rows`` tracks of the snapshot; a restart keeps their number.  The final target equals
    the batch application whatever the batching, arrival order or restarts.

    ``route`` may add columns to the target's rows, and the columns ``within`` partition each bucket.  A track stays in its
    bucket, so when it moves to another partition, the same write takes it out of the old one.
    """
    spark = changes.sparkSession
    store = BatchStore(spark, f"{root}/store")
    state = change_state(changes, "track_id")
    rows = snapshot.select("track_id", *IMAGE_COLUMNS)
    buckets = store.buckets() or 1 + rows.count() // bucket_rows
    every = list(range(buckets))
    if not store.done(-1):
        attempt = store.begin()
        store.put_buckets(attempt, "snapshot", rows, "track_id", buckets)
        store.put_buckets(attempt, "target", route(rows), "track_id", buckets, within)
        store.put_buckets(attempt, "state", spark.createDataFrame([], state.schema), "track_id", buckets)
        store.commit(-1, attempt, every)
    with_bucket = StructType([*rows.schema, StructField("bucket", IntegerType())])
    initial = spark.read.schema(with_bucket).parquet(f"{root}/store/snapshot/attempt={store.committed()[0][1]}")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if store.replayed(batch, batch_id):
            return
        batch = batch.persist()
        # The last truncate is kept under a null id, whose bucket every batch needs.
        ids = batch.select("track_id").unionByName(spark.range(1).select(F.lit(None).cast("bigint").alias("track_id")))
        hit = ids.groupBy(bucket_of("track_id", buckets).alias("bucket")).agg(F.count_if(F.col("track_id").isNull()).alias("nulls")).collect()
        touched = every if any(r.nulls > 1 for r in hit) else sorted(r.bucket for r in hit)
        prev = store.in_buckets("state", state.schema, touched)
        merged = prev.join(batch, prev.track_id.eqNullSafe(batch.track_id), "left_anti").unionByName(batch)
        attempt = store.begin()
        store.put_buckets(attempt, "state", merged, "track_id", buckets)
        written = spark.read.schema(state.schema).parquet(f"{root}/store/state/attempt={attempt}")
        before = initial.where(F.col("bucket").isin(touched)).drop("bucket")
        store.put_buckets(attempt, "target", route(resolve_changes(before, written, "track_id", IMAGE_COLUMNS)), "track_id", buckets, within)
        store.commit(batch_id, attempt, touched)
        batch.unpersist()

    run_available(state.writeStream.outputMode("update").foreachBatch(merge), f"{root}/checkpoint")
    return store.in_buckets("target", route(rows).schema)


def replicate_by_genre(tracks: DataFrame, genres: DataFrame, changes: DataFrame, root: str, **options) -> DataFrame:
    """Keep a copy of the tracks, partitioned by genre list, current from a change stream."""
    def route(rows: DataFrame) -> DataFrame:
        return with_genre_list(rows, genres).select("track_id", F.col("genre_list").alias("partition"), "genre_name",
                                                    *[c for c in IMAGE_COLUMNS if c != "genre_id"])

    return replicate_changes(tracks, changes, root, route=route, within=("partition",), **options)


def replicate_tracks_by_genre_stream(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return replicate_by_genre(t.tracks, t.genres, stored_table_stream(spark, base, "track_changes"), run_dir(spark, "genre_replica"))


def replicate_track_changes_stream(spark: SparkSession, base: str) -> DataFrame:
    return replicate_changes(Tables(spark, base).tracks, stored_table_stream(spark, base, "track_changes"),
                             run_dir(spark, "replica"))


# Audit of incoming changes --------------------------------------------------------------------

def change_verdicts(changes: DataFrame, like_counts: DataFrame) -> DataFrame:
    """Each change with the catalogue rules it breaks, in rule order, and whether it is accepted."""
    j = changes.join(like_counts, "track_id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("op").isin("insert", "update") & (F.col("after.duration_seconds") < 0), F.lit("negative_duration")),
        F.when((F.col("op") == "insert") & ~F.hour("changed_at").between(9, 17), F.lit("outside_hours")),
        F.when((F.col("op") == "delete") & (F.coalesce("__likes", F.lit(0)) > 10), F.lit("popular_delete"))))
    return j.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def audit_changes(changes: DataFrame, likes: DataFrame, root: str) -> DataFrame:
    """Audit every change once: verdicts, the insert log, the duration log and the delete archive."""
    spark = changes.sparkSession
    store = BatchStore(spark, f"{root}/store")
    fresh = changes.dropDuplicates(["change_seq"])

    def audit(batch: DataFrame, batch_id: int) -> None:
        if store.replayed(batch, batch_id):
            return
        batch = batch.persist()
        # Only the tracks that this batch deletes need their likes counted.
        deleted = batch.where((F.col("op") == "delete") & F.col("track_id").isNotNull()).select("track_id").distinct()
        like_counts = likes.join(deleted, "track_id", "left_semi").groupBy("track_id").agg(F.count(F.lit(1)).alias("__likes"))
        v = change_verdicts(batch, like_counts).persist()
        ok = v.where("accepted")
        attempt = store.begin()
        store.put(attempt, "verdicts", v.select("change_seq", "op", "track_id", "accepted", "reasons"))
        store.put(attempt, "insert_log", ok.where(F.col("op") == "insert").select(
            "change_seq", "track_id", F.col("after.title").alias("track_title"), F.col("changed_at").alias("created_at")))
        store.put(attempt, "duration_log", ok.where(
            (F.col("op") == "update") & ~F.col("before.duration_seconds").eqNullSafe(F.col("after.duration_seconds")))
            .select("change_seq", "track_id", F.col("before.duration_seconds").alias("old_duration"),
                    F.col("after.duration_seconds").alias("new_duration"), "changed_at"))
        store.put(attempt, "delete_archive", ok.where((F.col("op") == "delete") & F.col("before").isNotNull()).select(
            "change_seq", "track_id", F.col("before.title").alias("title"),
            F.col("before.duration_seconds").alias("duration_seconds"), F.col("before.artist_id").alias("artist_id"),
            F.col("changed_at").alias("deleted_at")))
        store.commit(batch_id, attempt)
        v.unpersist()
        batch.unpersist()

    run_available(fresh.writeStream.foreachBatch(audit), f"{root}/checkpoint")
    return store.appended("verdicts", "change_seq long, op string, track_id long, accepted boolean, reasons array<string>")


def audit_track_changes_stream(spark: SparkSession, base: str) -> DataFrame:
    return audit_changes(stored_table_stream(spark, base, "track_changes"), Tables(spark, base).likes,
                         run_dir(spark, "audit_stream"))


AUDIT_TRACK_CHANGES_STREAM_SQL = """
WITH c AS (SELECT DISTINCT * FROM track_changes),
     k AS (SELECT track_id, count(*) AS n FROM likes WHERE track_id IS NOT NULL GROUP BY track_id),
     r AS (SELECT c.change_seq, c.op, c.track_id, list_filter([
              CASE WHEN c.op IN ('insert', 'update') AND c.after.duration_seconds < 0 THEN 'negative_duration' END,
              CASE WHEN c.op = 'insert' AND hour(c.changed_at) NOT BETWEEN 9 AND 17 THEN 'outside_hours' END,
              CASE WHEN c.op = 'delete' AND coalesce(k.n, 0) > 10 THEN 'popular_delete' END], lambda x: x IS NOT NULL) AS reasons
           FROM c LEFT JOIN k ON k.track_id = c.track_id)
SELECT change_seq, op, track_id, len(reasons) = 0 AS accepted, reasons FROM r
"""


# Fan-out of new tracks to followers -------------------------------------------------------------

def notify_followers(changes: DataFrame, follows: DataFrame, root: str) -> DataFrame:
    """Deliver each inserted track to the listeners following its artist at that time.

    Writes one delivery row per (message, listener) and returns one row per message with its
    delivery count (0 when nobody follows the artist).
    """
    spark = changes.sparkSession
    store = BatchStore(spark, f"{root}/store")
    subs = follows.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull() & F.col("artist_id").isNotNull()) \
        .select(F.col("artist_id").alias("__artist"), "user_id", F.col("created_at").alias("__since"))
    messages = (changes.where(F.col("op") == "insert").dropDuplicates(["change_seq"])
                .select("change_seq", "track_id", F.col("after.artist_id").alias("artist_id"), "changed_at"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        if store.replayed(batch, batch_id):
            return
        m = batch.persist()
        sent = (m.join(subs, (m.artist_id == subs["__artist"]) & (subs["__since"] <= m.changed_at))
                .select("change_seq", "user_id").distinct())
        attempt = store.begin()
        store.put(attempt, "deliveries", sent)
        written = spark.read.parquet(f"{root}/store/deliveries/attempt={attempt}")
        per_message = written.groupBy("change_seq").agg(F.count(F.lit(1)).alias("deliveries"))
        store.put(attempt, "messages", m.join(per_message, "change_seq", "left")
                  .select("change_seq", "track_id", "artist_id", F.coalesce("deliveries", F.lit(0)).alias("deliveries")))
        store.commit(batch_id, attempt)
        m.unpersist()

    run_available(messages.writeStream.foreachBatch(deliver), f"{root}/checkpoint")
    return store.appended("messages", "change_seq long, track_id long, artist_id long, deliveries bigint")


def notify_followers_stream(spark: SparkSession, base: str) -> DataFrame:
    return notify_followers(stored_table_stream(spark, base, "track_changes"), Tables(spark, base).follows,
                            run_dir(spark, "notify_stream"))


NOTIFY_FOLLOWERS_STREAM_SQL = """
WITH m AS (SELECT DISTINCT change_seq, track_id, after.artist_id AS artist_id, changed_at FROM track_changes WHERE op = 'insert')
SELECT m.change_seq, m.track_id, m.artist_id,
       (SELECT count(DISTINCT f.user_id) FROM follows f WHERE f.artist_id = m.artist_id AND f.user_id IS NOT NULL
          AND f.created_at IS NOT NULL AND f.created_at <= m.changed_at) AS deliveries
FROM m
"""


# Expiring keys --------------------------------------------------------------------------------

def expiring_keys(writes: DataFrame, key: str, ts: str, ttl: str, root: str, lateness: str = "0 seconds") -> DataFrame:
    """Emit an expiry for every key that is not written again within ``ttl`` of its last write.

    A session window per key with the ttl as gap: it closes when the watermark passes the last
    write plus the ttl, and is emitted once, in append mode.  Keys still alive when the input
    ends stay in the state until later writes move the watermark past them.
    """
    store = BatchStore(writes.sparkSession, f"{root}/store")
    expiries = (writes.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("__et", event_time(ts))
                .withWatermark("__et", lateness)
                .groupBy(key, F.session_window("__et", ttl).alias("s"))
                .agg(F.max(ts).alias("last_write"), F.count(F.lit(1)).alias("writes"))
                # The session ends at the last write plus the ttl: that is the expiry.
                .select(key, "last_write", (F.col("last_write") + F.expr(f"INTERVAL {ttl}")).alias("expires_at"), "writes"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        if store.replayed(batch, batch_id):
            return
        attempt = store.begin()
        store.put(attempt, "expired", batch)
        store.commit(batch_id, attempt)

    run_available(expiries.writeStream.outputMode("append").foreachBatch(emit), f"{root}/checkpoint")
    return store.appended("expired", f"{key} string, last_write timestamp_ntz, expires_at timestamp_ntz, writes bigint")


def log_expired_keys(writes: DataFrame, root: str, until: str = "2025-01-01 00:00:00") -> DataFrame:
    """Log every expiry, up to ``until``, of a key that was not written again within its lifetime.

    Writes may arrive in any order, and a late one can put off or undo an expiry.  So each batch stores its
    writes and settles the keys that they touch anew, from all their writes; other keys keep their log.
    """
    spark = writes.sparkSession
    store = BatchStore(spark, f"{root}/store")
    columns = ["write_seq", "key_id", "value", "ttl_seconds", "written_at"]
    fresh = writes.where(F.col("field").isNull()).select(*columns).dropDuplicates(["write_seq"])
    due = F.timestamp_add("SECOND", F.col("ttl_seconds"), F.col("written_at"))

    def settle(batch: DataFrame, batch_id: int) -> None:
        if store.replayed(batch, batch_id):
            return
        attempt = store.begin()
        store.put(attempt, "writes", batch)
        new = spark.read.schema(batch.schema).parquet(f"{root}/store/writes/attempt={attempt}")
        touched = new.select(F.col("key_id").alias("touched")).distinct()
        same = F.col("key_id").eqNullSafe(F.col("touched"))
        known = store.appended("writes", batch.schema).join(touched, same, "left_semi").unionByName(new)
        known = last_before_within(known, ["key_id"], [-F.col("write_seq")], F.struct("written_at"), "next").withColumn("expired_at", due)
        lost = known.where((F.col("expired_at") <= F.lit(until).cast("timestamp_ntz"))
                           & (F.col("next").isNull() | (F.col("next.written_at") >= F.col("expired_at"))))
        log = lost.select("write_seq", "key_id", "value", "expired_at")
        before = store.latest("expired")
        store.put(attempt, "expired", log if before is None else before.join(touched, same, "left_anti").unionByName(log))
        store.commit(batch_id, attempt)

    run_available(fresh.writeStream.foreachBatch(settle), f"{root}/checkpoint")
    return store.latest("expired")


def log_expired_keys_stream(spark: SparkSession, base: str) -> DataFrame:
    return log_expired_keys(stored_table_stream(spark, base, "key_writes"), run_dir(spark, "expiry_stream"))


LOG_EXPIRED_KEYS_STREAM_SQL = """
WITH w AS (SELECT DISTINCT write_seq, key_id, value, written_at, written_at + to_seconds(ttl_seconds) AS due FROM key_writes WHERE field IS NULL),
     n AS (SELECT *, lead(write_seq) OVER k AS next_seq, lead(written_at) OVER k AS next_at FROM w WINDOW k AS (PARTITION BY key_id ORDER BY write_seq))
SELECT write_seq, key_id, value, due AS expired_at FROM n
WHERE due <= TIMESTAMP '2025-01-01' AND (next_seq IS NULL OR next_at >= due)
"""


# Word index of the comments -------------------------------------------------------------------

WORD_INDEX = "word string, comment_id bigint, occurrences bigint, bucket int"


def comment_word_index(comments: DataFrame, root: str, buckets: int = 16, spread: int = 4) -> DataFrame:
    """Keep (``word``, ``comment_id``, ``occurrences``) current from a stream of comments.

    The index is stored in buckets by word.  A batch adds files to the buckets of its own words and leaves all others
    as they are; ``spread`` tasks share a bucket, so a word that every comment has does not end up in one task.
    A restart keeps the number of buckets.
    """
    spark = comments.sparkSession
    store = BatchStore(spark, f"{root}/store")
    buckets = store.buckets() or buckets

    def write(attempt: str, counts: DataFrame) -> None:
        counts.write.partitionBy("bucket").parquet(f"{root}/store/index/attempt={attempt}")

    if not store.done(-1):
        attempt = store.begin()
        write(attempt, spark.createDataFrame([], WORD_INDEX))
        store.commit(-1, attempt, list(range(buckets)))

    def add(batch: DataFrame, batch_id: int) -> None:
        if store.replayed(batch, batch_id):
            return
        found = F.explode(F.regexp_extract_all("content", F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))
        words = batch.select(found.alias("word"), "comment_id").withColumn("word", F.lower("word"))
        placed = words.select("word", "comment_id", bucket_of("word", buckets).alias("bucket"), F.pmod("comment_id", F.lit(spread)).alias("part"))
        attempt = store.begin()
        write(attempt, placed.repartition("bucket", "part").groupBy("word", "comment_id", "bucket", "part")
              .agg(F.count("*").alias("occurrences")).drop("part"))
        store.commit(batch_id, attempt)

    run_available(comments.select("comment_id", "content").writeStream.foreachBatch(add), f"{root}/checkpoint")
    return store.appended("index", _index_schema()).drop("bucket")


def _index_schema() -> StructType:
    return StructType([*StructType.fromDDL(WORD_INDEX), StructField("attempt", StringType())])


def comments_with_words(spark: SparkSession, root: str, words: list[str]) -> DataFrame:
    """Ids of the comments that contain all ``words``, from the index under ``root``; only the words' buckets are read."""
    store = BatchStore(spark, f"{root}/store")
    wanted = spark.createDataFrame([(w,) for w in words], "word string").select(F.lower("word").alias("word"))
    wanted = wanted.select("word", bucket_of("word", store.buckets()).alias("bucket")).distinct().collect()
    index = store.appended("index", _index_schema()).where(F.col("bucket").isin([r.bucket for r in wanted]))
    found = index.where(F.col("word").isin([r.word for r in wanted])).groupBy("comment_id").agg(F.count("*").alias("n"))
    return found.where(F.col("n") == len(wanted)).select("comment_id")


def comment_word_index_stream(spark: SparkSession, base: str) -> DataFrame:
    return comment_word_index(stored_table_stream(spark, base, "comments"), run_dir(spark, "comment_words"))


COMMENT_WORD_INDEX_STREAM_SQL = r"""
SELECT word, comment_id, count(*) AS occurrences
FROM (SELECT lower(unnest(regexp_extract_all(content, '[\p{L}\p{M}\p{N}]+'))) AS word, comment_id FROM comments) GROUP BY ALL
"""
