"""Streaming jobs stopped half-way and restarted on the same checkpoint end equal to the batch result."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadenza.plans import changefeed
from cadenza.plans.ingest import with_genre_list
from cadenza.schema import TABLES
from cadenza.streaming import jobs
from cadenza.streaming.store import table_stream
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir

CHUNKS = 6
TRACK_IMAGE = "title string, duration_seconds int, album_id long, artist_id long, genre_id long, mood string, play_count int"


def chunk(table: str, base: str, out: str) -> list[str]:
    """Split a stored table, in stored order, into consecutive chunk files."""
    t = pq.read_table(os.path.join(base, f"{table}.parquet"))
    size = -(-t.num_rows // CHUNKS)
    paths = []
    os.makedirs(out, exist_ok=True)
    for i in range(CHUNKS):
        p = os.path.join(out, f"chunk-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), p)
        paths.append(p)
    return paths


def two_runs(spark, table, scratch, run):
    """Feed the first half of the chunks, run, then the rest, and run again on the same root."""
    staged = os.path.join(scratch, "staged")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    paths = chunk(table, data_dir("sf0.01"), staged)
    for p in paths[: CHUNKS // 2]:
        shutil.copy(p, source)
    first = run(table_stream(spark, source, "*.parquet", TABLES[table], max_files=1))
    assert first.count() > 0
    for p in paths[CHUNKS // 2:]:
        shutil.copy(p, source)
    return run(table_stream(spark, source, "*.parquet", TABLES[table], max_files=1))


@pytest.mark.parametrize("job", ["daily_listen_counts", "listening_sessions", "listen_counter_rate_stream"])
def test_listen_streams_restart(spark, scratch, job):
    root = os.path.join(scratch, "job")
    final = two_runs(spark, "listens", scratch, lambda s: getattr(jobs, job)(s, root))
    sql = {"daily_listen_counts": jobs.STREAM_DAILY_LISTEN_COUNTS_SQL,
           "listening_sessions": jobs.LISTENING_SESSIONS_STREAM_SQL,
           "listen_counter_rate_stream": jobs.STREAM_LISTEN_COUNTER_RATE_SQL}[job]
    assert_same_rows(rows_of_spark(final), rows_of_duck(duck(data_dir("sf0.01")), sql))


@pytest.mark.parametrize("job,table", [("replicate_track_changes_stream", "track_changes"), ("audit_track_changes_stream", "track_changes"),
                                       ("stream_daily_listen_counts", "listens")])
def test_streams_read_tables_of_several_files(spark, scratch, job, table):
    """A table stored as a folder of part files gives the same result as one stored as a single file."""
    base = data_dir("sf0.001")
    for name in {table, "tracks", "likes"}:
        spark.read.parquet(os.path.join(base, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    want, got = (getattr(jobs, job)(spark, folder) for folder in (base, scratch))
    assert got.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_replication_restart(spark, scratch):
    base = data_dir("sf0.01")
    tracks = spark.read.parquet(os.path.join(base, "tracks.parquet"))
    root = os.path.join(scratch, "job")
    final = two_runs(spark, "track_changes", scratch, lambda s: jobs.replicate_changes(tracks, s, root, bucket_rows=300))
    want = changefeed.apply_track_changes(spark, base)
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0


def test_replica_rewrites_only_changed_buckets(spark, scratch):
    """Made-up changes in three files: one update, a truncate, and an insert after it."""
    image = lambda title: (title, 60, None, None, None, None, 0)
    tracks = spark.createDataFrame([(k, *image(f"t{k}")) for k in range(500)], f"track_id long, {TRACK_IMAGE}")
    schema = f"change_seq long, op string, track_id long, before struct<{TRACK_IMAGE}>, after struct<{TRACK_IMAGE}>, changed_at timestamp_ntz"
    changes = [(1, "update", 7, image("t7"), image("new"), None), (2, "truncate", None, None, None, None), (3, "insert", 900, None, image("late"), None)]
    sizes, buckets = [], []
    for k, change in enumerate(changes):
        spark.createDataFrame([change], schema).coalesce(1).write.parquet(os.path.join(scratch, "feed", f"w{k}"))
        feed = spark.readStream.schema(TABLES["track_changes"]).option("recursiveFileLookup", "true").parquet(os.path.join(scratch, "feed"))
        target = jobs.replicate_changes(tracks, feed, os.path.join(scratch, "job"), bucket_rows=20)
        sizes.append((target.count(), target.where("title in ('new', 'late')").count()))
        log = spark.read.parquet(os.path.join(scratch, "job", "store", "_commits"))
        buckets.append(len(log.orderBy("batch_id").collect()[-1].changed))
    assert sizes == [(500, 1), (0, 0), (1, 1)]
    assert buckets[0] <= 2 and buckets[1] == 26 and buckets[2] <= 2


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tracks_replicated_by_genre(spark, scratch):
    base = data_dir("sf0.01")
    tracks, genres = (spark.read.parquet(os.path.join(base, f"{name}.parquet")) for name in ("tracks", "genres"))
    root = os.path.join(scratch, "job")
    final = two_runs(spark, "track_changes", scratch, lambda s: jobs.replicate_by_genre(tracks, genres, s, root, bucket_rows=300))
    want = with_genre_list(changefeed.apply_track_changes(spark, base), genres).withColumnRenamed("genre_list", "partition")
    assert final.count() > 0 and same_rows(final, want.select(*final.columns))
    assert "PartitionFilters: [" in final.where("partition = 'rock'")._jdf.queryExecution().executedPlan().toString()


def test_a_track_that_changes_genre_leaves_its_old_partition(spark, scratch):
    """Made-up changes in two files: a track moves from rock to jazz and, after a restart, to an unknown genre."""
    image = lambda genre: ("t", 60, None, None, genre, None, 0)
    tracks = spark.createDataFrame([(k, *image(1)) for k in range(9)], f"track_id long, {TRACK_IMAGE}")
    genres = spark.createDataFrame([(1, "Rock"), (2, "Jazz")], "genre_id long, name string")
    schema = f"change_seq long, op string, track_id long, before struct<{TRACK_IMAGE}>, after struct<{TRACK_IMAGE}>, changed_at timestamp_ntz"
    places = []
    for k, genre in enumerate((2, 77)):
        spark.createDataFrame([(k, "update", 5, image(1), image(genre), None)], schema).coalesce(1).write.parquet(os.path.join(scratch, "feed", f"w{k}"))
        feed = spark.readStream.schema(TABLES["track_changes"]).option("recursiveFileLookup", "true").parquet(os.path.join(scratch, "feed"))
        copy = jobs.replicate_by_genre(tracks, genres, feed, os.path.join(scratch, "job"), bucket_rows=4)
        places.append((copy.count(), [tuple(r) for r in copy.where("track_id = 5").select("partition", "genre_name").collect()]))
    assert places == [(9, [("jazz", "Jazz")]), (9, [("other", "Other")])]


def test_sessions_are_logged_when_they_expire_and_when_they_change(spark, scratch):
    """Made-up listens, one file each; the stream is started anew for every file."""
    import datetime as dt
    day = dt.datetime(2024, 6, 1)
    at = lambda minute: day + dt.timedelta(minutes=minute)
    source, root = os.path.join(scratch, "listens"), os.path.join(scratch, "sessions")
    logs = []
    # User 1 listens twice, user 2 moves time on, a late listen joins user 1's session, and time goes on.
    for k, (user, minute) in enumerate([(1, 0), (1, 20), (2, 60), (1, 45), (3, 95)]):
        row = (k, user, 1, at(minute)) + (None,) * 8
        spark.createDataFrame([row], TABLES["listens"]).coalesce(1).write.parquet(os.path.join(source, f"w{k}"))
        stream = spark.readStream.schema(TABLES["listens"]).option("recursiveFileLookup", "true").parquet(source)
        jobs.listening_sessions(stream, root)
        log = jobs.BatchStore(spark, f"{root}/store").appended("expired", jobs.SESSIONS)
        logs.append(sorted((r.user_id, r.session_start, r.expires_at, r.listens) for r in log.collect()))
    first, longer, second = (1, at(0), at(50), 2), (1, at(0), at(75), 3), (2, at(60), at(90), 1)
    assert logs == [[], [], [first], [first], sorted([first, longer, second])]


def test_each_day_is_logged_when_it_closes(spark, scratch):
    root = os.path.join(scratch, "job")
    final = two_runs(spark, "listens", scratch, lambda s: jobs.daily_listen_counts(s, root))
    closed = jobs.BatchStore(spark, f"{root}/store").appended("closed", jobs.DAILY)
    last = final.selectExpr("max(listen_date)").first()[0]
    assert final.where(F.date_add("listen_date", 4) < F.lit(last)).exceptAll(closed).count() == 0
    # Files may be read out of order, which changes closed days; nothing is logged twice without a change.
    assert closed.count() == closed.distinct().count() > 700 and closed.where(F.date_add("listen_date", 4) >= F.lit(last)).isEmpty()


def test_expiry_log_restart(spark, scratch):
    final = two_runs(spark, "key_writes", scratch, lambda s: jobs.log_expired_keys(s, os.path.join(scratch, "job")))
    assert_same_rows(rows_of_spark(final), rows_of_duck(duck(data_dir("sf0.01")), jobs.LOG_EXPIRED_KEYS_STREAM_SQL))


def test_audit_and_fanout_restart(spark, scratch):
    base = data_dir("sf0.01")
    likes = spark.read.parquet(os.path.join(base, "likes.parquet"))
    root = os.path.join(scratch, "audit")
    final = two_runs(spark, "track_changes", os.path.join(scratch, "a"), lambda s: jobs.audit_changes(s, likes, root))
    assert_same_rows(rows_of_spark(final), rows_of_duck(duck(base), jobs.AUDIT_TRACK_CHANGES_STREAM_SQL))
    follows = spark.read.parquet(os.path.join(base, "follows.parquet"))
    root = os.path.join(scratch, "notify")
    final = two_runs(spark, "track_changes", os.path.join(scratch, "n"), lambda s: jobs.notify_followers(s, follows, root))
    assert_same_rows(rows_of_spark(final), rows_of_duck(duck(base), jobs.NOTIFY_FOLLOWERS_STREAM_SQL))
    # Deliveries are written once per (message, listener) across the restart.
    deliveries = jobs.BatchStore(spark, f"{root}/store").appended("deliveries", "change_seq long, user_id long")
    assert deliveries.count() == deliveries.distinct().count() == sum(r.deliveries for r in final.collect())


def test_expiring_keys(spark, scratch):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    source = os.path.join(scratch, "writes")
    schema = "key string, ts timestamp_ntz"
    # Made-up key writes: a is refreshed once, b never; c arrives much later and moves time on.
    spark.createDataFrame([("a", t0), ("a", t0 + dt.timedelta(seconds=3)), ("b", t0)], schema).coalesce(1) \
        .write.parquet(os.path.join(source, "w1"))
    spark.createDataFrame([("c", t0 + dt.timedelta(seconds=100))], schema).coalesce(1).write.parquet(os.path.join(source, "w2"))
    from pyspark.sql import types as T
    st = T.StructType([T.StructField("key", T.StringType()), T.StructField("ts", T.TimestampNTZType())])
    stream = spark.readStream.schema(st).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(source)
    out = {r.key: (r.expires_at, r.writes) for r in jobs.expiring_keys(stream, "key", "ts", "5 seconds", os.path.join(scratch, "job")).collect()}
    assert out == {"a": (t0 + dt.timedelta(seconds=8), 2), "b": (t0 + dt.timedelta(seconds=5), 1)}


@pytest.mark.parametrize("table,job,sql", [
    ("listeners", jobs.weekly_new_listeners, jobs.STREAM_WEEKLY_NEW_LISTENERS_SQL),
    ("listens", jobs.listening_sessions, jobs.LISTENING_SESSIONS_STREAM_SQL),
    ("key_writes", jobs.log_expired_keys, jobs.LOG_EXPIRED_KEYS_STREAM_SQL),
    ("track_changes", lambda s, root: jobs.audit_changes(s, s.sparkSession.read.parquet(os.path.join(data_dir("sf0.001"), "likes.parquet")), root),
     jobs.AUDIT_TRACK_CHANGES_STREAM_SQL)])
def test_crash_between_the_two_commits(spark, scratch, monkeypatch, table, job, sql):
    """The store has committed a batch but the engine has not: the replay adds nothing and goes on."""
    stream = lambda: table_stream(spark, data_dir("sf0.001"), f"{table}.parquet", TABLES[table])
    commit = jobs.BatchStore.commit

    def crash(self, *args):
        commit(self, *args)
        raise RuntimeError("stopped right after the store's commit")

    with monkeypatch.context() as patched:
        patched.setattr(jobs.BatchStore, "commit", crash)
        with pytest.raises(Exception, match="stopped right after"):
            job(stream(), scratch)
    assert_same_rows(rows_of_spark(job(stream(), scratch)), rows_of_duck(duck(data_dir("sf0.001")), sql))


def test_very_late_listens_count(spark, scratch):
    """Made-up listens: the second file brings one that is five days older than the first file's."""
    import datetime as dt
    source = os.path.join(scratch, "listens")
    for k, day in enumerate((6, 1)):
        row = (k, 1, 1, dt.datetime(2024, 6, day, 12, 0, 5), None, "web") + (None,) * 6
        spark.createDataFrame([row], TABLES["listens"]).coalesce(1).write.parquet(os.path.join(source, f"w{k}"))
    stream = lambda: (spark.readStream.schema(TABLES["listens"]).option("maxFilesPerTrigger", 1)
                      .option("recursiveFileLookup", "true").parquet(source))
    assert jobs.listening_sessions(stream(), os.path.join(scratch, "sessions")).count() == 2
    rates = jobs.listen_counter_rate_stream(stream(), os.path.join(scratch, "rates"))
    assert rates.where("rate > 0").count() == 2


def test_word_index_restart_and_search(spark, scratch):
    """After a restart the index is whole, and a search reads only the buckets of its words."""
    root = os.path.join(scratch, "job")
    final = two_runs(spark, "comments", scratch, lambda s: jobs.comment_word_index(s, root))
    rows = rows_of_spark(final)
    assert_same_rows(rows, rows_of_duck(duck(data_dir("sf0.01")), jobs.COMMENT_WORD_INDEX_STREAM_SQL))
    by_comment = {}
    for word, comment, _ in rows:
        by_comment.setdefault(comment, set()).add(word)
    words = sorted(max(by_comment.values(), key=len))[:2]
    found = jobs.comments_with_words(spark, root, [w.upper() for w in words])
    assert {r.comment_id for r in found.collect()} == {c for c, held in by_comment.items() if held >= set(words)}
    assert "bucket#" in found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
