"""Validated loads, partitioned copies, migration, retention, shards: made-up rows with known faults."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from cadenza.plans import ingest
from cadenza.sources import versions
from cadenza.sources.layout import read_shards
from cadenza.sources.periods import MonthlyTable
from tests.fixtures import write_tables

T0 = dt.datetime(2024, 3, 1, 12, 0)


def raw_tables():
    """Made-up raw rows; each fault is commented where it is planted."""
    plans = [dict(plan_id=1, name="free", price=decimal.Decimal("0.00"), features='{"ads": true}'),
             dict(plan_id=2, name="x" * 51, price=decimal.Decimal("1.00"))]            # name too long
    genres = [dict(genre_id=1, name="Rock"), dict(genre_id=2, name="Jazz")]
    listeners = [
        dict(user_id=1, username="a", password_hash="h", email="a@x.io", plan_id=1),
        dict(user_id=2, username="b", password_hash="h", email="a@x.io", plan_id=1),     # email of user 1
        dict(user_id=3, username="c", password_hash="h", email="C@x.io", plan_id=2),     # plan 2 is rejected
        dict(user_id=4, username="d", password_hash="h", preferences='{"lang": "ja"'),   # malformed JSON
        dict(user_id=5, username="e", password_hash="h", email="c@x.io"),
        dict(user_id=6, username=None, password_hash="h", email="f@x.io"),               # no name, so it blocks no email
        dict(user_id=7, username="g", password_hash="h", email="f@x.io"),
    ]
    artists = [dict(artist_id=1, name="art")]
    albums = [dict(album_id=1, title="alb", artist_id=1, genre_id=1)]
    tracks = [dict(track_id=1, title="t1", duration_seconds=200, play_count=0, album_id=1, artist_id=1, genre_id=1),
              dict(track_id=2, title="t2", duration_seconds=None, play_count=0)]        # duration missing
    listens = [dict(listen_id=1, user_id=1, track_id=1, listened_at=T0),
               dict(listen_id=1, user_id=1, track_id=1, listened_at=T0),                 # re-delivered copy
               dict(listen_id=2, user_id=2, track_id=1, listened_at=T0, completed=False), # user 2 rejected
               dict(listen_id=3, user_id=5, track_id=1, listened_at=T0, quality="x" * 11)]  # quality too long
    likes = [dict(like_id=1, user_id=1, track_id=1, created_at=T0), dict(like_id=2, user_id=1, track_id=2)]
    comments = [dict(comment_id=1, user_id=1, track_id=1, content="ok", rating=5),
                dict(comment_id=2, user_id=1, track_id=1, content="bad", rating=9),       # rating out of range
                dict(comment_id=3, user_id=1, track_id=1, parent_id=2),                  # reply to a rejected one
                dict(comment_id=4, user_id=1, track_id=1, parent_id=3),                  # reply to that reply
                dict(comment_id=5, user_id=1, track_id=1, parent_id=1)]
    follows = [dict(follow_id=1, user_id=1, artist_id=1), dict(follow_id=2, user_id=9, artist_id=1)]  # unknown user
    return dict(plans=plans, genres=genres, listeners=listeners, artists=artists, albums=albums, tracks=tracks,
                listens=listens, likes=likes, comments=comments, follows=follows)


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("raw")), raw_tables())


def test_load_validates_and_is_idempotent(spark, raw_dir, scratch):
    report = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected)
              for r in ingest.ingest_tables(spark, raw_dir, scratch).collect()}
    assert report == {"plans": (2, 1, 1), "genres": (2, 2, 0), "listeners": (7, 3, 4), "artists": (1, 1, 0),
                      "albums": (1, 1, 0), "tracks": (2, 1, 1), "listens": (4, 1, 2), "likes": (2, 1, 1),
                      "comments": (5, 2, 3), "follows": (2, 1, 1)}
    first = versions.latest(spark, scratch)
    rejects = {r.comment_id: r.reasons for r in spark.read.parquet(f"{scratch}/_rejects/comments/v={first}").collect()}
    assert rejects == {2: ["rating_range"], 3: ["fk:parent_id"], 4: ["fk:parent_id"]}
    people = {r.user_id: r.reasons for r in spark.read.parquet(f"{scratch}/_rejects/listeners/v={first}").collect()}
    assert people == {2: ["email_duplicate"], 3: ["fk:plan_id"], 4: ["json:preferences"], 6: ["not_null:username"]}
    stored = versions.read_version(spark, scratch, "listens", first).collect()
    assert [(r.listen_id, r.completed, r.quality) for r in stored] == [(1, True, "normal")]
    again = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected)
             for r in ingest.ingest_tables(spark, raw_dir, scratch).collect()}
    assert again == report
    second = versions.latest(spark, scratch)
    for table in ingest.INGEST_ORDER:
        a = versions.read_version(spark, scratch, table, first)
        b = versions.read_version(spark, scratch, table, second)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partitioned_copies_prune_and_count(spark, scratch):
    tracks = spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, 9)], "track_id long, genre_id long")
    genres = spark.createDataFrame([(1, "rock"), (2, "Hip-Hop")], "genre_id long, name string")
    listens = spark.createDataFrame(
        [(1, 1, 1, dt.datetime(2023, 1, 1)), (1, 1, 1, dt.datetime(2023, 1, 1)), (2, 1, 1, dt.datetime(2025, 12, 31, 23)),
         (3, 1, 1, dt.datetime(2026, 1, 1)), (4, None, 1, dt.datetime(2024, 5, 1))],
        "listen_id long, user_id long, track_id long, listened_at timestamp_ntz")
    likes = spark.createDataFrame([(1, 1, 1, None), (2, 2, 1, T0), (3, None, 1, T0)],
                                  "like_id long, user_id long, track_id long, created_at timestamp_ntz")
    counts = {(r.copy, r.partition): r.rows
              for r in ingest.refresh_copies(spark, listens, tracks, genres, likes, scratch, T0).collect()}
    assert counts == {("listens_by_year", "2023"): 1, ("listens_by_year", "2024"): 0, ("listens_by_year", "2025"): 1,
                      ("tracks_by_genre", "rock"): 1, ("tracks_by_genre", "pop"): 0, ("tracks_by_genre", "hiphop"): 1,
                      ("tracks_by_genre", "jazz"): 0, ("tracks_by_genre", "other"): 2}
    pruned = spark.read.parquet(f"{scratch}/listens_by_year").where(F.col("year") == "2025")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "2025" in plan
    liked = spark.read.parquet(f"{scratch}/likes_by_user").collect()
    assert sorted(r.like_id for r in liked) == [1, 2] and all(r.created_at is not None for r in liked)
    assert len({r.user_bucket for r in liked if r.user_id == 1}) == 1


def test_migration_keeps_rows(spark, raw_dir, scratch):
    report = {r.table_name: r for r in ingest.migrate(spark, raw_dir, scratch).collect()}
    assert all(r.rows_before == r.rows_after and r.null_violations == 0 for r in report.values())
    tracks = spark.read.parquet(f"{scratch}/tracks")
    assert "explicit" in tracks.columns and tracks.where("mood IS NULL").count() == 0
    assert "description" not in spark.read.parquet(f"{scratch}/artists").columns


def test_retention_reports_removed(spark, scratch):
    listens = spark.createDataFrame(
        [(1, dt.datetime(2023, 6, 29)), (1, dt.datetime(2023, 6, 29)), (2, dt.datetime(2023, 6, 30)), (3, None)],
        "listen_id long, listened_at timestamp_ntz")
    kept, removed = ingest.purge(listens, "2025-06-30 00:00:00", "2 YEARS", f"{scratch}/kept")
    assert removed == 1 and sorted(r.listen_id for r in kept.collect()) == [2, 3]


def test_purge_rewrites_only_the_month_of_the_limit(spark, scratch):
    days = [None, dt.datetime(2023, 4, 9), dt.datetime(2023, 5, 31, 23), dt.datetime(2023, 6, 10), dt.datetime(2023, 6, 30), dt.datetime(2023, 7, 1), dt.datetime(2024, 1, 1)]
    rows = spark.createDataFrame(list(enumerate(days)), "id long, at timestamp_ntz")
    table = MonthlyTable(spark, scratch, "at")
    assert table.read() is None and table.purge(days[4]) == 0
    table.replace_months(rows)
    first = table.months()
    assert list(first) == [0, 202304, 202305, 202306, 202307, 202401]
    assert table.purge(days[4]) == 3
    second = table.months()
    assert sorted(r.id for r in table.read().collect()) == [0, 4, 5, 6]
    assert list(second) == [0, 202306, 202307, 202401] and [m for m in second if second[m] != first[m]] == [202306]
    # Nothing is left to purge, so nothing is written.
    assert table.purge(days[4]) == 0 and table.months() == second
    assert table.purge(dt.datetime(2023, 8, 1)) == 2 and list(table.months()) == [0, 202401]


def test_shard_reads_touch_one_shard(spark, scratch):
    tracks = spark.createDataFrame([(1,), (49999,), (50000,), (0,)], "track_id long")
    from cadenza.sources.layout import write_shards
    rejected = write_shards(tracks, "track_id", ingest.TRACK_SHARDS, f"{scratch}/tracks")
    assert [r.track_id for r in rejected.collect()] == [0]
    one = read_shards(spark, f"{scratch}/tracks", "track_id", ingest.TRACK_SHARDS, lo=50000, hi=50001)
    assert [r.track_id for r in one.collect()] == [50000]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "shard_2" in plan and "shard_1" not in plan
