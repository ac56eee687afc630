"""Keyed structures, bulk deletes, postings lookup, SQL functions and raw-file readers."""

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F

from cadenza.operators import keyed
from cadenza.operators.changes import delete_by_keys, delete_set_null, insert_ignore, upsert
from cadenza.plans import catalog, functions_sql, search
from cadenza.schema import TABLES
from cadenza.sources.files import read_csv, read_json_array, stage_with_defaults
from cadenza.sources.tables import generate_series, with_source_file
from tests.conftest import data_dir


def test_leaderboard_after_transfer(spark):
    # Made-up scores: moving 0.2 from John to Alex ties Alex with Maria; ties go by member, descending.
    d = decimal.Decimal
    balances = spark.createDataFrame([("Alex", d("4.7")), ("Maria", d("4.9")), ("John", d("4.2"))],
                                     "member string, score decimal(10,2)")
    transfers = spark.createDataFrame([("John", "Alex", d("0.2"))], "from_account string, to_account string, score decimal(10,2)")
    after = keyed.apply_transfers(balances, transfers, "member", "score")
    assert sum(r.score for r in after.collect()) == d("13.8")
    board = keyed.leaderboard(after.withColumn("board", F.lit("top")), "board", "member", "score")
    assert [(r.member, float(r.score), r.rank, r.board_size) for r in board.orderBy("rank").collect()] == [
        ("Maria", 4.9, 0, 3), ("Alex", 4.9, 1, 3), ("John", 4.0, 2, 3)]
    assert keyed.leaderboard_top(board.drop("rank", "board_size"), "board", "member", "score", 1).count() == 1


def test_latest_scores_and_fields(spark):
    writes = spark.createDataFrame([("u1", "name", "a", 1), ("u1", "name", "b", 3), ("u1", "city", "x", 2),
                                    ("u2", "name", "c", 1)], "entity string, field string, value string, seq int")
    got = {r.entity: r.fields for r in keyed.latest_fields(writes, "entity", "field", "value", "seq").collect()}
    assert got == {"u1": {"city": "x", "name": "b"}, "u2": {"name": "c"}}
    scores = spark.createDataFrame([("b", "m", 1.0, 1), ("b", "m", 2.0, 2)], "board string, member string, score double, seq int")
    assert keyed.latest_scores(scores, "board", "member", "score", "seq").first().score == 2.0


def test_fifo_queue(spark):
    items = spark.createDataFrame([("q", i, i) for i in range(1, 6)], "queue string, task int, pushed int")
    popped, left = keyed.fifo_split(items, "queue", ["pushed"], 3)
    assert sorted(r.task for r in popped.collect()) == [1, 2, 3] and sorted(r.task for r in left.collect()) == [4, 5]


def test_expiring_key(spark):
    t0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    writes = spark.createDataFrame([("k", "v", t0, 5), ("p", "w", t0, None)],
                                   "key string, value string, ts timestamp_ntz, ttl int")
    later = {r.key: (r.value, r.ttl) for r in keyed.ttl_status(writes, "key", "value", "ts", "ttl", "2024-01-01 12:00:07").collect()}
    assert later == {"k": (None, -2), "p": ("w", -1)}
    soon = {r.key: (r.value, r.ttl) for r in keyed.ttl_status(writes, "key", "value", "ts", "ttl", "2024-01-01 12:00:02").collect()}
    assert soon["k"] == ("v", 3)


def test_bulk_changes(spark):
    follows = spark.createDataFrame([(1, 1, 10), (2, 1, 11), (3, 2, 10)], "follow_id long, user_id long, artist_id long")
    gone = delete_by_keys(follows, spark.createDataFrame([(1, 10)], "user_id long, artist_id long"), ["user_id", "artist_id"])
    assert sorted(r.follow_id for r in gone.collect()) == [2, 3]
    cleared = delete_set_null(follows, spark.createDataFrame([(10,)], "artist_id long"), "artist_id", "artist_id")
    assert sorted((r.follow_id, r.artist_id) for r in cleared.collect()) == [(1, None), (2, 11), (3, None)]
    new = spark.createDataFrame([(3, 9, None), (4, 4, 4), (4, 4, 4)], "follow_id long, user_id long, artist_id long")
    assert sorted(tuple(r) for r in insert_ignore(follows, new, ["follow_id"]).collect())[-2:] == [(3, 2, 10), (4, 4, 4)]
    up = {r.follow_id: (r.user_id, r.artist_id) for r in upsert(follows, new.dropDuplicates(), ["follow_id"]).collect()}
    assert up[3] == (9, None) and up[4] == (4, 4) and up[1] == (1, 10)


def test_postings_lookup_equals_tag_search(spark):
    base = data_dir("sf0.01")
    found = {r.id for r in search.search_postings(search.tag_postings(spark, base), ["rock"]).collect()}
    assert found == {r.track_id for r in catalog.tag_contains_search(spark, base).collect()}


def test_sql_functions_equal_counts(spark):
    base = data_dir("sf0.01")
    functions_sql.register_catalog_functions(spark, base)
    spark.read.parquet(f"{base}/albums.parquet").createOrReplaceTempView("albums_all")
    got = {r.album_id: r.n for r in spark.sql("SELECT album_id, album_track_count(album_id) AS n FROM albums_all").collect()}
    assert got == {r.album_id: r.track_count for r in catalog.tracks_per_album(spark, base).collect()}


def test_raw_readers(spark, scratch):
    # Made-up rows: quoted commas, doubled quotes and JSON inside a CSV field.
    csv = f"{scratch}/plans.csv"
    with open(csv, "w") as f:
        f.write('plan_id,name,price,features\n1,"free, forever",0.00,"{""ads"": true}"\n2,basic,4.99,\n')
    plans = read_csv(spark, csv, TABLES["plans"]).orderBy("plan_id").collect()
    assert plans[0].name == "free, forever" and plans[0].features == '{"ads": true}' and plans[1].duration_months is None
    js = f"{scratch}/genres.json"
    with open(js, "w") as f:
        f.write('[\n {"genre_id": 1, "name": "Rock"},\n {"genre_id": 2, "name": "Jazz"}\n]\n')
    assert [r.name for r in read_json_array(spark, js, TABLES["genres"]).orderBy("genre_id").collect()] == ["Rock", "Jazz"]
    staged = stage_with_defaults(spark.createDataFrame([("7",)], "listen_id string"), TABLES["listens"], {"quality": "normal"})
    row = staged.first()
    assert row.listen_id == 7 and row.quality == "normal" and staged.columns == TABLES["listens"].names


def test_source_file_and_series(spark):
    df = with_source_file(spark.read.parquet(f"{data_dir('sf0.001')}/genres.parquet"))
    assert df.first().source_file.endswith("genres.parquet")
    assert [r.i for r in generate_series(spark, 3).collect()] == [1, 2, 3]


def test_tsv_encoding_ignores_session_time_zone(spark):
    import datetime as dt

    from cadenza.functions.tsv import tsv_line
    # 02:30 on 2024-03-10 does not exist in New York (clocks jump from 02:00 to 03:00).
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0, 500000), "a\tb\\c", None, True)],
                               "ts timestamp_ntz, s string, n long, b boolean")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        line = df.select(tsv_line(df.schema, ["ts", "s", "n", "b"]).alias("l")).first().l
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert line == "2024-03-10 02:30:00\ta\\tb\\\\c\t\\N\t1"


def test_nearest_points_with_copies_and_few_rows(spark):
    spots = [(k, (float(k % 7), 0.0)) for k in range(30)] * 3 + [(99, None)]
    frame = spark.createDataFrame(spots, "id long, spot struct<x:double,y:double>")
    wanted = sorted({(k % 7, k) for k in range(30)})
    for k in (1, 12, 50):
        got = search.nearest_points(frame, "id", "spot", 0.0, 0.0, k).collect()
        assert [(r.distance, r.id) for r in got] == wanted[:k]
