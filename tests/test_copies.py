"""Searches of partitioned copies read only the partitions that can hold a match; references to deleted rows are cleared."""

import datetime as dt

from pyspark.sql import functions as F

from cadenza.plans import changefeed, copies
from cadenza.plans.ingest import TRACK_SHARDS, refresh_copies
from cadenza.sources.layout import write_shards
from cadenza.sources.periods import MonthlyTable
from cadenza.sources.tables import Tables
from tests.conftest import data_dir


def test_each_search_reads_its_partitions(spark, scratch):
    t = Tables(spark, data_dir("sf0.01"))
    refresh_copies(spark, t.listens, t.tracks, t.genres, t.likes, scratch)
    write_shards(t.tracks, "track_id", TRACK_SHARDS, f"{scratch}/tracks")
    found = copies.search_copies(spark, scratch, start="2024-03-01 00:00:00", end="2024-04-01 00:00:00", genre=("Rock", "rock"), user=6, tracks=[5, 9])
    assert all("PartitionFilters: [isnotnull(" in df._jdf.queryExecution().executedPlan().toString() for df in found.values())
    assert {name: {r.partition for r in df.collect()} for name, df in found.items()} == {"year": {"2024"}, "genre": {"rock"}, "user": {"p2"}, "track": {"shard_1"}}


def test_launches_decide_at_run_time_which_months_are_read(spark, scratch):
    """Made-up albums and listens: one launch at the turn of a month, listens in a year of months."""
    albums = spark.createDataFrame([(1, dt.date(2024, 3, 20)), (2, None)], "album_id long, release_date date")
    tracks = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "track_id long, album_id long")
    heard = [(m * 10 + k, 5, 1 + k % 3, dt.datetime(2024, m, 20, k)) for m in range(1, 13) for k in range(4)]
    heard += [(900, None, 1, dt.datetime(2024, 4, 18, 23, 59)), (901, 6, 1, dt.datetime(2024, 4, 19))]
    table = MonthlyTable(spark, scratch, "listened_at")
    table.replace_months(spark.createDataFrame(heard, "listen_id long, user_id long, track_id long, listened_at timestamp_ntz"))
    found = copies.launch_listens(albums, tracks, table.read())
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(1, dt.date(2024, 3, 20), 3, 1, 2)]
    plan = found._jdf.queryExecution().executedPlan()
    scans = [n for n in _nodes(plan) if n.nodeName().startswith("Scan parquet") and "listened_at" in n.toString()]
    assert [scan.metrics().get("numPartitions").get().value() for scan in scans] == [2]


def _nodes(plan):
    """All nodes of a plan that has run."""
    found, left = [], [plan]
    while left:
        node = left.pop()
        found.append(node)
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            left.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            left.append(node.plan())
        children = node.children()
        left += [children.apply(k) for k in range(children.size())]
    return found


def test_no_reference_to_a_deleted_track_is_left(spark, scratch):
    t = Tables(spark, data_dir("sf0.01"))
    tables = {name: t[name] for name in ("listens", "likes", "comments")}
    deleted = changefeed.deleted_tracks(t.track_changes)
    cleared = changefeed.clear_references(tables, "tracks", deleted, f"{scratch}/once")
    assert cleared.count() > 0
    after = Tables(spark, f"{scratch}/once")
    for name, before in tables.items():
        rest = [c for c in before.columns if c != "track_id"]
        assert after[name].join(deleted, "track_id", "left_semi").isEmpty()
        assert after[name].select(rest).exceptAll(before.select(rest)).isEmpty() and after[name].count() == before.count()
        gone = before.where(F.col("track_id").isNotNull()).count() - after[name].where(F.col("track_id").isNotNull()).count()
        assert gone >= cleared.where(F.col("table_name") == name).count()
    again = changefeed.clear_references({name: after[name] for name in tables}, "tracks", deleted, f"{scratch}/twice")
    assert again.isEmpty()
