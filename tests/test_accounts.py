"""Typed profile fields and reply threads on small made-up logs."""

import datetime as dt
import os

from cadenza.plans import accounts, activity


def test_profile_fields_are_typed_or_set_aside(spark, scratch):
    values = [(1, "favorite_genres", "{1,NULL,-3}"), (1, "subscription_period", "[2024-01-01,2024-01-31)"), (1, "home", "(2.35,-48)"),
              (2, "favorite_genres", "{}"), (2, "subscription_period", "[2024-02-30,2024-03-01)"), (2, "home", ""),
              (3, "favorite_genres", "{99999999999}"), (3, "subscription_period", None), (3, "name", "Ann"), (4, "Theme", "dark")]
    rows = [(k, key, field, value) for k, (key, field, value) in enumerate(values)]
    spark.createDataFrame(rows, "write_seq long, key_id long, field string, value string").write.parquet(os.path.join(scratch, "key_writes.parquet"))
    aside = os.path.join(scratch, "aside")
    got = {r.entity_id: tuple(r)[1:] for r in accounts.type_profile_fields(spark, scratch, aside).collect()}
    none = (None,) * 3
    assert got == {
        1: (*none, [1, None, -3], dt.date(2024, 1, 1), dt.date(2024, 1, 31), 2.35, -48.0, []),
        2: (*none, [], None, None, None, None, ["home", "subscription_period"]),
        3: ("Ann", None, None, None, None, None, None, None, ["favorite_genres"]),
        4: (*none, None, None, None, None, None, [])}
    assert {tuple(r) for r in spark.read.parquet(aside).collect()} == {
        (2, "home", ""), (2, "subscription_period", "[2024-02-30,2024-03-01)"), (3, "favorite_genres", "{99999999999}")}


def test_threads_with_long_chains_and_circles(spark, scratch):
    parents = [(1, None), *((k, k - 1) for k in range(2, 40)), (50, 51), (51, 50), (52, 51), (60, 60), (70, 999)]
    spark.createDataFrame(parents, "comment_id long, parent_id long").write.parquet(os.path.join(scratch, "comments.parquet"))
    got = {r.comment_id: (r.root_id, r.depth) for r in activity.comment_threads(spark, scratch).collect()}
    assert got == {**{k: (1, k - 1) for k in range(1, 40)}, **dict.fromkeys((50, 51, 52, 60), (None, None)), 70: (70, 0)}
