"""The change feed applied in bulk equals a brute-force replay in change order."""

import os

import pyarrow.parquet as pq
import pytest

from cadenza.operators.changes import apply_changes, diff_snapshots
from cadenza.plans import changefeed
from cadenza.schema import IMAGE_COLUMNS, TRACK_IMAGE
from tests.conftest import data_dir


def replay(tracks, changes):
    state = {r["track_id"]: tuple(r[c] for c in IMAGE_COLUMNS) for r in tracks}
    seen = {}
    for c in changes:
        seen[c["change_seq"]] = c
    for seq in sorted(seen):
        c = seen[seq]
        op, key = c["op"], c["track_id"]
        image = (None,) * len(IMAGE_COLUMNS) if c["after"] is None else tuple(c["after"][k] for k in IMAGE_COLUMNS)
        if op == "truncate":
            state = {}
        elif key is None:
            continue
        elif op == "insert":
            state[key] = image
        elif op == "update" and key in state:
            state[key] = image
        elif op == "delete":
            state.pop(key, None)
    return state


def _rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_apply_equals_replay(spark, name):
    base = data_dir(name)
    want = replay(_rows(base, "tracks"), _rows(base, "track_changes"))
    got = {r.track_id: tuple(r[c] for c in IMAGE_COLUMNS) for r in changefeed.apply_track_changes(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_diff_matches_replay(spark, name):
    base = data_dir(name)
    old = {r["track_id"]: tuple(r[c] for c in IMAGE_COLUMNS) for r in _rows(base, "tracks")}
    new = replay(_rows(base, "tracks"), _rows(base, "track_changes"))
    want = {}
    for k in old.keys() | new.keys():
        if k not in new:
            want[k] = "delete"
        elif k not in old:
            want[k] = "insert"
        elif old[k] != new[k]:
            want[k] = "update"
    got = {r.track_id: r.op for r in changefeed.diff_track_snapshots(spark, base).collect()}
    assert got == want


def test_truncate_late_changes_and_redeliveries(spark):
    def img(title, duration):
        return (title, duration, None, None, None, None, 0)

    tracks = spark.createDataFrame([(1, *img("a", 100)), (2, *img("b", 200))],
                                   "track_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRACK_IMAGE.fields))
    schema = f"change_seq long, op string, track_id long, before {TRACK_IMAGE.simpleString()}, after {TRACK_IMAGE.simpleString()}"
    rows = [
        (5, "update", 1, img("a", 100), img("a", 150)),
        (3, "update", 1, img("a", 100), img("a", 120)),      # arrives late, superseded by 5
        (5, "update", 1, img("a", 100), img("a", 150)),      # re-delivery
        (6, "delete", 2, img("b", 200), None),
        (7, "update", 2, img("b", 200), img("b", 250)),      # update of a deleted key: no effect
        (8, "insert", 3, None, img("c", 300)),
        (9, "update", 9, img("x", 1), img("x", 2)),          # update of an unknown key: no effect
    ]
    changes = spark.createDataFrame(rows, schema)
    got = {r.track_id: r.duration_seconds for r in apply_changes(tracks, changes, "track_id", IMAGE_COLUMNS).collect()}
    assert got == {1: 150, 3: 300}
    with_trunc = changes.unionByName(spark.createDataFrame([(7, "truncate", None, None, None)], schema).where("true")
                                     .selectExpr("7 + 0 AS change_seq", "op", "track_id", "before", "after"))
    with_trunc = with_trunc.where("NOT (change_seq = 7 AND op = 'update')")
    got = {r.track_id: r.duration_seconds for r in apply_changes(tracks, with_trunc, "track_id", IMAGE_COLUMNS).collect()}
    assert got == {3: 300}
    diff = {r.track_id: r.op for r in diff_snapshots(tracks, apply_changes(tracks, changes, "track_id", IMAGE_COLUMNS),
                                                     "track_id", IMAGE_COLUMNS).collect()}
    assert diff == {1: "update", 2: "delete", 3: "insert"}


def test_statement_audit_counts_rows(spark):
    def img(title, duration):
        return (title, duration, None, None, None, None, 0)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRACK_IMAGE.fields)
    tracks = spark.createDataFrame([(1, *img("a", 100)), (2, *img("b", 200))], "track_id long, " + fields)
    schema = (f"change_seq long, op string, track_id long, before {TRACK_IMAGE.simpleString()}, "
              f"after {TRACK_IMAGE.simpleString()}, changed_at timestamp_ntz")
    rows = [(1, "update", 1, img("a", 100), img("a", 100), None),   # writes the same image
            (2, "delete", 9, None, None, None),                      # deletes an absent track
            (3, "insert", 3, None, img("c", 1), None),
            (4, "truncate", None, None, None, None),
            (5, "delete", 3, img("c", 1), None, None),               # already gone after the truncate
            (6, "update", 2, img("b", 200), img("b", 5), None)]      # absent after the truncate
    audit = {r.change_seq: (r.statement_kind, r.rows_affected)
             for r in changefeed.statement_audit(tracks, spark.createDataFrame(rows, schema)).collect()}
    assert audit == {1: ("UPDATE", 0), 2: ("DELETE", 0), 3: ("INSERT", 1), 4: ("TRUNCATE", 3),
                     5: ("DELETE", 0), 6: ("UPDATE", 0)}
