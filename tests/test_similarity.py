"""Similar items do not depend on which users count as busy."""

import pytest

from cadenza.plans import activity
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir


@pytest.mark.parametrize("busy_from", [1, 4, 12])
def test_busy_listeners_count_in_full(spark, busy_from):
    base = data_dir("odd")
    found = activity.similar_tracks(spark, base, busy_from=busy_from)
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck(base), activity.SIMILAR_TRACKS_SQL))


def test_one_listener_who_liked_everything(spark, scratch):
    likes = [(1, t) for t in range(300)] + [(2, 5), (2, 7), (3, 7), (None, 1), (4, None)]
    spark.createDataFrame(likes, "user_id long, track_id long").write.parquet(f"{scratch}/likes.parquet")
    found = activity.similar_tracks(spark, scratch, k=2, busy_from=100).collect()
    got = {}
    for r in sorted(found, key=lambda r: r.position):
        got.setdefault(r.track_id, []).append((r.similar_track_id, r.common_listeners))
    assert len(got) == 300
    assert (got[0], got[1], got[5], got[7]) == ([(1, 1), (2, 1)], [(0, 1), (2, 1)], [(7, 2), (0, 1)], [(5, 2), (0, 1)])
