"""The star and its reports on the 30-listen fixture, and idempotent incremental loads."""

import datetime as dt

import pytest

from cadenza.plans import mart, star
from tests.fixtures import thirty_listens, write_tables

DAILY = [
    ("2024-05-01", "Wednesday", False, 4, 3, 75.0), ("2024-05-02", "Thursday", False, 3, 3, 100.0),
    ("2024-05-03", "Friday", False, 4, 2, 75.0), ("2024-05-04", "Saturday", True, 4, 2, 100.0),
    ("2024-05-05", "Sunday", True, 3, 2, 66.7), ("2024-05-06", "Monday", False, 2, 2, 100.0),
    ("2024-05-07", "Tuesday", False, 3, 3, 100.0), ("2024-05-08", "Wednesday", False, 2, 2, 100.0),
    ("2024-05-09", "Thursday", False, 2, 2, 100.0), ("2024-05-10", "Friday", False, 3, 3, 66.7),
]


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("star")), thirty_listens())


def _daily(df):
    return sorted((str(r.full_date), r.day_name, r.is_weekend, r.total_listens, r.unique_users, r.completion_pct)
                  for r in df.collect())


def test_daily_report_prints_the_ten_rows(spark, fixture_dir):
    assert _daily(star.daily_listens_report(spark, fixture_dir)) == DAILY


def test_mart_summary_equals_the_star_report(spark, fixture_dir, scratch):
    assert _daily(mart.rebuild_mart(spark, fixture_dir, scratch)) == DAILY


def test_other_reports(spark, fixture_dir):
    top = {r.title: r.listens for r in star.top_tracks_report(spark, fixture_dir).collect()}
    assert [top[f"track {i}"] for i in (3, 5, 9, 1, 7)] == [7, 6, 5, 4, 3]
    genres = {r.genre_name: (r.listens, r.unique_listeners) for r in star.genre_listens_report(spark, fixture_dir).collect()}
    assert genres == {"Rock": (9, 4), "Electronic": (8, 5), "Hip-Hop": (7, 4), "Pop": (6, 3)}
    seg = {(r.country, r.subscription_name): (r.total_listens, r.completion_pct)
           for r in star.segment_activity_report(spark, fixture_dir).collect()}
    assert seg == {("RU", "premium"): (9, 100.0), ("RU", "free"): (6, 83.3), ("US", "basic"): (6, 66.7),
                   ("UK", "premium"): (5, 80.0), ("DE", "family"): (4, 100.0)}


def test_incremental_load_is_idempotent(spark, fixture_dir, scratch):
    first = {r.listening_id: tuple(r) for r in star.load_star(spark, fixture_dir, scratch).collect()}
    assert len(first) == 30
    stored = star.read_star(spark, scratch)
    assert stored.dim_date.count() == 15 and stored.dim_user.count() == 5 and stored.dim_track.count() == 10
    users_before = {r.user_id: r.user_key for r in stored.dim_user.collect()}
    again = {r.listening_id: tuple(r) for r in star.load_star(spark, fixture_dir, scratch).collect()}
    assert again == first
    after = star.read_star(spark, scratch)
    assert {r.user_id: r.user_key for r in after.dim_user.collect()} == users_before
    assert after.dim_date.count() == 15


def test_incremental_load_keeps_keys_for_new_rows(spark, scratch, tmp_path):
    tables = thirty_listens()
    first_dir = write_tables(spark, str(tmp_path / "a"), tables)
    star.load_star(spark, first_dir, scratch)
    keys = {r.user_id: r.user_key for r in star.read_star(spark, scratch).dim_user.collect()}
    # A new listener and a new listen arrive; an existing listener changes country (type 1).
    tables["listeners"].append(dict(user_id=9, username="user9", password_hash="0" * 32, country="FR", plan_id=1,
                                    date_joined=dt.date(2024, 4, 30)))
    tables["listeners"][0]["country"] = "KZ"
    tables["listens"].append(dict(listen_id=31, user_id=9, track_id=1, completed=None, quality=None,
                                  listened_at=dt.datetime(2024, 5, 11, 9, 0)))
    second_dir = write_tables(spark, str(tmp_path / "b"), tables)
    fact = star.load_star(spark, second_dir, scratch)
    assert fact.count() == 31
    dim = {r.user_id: r for r in star.read_star(spark, scratch).dim_user.collect()}
    assert all(dim[u].user_key == k for u, k in keys.items())
    assert dim[9].user_key == max(keys.values()) + 1 and dim[1].country == "KZ"
    new = fact.where("listening_id = 31").first()
    assert new.quality == "normal" and new.completed is True and new.completed_count == 1
