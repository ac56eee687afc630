"""Account documents against a plain Python version, and names found in texts against comparing every pair."""

import json

from pyspark.sql import functions as F

from cadenza.operators.mentions import containing
from cadenza.plans import accounts
from tests.compare import duck
from tests.conftest import data_dir


def test_names_in_texts_equal_all_pairs(spark):
    """Made-up names and texts: short names, signs with a meaning in patterns, emoji and an absent piece."""
    names = ["a", "ab", "abc", "b%", "100%_", "a b", "🎵🎶", "🎵", "ёлка", "zzz", "abcabcabd", "\\d", "\n x", ""]
    texts = [None, "", "a", "xab", "abcabcabcabd", "100%_ b%", "a  b", "ночь🎵🎶ёлка", "\\d+", "y\n x", "zz z", "abc" * 3000]
    found = containing(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), spark.createDataFrame([(n,) for n in names], "name string"))
    pairs = [tuple(r) for r in found.collect()]
    assert sorted(pairs) == sorted((k, n) for k, t in enumerate(texts) for n in names if t and n and n in t)
    none = spark.createDataFrame([], "name string")
    assert containing(spark.createDataFrame([(1, "a")], "id long, text string"), none).collect() == []


def test_account_documents(spark):
    base = data_dir("sf0.01")
    con = duck(base)

    def lists(sql):
        out = {}
        for user, value in con.execute(sql).fetchall():
            out.setdefault(user, []).append(value)
        return out

    playlists = lists("SELECT user_id, title FROM playlists ORDER BY playlist_id")
    liked = lists("SELECT DISTINCT user_id, track_id FROM likes WHERE track_id IS NOT NULL ORDER BY ALL")
    followed = lists("SELECT DISTINCT user_id, artist_id FROM follows WHERE artist_id IS NOT NULL ORDER BY ALL")
    comments = lists("SELECT user_id, content FROM comments WHERE content IS NOT NULL ORDER BY comment_id")
    listens = lists("SELECT user_id, {'listened_at': strftime(listened_at, '%Y-%m-%dT%H:%M:%S'), 'track_id': track_id} "
                    "FROM (SELECT DISTINCT listen_id, user_id, listened_at, track_id FROM listens) ORDER BY listen_id")
    expected = {}
    for user, name, email, country, joined in con.execute("SELECT user_id, username, email, country, date_joined FROM listeners").fetchall():
        document = {"username": name, "email": email, "country": country, "date_joined": joined and joined.isoformat()}
        parts = {"playlists": playlists, "liked_tracks": liked, "followed_artists": followed, "comments": comments, "listens": listens}
        document |= {key: held.get(user, []) for key, held in parts.items()}
        expected[user] = json.dumps(document, ensure_ascii=False, separators=(",", ":"))
    found = {r.user_id: r.document for r in accounts.export_listener_data(spark, base).select("user_id", F.col("document")).collect()}
    assert found == expected
