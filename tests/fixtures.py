"""Small made-up tables written with the declared schemas, for job-level tests."""

from __future__ import annotations

import datetime as dt

from cadenza.schema import TABLES


def write_tables(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def thirty_listens() -> dict[str, list[dict]]:
    """The 30-listen star fixture: 4 plans, 5 genres, 5 artists, 5 albums, 10 tracks, 5 users."""
    plans = [dict(plan_id=i, name=n, price=p) for i, n, p in
             [(1, "free", 0), (2, "basic", 4.99), (3, "premium", 9.99), (4, "family", 14.99)]]
    import decimal
    for p in plans:
        p["price"] = decimal.Decimal(str(p["price"])).quantize(decimal.Decimal("0.01"))
    genres = [dict(genre_id=i, name=n) for i, n in enumerate(["Rock", "Electronic", "Hip-Hop", "Pop", "Jazz"], 1)]
    artists = [dict(artist_id=i, name=f"artist {i}") for i in range(1, 6)]
    albums = [dict(album_id=i, title=f"album {i}", artist_id=i, genre_id=i) for i in range(1, 6)]
    genre_of = {1: 1, 2: 1, 7: 1, 8: 1, 3: 2, 4: 2, 5: 3, 6: 3, 9: 4, 10: 4}
    tracks = [dict(track_id=i, title=f"track {i}", duration_seconds=180 + i, artist_id=(i - 1) % 5 + 1,
                   album_id=(i - 1) % 5 + 1, genre_id=genre_of[i], play_count=0) for i in range(1, 11)]
    users = [(1, "RU", 3), (2, "RU", 1), (3, "US", 2), (4, "DE", 4), (5, "UK", 3)]
    joined = [dt.date(2024, 1, 10), dt.date(2024, 2, 11), dt.date(2024, 3, 12), dt.date(2024, 4, 13), dt.date(2023, 12, 14)]
    listeners = [dict(user_id=u, username=f"user{u}", password_hash="0" * 32, country=c, plan_id=p, date_joined=d)
                 for (u, c, p), d in zip(users, joined)]
    days = {1: "1:1 1:3 2:5 3:9*", 2: "1:2 4:7 5:3", 3: "2:5 2:6* 3:9 3:10", 4: "1:1 1:3 1:5 4:4",
            5: "5:8 5:7* 2:1", 6: "3:3 4:5", 7: "1:9 2:3 5:3", 8: "3:5 1:1", 9: "4:7 2:5", 10: "5:9 3:9* 1:3"}
    listens = []
    for day, spec in days.items():
        for i, item in enumerate(spec.split()):
            done = not item.endswith("*")
            u, t = (int(x) for x in item.rstrip("*").split(":"))
            listens.append(dict(listen_id=len(listens) + 1, user_id=u, track_id=t, completed=done, device="mobile",
                                platform="ios", quality="high", listened_at=dt.datetime(2024, 5, day, 10 + i, 0)))
    return dict(plans=plans, genres=genres, artists=artists, albums=albums, tracks=tracks, listeners=listeners,
                listens=listens)
