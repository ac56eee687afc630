"""Named catalogue functions callable from SQL.

Each function has a query body; Spark decorrelates the subquery into an aggregate and a join,
so calling it for every row of a table costs one join, not one query per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cadenza.sources.tables import load

FUNCTIONS = {
    "track_likes": ("id BIGINT", "SELECT count(*) FROM likes k WHERE k.track_id = id"),
    "user_playlist_count": ("id BIGINT", "SELECT count(*) FROM playlists p WHERE p.user_id = id"),
    "album_track_count": ("id BIGINT", "SELECT count(*) FROM tracks t WHERE t.album_id = id"),
    "artist_album_count": ("id BIGINT", "SELECT count(*) FROM albums a WHERE a.artist_id = id"),
    "artist_track_count": ("id BIGINT", "SELECT count(*) FROM tracks t WHERE t.artist_id = id"),
}


def register_catalog_functions(spark: SparkSession, base: str) -> list[str]:
    """Register the tables as temporary views and the count functions over them; return the names."""
    for table in ["likes", "playlists", "tracks", "albums"]:
        load(spark, base, table).createOrReplaceTempView(table)
    for name, (params, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS BIGINT RETURN ({body})")
    return list(FUNCTIONS)
