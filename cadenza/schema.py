"""Declared schemas of the operational tables.

Ingest reads raw files with these types (never inferring), validation checks the declared
limits, and the change feed works on the seven image columns of a track.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()

DATE_RANGE = T.StructType([T.StructField("lo", D), T.StructField("hi", D)])
INT_RANGE = T.StructType([T.StructField("lo", I), T.StructField("hi", I)])
POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

TRACK_IMAGE = T.StructType([
    T.StructField("title", S),
    T.StructField("duration_seconds", I),
    T.StructField("album_id", L),
    T.StructField("artist_id", L),
    T.StructField("genre_id", L),
    T.StructField("mood", S),
    T.StructField("play_count", I),
])
IMAGE_COLUMNS = [f.name for f in TRACK_IMAGE.fields]


def _struct(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


TABLES: dict[str, T.StructType] = {
    "plans": _struct(("plan_id", L), ("name", S), ("price", T.DecimalType(5, 2)),
                     ("duration_months", I), ("features", S)),
    "genres": _struct(("genre_id", L), ("name", S)),
    "listeners": _struct(("user_id", L), ("email", S), ("username", S), ("password_hash", S),
                         ("country", S), ("date_joined", D), ("plan_id", L), ("phone_number", S),
                         ("preferences", S), ("favorite_genres", T.ArrayType(I)),
                         ("subscription_period", DATE_RANGE)),
    "artists": _struct(("artist_id", L), ("name", S), ("country", S), ("description", S),
                       ("user_id", L), ("start_year", I), ("tags", T.ArrayType(S)), ("social_links", S)),
    "albums": _struct(("album_id", L), ("title", S), ("release_date", D), ("artist_id", L), ("genre_id", L)),
    "tracks": _struct(("track_id", L), ("title", S), ("duration_seconds", I), ("album_id", L),
                      ("artist_id", L), ("genre_id", L), ("mood", S), ("play_count", I), ("lyrics", S),
                      ("tags", T.ArrayType(S)), ("metadata", S)),
    "playlists": _struct(("playlist_id", L), ("title", S), ("description", S), ("is_public", B),
                         ("user_id", L), ("created_at", TS)),
    "listens": _struct(("listen_id", L), ("user_id", L), ("track_id", L), ("listened_at", TS),
                       ("device", S), ("platform", S), ("completed", B), ("skip_position", I),
                       ("location", POINT), ("listen_duration", INT_RANGE), ("context", S), ("quality", S)),
    "likes": _struct(("like_id", L), ("user_id", L), ("track_id", L), ("created_at", TS)),
    "comments": _struct(("comment_id", L), ("user_id", L), ("track_id", L), ("content", S),
                        ("created_at", TS), ("edited_at", TS), ("parent_id", L), ("rating", T.ShortType()),
                        ("status", S), ("reactions", S), ("mentioned_users", T.ArrayType(L))),
    "follows": _struct(("follow_id", L), ("user_id", L), ("artist_id", L), ("created_at", TS)),
    "key_writes": _struct(("write_seq", L), ("key_id", L), ("field", S), ("value", S), ("ttl_seconds", I), ("written_at", TS)),
    "track_changes": _struct(("change_seq", L), ("op", S), ("track_id", L), ("before", TRACK_IMAGE),
                             ("after", TRACK_IMAGE), ("changed_at", TS)),
}

# The key of each table is its first column.
KEYS = {name: schema.fields[0].name for name, schema in TABLES.items()}

# Operational tables in load order: parents before children.
LOAD_ORDER = ["plans", "genres", "listeners", "artists", "albums", "tracks",
              "playlists", "listens", "likes", "comments", "follows"]

# Foreign keys as (child table, column, parent table).
FOREIGN_KEYS = [
    ("listeners", "plan_id", "plans"),
    ("playlists", "user_id", "listeners"),
    ("artists", "user_id", "listeners"),
    ("albums", "artist_id", "artists"),
    ("albums", "genre_id", "genres"),
    ("tracks", "album_id", "albums"),
    ("tracks", "artist_id", "artists"),
    ("tracks", "genre_id", "genres"),
    ("listens", "user_id", "listeners"),
    ("listens", "track_id", "tracks"),
    ("likes", "user_id", "listeners"),
    ("likes", "track_id", "tracks"),
    ("comments", "user_id", "listeners"),
    ("comments", "track_id", "tracks"),
    ("comments", "parent_id", "comments"),
    ("follows", "user_id", "listeners"),
    ("follows", "artist_id", "artists"),
]

# Declared column limits: maximum length in characters of string columns.
MAX_LENGTH = {
    "plans": {"name": 50},
    "genres": {"name": 50},
    "listeners": {"username": 50, "email": 100, "country": 50, "phone_number": 20},
    "artists": {"name": 100, "country": 50},
    "albums": {"title": 100},
    "tracks": {"title": 100, "mood": 20},
    "playlists": {"title": 100},
    "listens": {"device": 50, "platform": 20, "quality": 10},
    "comments": {"status": 20},
}

# Columns the schema declares not null (besides the key).
NOT_NULL = {
    "plans": ["name"],
    "genres": ["name"],
    "listeners": ["username", "password_hash"],
    "artists": ["name"],
    "albums": ["title"],
    "tracks": ["title", "duration_seconds", "play_count"],
    "playlists": ["title"],
    "listens": ["completed", "quality"],
    "likes": [],
    "comments": ["status"],
    "follows": [],
}

# Column defaults applied to missing values before validation.
DEFAULTS = {
    "listens": {"completed": True, "quality": "normal"},
    "comments": {"status": "visible"},
    "tracks": {"play_count": 0},
}

# JSON text columns.
JSON_COLUMNS = {
    "plans": ["features"],
    "listeners": ["preferences"],
    "artists": ["social_links"],
    "tracks": ["metadata"],
    "listens": ["context"],
    "comments": ["reactions"],
}
