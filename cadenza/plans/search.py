"""Searches over JSON documents, tag arrays, text, points and ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.geometry import in_circle, planar_distance, range_overlaps
from cadenza.functions.json import where_contains_pair
from cadenza.functions.text import STOP_WORDS, porter_stem, stem, words
from cadenza.operators.mentions import containing
from cadenza.session import run_dir
from cadenza.sources.tables import Tables

# Rings for each e-fold of distance in the nearest-point search.
RINGS = 50


def json_contains_search(spark: SparkSession, base: str) -> DataFrame:
    """Tracks whose metadata holds the pair explicit: true (boolean, not the string)."""
    return where_contains_pair(Tables(spark, base).tracks, "metadata", "explicit", True).select("track_id")


def listeners_by_language(spark: SparkSession, base: str) -> DataFrame:
    """Listeners whose preferences hold the pair lang: "ja"."""
    return where_contains_pair(Tables(spark, base).listeners, "preferences", "lang", "ja").select("user_id")


def _doc_words(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """(key, word) for every distinct word of a document."""
    return df.select(key, F.explode(F.array_distinct(words(*[F.col(c) for c in cols]))).alias("word"))


def _stemmed_vocabulary(doc_words: DataFrame) -> DataFrame:
    """(word, lexeme) once per distinct word: stemming cost grows with the vocabulary, not the text."""
    return doc_words.select("word").distinct().select("word", stem("word").alias("lexeme"))


def full_text_track_search(spark: SparkSession, base: str, terms: tuple[str, ...] = ("amazing", "track")) -> DataFrame:
    """Tracks whose title and lyrics contain every term after Porter stemming."""
    wanted = sorted({porter_stem(t.lower()) for t in terms})
    tracks = Tables(spark, base).tracks
    # Stemming never changes a word's first letter, so only words starting like a wanted stem
    # can match; the JVM drops the rest before the vocabulary is built.
    initials = sorted({w[0] for w in wanted})
    dw = _doc_words(tracks, "track_id", "title", "lyrics").where(F.substring("word", 1, 1).isin(initials))
    hits = _stemmed_vocabulary(dw).where(F.col("lexeme").isin(wanted))
    matched = dw.join(hits, "word").groupBy("track_id").agg(F.count_distinct("lexeme").alias("__n"))
    return matched.where(F.col("__n") == len(wanted)).select("track_id")


def build_search_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Search vectors for tracks (title and lyrics, or the title alone) and comments (their text).

    A vector is the sorted set of lexemes: words, minus English stop words, Porter-stemmed.
    Returns (table_name, row_id, search_vector) for every track and comment.
    """
    t = Tables(spark, base)
    tw = _doc_words(t.tracks, "track_id", "title", "lyrics").withColumnRenamed("track_id", "row_id") \
        .withColumn("table_name", F.lit("tracks"))
    cw = _doc_words(t.comments, "comment_id", "content").withColumnRenamed("comment_id", "row_id") \
        .withColumn("table_name", F.lit("comments"))
    dw = tw.unionByName(cw).where(~F.col("word").isin(STOP_WORDS))
    vocab = _stemmed_vocabulary(dw)
    vectors = (dw.join(vocab, "word").groupBy("table_name", "row_id")
               .agg(F.array_sort(F.collect_set("lexeme")).alias("search_vector")))
    ids = (t.tracks.select(F.lit("tracks").alias("table_name"), F.col("track_id").alias("row_id"))
           .unionByName(t.comments.select(F.lit("comments").alias("table_name"), F.col("comment_id").alias("row_id"))))
    return (ids.join(vectors, ["table_name", "row_id"], "left")
            .select("table_name", "row_id", F.coalesce("search_vector", F.array().cast("array<string>")).alias("search_vector")))


def tag_postings(spark: SparkSession, base: str) -> DataFrame:
    """Inverted index of track tags: each tag with the ascending ids of the tracks that carry it."""
    t = Tables(spark, base).tracks
    pairs = t.select("track_id", F.explode(F.array_distinct(F.array_compact("tags"))).alias("tag")).distinct()
    return (pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("track_count"),
                                     F.sort_array(F.collect_list("track_id")).alias("track_ids")))


TAG_POSTINGS_SQL = """
SELECT tag, count(*) AS track_count, list(track_id ORDER BY track_id) AS track_ids FROM
  (SELECT DISTINCT track_id, unnest(tags) AS tag FROM tracks) WHERE tag IS NOT NULL GROUP BY tag
"""


def listens_in_circle(spark: SparkSession, base: str, x: float = 37.6, y: float = 55.75, r: float = 0.5) -> DataFrame:
    """Distinct listens located within the circle, boundary included."""
    l = Tables(spark, base).listens
    return l.where(in_circle("location", x, y, r)).select("listen_id").distinct()


LISTENS_IN_CIRCLE_SQL = """
SELECT DISTINCT listen_id FROM listens WHERE location IS NOT NULL
  AND sqrt((location.x - 37.6) * (location.x - 37.6) + (location.y - 55.75) * (location.y - 55.75)) <= 0.5
"""


def nearest_points(df: DataFrame, key: str, point: str, x: float, y: float, k: int) -> DataFrame:
    """The k rows nearest (x, y), one per distinct ``key``, with their planar distance.

    Rows are first counted into rings of growing width.  Copies of a key lie at one place, so the k
    innermost rings in use hold at least k keys; only rows as near as those are deduplicated and sorted.
    """
    found = df.where(F.col(point).isNotNull()).select(key, planar_distance(point, x, y).alias("distance"))
    rings = found.groupBy(F.floor(F.log("distance") * RINGS)).agg(F.max("distance").alias("reach")).orderBy("reach").limit(k)
    bound = rings.select(F.when(F.count(F.lit(1)) == k, F.max("reach"))).scalar()
    near = found.where(F.col("distance") <= F.coalesce(bound, F.lit(float("inf"))))
    return near.groupBy(key).agg(F.min("distance").alias("distance")).orderBy("distance", key).limit(k)


def nearest_listens(spark: SparkSession, base: str, x: float = 13.4, y: float = 52.5, k: int = 10) -> DataFrame:
    return nearest_points(Tables(spark, base).listens, "listen_id", "location", x, y, k)


NEAREST_LISTENS_SQL = """
SELECT listen_id, distance FROM (SELECT DISTINCT listen_id,
  sqrt((location.x - 13.4) * (location.x - 13.4) + (location.y - 52.5) * (location.y - 52.5)) AS distance
  FROM listens WHERE location IS NOT NULL) ORDER BY distance, listen_id LIMIT 10
"""


def search_postings(postings: DataFrame, terms: list[str], token: str = "tag", ids: str = "track_ids") -> DataFrame:
    """Ids that carry every term, looked up through an inverted index of (token, ids)."""
    hits = postings.where(F.col(token).isin(terms)).select(token, F.explode(ids).alias("id"))
    return hits.groupBy("id").agg(F.count_distinct(token).alias("__n")).where(F.col("__n") == len(set(terms))).select("id")


def run_saved_searches(spark: SparkSession, base: str) -> DataFrame:
    """The matches of the catalogue's saved searches by value, text and range, under each search's name."""
    t = Tables(spark, base)
    day = lambda text: F.lit(text).cast("date")
    searches = [
        ("country", t.listeners, "user_id", F.col("country") == "US"),
        ("play_count", t.tracks, "track_id", F.col("play_count") > 9_000_000),
        ("duration", t.tracks, "track_id", F.col("duration_seconds") < 120),
        ("name_prefix", t.listeners, "user_id", F.col("username").startswith("Ka") & F.col("country").isin("US", "UK", "DE")),
        ("title_suffix", t.tracks, "track_id", F.col("title").endswith("60")),
        ("listen_range", t.listens, "listen_id", range_overlaps("listen_duration", 580, 600)),
        ("subscription_range", t.listeners, "user_id", range_overlaps("subscription_period", day("2024-02-25"), day("2024-02-28"))),
    ]
    found = [rows.where(matches).select(F.lit(name).alias("search"), F.col(key).alias("id")) for name, rows, key, matches in searches]
    # Only listens are delivered more than once.
    return reduce(DataFrame.unionByName, [f.distinct() if key == "listen_id" else f for f, (_, _, key, _) in zip(found, searches)])


RUN_SAVED_SEARCHES_SQL = """
SELECT 'country' AS search, user_id AS id FROM listeners WHERE country = 'US'
UNION ALL SELECT 'play_count', track_id FROM tracks WHERE play_count > 9000000
UNION ALL SELECT 'duration', track_id FROM tracks WHERE duration_seconds < 120
UNION ALL SELECT 'name_prefix', user_id FROM listeners WHERE username LIKE 'Ka%' AND country IN ('US', 'UK', 'DE')
UNION ALL SELECT 'title_suffix', track_id FROM tracks WHERE title LIKE '%60'
UNION ALL SELECT DISTINCT 'listen_range', listen_id FROM listens
  WHERE listen_duration.lo < listen_duration.hi AND listen_duration.lo < 600 AND listen_duration.hi > 580
UNION ALL SELECT 'subscription_range', user_id FROM listeners WHERE subscription_period.lo < subscription_period.hi
  AND subscription_period.lo < DATE '2024-02-28' AND subscription_period.hi > DATE '2024-02-25'
"""


def catalogue_name_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Every artist, album and track name that a comment contains, whatever its case, also inside longer words."""
    t, path = Tables(spark, base), run_dir(spark, "mentions")
    named = {"artist": t.artists.select("name"), "album": t.albums.select("title"), "track": t.tracks.select("title")}
    catalogue = reduce(DataFrame.unionByName, [df.toDF("name").withColumn("kind", F.lit(kind)) for kind, df in named.items()])
    catalogue = catalogue.select("kind", F.trim(F.lower("name")).alias("name")).where(F.col("name").rlike(r"[^\s\p{Z}]"))
    catalogue.groupBy("kind", "name").agg(F.count("*").alias("entities")).write.parquet(f"{path}/names")
    t.comments.select(F.col("comment_id").alias("id"), F.lower("content").alias("text")).write.parquet(f"{path}/comments")
    names = spark.read.parquet(f"{path}/names")
    found = containing(spark.read.parquet(f"{path}/comments"), names.select("name").distinct())
    return found.join(names, "name").select(F.col("id").alias("comment_id"), "kind", "name", "entities")


CATALOGUE_NAME_MENTIONS_SQL = r"""
WITH n AS (SELECT 'artist' AS kind, trim(lower(name)) AS name FROM artists UNION ALL SELECT 'album', trim(lower(title)) FROM albums
           UNION ALL SELECT 'track', trim(lower(title)) FROM tracks),
     e AS (SELECT kind, name, count(*) AS entities FROM n WHERE regexp_matches(name, '[^\s\p{Z}]') GROUP BY ALL)
SELECT comment_id, kind, name, entities FROM comments JOIN e ON contains(lower(content), name)
"""
