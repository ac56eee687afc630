"""Jobs over the track change feed: applying it, diffing snapshots, audit logs and guards.

The feed re-delivers some changes and delivers some out of order; every job keys on
``change_seq`` (one row per distinct value) and never relies on the stored order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.bounds import bucket_index
from cadenza.operators.changes import apply_changes, delete_set_null, diff_snapshots
from cadenza.operators.ordinal import descending, global_ordinal, last_before_within, ordinal_within
from cadenza.schema import FOREIGN_KEYS, IMAGE_COLUMNS, KEYS
from cadenza.session import run_dir
from cadenza.sources.tables import Tables, distinct_changes

# The place of stored rows in the order of changes: before all of them.
BEFORE_FEED = -(1 << 62)


def _changes(spark, base) -> DataFrame:
    return distinct_changes(Tables(spark, base).track_changes)


def apply_track_changes(spark: SparkSession, base: str) -> DataFrame:
    """The tracks table after applying the whole change feed in change order."""
    t = Tables(spark, base)
    return apply_changes(t.tracks, distinct_changes(t.track_changes), "track_id", IMAGE_COLUMNS)


def diff_track_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Inserts, deletes and real updates between tracks and tracks after the feed."""
    t = Tables(spark, base)
    return diff_snapshots(t.tracks, apply_track_changes(spark, base), "track_id", IMAGE_COLUMNS)


def audit_track_inserts(spark: SparkSession, base: str) -> DataFrame:
    """Insert log: id and title of every inserted track."""
    c = _changes(spark, base).where(F.col("op") == "insert")
    return c.select("change_seq", "track_id", F.col("after.title").alias("track_title"),
                    F.col("changed_at").alias("created_at"))


AUDIT_TRACK_INSERTS_SQL = """
SELECT DISTINCT change_seq, track_id, after.title AS track_title, changed_at AS created_at
FROM track_changes WHERE op = 'insert'
"""


def audit_duration_changes(spark: SparkSession, base: str) -> DataFrame:
    """Duration log: old and new duration of updates that change it (nulls compare equal)."""
    c = _changes(spark, base).where(F.col("op") == "update")
    c = c.where(~F.col("before.duration_seconds").eqNullSafe(F.col("after.duration_seconds")))
    return c.select("change_seq", "track_id", F.col("before.duration_seconds").alias("old_duration"),
                    F.col("after.duration_seconds").alias("new_duration"), "changed_at")


AUDIT_DURATION_CHANGES_SQL = """
SELECT DISTINCT change_seq, track_id, before.duration_seconds AS old_duration, after.duration_seconds AS new_duration,
       changed_at FROM track_changes
WHERE op = 'update' AND before.duration_seconds IS DISTINCT FROM after.duration_seconds
"""


def archive_deleted_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Archive of the last image of each deleted track (repeated deletes carry no image)."""
    c = _changes(spark, base).where((F.col("op") == "delete") & F.col("before").isNotNull())
    return c.select("change_seq", "track_id", F.col("before.title").alias("title"),
                    F.col("before.duration_seconds").alias("duration_seconds"),
                    F.col("before.artist_id").alias("artist_id"), F.col("changed_at").alias("deleted_at"))


ARCHIVE_DELETED_TRACKS_SQL = """
SELECT DISTINCT change_seq, track_id, before.title AS title, before.duration_seconds AS duration_seconds,
       before.artist_id AS artist_id, changed_at AS deleted_at
FROM track_changes WHERE op = 'delete' AND before IS NOT NULL
"""


def guard_immutable_titles(spark: SparkSession, base: str) -> DataFrame:
    """Updates rejected because they change the (immutable) title."""
    c = _changes(spark, base).where(F.col("op") == "update")
    c = c.where(~F.col("before.title").eqNullSafe(F.col("after.title")))
    return c.select("change_seq", "track_id", F.col("before.title").alias("old_title"),
                    F.col("after.title").alias("new_title"))


GUARD_IMMUTABLE_TITLES_SQL = """
SELECT DISTINCT change_seq, track_id, before.title AS old_title, after.title AS new_title FROM track_changes
WHERE op = 'update' AND before.title IS DISTINCT FROM after.title
"""


def derive_auto_likes(spark: SparkSession, base: str) -> DataFrame:
    """A like from the artist's own listener account for every inserted track of that artist."""
    t = Tables(spark, base)
    ins = distinct_changes(t.track_changes).where(F.col("op") == "insert").select(
        "change_seq", "track_id", F.col("after.artist_id").alias("artist_id"), "changed_at")
    owners = t.artists.where(F.col("user_id").isNotNull()).select("artist_id", "user_id")
    return ins.join(owners, "artist_id").select("change_seq", "user_id", "track_id",
                                                F.col("changed_at").alias("created_at"))


DERIVE_AUTO_LIKES_SQL = """
SELECT c.change_seq, a.user_id, c.track_id, c.changed_at AS created_at
FROM (SELECT DISTINCT change_seq, track_id, after.artist_id AS artist_id, changed_at FROM track_changes WHERE op = 'insert') c
JOIN artists a ON a.artist_id = c.artist_id WHERE a.user_id IS NOT NULL
"""


def play_count_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Tracks by their latest written play count: 0-based rank and the board size.

    Ties go by the decimal text of the id, compared bytewise, descending.  The rank is a
    distributed global ordinal.
    """
    c = _changes(spark, base).where(F.col("op").isin("insert", "update") & F.col("after.play_count").isNotNull()
                                    & F.col("track_id").isNotNull())
    latest = c.groupBy("track_id").agg(F.max(F.struct("change_seq", F.col("after.play_count").alias("p"))).alias("w"))
    board = latest.select("track_id", F.col("w.p").alias("score"), F.col("track_id").cast("string").alias("__txt"))
    size = board.select(F.count(F.lit(1))).scalar()
    ranked = global_ordinal(board, [descending("score"), descending("__txt")], name="__pos")
    return ranked.select("track_id", "score", (F.col("__pos") - 1).cast("bigint").alias("rank"),
                         size.cast("bigint").alias("board_size"))


PLAY_COUNT_LEADERBOARD_SQL = """
WITH w AS (SELECT DISTINCT change_seq, track_id, after.play_count AS p FROM track_changes
           WHERE op IN ('insert', 'update') AND after.play_count IS NOT NULL AND track_id IS NOT NULL),
     b AS (SELECT track_id, arg_max(p, change_seq) AS score FROM w GROUP BY track_id)
SELECT track_id, score, (row_number() OVER (ORDER BY score DESC, track_id::VARCHAR DESC) - 1)::BIGINT AS rank,
       (SELECT count(*) FROM b)::BIGINT AS board_size FROM b
"""


def validated_duration_edits(tracks: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed's duration edits into (tracks with accepted edits applied, refused edits).

    An edit is an update of a stored track whose duration changes; a negative new duration
    is refused with a reason.  The latest accepted edit (by change_seq) wins.
    """
    edits = (changes.where((F.col("op") == "update")
                           & ~F.col("before.duration_seconds").eqNullSafe(F.col("after.duration_seconds")))
             .join(tracks.select("track_id"), "track_id", "left_semi")
             .select("change_seq", "track_id", F.col("after.duration_seconds").alias("new_duration")))
    bad = F.col("new_duration") < 0
    refused = edits.where(bad).withColumn("reason", F.lit("negative_duration"))
    per_track = (edits.groupBy("track_id").agg(
        F.max(F.when(~F.coalesce(bad, F.lit(False)), F.struct("change_seq", "new_duration"))).alias("__last"),
        F.count(F.when(bad, 1)).alias("refused_edits")))
    out = (tracks.select("track_id", "duration_seconds").join(per_track, "track_id", "left")
           .select("track_id",
                   F.when(F.col("__last").isNotNull(), F.col("__last.new_duration")).otherwise(F.col("duration_seconds"))
                   .cast("int").alias("duration_seconds"),
                   F.coalesce("refused_edits", F.lit(0)).cast("bigint").alias("refused_edits")))
    return out, refused


def update_validated_durations(spark: SparkSession, base: str, refused_out: str | None = None) -> DataFrame:
    """Tracks with the feed's duration edits applied, negative durations refused.

    The refused edits are written with their reason to ``refused_out``, by default a new folder of
    the shared storage.
    """
    t = Tables(spark, base)
    out, refused = validated_duration_edits(t.tracks, distinct_changes(t.track_changes))
    refused.write.mode("errorifexists").parquet(refused_out or run_dir(spark, "refused_durations"))
    return out


UPDATE_VALIDATED_DURATIONS_SQL = """
WITH e AS (SELECT DISTINCT c.change_seq, c.track_id, c.after.duration_seconds AS d FROM track_changes c
           WHERE c.op = 'update' AND c.before.duration_seconds IS DISTINCT FROM c.after.duration_seconds
             AND c.track_id IN (SELECT track_id FROM tracks)),
     a AS (SELECT track_id, arg_max(d, change_seq) AS d FROM e WHERE d IS NULL OR d >= 0 GROUP BY track_id),
     r AS (SELECT track_id, count(*) AS n FROM e WHERE d < 0 GROUP BY track_id)
SELECT t.track_id, (CASE WHEN a.track_id IS NOT NULL THEN a.d ELSE t.duration_seconds END)::INTEGER AS duration_seconds,
       coalesce(r.n, 0)::BIGINT AS refused_edits
FROM tracks t LEFT JOIN a ON a.track_id = t.track_id LEFT JOIN r ON r.track_id = t.track_id
"""


def statement_audit(tracks: DataFrame, changes: DataFrame) -> DataFrame:
    """One audit row per statement of the feed, with its kind, time and affected rows.

    A statement that changes nothing (an update or delete of an absent track, an update that
    writes the same image) still gets its row, with 0 rows.  Presence before a change is the
    latest insert/delete of the key before it, unless a later truncate intervened, else
    presence in the snapshot.  The latest insert/delete before a change comes from a
    range-partitioned scan, so one busy track does not sit in a single task.
    """
    c = changes.select("change_seq", "op", "track_id", "before", "after", "changed_at")
    truncs = c.where(F.col("op") == "truncate").select(F.col("change_seq").alias("__t"))
    # Truncates are a handful of rows (the feed promises it), so the range join against them
    # is a broadcast of a bounded table.
    last_trunc = (c.join(F.broadcast(truncs), F.col("__t") < F.col("change_seq"), "left")
                  .groupBy("change_seq").agg(F.max("__t").alias("__lt")))
    keyed = c.where(F.col("track_id").isNotNull()).join(last_trunc, "change_seq")
    pd = F.when(F.col("op").isin("insert", "delete"), F.struct("change_seq", (F.col("op") == "insert").alias("ins")))
    # The latest insert/delete before each change of the same track, without gathering a busy
    # track's changes in one task.
    keyed = last_before_within(keyed, ["track_id"], ["change_seq"], pd, "__last_pd")
    base_keys = tracks.select("track_id", F.lit(True).alias("__in_base"))
    keyed = keyed.join(base_keys, "track_id", "left")
    present = (F.when(F.col("__last_pd").isNotNull() & (F.col("__lt").isNull() | (F.col("__last_pd.change_seq") > F.col("__lt"))),
                      F.col("__last_pd.ins"))
               .when(F.col("__lt").isNotNull(), F.lit(False))
               .otherwise(F.coalesce("__in_base", F.lit(False))))
    same = F.lit(True)
    for col in IMAGE_COLUMNS:
        same = same & F.col(f"before.{col}").eqNullSafe(F.col(f"after.{col}"))
    rows = (F.when(F.col("op") == "insert", 1)
            .when(F.col("op") == "update", F.when(present & ~(same & F.col("before").isNotNull()), 1).otherwise(0))
            .when(F.col("op") == "delete", F.when(present, 1).otherwise(0)).otherwise(0))
    row_level = keyed.select("change_seq", F.upper("op").alias("statement_kind"), F.col("changed_at").alias("statement_time"),
                             rows.cast("bigint").alias("rows_affected"))
    # A truncate affects every row present just before it.
    trunc_rows = []
    for r in truncs.orderBy("__t").collect():
        upto = changes.where(F.col("change_seq") < r["__t"])
        alive = apply_changes(tracks, upto, "track_id", IMAGE_COLUMNS).select(F.count(F.lit(1))).scalar()
        trunc_rows.append(c.where(F.col("change_seq") == r["__t"]).select(
            "change_seq", F.lit("TRUNCATE").alias("statement_kind"), F.col("changed_at").alias("statement_time"),
            alive.cast("bigint").alias("rows_affected")))
    out = row_level
    for t in trunc_rows:
        out = out.unionByName(t)
    return out


def audit_statements(spark: SparkSession, base: str) -> DataFrame:
    """The statement-level audit log of the track change feed."""
    t = Tables(spark, base)
    return statement_audit(t.tracks, distinct_changes(t.track_changes))


def guard_popular_deletes(spark: SparkSession, base: str, max_likes: int = 10) -> DataFrame:
    """Deletes in the feed refused because the track has more than ten likes.

    Likes are counted per track before the join, so a heavily liked track costs one row.
    """
    t = Tables(spark, base)
    likes = t.likes.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.count(F.lit(1)).alias("like_count"))
    deletes = distinct_changes(t.track_changes).where(F.col("op") == "delete").select("change_seq", "track_id")
    return deletes.join(likes.where(F.col("like_count") > max_likes), "track_id").select("change_seq", "track_id", "like_count")


GUARD_POPULAR_DELETES_SQL = """
SELECT c.change_seq, c.track_id, k.n AS like_count
FROM (SELECT DISTINCT change_seq, track_id FROM track_changes WHERE op = 'delete') c
JOIN (SELECT track_id, count(*) AS n FROM likes WHERE track_id IS NOT NULL GROUP BY track_id) k ON k.track_id = c.track_id
WHERE k.n > 10
"""


def guard_insert_hours(spark: SparkSession, base: str, first: int = 9, last: int = 17) -> DataFrame:
    """Inserts in the feed refused because they happened outside hours 9 to 17 (so up to 17:59)."""
    c = distinct_changes(Tables(spark, base).track_changes).where(F.col("op") == "insert")
    return (c.where(~F.hour("changed_at").between(first, last))
            .select("change_seq", "track_id", "changed_at", F.hour("changed_at").cast("int").alias("hour")))


GUARD_INSERT_HOURS_SQL = """
SELECT DISTINCT change_seq, track_id, changed_at, hour(changed_at)::INTEGER AS hour FROM track_changes
WHERE op = 'insert' AND hour(changed_at) NOT BETWEEN 9 AND 17
"""


def audit_titled_deletes(spark: SparkSession, base: str, title: str = "Тихая река") -> DataFrame:
    """Each delete of a track that had exactly ``title`` at that moment."""
    deletes = Tables(spark, base).track_changes.where((F.col("op") == "delete") & (F.col("before.title") == title))
    return deletes.select("change_seq", "track_id", F.col("changed_at").alias("deleted_at")).distinct()


AUDIT_TITLED_DELETES_SQL = """
SELECT DISTINCT change_seq, track_id, changed_at AS deleted_at FROM track_changes
WHERE op = 'delete' AND before.title = 'Тихая река'
"""


def version_history(tracks: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version that each track has had, with the time from and until which it was valid.

    Truncates cut the feed into eras; within an era, a track's stored row and its changes are read in order and
    a version begins wherever the row appears or differs from before.  Each of these scans splits a busy
    track over tasks.  The feed promises at most a handful of truncates, so these travel in the plan.
    """
    truncates = sorted(map(tuple, changes.where(F.col("op") == "truncate").select("change_seq", "changed_at").collect()))
    image = lambda row: F.struct(*[F.col(f"{row}{c}").alias(c) for c in IMAGE_COLUMNS])
    stored = tracks.select("track_id", F.lit(BEFORE_FEED).alias("change_seq"), F.lit("insert").alias("op"), image("").alias("image"),
                           F.lit(None).cast("timestamp_ntz").alias("changed_at"))
    later = changes.where((F.col("op") != "truncate") & F.col("track_id").isNotNull())
    rows = stored.unionByName(later.select("track_id", "change_seq", "op", image("after.").alias("image"), "changed_at"))
    rows = rows.withColumn("era", bucket_index(F.col("change_seq"), F.array(*[F.lit(seq) for seq, _ in truncates]), len(truncates)))

    within, order = ["track_id", "era"], ["change_seq"]
    rows = last_before_within(rows, within, order, F.when(F.col("op") != "update", F.col("op") == "insert"), "present")
    kept = (F.col("op") == "insert") | ((F.col("op") == "update") & F.coalesce("present", F.lit(False)))
    rows = rows.withColumn("image", F.when(kept, F.col("image")))
    rows = last_before_within(rows, within, order, F.struct("image"), "before")
    turns = rows.where(~F.col("image").eqNullSafe(F.col("before.image"))).drop("op", "present", "before")
    path = run_dir(tracks.sparkSession, "track_versions")
    turns.write.parquet(path)
    turns = tracks.sparkSession.read.parquet(path)

    turns = last_before_within(turns, within, [-F.col("change_seq")], F.struct("changed_at"), "next")
    cleared = F.get(F.array(*[F.lit(at) for _, at in truncates]).cast("array<timestamp_ntz>"), F.col("era"))
    turns = turns.withColumn("valid_to", F.when(F.col("next").isNotNull(), F.col("next.changed_at")).otherwise(cleared))
    numbered = ordinal_within(turns.where(F.col("image").isNotNull()), ["track_id"], order, "version")
    return numbered.select("track_id", F.col("version").cast("bigint").alias("version"), F.col("changed_at").alias("valid_from"), "valid_to", "image.*")


def track_version_history(spark: SparkSession, base: str) -> DataFrame:
    """The full history of every track, from the stored tracks and the change feed."""
    t = Tables(spark, base)
    return version_history(t.tracks, distinct_changes(t.track_changes))


TRACK_VERSION_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT change_seq, op, track_id, after, changed_at FROM track_changes),
     e AS (SELECT track_id, -1 AS seq, 'insert' AS op, NULL::TIMESTAMP AS happened, title, duration_seconds, album_id, artist_id, genre_id, mood, play_count FROM tracks
           UNION ALL SELECT track_id, change_seq, op, changed_at, after.title, after.duration_seconds, after.album_id, after.artist_id,
                            after.genre_id, after.mood, after.play_count FROM c WHERE op <> 'truncate' AND track_id IS NOT NULL
           UNION ALL SELECT t.track_id, c.change_seq, 'delete', c.changed_at, NULL, NULL, NULL, NULL, NULL, NULL, NULL
                     FROM c, (SELECT track_id FROM tracks UNION SELECT track_id FROM c) t WHERE c.op = 'truncate' AND t.track_id IS NOT NULL),
     p AS (SELECT *, last_value(CASE WHEN op <> 'update' THEN op END IGNORE NULLS) OVER (PARTITION BY track_id ORDER BY seq) = 'insert' AS here FROM e),
     s AS (SELECT track_id, seq, happened, here, CASE WHEN here THEN row(title, duration_seconds, album_id, artist_id, genre_id, mood, play_count)::VARCHAR END AS state,
                  title, duration_seconds, album_id, artist_id, genre_id, mood, play_count FROM p),
     d AS (SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY track_id ORDER BY seq) AS turn FROM s),
     v AS (SELECT *, lead(happened) OVER (PARTITION BY track_id ORDER BY seq) AS until FROM d WHERE turn)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY seq) AS version, happened AS valid_from, until AS valid_to,
       title, duration_seconds, album_id, artist_id, genre_id, mood, play_count FROM v WHERE here
"""


def deleted_tracks(changes: DataFrame) -> DataFrame:
    """Tracks whose last insert or delete in the feed is a delete."""
    turns = changes.where(F.col("op").isin("insert", "delete") & F.col("track_id").isNotNull())
    return turns.groupBy("track_id").agg(F.max_by("op", "change_seq").alias("last")).where("last = 'delete'").select("track_id")


def clear_references(tables: dict[str, DataFrame], parent: str, deleted: DataFrame, out: str) -> DataFrame:
    """Write ``tables`` to ``out`` with every foreign key to a deleted row of ``parent`` cleared; the rows stay.

    ``deleted`` holds the parent's deleted keys.  All declared foreign keys to the parent are followed.
    Returns each cleared reference once: (``table_name``, ``row_id``, and the key's name with the id that was cleared).
    """
    spark, key = deleted.sparkSession, deleted.columns[0]
    deleted.write.parquet(f"{out}/_deleted")
    deleted = spark.read.schema(deleted.schema).parquet(f"{out}/_deleted")
    cleared = []
    for name, rows in tables.items():
        columns = [column for child, column, to in FOREIGN_KEYS if (child, to) == (name, parent)]
        for column in columns:
            found = rows.select(F.col(KEYS[name]).alias("row_id"), F.col(column).alias(key)).join(deleted, key, "left_semi").distinct()
            cleared.append(found.select(F.lit(name).alias("table_name"), "row_id", key))
            rows = delete_set_null(rows, deleted, column, key)
        rows.write.parquet(f"{out}/{name}.parquet")
    return reduce(DataFrame.unionByName, cleared)


def clear_deleted_track_references(spark: SparkSession, base: str) -> DataFrame:
    """Clear every reference to a track that the feed deleted, in all tables that refer to tracks and keep their rows."""
    t = Tables(spark, base)
    return clear_references({name: t[name] for name in ("listens", "likes", "comments")}, "tracks", deleted_tracks(t.track_changes),
                            run_dir(spark, "cleared_references"))


CLEAR_DELETED_TRACK_REFERENCES_SQL = """
WITH d AS (SELECT track_id FROM track_changes WHERE op IN ('insert', 'delete') AND track_id IS NOT NULL
           GROUP BY track_id HAVING arg_max(op, change_seq) = 'delete')
SELECT DISTINCT 'listens' AS table_name, listen_id AS row_id, track_id FROM listens WHERE track_id IN (FROM d)
UNION SELECT 'likes', like_id, track_id FROM likes WHERE track_id IN (FROM d)
UNION SELECT 'comments', comment_id, track_id FROM comments WHERE track_id IN (FROM d)
"""
