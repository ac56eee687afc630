"""Ingest and layout jobs: validated loads, partitioned copies, schema migration, retention, shards.

The operational store keeps every table as versions under one root (see
``cadenza.sources.versions``).  A load validates each input table against the declared rules,
quarantines rejects with their reasons, upserts the accepted rows by id, and writes a new
version of every table, parents before children, so children are checked against the parent
rows that were actually loaded.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.json import flag_invalid_json
from cadenza.operators.changes import upsert
from cadenza.operators.ordinal import global_ordinal
from cadenza.operators.rules import out_of_range, too_long
from cadenza.schema import FOREIGN_KEYS, JSON_COLUMNS, KEYS, MAX_LENGTH, NOT_NULL, TABLES
from cadenza.session import run_dir, shared_dir
from cadenza.sources import versions
from cadenza.sources.files import fill_defaults
from cadenza.sources.layout import (list_partition, partition_counts, remainder_bucket, shard_of, write_partitioned,
                                    write_shards, year_ranges)
from cadenza.sources.periods import MonthlyTable
from cadenza.sources.tables import Tables, distinct_listens, table_path

INGEST_ORDER = ["plans", "genres", "listeners", "artists", "albums", "tracks", "listens", "likes", "comments", "follows"]

# Defaults applied to missing values before validation.
INGEST_DEFAULTS = {"listens": {"completed": True, "quality": "normal"}, "comments": {"status": "visible"}}


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]))


def row_checks(table: str) -> list[tuple[str, Column]]:
    """Per-row rules of a table, as (reason, failure test)."""
    checks = [(f"not_null:{c}", F.col(c).isNull()) for c in [KEYS[table]] + NOT_NULL.get(table, [])]
    checks += [(f"too_long:{c}", too_long(c, n)) for c, n in MAX_LENGTH.get(table, {}).items()]
    checks += [(f"json:{c}", F.col(f"__bad_{c}")) for c in JSON_COLUMNS.get(table, [])]
    if table == "comments":
        checks.append(("rating_range", out_of_range("rating", 1, 5)))
    return checks


def _flag_missing(df: DataFrame, fk: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Flag rows whose non-null ``fk`` is not among ``parent_keys`` (a loaded table's unique ids)."""
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("__pk")).withColumn(flag, F.lit(True))
    j = df.join(keys, df[fk] == keys["__pk"], "left").drop("__pk")
    return j.withColumn(flag, F.col(fk).isNotNull() & F.col(flag).isNull())


def validate(table: str, raw: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """``raw`` with a ``reasons`` array (empty when the row is accepted).

    ``loaded`` holds the key column of every parent table already loaded in this run.
    """
    df = fill_defaults(raw, INGEST_DEFAULTS.get(table, {}))
    for c in JSON_COLUMNS.get(table, []):
        df = flag_invalid_json(df, c, f"__bad_{c}")
    checks = row_checks(table)
    for child, fk, parent in FOREIGN_KEYS:
        if child == table and parent != table and parent in loaded:
            df = _flag_missing(df, fk, loaded[parent], f"__miss_{fk}")
            checks.append((f"fk:{fk}", F.col(f"__miss_{fk}")))
    out = df.withColumn("reasons", _reasons(checks)).select(*raw.columns, "reasons")
    return _reject_repeated_emails(out) if table == "listeners" else out


def _reject_repeated_emails(listeners: DataFrame) -> DataFrame:
    """Reject listeners whose email a listener of lower id has; one that is rejected for another reason blocks no email."""
    sound = listeners.where(F.col("email").isNotNull() & (F.size("reasons") == 0))
    first = sound.groupBy("email").agg(F.min("user_id").alias("__first"))
    repeated = F.col("user_id") > F.col("__first")
    reasons = F.when(repeated, F.array_append("reasons", F.lit("email_duplicate"))).otherwise(F.col("reasons"))
    return listeners.join(first, "email", "left").select(*[c for c in listeners.columns if c != "reasons"], reasons.alias("reasons"))


def _reject_orphan_replies(spark: SparkSession, comments: DataFrame, stored_ids: DataFrame | None) -> DataFrame:
    """Reject replies whose parent comment is not loaded, repeating until no reply changes.

    A reply to a rejected comment is itself rejected, which can reject its own replies.  Each
    round joins the replies with only the comments rejected in the previous round (a small
    frontier, checkpointed so the lineage stays short) until the frontier is empty.
    """
    shared_dir(spark)
    ok = comments.where(F.size("reasons") == 0).select("comment_id", "parent_id")
    known = ok.select(F.col("comment_id").alias("__pid"))
    if stored_ids is not None:
        known = known.unionByName(stored_ids.select(F.col("comment_id").alias("__pid")))
    frontier = (ok.where(F.col("parent_id").isNotNull())
                .join(known.distinct(), F.col("parent_id") == F.col("__pid"), "left_anti")
                .select("comment_id").checkpoint())
    bad = frontier
    while not frontier.isEmpty():
        frontier = (ok.join(frontier.select(F.col("comment_id").alias("__p")), F.col("parent_id") == F.col("__p"), "left_semi")
                    .select("comment_id").join(bad, "comment_id", "left_anti").checkpoint())
        bad = bad.unionByName(frontier).checkpoint()
    flagged = bad.select("comment_id", F.lit(True).alias("__orphan"))
    return (comments.join(flagged, "comment_id", "left")
            .withColumn("reasons", F.when(F.col("__orphan"), F.array_append("reasons", F.lit("fk:parent_id")))
                        .otherwise(F.col("reasons")))
            .drop("__orphan"))


def _parents(table: str) -> set[str]:
    return {parent for child, _, parent in FOREIGN_KEYS if child == table and parent != table}


def load_levels(order: list[str] = INGEST_ORDER) -> list[list[str]]:
    """Tables grouped so that every table's parents sit in earlier groups (parents first)."""
    levels, placed = [], set()
    remaining = list(order)
    while remaining:
        level = [t for t in remaining if _parents(t) & set(order) <= placed]
        if not level:
            raise ValueError("foreign keys form a cycle between tables")
        levels.append(level)
        placed |= set(level)
        remaining = [t for t in remaining if t not in placed]
    return levels


def _load_table(spark: SparkSession, base: str, root: str, table: str, loaded: dict[str, DataFrame],
                previous: str | None, version: str) -> tuple:
    key = KEYS[table]
    raw = spark.read.schema(TABLES[table]).parquet(table_path(base, table))
    # Validation feeds the search for orphan replies and two writes (rejects and the table); keep it
    # rather than recompute it, Python JSON check included.  Lost blocks are rebuilt from the lineage.
    valid = checked = validate(table, raw, loaded).persist()
    stored = versions.read_version(spark, root, table, previous) if previous else None
    if table == "comments":
        checked = _reject_orphan_replies(spark, checked, stored.select(key) if stored is not None else None)
    rejected = checked.where(F.size("reasons") > 0)
    accepted = fill_defaults(checked.where(F.size("reasons") == 0).drop("reasons"),
                             INGEST_DEFAULTS.get(table, {})).dropDuplicates([key])
    target = accepted if stored is None else upsert(stored, accepted, [key])
    path = f"{root}/{table}/v={version}"
    target.write.parquet(path)
    rejected.write.parquet(f"{root}/_rejects/{table}/v={version}")
    written = spark.read.parquet(path)
    read_n, rejected_n = checked.agg(F.count(F.lit(1)), F.count_if(F.size("reasons") > 0)).first()
    loaded_n, top = written.agg(F.count(key), F.max(key)).first()
    valid.unpersist()
    return written.select(key), (table, read_n, loaded_n, rejected_n, (top or 0) + 1)


def ingest_tables(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Load the raw tables under ``base`` into the operational store at ``root``.

    Returns one row per table: input rows, distinct ids stored, input rows rejected.  The
    same input loaded twice stores the same rows.  Tables whose parents are all loaded are
    loaded concurrently (their Spark jobs share the cluster); children wait for their parents.
    """
    shared_dir(spark)
    previous = versions.latest(spark, root)
    version = versions.new_version()
    loaded: dict[str, DataFrame] = {}
    summary = {}
    for level in load_levels():
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            futures = {t: pool.submit(_load_table, spark, base, root, t, dict(loaded), previous, version) for t in level}
            for table, fut in futures.items():
                loaded[table], summary[table] = fut.result()
    report = spark.createDataFrame(
        [summary[t] for t in INGEST_ORDER],
        "table_name string, rows_read long, rows_loaded long, rows_rejected long, next_id long")
    # The id sequences continue after the stored maximum of each table.
    report.write.parquet(f"{root}/_sequences/v={version}")
    versions.commit(spark, root, version)
    return spark.read.parquet(f"{root}/_sequences/v={version}").drop("next_id")


def ingest_catalog_files(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw tables into a fresh operational store, then refresh its partitioned copies."""
    root = run_dir(spark, "store")
    report = ingest_tables(spark, base, root)
    last = versions.latest(spark, root)
    t = {name: versions.read_version(spark, root, name, last) for name in ["listens", "tracks", "genres", "likes"]}
    refresh_copies(spark, t["listens"], t["tracks"], t["genres"], t["likes"], f"{root}/copies/v={last}")
    return report


COPY_YEARS = [2023, 2024, 2025]
GENRE_LISTS = {"rock": ["Rock", "rock"], "pop": ["Pop", "pop"], "hiphop": ["Hip-Hop", "hip-hop"], "jazz": ["Jazz", "jazz"]}
GENRE_PARTITIONS = list(GENRE_LISTS) + ["other"]
LIKE_BUCKETS = 4


def with_genre_list(tracks: DataFrame, genres: DataFrame) -> DataFrame:
    """Tracks with their ``genre_name`` (Other if there is none) and the ``genre_list`` partition it belongs to."""
    names = genres.select("genre_id", F.col("name").alias("genre_name"))
    named = tracks.join(names, "genre_id", "left").select(*tracks.columns, F.coalesce("genre_name", F.lit("Other")).alias("genre_name"))
    return named.withColumn("genre_list", list_partition("genre_name", GENRE_LISTS, "other"))


def refresh_copies(spark: SparkSession, listens: DataFrame, tracks: DataFrame, genres: DataFrame, likes: DataFrame,
                   out: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Write the yearly listens copy, the genre-list tracks copy and the user-hash likes copy.

    Returns the rows per partition of the first two, empty partitions included.
    """
    load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    l = distinct_listens(listens.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull()))
    write_partitioned(l, year_ranges("listened_at", COPY_YEARS), "year", f"{out}/listens_by_year")
    with_genre_list(tracks, genres).write.partitionBy("genre_list").parquet(f"{out}/tracks_by_genre")
    k = likes.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull()) \
        .withColumn("created_at", F.coalesce("created_at", F.lit(load_time).cast("timestamp_ntz")))
    write_partitioned(k, remainder_bucket("user_id", LIKE_BUCKETS), "user_bucket", f"{out}/likes_by_user")
    years = partition_counts(spark, f"{out}/listens_by_year", "year", [str(y) for y in COPY_YEARS])
    lists = partition_counts(spark, f"{out}/tracks_by_genre", "genre_list", GENRE_PARTITIONS)
    return (years.select(F.lit("listens_by_year").alias("copy"), F.col("year").alias("partition"),
                         F.col("rows").cast("bigint"))
            .unionByName(lists.select(F.lit("tracks_by_genre").alias("copy"), F.col("genre_list").alias("partition"),
                                      F.col("rows").cast("bigint"))))


def refresh_partitioned_copies(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return refresh_copies(spark, t.listens, t.tracks, t.genres, t.likes, run_dir(spark, "copies"))


REFRESH_PARTITIONED_COPIES_SQL = """
WITH l AS (SELECT DISTINCT listen_id, listened_at FROM listens WHERE user_id IS NOT NULL AND track_id IS NOT NULL
           AND listened_at >= TIMESTAMP '2023-01-01' AND listened_at < TIMESTAMP '2026-01-01'),
     y AS (SELECT * FROM (VALUES ('2023'), ('2024'), ('2025')) v(p)),
     g AS (SELECT CASE WHEN n IN ('Rock', 'rock') THEN 'rock' WHEN n IN ('Pop', 'pop') THEN 'pop'
                       WHEN n IN ('Hip-Hop', 'hip-hop') THEN 'hiphop' WHEN n IN ('Jazz', 'jazz') THEN 'jazz'
                       ELSE 'other' END AS p
           FROM (SELECT coalesce(g.name, 'Other') AS n FROM tracks t LEFT JOIN genres g ON t.genre_id = g.genre_id)),
     gp AS (SELECT * FROM (VALUES ('rock'), ('pop'), ('hiphop'), ('jazz'), ('other')) v(p))
SELECT 'listens_by_year' AS copy, y.p AS partition, (SELECT count(*) FROM l WHERE year(listened_at)::VARCHAR = y.p) AS rows FROM y
UNION ALL
SELECT 'tracks_by_genre', gp.p, (SELECT count(*) FROM g WHERE g.p = gp.p) FROM gp
"""

# Migration steps: (table, action, column, type, default).  "add" adds a column holding the
# default, "not_null" fills missing values with the default so the column can be declared not
# null, "drop" removes a column.  Every row is kept.
MIGRATION = [
    ("plans", "add", "is_active", "boolean", True),
    ("listeners", "not_null", "country", "string", "unknown"),
    ("listeners", "add", "marketing_opt_in", "boolean", False),
    ("artists", "drop", "description", None, None),
    ("tracks", "add", "explicit", "boolean", None),
    ("tracks", "not_null", "mood", "string", "unknown"),
    ("listens", "not_null", "completed", "boolean", True),
    ("listens", "not_null", "quality", "string", "normal"),
    ("comments", "not_null", "status", "string", "visible"),
    ("comments", "drop", "mentioned_users", None, None),
]


def evolve(df: DataFrame, steps: list[tuple]) -> DataFrame:
    """Apply add / not_null / drop steps to one table, keeping every row."""
    for _, action, col, dtype, default in steps:
        if action == "add":
            df = df.withColumn(col, F.lit(default).cast(dtype))
        elif action == "not_null":
            df = df.withColumn(col, F.coalesce(F.col(col), F.lit(default).cast(dtype)))
        elif action == "drop":
            df = df.drop(col)
        else:
            raise ValueError(f"unknown migration step {action}")
    return df


def migrate(spark: SparkSession, base: str, out: str, steps: list[tuple] = MIGRATION) -> DataFrame:
    """Write every migrated table under ``out``; report rows before and after and not-null violations."""
    reports = []
    for table in sorted({s[0] for s in steps}):
        own = [s for s in steps if s[0] == table]
        src = Tables(spark, base)[table]
        evolve(src, own).write.parquet(f"{out}/{table}")
        new = spark.read.parquet(f"{out}/{table}")
        required = [s[2] for s in own if s[1] == "not_null"]
        nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in required], F.lit(0))
        reports.append(src.agg(F.count(F.lit(1)).alias("rows_before")).crossJoin(
            new.agg(F.count(F.lit(1)).alias("rows_after"), nulls.cast("bigint").alias("null_violations")))
            .select(F.lit(table).alias("table_name"), "rows_before", "rows_after", "null_violations",
                    F.lit(len(src.columns)).alias("columns_before"), F.lit(len(new.columns)).alias("columns_after")))
    return reduce(lambda a, b: a.unionByName(b), reports)


def evolve_schema(spark: SparkSession, base: str) -> DataFrame:
    return migrate(spark, base, run_dir(spark, "migration"))


def country_lookup(listeners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalise countries: (lookup of country_id and name, listeners with country_id).

    Ids follow code-point order of the exact stored strings; the numbering is a distributed
    ordinal over the distinct values.
    """
    names = listeners.where(F.col("country").isNotNull()).select(F.col("country").alias("name")).distinct()
    lookup = global_ordinal(names, ["name"], name="country_id").select("country_id", "name")
    keyed = listeners.join(lookup.withColumnRenamed("name", "country"), "country", "left")
    return lookup, keyed.select(*[c if c != "country" else "country_id" for c in listeners.columns])


def normalise_countries(spark: SparkSession, base: str, out: str) -> DataFrame:
    lookup, keyed = country_lookup(Tables(spark, base).listeners)
    lookup.write.parquet(f"{out}/countries")
    keyed.write.parquet(f"{out}/listeners")
    return spark.read.parquet(f"{out}/listeners").select("user_id", "country_id")


def extract_country_lookup(spark: SparkSession, base: str) -> DataFrame:
    return normalise_countries(spark, base, run_dir(spark, "countries"))


EXTRACT_COUNTRY_LOOKUP_SQL = """
WITH c AS (SELECT country, row_number() OVER (ORDER BY country) AS country_id
           FROM (SELECT DISTINCT country FROM listeners WHERE country IS NOT NULL))
SELECT l.user_id, c.country_id::BIGINT AS country_id FROM listeners l LEFT JOIN c ON l.country = c.country
"""


def purge(listens: DataFrame, as_of: str, keep_for: str, out: str) -> tuple[DataFrame, int]:
    """Retention: store distinct listens by month under ``out`` and keep those from ``as_of - keep_for`` on, and those without a time.

    Returns the retained table and the number of listens removed.  Once stored, a table is purged in place
    (see ``MonthlyTable.purge``): only the month that holds the limit is written again.
    """
    spark = listens.sparkSession
    limit = spark.range(1).select(F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {keep_for}")).first()[0]
    table = MonthlyTable(spark, out, "listened_at")
    table.replace_months(distinct_listens(listens))
    removed = table.purge(limit)
    kept = table.read()
    return (listens.limit(0) if kept is None else kept.select(*listens.columns)), removed


def purge_old_listens(spark: SparkSession, base: str, as_of: str = "2025-06-30 00:00:00") -> DataFrame:
    """Listens of the two years before ``as_of``; the number removed is written to a report beside them."""
    out = run_dir(spark, "retention")
    kept, removed = purge(Tables(spark, base).listens, as_of, "2 YEARS", f"{out}/listens")
    spark.createDataFrame([(as_of, removed)], "as_of string, removed bigint").write.parquet(f"{out}/report")
    return kept


PURGE_OLD_LISTENS_SQL = """
SELECT DISTINCT * FROM listens WHERE listened_at IS NULL OR listened_at >= TIMESTAMP '2023-06-30 00:00:00'
"""

TRACK_SHARDS = [("shard_1", 1, 50_000), ("shard_2", 50_000, 100_000_000_000)]


def route_tracks_to_shards(spark: SparkSession, base: str) -> DataFrame:
    """Assign each track to the shard owning its id; unowned ids are rejected from the write."""
    tracks = Tables(spark, base).tracks
    write_shards(tracks, "track_id", TRACK_SHARDS, f"{run_dir(spark, 'shards')}/tracks")
    return tracks.select("track_id", shard_of("track_id", TRACK_SHARDS).alias("shard"))


ROUTE_TRACKS_TO_SHARDS_SQL = """
SELECT track_id, CASE WHEN track_id >= 1 AND track_id < 50000 THEN 'shard_1'
                      WHEN track_id >= 50000 AND track_id < 100000000000 THEN 'shard_2' END AS shard FROM tracks
"""
