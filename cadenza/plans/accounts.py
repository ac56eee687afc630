"""Jobs over keyed logs: profile fields, expiring keys, account transfers and database statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import keyed
from cadenza.session import run_dir
from cadenza.sources.tables import Tables, distinct_listens


def latest_fields(spark: SparkSession, base: str) -> DataFrame:
    """The current value of every field of every entity: that of the latest write, null included."""
    writes = Tables(spark, base).key_writes.where(F.col("field").isNotNull())
    return writes.groupBy(F.col("key_id").alias("entity_id"), "field").agg(F.max_by("value", "write_seq").alias("value"))


LATEST_FIELDS_SQL = """
SELECT key_id AS entity_id, field, arg_max_null(value, write_seq) AS value FROM key_writes
WHERE field IS NOT NULL GROUP BY key_id, field
"""


def ttl_status(spark: SparkSession, base: str, as_of: str = "2024-12-01 00:00:00") -> DataFrame:
    """Value and remaining seconds of every expiring key as of a moment (-1: never expires, -2: expired)."""
    writes = Tables(spark, base).key_writes.where(F.col("field").isNull() & (F.col("written_at") <= F.lit(as_of).cast("timestamp_ntz")))
    return keyed.ttl_status(writes, "key_id", "value", "written_at", "ttl_seconds", as_of, seq="write_seq")


TTL_STATUS_SQL = """
WITH w AS (SELECT key_id, arg_max(row(value, written_at, ttl_seconds), write_seq) AS r FROM key_writes
           WHERE field IS NULL AND written_at <= TIMESTAMP '2024-12-01' GROUP BY key_id),
     s AS (SELECT key_id, r[1] AS value, r[3] AS life,
                  epoch_us(r[2]) + r[3]::BIGINT * 1000000 - epoch_us(TIMESTAMP '2024-12-01') AS rest FROM w)
SELECT key_id, CASE WHEN life IS NULL OR rest > 0 THEN value END AS value,
       (CASE WHEN life IS NULL THEN -1 WHEN rest > 0 THEN (rest + 500000) // 1000000 ELSE -2 END)::BIGINT AS ttl FROM s
"""


def apply_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Balances after all transfers between known accounts.

    The result is stored first and its total compared with the total before; a difference is an error.
    """
    t = Tables(spark, base)
    zero = F.lit(0).cast("decimal(18,2)")
    before = t.balances.select("account_id", F.coalesce(F.col("balance").cast("decimal(18,2)"), zero).alias("amount"))
    moves = t.transfers.where("amount is not null and from_account <> to_account").distinct()
    for side in ("from_account", "to_account"):
        moves = moves.join(t.balances.select(F.col("account_id").alias(side)), side, "left_semi")
    path = run_dir(spark, "balances")
    keyed.apply_transfers(before, moves, "account_id", "amount").withColumnRenamed("amount", "balance").write.parquet(path)
    after = spark.read.parquet(path)
    totals = before.agg(F.sum("amount")).first()[0], after.agg(F.sum("balance")).first()[0]
    if totals[0] != totals[1]:
        raise ValueError(f"transfers changed the total of all balances from {totals[0]} to {totals[1]}")
    return after


APPLY_TRANSFERS_SQL = """
WITH m AS (SELECT DISTINCT transfer_id, from_account, to_account, amount FROM transfers
           WHERE amount IS NOT NULL AND from_account IN (SELECT account_id FROM balances)
             AND to_account IN (SELECT account_id FROM balances)),
     d AS (SELECT account_id, sum(a) AS a FROM (SELECT from_account AS account_id, -amount AS a FROM m
           UNION ALL SELECT to_account, amount FROM m) GROUP BY account_id)
SELECT b.account_id, (coalesce(b.balance, 0) + coalesce(d.a, 0))::DECIMAL(18, 2) AS balance FROM balances b LEFT JOIN d USING (account_id)
"""


def statement_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Logged statements that differ only in case and white space, with their calls and rows per call."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    text = F.trim(F.regexp_replace(F.translate("query", upper, lower), r"[ \t\n\r]+", " "))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    groups = (Tables(spark, base).statement_stats.where("query is not null").groupBy(text.alias("query"))
              .agg(F.count("*").alias("statements"), total("calls").alias("calls"), total("rows").alias("rows_total")))
    return groups.select(F.md5(F.col("query").cast("binary")).alias("fingerprint"), "query", "statements", "calls", "rows_total",
                         F.expr("CASE WHEN calls <> 0 THEN rows_total DIV calls END").alias("rows_per_call"))


STATEMENT_FINGERPRINTS_SQL = """
WITH s AS (SELECT trim(regexp_replace(translate(query, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \\t\\n\\r]+', ' ', 'g'), ' ') AS q,
                  calls, rows FROM statement_stats WHERE query IS NOT NULL),
     g AS (SELECT q, count(*) AS n, coalesce(sum(calls), 0)::BIGINT AS c, coalesce(sum(rows), 0)::BIGINT AS r FROM s GROUP BY q)
SELECT md5(q) AS fingerprint, q AS query, n AS statements, c AS calls, r AS rows_total,
       (CASE WHEN c <> 0 THEN trunc(r / c) END)::BIGINT AS rows_per_call FROM g
"""


def type_profile_fields(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Profile records with typed columns from values written as database text.

    Malformed values (entity, field and text) are written to ``quarantine``, by default a new folder of the
    shared storage; their columns stay null.
    """
    fields = latest_fields(spark, base)
    held = lambda name: F.max(F.when(F.col("field") == name, F.col("value"))).alias(name)
    names = ("name", "country", "theme", "favorite_genres", "subscription_period", "home")
    rows = fields.groupBy("entity_id").agg(*[held(n) for n in names])
    genres, period, home = (F.col(n) for n in names[3:])
    inner = F.regexp_extract(genres, r"^\{(.*)\}\z", 1)
    parts = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, ",", -1))
    numbers = F.transform(parts, lambda e: e.try_cast("int"))
    listed = genres.rlike(r"^\{((-?[0-9]+|NULL)(,(-?[0-9]+|NULL))*)?\}\z") & F.forall(parts, lambda e: (e == "NULL") | e.try_cast("int").isNotNull())
    day = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
    lo, hi = (F.regexp_extract(period, rf"^\[{day},{day}\)\z", k).try_cast("date") for k in (1, 2))
    ranged = F.coalesce(lo <= hi, F.lit(False))
    number = r"(-?[0-9]+(?:\.[0-9]+)?)"
    x, y = (F.regexp_extract(home, rf"^\({number},{number}\)\z", k).try_cast("double") for k in (1, 2))
    placed = x.isNotNull() & y.isNotNull()
    bad = F.array_compact(F.array(*[F.when(F.col(n).isNotNull() & ~ok, F.lit(n))
                                    for n, ok in (("favorite_genres", listed), ("home", placed), ("subscription_period", ranged))]))
    typed = rows.withColumn("malformed", bad)
    texts = F.create_map(*[c for n in names[3:] for c in (F.lit(n), F.col(n))])
    (typed.select("entity_id", F.explode("malformed").alias("field"), texts.alias("texts"))
     .select("entity_id", "field", F.col("texts")[F.col("field")].alias("text"))
     .write.parquet(quarantine or run_dir(spark, "malformed_fields")))
    return typed.select("entity_id", "name", "country", "theme", F.when(listed, numbers).alias("favorite_genres"),
                        F.when(ranged, lo).alias("period_lo"), F.when(ranged, hi).alias("period_hi"),
                        F.when(placed, x).alias("home_x"), F.when(placed, y).alias("home_y"), "malformed")


def _by_user(rows: DataFrame, order: str, value: Column, name: str) -> DataFrame:
    """Each user's values as a list in ``order``."""
    held = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), value.alias("value"))))
    return rows.where("user_id is not null").groupBy("user_id").agg(held["value"].alias(name))


def export_listener_data(spark: SparkSession, base: str) -> DataFrame:
    """Everything stored about each listener as one JSON document, to answer requests for one's own data.

    Missing values stand as null and empty lists as [].  A document holds all that its listener did, so a very
    busy listener has a large one.
    """
    t = Tables(spark, base)
    tracks = t.likes.where("track_id is not null").select("user_id", "track_id").distinct()
    artists = t.follows.where("artist_id is not null").select("user_id", "artist_id").distinct()
    listens = distinct_listens(t.listens, ["user_id", "listened_at", "track_id"])
    heard = F.struct(F.date_format("listened_at", "yyyy-MM-dd'T'HH:mm:ss").alias("listened_at"), "track_id")
    lists = {
        "playlists": _by_user(t.playlists, "playlist_id", F.col("title"), "playlists"),
        "liked_tracks": _by_user(tracks, "track_id", F.col("track_id"), "liked_tracks"),
        "followed_artists": _by_user(artists, "artist_id", F.col("artist_id"), "followed_artists"),
        "comments": _by_user(t.comments.where("content is not null"), "comment_id", F.col("content"), "comments"),
        "listens": _by_user(listens, "listen_id", heard, "listens"),
    }
    accounts = t.listeners.select("user_id", "username", "email", "country", "date_joined")
    for rows in lists.values():
        accounts = accounts.join(rows, "user_id", "left")
    document = F.struct("username", "email", "country", "date_joined", *[F.coalesce(F.col(name), F.array()).alias(name) for name in lists])
    return accounts.select("user_id", F.to_json(document, {"ignoreNullFields": "false"}).alias("document"))
