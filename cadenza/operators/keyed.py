"""Keyed structures as long tables: hashes, sorted sets, queues, expiring keys and transfers.

Each structure is a log of writes; reading it is an aggregate per key (latest write wins),
never a replay in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.ordinal import descending, ordinal_within


def latest_fields(writes: DataFrame, entity: str, field: str, value: str, seq: str) -> DataFrame:
    """The current record of every entity from a log of field writes: a map field -> latest value."""
    latest = writes.groupBy(entity, field).agg(F.max_by(value, seq).alias("__v"))
    return latest.groupBy(entity).agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct(field, "__v"))))
                                      .alias("fields"))


def latest_scores(scores: DataFrame, board: str, member: str, score: str, seq: str) -> DataFrame:
    """The latest score of every member of every board."""
    return scores.groupBy(board, member).agg(F.max_by(score, seq).alias(score))


def leaderboard(scores: DataFrame, board: str, member: str, score: str) -> DataFrame:
    """Every member with its 0-based rank (highest score first, ties by member descending) and the board size."""
    ranked = ordinal_within(scores, [board], [descending(score), descending(member)], name="__pos")
    sizes = scores.groupBy(board).agg(F.count(F.lit(1)).alias("board_size"))
    return ranked.join(sizes, board).withColumn("rank", (F.col("__pos") - 1).cast("bigint")).drop("__pos")


def leaderboard_top(scores: DataFrame, board: str, member: str, score: str, k: int) -> DataFrame:
    return leaderboard(scores, board, member, score).where(F.col("rank") < k)


def apply_transfers(balances: DataFrame, transfers: DataFrame, account: str, amount: str,
                    source: str = "from_account", target: str = "to_account") -> DataFrame:
    """Balances after paired transfers: each moves ``amount`` from one account to another.

    Every transfer becomes a debit and a credit, so the total over all accounts is conserved.
    """
    moves = transfers.select(F.explode(F.array(
        F.struct(F.col(source).alias(account), (-F.col(amount)).alias("d")),
        F.struct(F.col(target).alias(account), F.col(amount).alias("d")))).alias("m")).select("m.*")
    delta = moves.groupBy(account).agg(F.sum("d").alias("__d"))
    return (balances.join(delta, account, "left")
            .withColumn(amount, (F.col(amount) + F.coalesce("__d", F.lit(0))).cast(balances.schema[amount].dataType))
            .drop("__d"))


def fifo_split(items: DataFrame, queue: str, order: list[str | Column], n: int) -> tuple[DataFrame, DataFrame]:
    """(the n oldest items of each queue, the backlog left behind)."""
    pos = ordinal_within(items, [queue], order, name="__pos")
    return pos.where(F.col("__pos") <= n).drop("__pos"), pos.where(F.col("__pos") > n).drop("__pos")


def ttl_status(writes: DataFrame, key: str, value: str, ts: str, ttl_seconds: str, as_of,
               seq: str | None = None) -> DataFrame:
    """Value and remaining life (seconds, rounded half up) of every key as of a moment.

    The latest write of a key (by ``seq``, or else by time) decides; a null ``ttl_seconds`` never expires (-1).  An expired
    key reads as null with -2.
    """
    latest = writes.groupBy(key).agg(F.max_by(F.struct(value, ts, ttl_seconds), seq or ts).alias("w"))
    now = F.lit(as_of).cast("timestamp_ntz")
    expiry = F.timestamp_add("SECOND", F.col("w." + ttl_seconds), F.col("w." + ts))
    left = F.floor((F.timestamp_diff("MICROSECOND", now, expiry) + 500_000) / F.lit(1_000_000))
    alive = F.col("w." + ttl_seconds).isNull() | (expiry > now)
    return latest.select(
        key, F.when(alive, F.col("w." + value)).alias(value),
        F.when(F.col("w." + ttl_seconds).isNull(), F.lit(-1)).when(alive, left).otherwise(F.lit(-2)).cast("bigint").alias("ttl"))
