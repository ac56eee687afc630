"""Items that are alike because the same people chose them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _audiences(items: DataFrame, busy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``items`` with ``audience``, a number for the set of busy users who chose an item, and those sets' overlaps.

    Items that no busy user chose have a null audience.  Overlaps are (``audience``, ``other``, ``shared``),
    each audience with itself included.
    """
    sets = busy.groupBy("item").agg(F.array_sort(F.collect_list("user")).alias("users"))
    named = sets.groupBy("users").agg(F.min("item").alias("audience"))
    members = named.select("audience", F.explode("users").alias("user"))
    overlaps = (members.join(members.withColumnRenamed("audience", "other"), "user")
                .groupBy("audience", "other").agg(F.count(F.lit(1)).alias("shared")))
    return items.join(sets.join(named, "users").select("item", "audience"), "item", "left"), overlaps


def _least_chosen(items: DataFrame, n: int) -> DataFrame:
    """The ``n`` items of each audience that the fewest users chose."""
    order = Window.partitionBy("audience").orderBy("chosen", "item")
    return items.where(F.col("audience").isNotNull()).withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= n).drop("nth")


def most_similar(choices: DataFrame, k: int, busy_from: int = 1000) -> DataFrame:
    """The ``k`` most similar items of each item, by the share of common users among all who chose either.

    ``choices`` holds distinct (``user``, ``item``) pairs, best read from storage since they are used several
    times.  Returns (``item``, ``similar``, ``position``, ``common``, ``similarity``); equal similarity
    goes to the lower item.

    All pairs of one user's items are formed only for users with fewer than ``busy_from`` items.  Busier
    users count through audiences: two items that only busy users have in common are the more alike
    the fewer users chose them, so the ``k`` + 1 least chosen items of each audience are all that
    can be among the most similar.  Every pair's common users are then counted in full.
    """
    busy_users = choices.groupBy("user").count().where(F.col("count") >= busy_from).select("user")
    busy = choices.join(busy_users, "user", "left_semi")
    items, overlaps = _audiences(choices.groupBy("item").agg(F.count(F.lit(1)).alias("chosen")), busy)

    side = F.struct("item", "chosen", "audience")
    known = choices.join(busy_users, "user", "left_anti").join(items, "item").select("user", side.alias("a"))
    together = known.join(known.withColumnRenamed("a", "b"), "user").where("a.item < b.item").select("a", "b", F.lit(1).alias("n"))
    rare = _least_chosen(items, k + 1).select(F.col("audience").alias("other"), side.alias("b"))
    apart = (items.select("audience", side.alias("a")).join(overlaps, "audience").join(rare, "other").where("a.item <> b.item")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.lit(0).alias("n")))

    pairs = together.unionByName(apart).groupBy("a", "b").agg(F.sum("n").alias("n"))
    pairs = pairs.join(overlaps, (F.col("a.audience") == F.col("audience")) & (F.col("b.audience") == F.col("other")), "left")
    common = F.col("n") + F.coalesce("shared", F.lit(0))
    scored = pairs.select("a.item", F.col("b.item").alias("similar"), common.alias("common"),
                          (common / (F.col("a.chosen") + F.col("b.chosen") - common)).alias("similarity"))
    both = F.explode(F.array(F.struct("item", "similar"), F.struct(F.col("similar").alias("item"), F.col("item").alias("similar"))))
    best = Window.partitionBy("item").orderBy(F.desc("similarity"), "similar")
    return (scored.select(both.alias("pair"), "common", "similarity").select("pair.*", "common", "similarity")
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("item", "similar", "position", "common", "similarity"))
