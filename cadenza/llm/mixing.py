"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every document draws an exponential key divided by its quality weight, so a document of twice the
weight tends to come up twice as early.  A source whose target exceeds its size first gives complete
epochs; what is left of the target is filled with the documents of the smallest keys.  The draw is a
hash of the document's id: reruns agree, and a document's copies follow from its own row and one
cut-off key per source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.common import broadcast_up_to, hash_axis, materialise
from cadenza.sources.tables import load

#: Source shares by rank, repeating.
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to (``source``, ``source_size``, ``weight``): ``share`` of all sizes, split by weight.

    No target exceeds ``most`` times its source's size; what is cut off goes to the others by weight.
    Sources are capped in order of size per weight, and the level at the first uncapped one holds
    for all after it.
    """
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    limit = F.lit(most) * F.col("source_size")
    capped = F.coalesce(F.sum(limit).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.lit(share) * F.sum("source_size").over(everything) - capped) / open_weight
    levels = sizes.withColumn("_level", level).withColumn("_free", F.col("_level") * F.col("weight") < limit)
    common = F.max(F.when(F.col("_free"), F.col("_level"))).over(everything)
    return levels.withColumn("target", F.when(F.col("_free"), common * F.col("weight")).otherwise(limit)).drop("_level", "_free")


def _cut_offs(rows: DataFrame, targets: DataFrame, count: int) -> DataFrame:
    """Per source: whole ``epochs`` and the key ``cut`` up to which documents come once more.

    The running sum goes over key ranges first and then only over the range in which it passes the
    rest of the target, so a source of any size is never summed in one task.
    """
    ranges = max(64, math.ceil(count / 50_000))
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    plan = (targets.where("source_size > 0").withColumn("epochs", F.floor(F.col("target") / F.col("source_size")))
            .select("source", "epochs", rest.alias("rest")))
    spot = F.floor((1 - F.exp(-F.col("key"))) * ranges)
    sums = rows.groupBy("source", spot.alias("range")).agg(F.sum("size").alias("held"))
    so_far = F.sum("held").over(Window.partitionBy("source").orderBy("range"))
    passing = (sums.withColumn("before", so_far - F.col("held")).join(plan.where("rest > 0"), sums.source.eqNullSafe(plan.source))
               .where("before < rest and before + held >= rest").select(sums.source, "range", "before", "rest"))
    inside = rows.withColumn("range", spot).alias("r").join(
        F.broadcast(passing).alias("p"), F.expr("r.source <=> p.source and r.range = p.range"))
    keys = inside.groupBy("r.source", "key", "before", "rest").agg(F.sum("size").alias("held"))
    upto = F.col("before") + F.sum("held").over(Window.partitionBy("source").orderBy("key"))
    nearest = F.min_by("key", F.struct(F.abs(F.col("upto") - F.col("rest")), "key"))
    start = F.first("before")
    cuts = (keys.withColumn("upto", upto).groupBy("source")
            .agg(F.when(F.first("rest") - start > F.min(F.abs(F.col("upto") - F.col("rest"))), nearest)
                 .otherwise(F.min("key") * (1 - 1e-12)).alias("cut")))
    return plan.join(cuts, plan.source.eqNullSafe(cuts.source), "left").select(plan.source, "epochs", "cut")


def mix(docs: DataFrame, *, size: Column, weight: Column, source: str = "source", doc_id: str = "doc_id",
        shares: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, column: str = "copies") -> DataFrame:
    """Add ``column``: how many times each document enters the mix.

    Sources, ordered by code point with null last, get the ``shares`` in turn.  ``size`` is a document's
    words (null: none) and ``weight`` its quality (above 0; null counts as 1).  Rows that share an id share
    their draw and enter together.  Documents of sources without any words do not enter.  The columns
    ``source_size`` and ``target`` of each document's source come along; existing ones are replaced.
    """
    draw = (hash_axis(F.col(doc_id).cast("string"), F.lit("draw")) + 1) / F.lit(float(1 << 62))
    key = -F.log(F.least(draw, F.lit(1 - 1e-16))) / F.coalesce(weight, F.lit(1.0))
    rows = materialise(docs.select(F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
                                   key.alias("key")), "mixing")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.get(F.lit(list(shares)), F.pmod(rank - 1, F.lit(len(shares))))
    targets = materialise(source_targets(sizes.withColumn("weight", turn), share, most), "mixing")
    cuts = _cut_offs(rows, targets, targets.agg(F.sum("n")).first()[0] or 0)
    cuts = targets.join(cuts.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
    cuts = materialise(cuts.select(F.col("source").alias("_cadenza_source"), "source_size", "target", "epochs", "cut"), "mixing")
    extra = F.when(F.col("_cadenza_key") <= F.col("cut"), 1).otherwise(0)
    return (docs.drop("source_size", "target", column).withColumn("_cadenza_key", key)
            .join(broadcast_up_to(cuts, 100_000), F.col(source).eqNullSafe(F.col("_cadenza_source")))
            .withColumn(column, F.coalesce((F.col("epochs") + extra).cast("int"), F.lit(0)))
            .drop("_cadenza_source", "_cadenza_key", "epochs", "cut"))


def prose_weight(text: Column, words: Column) -> Column:
    """Quality weight from the mean word length: 1 for that of running prose, less the further off."""
    mean = F.length(text) / F.greatest(words, F.lit(1))
    return F.coalesce(1 / (1 + F.abs(mean - 6) / 6), F.lit(0.5))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the words that a mix of one and a half times the corpus takes of each."""
    docs = load(spark, base_dir, "documents").withColumn("size", word_count(F.col("text")))
    docs = materialise(docs.select("doc_id", "source", "size", prose_weight(F.col("text"), F.col("size")).alias("quality")), "mixing")
    mixed = mix(docs, size=F.col("size"), weight=F.col("quality"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")
