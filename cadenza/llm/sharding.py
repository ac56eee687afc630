"""Equal-sized shards by histogram sort.

Rows have a place on a key axis.  Instead of sorting them, each round counts the exact bytes that lie
below candidate boundaries, keeps the boundaries that are close enough to an equal share and looks
closer where none is.  Only these counts reach the driver.  With the boundaries known, every row's
shard follows from its own key, and the rows are exchanged once.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.common import broadcast_up_to, hash_axis, materialise
from cadenza.operators.bounds import bucket_index
from cadenza.sources.tables import load

_END = 1 << 62


def _splitters(keys: DataFrame, axis: str, aims: list[float], near: float, probes: int) -> list[tuple[int, int, int]]:
    """For each aim (bytes to lie below) a boundary on ``axis``: (boundary, bytes below, bytes at it).

    ``keys`` holds one row of ``bytes`` per place.  Bytes at the boundary are given only where one
    place holds so much that no boundary beside it is near the aim; they are 0 otherwise.
    """
    spans = {k: (0, _END, 0) for k in range(len(aims))}
    found: dict[int, tuple[int, int, int]] = {}
    while spans:
        open_ = sorted({(lo, hi, below) for lo, hi, below in spans.values()})
        lows, widths = [lo for lo, _, _ in open_], [max(1, -(-(hi - lo) // probes)) for lo, hi, _ in open_]
        part = bucket_index(F.col(axis), F.lit(lows), len(lows)) - 1
        counts = (keys.where(F.get(F.lit([hi for _, hi, _ in open_]), part) > F.col(axis)).where(part >= 0)
                  .groupBy(part.alias("part"), F.floor((F.col(axis) - F.get(F.lit(lows), part)) / F.get(F.lit(widths), part)).alias("probe"))
                  .agg(F.sum("bytes").alias("bytes"), F.min(axis).alias("first"), F.max(axis).alias("last")).collect())
        for k, span in list(spans.items()):
            at = open_.index(span)
            cells = sorted((r for r in counts if r["part"] == at), key=lambda r: r["first"])
            ends = list(accumulate((r["bytes"] for r in cells), initial=span[2]))
            i = min(bisect_right(ends, aims[k]), len(cells)) - 1
            if i < 0:
                found[k] = (span[0], span[2], 0)
            elif min(aims[k] - ends[i], abs(ends[i + 1] - aims[k])) <= near:
                after = abs(ends[i + 1] - aims[k]) < aims[k] - ends[i]
                found[k] = (cells[i]["last"] + 1, ends[i + 1], 0) if after else (cells[i]["first"], ends[i], 0)
            elif cells[i]["first"] == cells[i]["last"]:
                found[k] = (cells[i]["first"], ends[i], cells[i]["bytes"])
            else:
                spans[k] = (cells[i]["first"], cells[i]["last"] + 1, ends[i])
                continue
            del spans[k]
    return [found[k] for k in range(len(aims))]


def assign_shards(docs: DataFrame, shards: int, *, size: Column, group: Column, row: Column, tolerance: float = 0.001,
                  slice_bytes: int = 64 << 20, probes: int = 256) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``size`` is a row's bytes (null: none).  Rows of equal ``group`` are neighbours on the key axis and
    share a shard unless the group holds more bytes than a shard; such a group
    is split between its rows, told apart by ``row``.  Boundaries are as near to equal bytes as
    ``tolerance`` asks, or as near as whole groups and rows allow.  Equal rows stay together.  A shard may
    stay empty when there are fewer rows than shards.  Existing columns named shard or slot are replaced.
    """
    g, r, b = "_cadenza_group", "_cadenza_row", "_cadenza_bytes"
    placed = docs.withColumns({g: hash_axis(group), r: hash_axis(row), b: F.coalesce(size, F.lit(0)).cast("bigint")})
    keys = materialise(placed.select(F.col(g).alias("group"), F.col(r).alias("row"), F.col(b).alias("bytes")), "sharding")
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    share = total / shards
    aims = [share * k for k in range(1, shards)]
    cuts = []
    within: dict[int, list[tuple[float, int]]] = {}
    for aim, (place, below, held) in zip(aims, _splitters(keys, "group", aims, tolerance * share, probes)):
        if held > share:
            within.setdefault(place, []).append((aim - below, held))
        else:
            cuts.append((place + (aim - below > held / 2), 0))
    for place, inner in within.items():
        rows = keys.where(F.col("group") == place)
        for (aim, _), (at, below, held) in zip(inner, _splitters(rows, "row", [a for a, _ in inner], tolerance * share, probes)):
            cuts.append((place, at + (held > 0 and aim - below > held / 2)))
    cuts.sort()

    def spread(group_axis: str, row_axis: str) -> tuple[Column, Column]:
        bounds = F.array(*[F.struct(F.lit(p).cast("bigint").alias("g"), F.lit(q).cast("bigint").alias("r")) for p, q in cuts])
        return (bucket_index(F.struct(F.col(group_axis).alias("g"), F.col(row_axis).alias("r")), bounds, len(cuts)),
                F.pmod(row_axis, F.lit(slices)).cast("int"))

    slices = max(1, math.ceil(share / slice_bytes))
    shard, piece = spread("group", "row")
    sizes = materialise(keys.groupBy(shard.alias("shard"), piece.alias("_cadenza_slice")).agg(F.count("*").alias("n")), "sharding")
    before = Window.partitionBy("shard").orderBy("_cadenza_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_cadenza_slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_cadenza_start"))
    shard, piece = spread(g, r)
    ordered = Window.partitionBy("shard", "_cadenza_slice").orderBy(g, r)
    return (placed.drop("shard", "slot").withColumns({"shard": shard, "_cadenza_slice": piece})
            .withColumn("slot", F.row_number().over(ordered))
            .join(broadcast_up_to(starts, 100_000), ["shard", "_cadenza_slice"])
            .withColumn("slot", F.col("slot") - 1 + F.col("_cadenza_start"))
            .select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, copies of a text side by side."""
    binary = F.col("text").cast("binary")
    docs = load(spark, base_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(binary).alias("text_crc32"), F.xxhash64("text").alias("same_text"))
    placed = assign_shards(docs, 8, size=F.col("size"), group=F.col("same_text"), row=F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
