"""SimHash near-duplicates, found by multi-index hashing.

A text's fingerprint is the bitwise majority of the hashes of its word shingles.  Two fingerprints
that differ in at most ``distance`` bits must, in one of their segments, differ in at most
``distance // segments`` bits.  So every fingerprint is stored under each of its segments, each
segment's small Hamming ball is looked up there, and the matches' whole distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import materialise
from cadenza.llm.components import connected_components
from cadenza.sources.tables import load

_SEED = 42
#: Bits of each byte value at each byte position of a hash: adds up bit counts from byte counts.
_BITS = np.kron(np.eye(8, dtype=np.int64), np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"))


def simhash_of(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of a text, as a signed integer; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(gram, _SEED) for gram in grams], np.uint64)
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(places.ravel(), minlength=2048) @ _BITS
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """SimHash of each text over shingles of ``shingle`` words (shorter texts: all their words)."""

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash_of(t.as_py(), shingle) for t in texts], pa.int64())

    return simhash(text)


def hamming_links(prints: DataFrame, distance: int, segments: int = 2) -> DataFrame:
    """Pairs (``u``, ``v``) of distinct fingerprints ``fp`` that differ in 1 to ``distance`` bits."""
    width = 64 // segments
    ball = [sum(1 << b for b in bits) for r in range(distance // segments + 1) for bits in combinations(range(width), r)]
    parts = [F.shiftrightunsigned("fp", k * width).bitwiseAND(F.lit((1 << width) - 1)) for k in range(segments)]
    table = prints.select(F.col("fp").alias("v"), F.posexplode(F.array(*parts)).alias("segment", "value"))
    probes = (prints.select(F.col("fp").alias("u"), F.posexplode(F.array(*parts)).alias("segment", "near"))
              .select("u", "segment", F.explode(F.transform(F.lit(ball), lambda m: F.col("near").bitwiseXOR(m))).alias("value")))
    close = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= distance
    joined = probes.join(table, (probes.segment == table.segment) & (probes.value == table.value) & (probes.u < table.v) & close)
    return joined.select("u", "v")


def _groups(rows: DataFrame, first: Column, distance: int) -> DataFrame:
    """For each fingerprint ``fp`` of ``rows`` its group's ``root`` and the aggregate ``first`` over its rows."""
    prints = materialise(rows.groupBy("fp").agg(first.alias("first")), "near_dedup")
    roots = connected_components(hamming_links(prints, distance)).withColumnRenamed("node", "fp")
    return prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` and ``component_id``, the smallest id reachable by links.

    Null, empty and blank texts have fingerprint 0 and are linked like any other.  Documents with
    equal fingerprints meet as one node, so thousands of copies cost one row.  A repeated id gives
    repeated rows; a null id never names a group unless the group has no other.
    """
    rows = materialise(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle).alias("fp")), "near_dedup")
    grouped = _groups(rows, F.min("doc_id"), distance)
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(grouped.join(smallest, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id stays.

    The columns stay the same.  A document is told by its id and its text together, so different texts
    that share an id, or have none, are kept apart.  A document with a null id stays only where no other
    document of its group has an id.
    """
    key = {"_cadenza_none": F.col(doc_id).isNull(), "_cadenza_id": F.col(doc_id), "_cadenza_text": F.xxhash64(text)}
    names = list(key)
    rows = materialise(docs.select(*[c.alias(name) for name, c in key.items()], fingerprints(F.col(text), shingle).alias("fp")), "near_dedup")
    kept = _groups(rows, F.min(F.struct(*names)), distance).groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    same = lambda left, right: reduce(Column.__and__, [left[name].eqNullSafe(right[name]) for name in names[1:]])
    keyed = docs.withColumns({name: key[name] for name in names[1:]})
    stay = keyed.join(kept, same(keyed, kept), "left_semi")
    repeated = materialise(rows.groupBy(*names).count().where("count > 1"), "near_dedup")
    if repeated.isEmpty():
        return stay.select(*docs.columns)
    once = stay.join(repeated, same(stay, repeated), "left_anti")
    again = stay.join(repeated, same(stay, repeated), "left_semi").dropDuplicates(names[1:])
    return once.unionByName(again).select(*docs.columns)


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    found = near_duplicates(load(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
