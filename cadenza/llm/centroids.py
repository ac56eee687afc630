"""Centroid clustering with ns-bounds.

Each vector keeps, for every centroid, the distance at which it was last measured and the round of that
measurement.  A centroid can have come nearer by no more than the norm of its whole displacement since
then, which is less than the sum of its moves when it turns back.  The centroids of all rounds are kept
for that.  Only centroids that this bound cannot rule out are measured again, exactly.

Vectors are turned into integers first, so that sums, means and distances are exact and do not depend on how
the rows are split over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import materialise
from cadenza.sources.tables import load

#: Integer components stay below this, so that a squared distance of up to 64 of them fits 64 bits.
LARGEST = 1 << 27
#: Relative room for rounding when a bound is compared with a distance.
_ROOM = 1e-6

_STATE = "struct<cluster:int,distance:bigint,measured:array<float>,round:array<int>>"


def nearest(vectors: np.ndarray, history: np.ndarray, own: np.ndarray | None, measured: np.ndarray, rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (of equal ones the first) and squared distance of each of ``vectors``.

    ``history`` holds the centroids of all rounds, the current ones last, and ``own`` the vectors' centroids so far
    (None: not known).  ``measured`` and ``rounds`` are updated where a distance is measured.
    """
    now = history[-1].astype(np.int64)
    best = np.full((len(vectors), len(now)), np.iinfo(np.int64).max)
    if own is None:
        doubtful = np.ones(best.shape, bool)
    else:
        reach = np.sqrt(((vectors - now[own]) ** 2).sum(1))
        moved = np.sqrt(((history.astype(float) - history[-1]) ** 2).sum(2))
        least = measured - moved[rounds, np.arange(len(now))]
        doubtful = least * (1 - _ROOM) - _ROOM * measured <= reach[:, None] * (1 + _ROOM)
        doubtful[np.arange(len(vectors)), own] = True
    for k, centroid in enumerate(now):
        rows = np.flatnonzero(doubtful[:, k])
        best[rows, k] = ((vectors[rows] - centroid) ** 2).sum(1)
        measured[rows, k] = np.sqrt(best[rows, k])
        rounds[rows, k] = len(history) - 1
    cluster = best.argmin(1)
    return cluster, best[np.arange(len(vectors)), cluster]


def _assign(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """``rows`` with ``state`` brought up to the last centroids of ``history``."""
    size = history.shape[1]

    def table(values: pa.Array, width: int, kind) -> np.ndarray:
        return values.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)

    @F.arrow_udf(_STATE)
    def state(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for vectors, before in batches:
            points = table(vectors, history.shape[2], np.int64)
            if len(history) == 1:
                own, measured, rounds = None, np.zeros((len(points), size), np.float32), np.zeros((len(points), size), np.int32)
            else:
                own = before.field("cluster").to_numpy(zero_copy_only=False)
                measured, rounds = table(before.field("measured"), size, np.float32), table(before.field("round"), size, np.int32)
            cluster, distance = nearest(points, history, own, measured, rounds)
            ends = pa.array(np.arange(0, points.shape[0] * size + 1, size, dtype=np.int32))
            yield pa.StructArray.from_arrays(
                [pa.array(cluster, pa.int32()), pa.array(distance, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(measured.ravel())),
                 pa.ListArray.from_arrays(ends, pa.array(rounds.ravel()))], names=["cluster", "distance", "measured", "round"])

    before = F.col("state") if "state" in rows.columns else F.lit(None).cast(_STATE)
    return rows.select("vec_id", "vector", state(F.col("vector"), before).alias("state"))


def _means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The vectors' mean in each cluster, rounded down; a cluster without vectors keeps its centroid."""
    size = centroids.shape[1]
    sums = rows.groupBy("state.cluster").agg(F.count("*").alias("n"), *[F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(size)])
    found = centroids.copy()
    for row in sums.collect():
        found[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
    return found


def whole_components(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))


def cluster(vectors: DataFrame, *, dimensions: int, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1,
            vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """Each vector's ``vec_id``, ``cluster`` and squared ``distance``, and the final centroids.

    Only vectors of ``dimensions`` components take part that are all finite and, times ``scale``, below ``LARGEST``.
    Centroids start as the vectors whose ids have the smallest hashes for ``seed`` (rows without an id come last, equal
    ids go by their vectors); with fewer vectors there are fewer clusters.  Repeated rows count each time.
    A distance tie goes to the smaller number.  The driver holds the centroids of all rounds and no vectors beside them.
    """
    bound = float(LARGEST // scale)
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < bound))
    kept = vectors.where((F.size(vector) == dimensions) & fits)
    rows = materialise(kept.select(F.col(vec_id).alias("vec_id"), whole_components(F.col(vector), scale).alias("vector")), "centroids")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = rows.select(drawn.alias("drawn"), "vector").orderBy(F.asc_nulls_last("drawn"), "vector").limit(clusters).collect()
    if not start:
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    history = np.array([[r["vector"] for r in start]], np.int64)
    for _ in range(rounds):
        rows = materialise(_assign(rows, history), "centroids")
        history = np.concatenate((history, _means(rows, history[-1])[None]))
    rows = materialise(_assign(rows, history).select("vec_id", "state.cluster", "state.distance"), "centroids")
    return rows, history[-1].tolist()


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding, with the clusters' inertia and a digest of their centroids."""
    rows, centroids = cluster(load(spark, base_dir, "embeddings"), dimensions=64)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    # One row for each cluster, so at most as many as there are clusters.
    inertia = {r["cluster"]: r["inertia"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    own = [inertia.get(k, 0) for k in range(len(centroids))]
    return rows.select("vec_id", "cluster", "distance", F.get(F.lit(own).cast("array<bigint>"), F.col("cluster")).alias("cluster_inertia"),
                       F.lit(sum(own)).cast("bigint").alias("inertia"),
                       F.get(F.lit(digests).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"))
