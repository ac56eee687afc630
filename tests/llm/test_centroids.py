"""Clusters against a full scan in every round; the vectors are made up."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from cadenza.llm.centroids import cluster

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector int"


def by_full_scans(rows, dimensions, clusters, rounds):
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    first = sorted(points, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))[:clusters]
    centroids = [v for _, v in first]
    for turn in range(rounds + 1):
        far = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in points]
        own = [d.index(min(d)) for d in far]
        for k in range(len(centroids)) if turn < rounds else ():
            members = [v for (_, v), c in zip(points, own) if c == k]
            centroids[k] = [sum(x) // len(members) for x in zip(*members)] if members else centroids[k]
    return sorted((i, k, d[k]) for (i, _), k, d in zip(points, own, far)), centroids


@pytest.mark.parametrize("rounds", [0, 3, 9])
def test_same_clusters_as_full_scans(spark, rounds):
    rng = random.Random(rounds)
    # Few distinct values, so that distances tie; a third of the rows are one vector.
    rows = [(k, [rng.randrange(-3, 4) / 4 + (k % 5) * (j == 0) for j in range(6)]) for k in range(600)]
    rows += [(600 + k, [0.25] * 6) for k in range(300)] + rows[:5]
    odd = [(-1, None), (-2, []), (-3, [1.0] * 5), (-4, [None] * 6), (-5, [math.nan] * 6), (-6, [math.inf] * 6), (-7, [1e30] * 6)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(5)
    found, centroids = cluster(table, dimensions=6, clusters=7, rounds=rounds)
    assert (sorted(map(tuple, found.collect())), centroids) == by_full_scans(rows, 6, 7, rounds)


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0], None, None), (1, [1.0, 2.0], None, None)], SCHEMA)
    found, centroids = cluster(table, dimensions=2)
    assert len(centroids) == 2 and found.where((F.col("cluster") == 0) & (F.col("distance") == 0)).count() == 2
    found, centroids = cluster(table.limit(0), dimensions=2)
    assert centroids == [] and found.columns == ["vec_id", "cluster", "distance"] and found.count() == 0
