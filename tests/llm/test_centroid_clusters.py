"""Clusters against a plain loop over exact whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

from purchase_analytics.llm import centroid_clusters
from purchase_analytics.llm.centroid_clusters import cluster_vectors

VECTORS = "vec_id bigint, embedding array<float>, cluster string"


def plain_clusters(vectors, k, rounds, scale):
    """``vectors``: (id, components). Centroids and the cluster and distance of each id."""
    points = [(i, [math.floor(x * scale) for x in v]) for i, v in vectors]
    start = sorted(points, key=lambda p: hashlib.sha256(f"1:{p[0]}".encode()).hexdigest())
    centroids = [p for _, p in start[:k]]
    for last in [False] * rounds + [True]:
        nearest = {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids)) for i, p in points}
        if last:
            return centroids, {i: (n, d) for i, (d, n) in nearest.items()}
        for n in range(len(centroids)):
            own = [p for i, p in points if nearest[i][1] == n]
            centroids[n] = [sum(c) // len(own) for c in zip(*own)] if own else centroids[n]


def test_clusters_match_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(centroid_clusters, "CHUNK", 37)
    rng = random.Random(4)
    # Few distinct values, exact as 32-bit floats, so that ties are common.
    vectors = [(i, [rng.choice([-1.5, -0.25, 0.0, 0.5, 2.0]) + i % 3 for _ in range(6)]) for i in range(500)]
    odd = [(900, None, ""), (901, [1.0] * 5, ""), (902, [1.0] * 5 + [None], ""), (903, [1.0] * 5 + [float("nan")], ""),
           (904, [float("-inf")] + [1.0] * 5, "")]
    rows = spark.createDataFrame([*((i, v, "clash") for i, v in vectors), *odd], VECTORS).repartition(5)
    for k in (1, 7):
        found, centroids = cluster_vectors(rows, k, rounds=3, width=6, scale=4)
        want, nearest = plain_clusters(vectors, k, 3, 4)
        assert centroids == want
        assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == nearest


def test_few_repeated_and_huge_vectors(spark):
    rows = spark.createDataFrame([(1, [1e30, 0.0], ""), (1, [1e30, 0.0], ""), (None, [-1e30, 0.0], "")], VECTORS)
    found, centroids = cluster_vectors(rows, 16, width=2)
    assert len(centroids) == 3 and found.count() == 3 and found.where("distance != 0").count() == 0
    found, centroids = cluster_vectors(rows.limit(0), 16, width=2)
    assert centroids == [] and found.count() == 0
