"""Exact centroid clustering against a plain computation of every distance."""

import hashlib
import math
import random

import numpy as np

from weblex.llm.clustering import LARGEST_LONG, cluster_vectors, nearest, run_vector_clusters


def plain_clusters(vectors, count=8, rounds=10, seed=3):
    """vec_id -> (cluster, distance), and the digests of the centres."""
    kept = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v in vectors
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda row: hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest())
    centres = np.array([v for _, v in order[:count]], dtype=object)
    data = np.array([v for _, v in kept], dtype=object)
    for last in [False] * rounds + [True]:
        distances = ((data[:, None] - centres[None]) ** 2).sum(axis=2)
        number = distances.argmin(axis=1)
        if not last:
            for c in range(len(centres)):
                members = data[number == c]
                if len(members):
                    centres[c] = [total // len(members) for total in members.sum(axis=0)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {kept[i][0]: (number[i], distances[i, number[i]]) for i in range(len(kept))}, digests


def check(found, vectors):
    expected, digests = plain_clusters(vectors)
    rows = found.collect()
    assert {row.vec_id: (row.cluster, row.distance) for row in rows} == expected
    inertia = sum(distance for _, distance in expected.values())
    for row in rows:
        assert row.inertia == inertia and row.centroid_sha256 == digests[row.cluster]
        assert row.cluster_inertia == sum(d for c, d in expected.values() if c == row.cluster)


def test_small_tables(spark, sf001, odd):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    check(run_vector_clusters(spark, sf001), [(row.vec_id, row.embedding) for row in rows])
    assert run_vector_clusters(spark, odd).count() > 0


def test_odd_vectors_are_left_out(spark, scratch):
    chance = random.Random(2)
    good = [(i, [chance.uniform(-2, 2) for _ in range(64)]) for i in range(60)]
    same = [(100 + i, good[0][1]) for i in range(40)]
    odd = [(200, None), (201, [1.0] * 63), (202, [None] + [1.0] * 63), (203, [float("nan")] * 64),
           (204, [float("-inf")] * 64), (205, [])]
    rows = good + same + odd
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    check(cluster_vectors(table, f"{scratch}/some"), rows)
    assert cluster_vectors(table.limit(0), f"{scratch}/none").collect() == []
    few = rows[:3]
    check(cluster_vectors(table.where("vec_id < 3"), f"{scratch}/few"), few)


def test_search_is_exact_for_ties_and_large_values():
    chance = np.random.default_rng(1)
    for high in (2, 50, 1 << 40):
        vectors, centroids = chance.integers(-high, high, (300, 64)), chance.integers(-high, high, (8, 64))
        centroids[5] = centroids[2]
        distances = ((vectors.astype(object)[:, None] - centroids.astype(object)[None]) ** 2).sum(axis=2)
        numbers, found = nearest(vectors, centroids)
        assert numbers.tolist() == distances.argmin(axis=1).tolist()
        assert found.tolist() == distances.min(axis=1).tolist()
    assert min(distances.min(), LARGEST_LONG) == LARGEST_LONG
