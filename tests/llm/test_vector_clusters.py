"""Clusters of vectors against a plain k-means in whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from orchard.llm import vector_clusters as vc


def plain_clusters(rows, k, rounds, seed):
    order = sorted(range(len(rows)), key=lambda r: (hashlib.sha256(f"{seed}:{rows[r][0]}".encode()).hexdigest(), rows[r][1]))
    centroids = [list(rows[r][1]) for r in order[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        held = [[] for _ in centroids]
        for _, v in rows:
            held[nearest(v)[1]].append(v)
        centroids = [[math.floor(sum(x) / len(h)) for x in zip(*h)] if h else c for h, c in zip(held, centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in rows), centroids


@pytest.mark.parametrize(("k", "dims", "spread"), [(8, 5, 4), (3, 2, 2), (20, 3, 1000), (1, 4, 9), (50, 2, 3)])
def test_nearest_equals_all_distances(k, dims, spread):
    rng = np.random.default_rng(k)
    centroids, vectors = rng.integers(-spread, spread + 1, (k, dims)), rng.integers(-2 * spread, 2 * spread + 1, (300, dims))
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    number, distance = vc.Nearest(centroids).search(vectors)
    assert number.tolist() == every.argmin(axis=1).tolist() and distance.tolist() == every.min(axis=1).tolist()


def test_search_ends_before_all_centroids_are_met():
    class Counted(np.ndarray):
        seen = 0

        def __getitem__(self, key):
            Counted.seen += isinstance(key, np.int64)
            return super().__getitem__(key)

    nearest = vc.Nearest(np.arange(0, 1000, 10)[:, None] * np.ones(2, int))
    nearest.centroids = nearest.centroids.view(Counted)
    number, _ = nearest.search(np.array([[501, 502]]))
    assert number.tolist() == [50] and Counted.seen <= 3


def test_clusters_equal_plain_version(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-6, 7, 3).tolist()) for i in range(120)]
    rows += rows[:5] + [(200 + i, rows[0][1]) for i in range(10)]
    table = spark.createDataFrame(rows, "id long, vector array<long>").repartition(3)
    found, centroids = vc.cluster_vectors(table, k=6, rounds=5, seed=3)
    want, wanted_centroids = plain_clusters(rows, 6, 5, 3)
    assert sorted(map(tuple, found.collect())) == want and centroids.tolist() == wanted_centroids


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.0005], "a"), (2, None, "b"), (3, [1.0], "c"), (4, [1.0, None], "d"), (5, [1.0, math.nan], "e"), (6, [math.inf, 1.0], "f"), (None, [1.0, 1.0], "g")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string")
    kept = vc.whole_vectors(table, dims=2, scale=1024)
    assert {(r["id"], tuple(r["vector"])) for r in kept.collect()} == {(1, (512, -1)), (None, (1024, 1024))}
    found, centroids = vc.cluster_vectors(kept)
    assert found.count() == 2 and len(centroids) == 2
    assert vc.cluster_vectors(kept.limit(0))[0].count() == 0
    huge = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="component too large|overflow"):
        vc.whole_vectors(huge, dims=2, scale=1024).collect()
