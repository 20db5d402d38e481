"""K-means by vantage-point tree against plain loops over integers."""

import hashlib
import math

import numpy as np
import pytest

from courtside.llm import centroids, jobs

SCHEMA = "vec_id long, embedding array<float>, cluster string, point int"  # the last two clash with result columns


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def brute_force(rows, k, rounds, dim, scale):
    """``(vec_id, cluster, distance)`` of every usable row, and the centroids."""
    kept = [(key, tuple(math.floor(scale * x) for x in v)) for key, v, *_ in rows
            if v is not None and len(v) == dim and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    middles = [point for _, point in order[:k]]
    for step in range(rounds + 1):
        found = [(key, *min((squared(p, c), i) for i, c in enumerate(middles))[::-1], p) for key, p in kept]
        if step < rounds:
            for i in range(len(middles)):
                own = [p for *_, j, _, p in found if j == i]
                if own:
                    middles[i] = tuple(sum(column) // len(own) for column in zip(*own))
    return [row[:3] for row in found], middles


def test_tree_search_equals_scanning_all_centroids():
    rng = np.random.default_rng(5)
    for k in (1, 2, 3, 16, 57):
        points = rng.integers(-3, 4, (400, 3))  # few values, so that many distances tie
        middles = rng.integers(-3, 4, (k, 3))
        cluster, distance = centroids.CentroidTree(middles).nearest(points)
        for point, i, d in zip(points.tolist(), cluster, distance):
            assert (d, i) == min((squared(point, c), j) for j, c in enumerate(middles.tolist()))


def test_tree_opens_few_nodes_on_separate_clusters(monkeypatch):
    rng = np.random.default_rng(6)
    middles = rng.integers(-10_000, 10_000, (256, 4))
    points = middles[rng.integers(0, 256, 1000)] + rng.integers(-5, 6, (1000, 4))
    opened = []
    plain = centroids.CentroidTree._squared
    tree = centroids.CentroidTree(middles)
    monkeypatch.setattr(centroids.CentroidTree, "_squared", staticmethod(lambda a, b: opened.append(len(a)) or plain(a, b)))
    tree.nearest(points)
    assert sum(opened) < 0.3 * 256 * 1000


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [(i, rng.normal(size=4).round(1).tolist(), "x", 1) for i in range(300)]
    rows += [(300 + i, [0.5, 0.5, 0.5, 0.5], None, None) for i in range(200)]  # one vector holds a third of the rows
    rows += [(1, rows[1][1], "x", 1), (None, [0.1, 0.2, 0.3, 0.4], "x", 1), (900, None, "x", 1), (901, [1.0], "x", 1),
             (902, [1.0, None, 1.0, 1.0], "x", 1), (903, [1.0, float("nan"), 0.0, 0.0], "x", 1),
             (904, [float("inf"), 0.0, 0.0, 0.0], "x", 1), (905, [], "x", 1)]
    rows = [(key, v and [None if x is None else float(np.float32(x)) for x in v], a, b) for key, v, a, b in rows]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for k in (3, 16):
        expected, middles = brute_force(rows, k, 3, 4, 8)
        found = centroids.cluster(table, k=k, dim=4, scale=8).collect()
        order = lambda r: (r[0] is None, r[0] or 0, r[1:])
        assert sorted(((r.vec_id, r.cluster, r.distance) for r in found), key=order) == sorted(expected, key=order)
        for r in found:
            assert r.centroid == list(middles[r.cluster])
            assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
            assert r.inertia == sum(d for *_, d in expected)


def test_few_or_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert centroids.cluster(empty, dim=2).collect() == []
    two = spark.createDataFrame([(1, [0.0, 1.0], "", 0), (2, [5.0, 5.0], "", 0)], SCHEMA)
    assert {(r.vec_id, r.distance) for r in centroids.cluster(two, dim=2).collect()} == {(1, 0), (2, 0)}


def test_too_large_components_fail(spark):
    table = spark.createDataFrame([(1, [1e30, 0.0], "", 0)], SCHEMA)
    with pytest.raises(Exception, match="too large for exact distances"):
        centroids.cluster(table, dim=2)


def test_job_digests(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=64)], "x", 1) for i in range(60)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, middles = brute_force(rows, 16, 3, 64, 64)
    found = {r.vec_id: r for r in jobs.embedding_clusters(spark, str(tmp_path)).collect()}
    assert len(found) == 60
    for key, i, distance in expected:
        text = ",".join(map(str, middles[i]))
        assert (found[key].cluster, found[key].distance) == (i, distance)
        assert found[key].centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()
