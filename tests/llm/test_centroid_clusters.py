"""Clusters against plain k-means over Python integers."""

import hashlib
import math
import random

from tablework.llm.centroid_clusters import cluster_vectors, embedding_clusters, integer_vectors


def plain(vectors, k, rounds, seed):
    """``{id: (cluster, squared distance)}`` and centroids, one vector at a time."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for x in vectors.values():
            groups[nearest(x)[1]].append(x)
        centroids = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, centroids)]
    return {i: nearest(x)[::-1] for i, x in vectors.items()}, centroids


def test_ties_copies_and_negative_means(spark):
    draw = random.Random(3)
    vectors = {i: [draw.randint(-2, 2) for _ in range(3)] for i in range(-40, 160)}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, x array<int>").repartition(5)
    for k, rounds in ((1, 1), (5, 4), (20, 3)):
        got, centroids = cluster_vectors(frame, k, rounds, seed=1)
        want, means = plain(vectors, k, rounds, 1)
        assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == want
        assert centroids.tolist() == means


def test_only_whole_finite_vectors_are_kept(spark):
    inf, nan = math.inf, math.nan
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [inf, 1.0]), (6, [nan, 1.0]), (7, [1.0, -inf]), (8, []), (1, [0.5, -0.0001])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, x string")
    kept = integer_vectors(frame, dimensions=2, scale=1024)
    assert sorted(map(tuple, kept.collect())) == [(1, [512, -1])] * 2
    got, centroids = cluster_vectors(kept, 8, 2, seed=3)
    assert got.count() == 2 and len(centroids) == 2
    got, centroids = cluster_vectors(kept.limit(0), 8, 2, seed=3)
    assert got.count() == 0 and len(centroids) == 0


def test_the_embeddings_table(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").collect()
    vectors = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in rows if r.embedding and len(r.embedding) == 64}
    want, centroids = plain(vectors, 8, 10, 3)
    inertia = [sum(d for c, d in want.values() if c == n) for n in range(8)]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = {tuple(r) for r in embedding_clusters(spark, small).collect()}
    assert got == {(i, c, d, inertia[c], sum(inertia), names[c]) for i, (c, d) in want.items()}
