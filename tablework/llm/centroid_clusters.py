"""Exact k-means clusters of embedding vectors, the same on every cluster and in every run.

Components are rounded down to integers, so that sums don't depend on their order. The
nearest centroid is found by a tournament of bisectors. Two centroids are separated by
a plane, and a vector's side of it is the sign of one integer product with a normal
that is worked out once per round. The winner so far meets the next centroid until all
have played, so k - 1 sign tests name the nearest one. A vector on the plane stays with
the smaller number. Only the distance to the winner is computed, in the last round.

A task sums its vectors per centroid, so that k sums per task are all that is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.runtime import freeze

# Integer components below this keep every product and distance of up to 64 components within 64 bits.
MOST = 1 << 27


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int, vector: str = "embedding", name: str = "vec_id") -> DataFrame:
    """``vec_id, x``: vectors of exactly ``dimensions`` finite components, as floor(``scale`` * component).

    All others are left out: missing ones, and those with missing, infinite or NaN
    components. A vector with an integer of 2**27 or more stops the job, as its
    distances would not be exact.
    """
    x = F.col(vector)
    infinite = F.lit(float("inf"))
    whole = (F.size(x) == dimensions) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < infinite))
    kept = vectors.where(F.coalesce(whole, F.lit(False)))
    scaled = F.transform(x, lambda c: F.floor(c.cast("double") * scale))
    fits = F.forall(x, lambda c: F.abs(c.cast("double") * scale) < MOST)
    checked = F.when(fits, scaled).otherwise(F.raise_error(F.lit(f"vector components must be below {MOST // scale} in size")))
    return kept.select(F.col(name).alias("vec_id"), F.transform(checked, lambda c: c.cast("int")).alias("x"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``, fewer if there aren't as many."""
    drawn = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(drawn.alias("drawn"), "x").orderBy("drawn", "x").limit(k).collect()
    return np.array([r.x for r in rows], np.int64)


def nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of the nearest centroid of each row of ``x``; the smallest one on ties."""
    normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
    squares = (centroids**2).sum(axis=1)
    thresholds = squares[None, :] - squares[:, None]
    winner = np.zeros(len(x), np.int64)
    for rival in range(1, len(centroids)):
        side = np.einsum("nd,nd->n", x, normals[winner, rival]) - thresholds[winner, rival]
        winner[side > 0] = rival
    return winner


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def _sums(centroids: np.ndarray):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dimensions = centroids.shape
        count, total = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), dimensions)
            cluster = nearest(x, centroids)
            count += np.bincount(cluster, minlength=k)
            for c in range(k):
                total[c] += x[cluster == c].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k), pa.int32()), pa.array(count), pa.array(list(total))], ["cluster", "n", "total"])

    return sums


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The means of the vectors nearest to each centroid, rounded down; one without vectors stays."""
    parts = vectors.select("x").mapInArrow(_sums(centroids), "cluster int, n long, total array<long>")
    sums = parts.where("n > 0").select("cluster", "n", F.posexplode("total").alias("place", "value"))
    moved = centroids.copy()
    for r in sums.groupBy("cluster", "place").agg(F.sum("value").alias("value"), F.sum("n").alias("n")).collect():
        moved[r.cluster, r.place] = r.value // r.n
    return moved


def _assigned(centroids: np.ndarray):
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), centroids.shape[1])
            cluster = nearest(x, centroids)
            distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return assigned


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, seed: int) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of every row of ``vectors`` and the final centroids.

    ``vectors`` has ``vec_id, x`` as ``integer_vectors`` makes them. Squared distances
    are whole numbers. Equal vectors get equal clusters, repeated rows stay, and without
    any vector there are no centroids. The vectors are written once in the shared folder,
    and each round reads them from there.
    """
    stored = freeze(vectors)
    centroids = first_centroids(stored, k, seed)
    if not len(centroids):
        return stored.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved_centroids(stored, centroids)
    kind = stored.schema["vec_id"].dataType.simpleString()
    return freeze(stored.mapInArrow(_assigned(centroids), f"vec_id {kind}, cluster int, distance long")), centroids


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Eight clusters of the ``embeddings`` table with their inertia, after ten rounds."""
    vectors = integer_vectors(spark.read.parquet(f"{base}/embeddings.parquet"), dimensions=64, scale=1024)
    rows, centroids = cluster_vectors(vectors, k=8, rounds=10, seed=3)
    inertia = {r.cluster: r.total for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = [(c, inertia.get(c, 0), sum(inertia.values()), ",".join(map(str, x))) for c, x in enumerate(centroids.tolist())]
    per_cluster = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, components string")
    return rows.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )
