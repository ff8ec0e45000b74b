"""Centroid clustering of vectors in exact integer arithmetic, by tournaments between centroids.

The points that are equally far from two centroids form a plane, their
bisector. Its normal and threshold are computed once per round for every pair
of centroids; on which side a vector lies then tells the nearer of the two. A
vector's nearest of k centroids is what remains after k - 1 such tests, and
only the distance to that one is worked out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limelight.llm.storage import map_batches, saved

# Vectors are turned into integers of this many steps per unit.
STEPS = 64
# Largest integer component: squared distances between vectors of 64 such components still fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", dimensions: int = 64) -> DataFrame:
    """The ids and vectors (``vec_id``, ``vector``) that have exactly ``dimensions`` components, none NULL, NaN or infinite."""
    v = F.col(vector).cast("array<double>")
    whole = (F.size(v) == dimensions) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("vector")).where(F.coalesce(whole, F.lit(False)))


def as_integers(column: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors of an Arrow list column as rows of integers, floor(STEPS * x); an error if a component is too large for exact distances."""
    values = np.floor(np.asarray(pc.list_flatten(column), np.float64) * STEPS).reshape(-1, dimensions)
    if values.size and np.abs(values).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // STEPS} are too large for exact distances")
    return values.astype(np.int64)


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``normals[i, j]`` and ``thresholds[i, j]``: a vector x is nearer to j than to i when x . normal > threshold."""
    squares = (centroids**2).sum(axis=1)
    return 2 * (centroids[None, :, :] - centroids[:, None, :]), squares[None, :] - squares[:, None]


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every point the number of its nearest centroid, the smaller of equally near ones, and the squared distance."""
    normals, thresholds = bisectors(centroids)
    best = np.zeros(len(points), np.int64)
    for rival in range(1, len(centroids)):
        # The leader's number is always the smaller one, so a point on the bisector stays with it.
        side = np.einsum("ij,ij->i", points, normals[best, rival]) - thresholds[best, rival]
        best[side > 0] = rival
    return best, ((points - centroids[best]) ** 2).sum(axis=1)


def _first_vectors(whole: DataFrame, k: int, dimensions: int) -> np.ndarray:
    """The k vectors whose ids have the smallest hashes."""
    key = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = whole.orderBy(key, "vector").limit(k).collect()
    return as_integers(pa.array([r["vector"] for r in rows], pa.list_(pa.float64())), dimensions)


def _moved(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    k, dimensions = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            points = as_integers(batch["vector"], dimensions)
            cluster, _ = nearest(points, centroids)
            np.add.at(sums, cluster, points)
            counts += np.bincount(cluster, minlength=k)
        number, place = np.divmod(np.arange(sums.size), dimensions)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(place), pa.array(sums.ravel()), pa.array(counts[number])],
                                         ["cluster", "place", "total", "n"])

    parts = map_batches(whole.select("vector"), summed, "cluster long, place long, total long, n long")
    # One row per centroid and component.
    totals = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).collect()
    moved = centroids.copy()
    for cluster, place, total, n in totals:
        if n:
            moved[cluster, place] = int(total) // n
    return moved


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", k: int = 16, rounds: int = 3,
                    dimensions: int = 64) -> DataFrame:
    """Assign every whole vector to one of ``k`` centroids that move ``rounds`` times.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all vectors) and
    centroid_sha256 (of the cluster's final centroid). Vectors of another
    length or with a NULL, NaN or infinite component are left out. With fewer than
    ``k`` whole vectors there are as many centroids as vectors, without any
    the result is empty. Repeated ids are separate vectors; those with equal
    hashes are ordered by their components. Components of more than two
    million raise an error, because their distances would not be exact.
    """
    whole = whole_vectors(vectors, vec_id, vector, dimensions)
    centroids = _first_vectors(whole, k, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(whole, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(as_integers(batch["vector"], dimensions), centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    rows = saved(map_batches(whole, assigned, "vec_id long, cluster int, distance long"))
    # One row per centroid.
    sums = {r["cluster"]: r["total"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    known = [(i, sums.get(i, 0), sum(sums.values()), name) for i, name in enumerate(names)]
    spark = vectors.sparkSession
    about = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (rows.join(F.broadcast(about), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
