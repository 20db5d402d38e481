"""K-means over integer vectors with a vantage-point tree of centroids.

Vectors are scaled and floored to integers once and written to the shared
folder, so every distance and every mean is exact and does not depend on how
the rows are spread over tasks.  In each round the centroids, whose number is a
parameter, are put into a vantage-point tree that is sent to all tasks.  Each
vector searches it best first: it always opens the node with the smallest
possible distance, and stops once no open node can be as near as the nearest
centroid found.  Nodes that could only tie are still opened, as a tie goes to
the centroid with the smaller number.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.config import ship_code
from courtside.llm.batches import write_shared

# Open-node bounds held at a time, for as many vectors as that allows.
BOUNDS_HELD = 1 << 21
# Lower bounds come from square roots; they are lowered by more than the roots' rounding error.
ROUNDING = 1e-12


class CentroidTree:
    """Vantage-point tree: a node's own centroid, and two children that split the others by distance to it."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        number, children, least, most = [], [], [0.0], [0.0]
        waiting = [np.arange(len(centroids))]  # of nodes in the order in which their parents name them
        while len(number) < len(waiting):
            members = waiting[len(number)]
            number.append(members[0])
            away = np.sqrt(self._squared(centroids[members[1:]], centroids[members[0]]))
            order = np.argsort(away, kind="stable")
            below = []
            for half in np.array_split(order, 2):
                if len(half):
                    below.append(len(waiting))
                    waiting.append(members[1:][half])
                    least.append(away[half].min())
                    most.append(away[half].max())
            children.append(below + [-1] * (2 - len(below)))
        self.number, self.children = np.array(number), np.array(children)
        self.least, self.most = np.array(least), np.array(most)  # distances from the parent's centroid

    @staticmethod
    def _squared(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
        gaps = vectors - others
        return np.einsum("ij,ij->i", gaps, gaps)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and its squared distance, for every vector."""
        step = max(1, BOUNDS_HELD // len(self.number))
        parts = [self._nearest(vectors[i:i + step]) for i in range(0, len(vectors), step)]
        return tuple(np.concatenate(column) for column in zip(*parts))

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        cluster = np.full(len(vectors), len(self.number))
        bounds = np.full((len(vectors), len(self.number)), np.inf)
        bounds[:, 0] = 0
        rows = np.arange(len(vectors))
        while len(rows):
            node = bounds[rows].argmin(axis=1)
            bound = bounds[rows, node]
            near = (bound < np.inf) & (bound <= np.sqrt(best[rows]))
            rows, node, bound = rows[near], node[near], bound[near]
            bounds[rows, node] = np.inf
            number = self.number[node]
            squared = self._squared(vectors[rows], self.centroids[number])
            wins = (squared < best[rows]) | ((squared == best[rows]) & (number < cluster[rows]))
            best[rows[wins]], cluster[rows[wins]] = squared[wins], number[wins]
            away = np.sqrt(squared)
            for child in self.children[node].T:
                has = child >= 0
                least, most = self.least[child[has]], self.most[child[has]]
                gap = np.maximum(least - away[has], away[has] - most) - ROUNDING * (most + away[has])
                bounds[rows[has], child[has]] = np.maximum(gap, bound[has])
        return cluster, best


def whole_vectors(vectors: DataFrame, dim: int, scale: int, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and the ``point`` floor(scale * x) of every vector with ``dim`` finite components.

    The table is written to the shared folder.  Other vectors are left out.  A
    component too large for exact 64-bit distances fails the job.
    """
    limit = isqrt((2 ** 63 - 1) // dim) // 2
    number = F.col(vector_col).cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(number, lambda x: F.when(F.abs(x) * scale < limit, F.floor(x * scale)).otherwise(
        F.raise_error(F.lit("vector component too large for exact distances"))).cast("int"))
    kept = vectors.where((F.size(vector_col) == dim) & finite)
    return write_shared(kept.select(F.col(id_col).alias("vec_id"), whole.alias("point")), "whole-vectors")


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` points with the smallest SHA-256 of ``seed:vec_id``; points without a key come last."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    chosen = points.orderBy(digest.asc_nulls_last(), "point").limit(k).select("point").collect()
    return np.array([row.point for row in chosen], np.int64)


def _points(batch: pa.RecordBatch, dim: int) -> np.ndarray:
    return np.asarray(batch.column("point").flatten()).astype(np.int64).reshape(-1, dim)


def assign(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The nearest centroid of every point: ``vec_id, cluster, distance`` (squared)."""
    ship_code(points.sparkSession)
    tree = points.sparkSession.sparkContext.broadcast(CentroidTree(centroids))
    dim = centroids.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = tree.value.nearest(_points(batch, dim))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    key_type = points.schema["vec_id"].dataType.simpleString()
    return points.mapInArrow(search, f"vec_id {key_type}, cluster int, distance long")


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floored mean of each cluster's points; empty clusters keep theirs."""
    ship_code(points.sparkSession)
    tree = points.sparkSession.sparkContext.broadcast(CentroidTree(centroids))
    k, dim = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dim + 1), np.int64)  # the last column counts
        for batch in batches:
            if batch.num_rows:
                found = _points(batch, dim)
                cluster, _ = tree.value.nearest(found)
                np.add.at(sums, cluster, np.column_stack([found, np.ones(len(found), np.int64)]))
        own = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(list(sums[own]), pa.list_(pa.int64()))],
                                         ["cluster", "sums"])

    parts = points.select("point").mapInArrow(add_up, "cluster int, sums array<long>")
    totals = (parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
              .groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("totals")))
    out = centroids.copy()
    for row in totals.collect():  # one row per cluster
        *sums, count = [entry.total for entry in row.totals]
        out[row.cluster] = [total // count for total in sums]
    return out


def fit(points: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> np.ndarray:
    """Centroids of ``points`` after a fixed number of rounds, one row each; no row for an empty table."""
    centroids = first_centroids(points, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(points, centroids)
    return centroids


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, dim: int = 64, scale: int = 64, seed: int = 1,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster all vectors: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``.

    ``distance`` is squared, in scaled units; it is summed over the vector's
    cluster and over all vectors.  Vectors of another length, or with a missing
    or non-finite component, have no row.  Repeated rows and missing keys are
    kept.  With fewer than ``k`` vectors there are as many clusters as vectors,
    and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    points = whole_vectors(vectors, dim, scale, id_col, vector_col)
    centroids = fit(points, k, rounds, seed)
    if not len(centroids):
        return points.select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid", "array<long>"))))
    found = write_shared(assign(points, centroids), "cluster-members")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()  # one row per cluster
    inertia = sum(row.total for row in sums)
    about = spark.createDataFrame([(row.cluster, row.total, inertia, centroids[row.cluster].tolist()) for row in sums],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
