"""Exact k-means over integer vectors, with bounds that spare most distances.

Each vector keeps, from round to round, its nearest centroid, the second nearest one, an upper
bound of the distance to the first and a lower bound of the distance to all others. When
the centroids have moved, the bounds are widened by how far. As long as they don't meet, or
the vector is nearer to its centroid than half the way to any other, nothing is computed.

Otherwise the search starts from the closer of the two remembered centroids and takes
its neighbours in ascending distance. None farther from it than the vector's distance to it
plus the distance to the second nearest found so far can matter, so the ball shrinks with
each closer one. Bounds only rule out; the centroids that are left are compared in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassbox.llm.vectors import group_sums, integer_points, lists, points_of, total_over_tasks, typed
from glassbox.session import fresh_dir, ship_package

# Bounds are doubles; they are trusted only beyond this relative error.
SAFETY = 1e-9
STATE = ["nearest", "second", "upper", "lower", "distance"]
STATE_SCHEMA = "point array<int>, nearest int, second int, upper double, lower double, distance long"


def cluster_vectors(vectors: DataFrame, n_clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` of each usable vector.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. A vector is usable
    if it has ``size`` components, all finite. Components are multiplied by ``scale`` and rounded
    down. The first centroids are the vectors whose ``seed:vec_id`` has the smallest SHA-256; if
    there are fewer vectors than clusters, each starts one. A round assigns every vector to its
    nearest centroid, ties to the smaller number, and moves each centroid to the floor of its
    vectors' mean; one without vectors stays. After the rounds all are assigned once more.
    ``distance`` is squared, ``cluster_inertia`` and ``inertia`` are its sums. Repeated rows each count.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = fresh_dir(spark, "clusters")
    integer_points(vectors, size, scale, terms=size).write.parquet(f"{folder}/points")
    state = spark.read.parquet(f"{folder}/points")
    draw = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    first = state.orderBy(draw, "vec_id", "point").limit(n_clusters).select("point").collect()
    if not first:
        return _described(state.withColumns({"nearest": F.lit(0), "distance": F.lit(0).cast("long")}), np.zeros((0, size), np.int64))

    centroids = Centroids(np.array([row[0] for row in first], np.int64))
    schema = f"{typed(state, 'vec_id')}, {STATE_SCHEMA}"
    for number in range(rounds + 1):
        shared = spark.sparkContext.broadcast(centroids)
        state.mapInArrow(lambda batches, shared=shared: _assigned(batches, shared.value), schema).write.parquet(f"{folder}/{number}")
        state = spark.read.parquet(f"{folder}/{number}")
        if number < rounds:
            sums = total_over_tasks(state.select("point", "nearest"), lambda batch: group_sums(points_of(batch, size), batch.column("nearest").to_numpy(), len(first)), (len(first), size + 1))
            centroids = centroids.moved_to_means(sums[:, :-1], sums[:, -1])
    return _described(state, centroids.values)


def _described(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The assigned vectors with the sums of their distances. There are as many rows to join as clusters."""
    inertia = dict(state.groupBy("nearest").agg(F.sum("distance")).collect())
    rows = [(k, inertia.get(k, 0), sum(inertia.values()), c.tolist()) for k, c in enumerate(centroids)]
    about = state.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return state.select("vec_id", F.col("nearest").alias("cluster"), "distance").join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance between the integer vectors in the last dimension."""
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


class Centroids:
    """Centroids, the neighbours of each in ascending distance, and how far each has just moved."""

    def __init__(self, values: np.ndarray, moved: np.ndarray | None = None):
        k = len(values)
        self.values = values
        gaps = np.sqrt(squared(values[:, None], values[None]))
        np.fill_diagonal(gaps, -1)  # so that each comes first among its own neighbours, and is cut off
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)
        self.half_way = self.gaps[:, 0] / 2 if k > 1 else np.full(k, np.inf)
        self.moved = np.zeros(k) if moved is None else moved
        self.others_moved = np.array([np.delete(self.moved, c).max(initial=0) for c in range(k)])

    def moved_to_means(self, sums: np.ndarray, counts: np.ndarray) -> Centroids:
        values = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], self.values)
        return Centroids(values, np.sqrt(squared(values, self.values)))

    def assign(self, points: np.ndarray, nearest: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the vectors' state, given by the last four arrays, up to date in place."""
        upper += self.moved[nearest]
        lower -= self.others_moved[nearest]
        rows = self._undecided(np.arange(len(points)), nearest, upper, lower)
        upper[rows] = np.sqrt(squared(points[rows], self.values[nearest[rows]]))
        rows = self._undecided(rows, nearest, upper, lower)
        if len(rows):
            nearest[rows], second[rows], upper[rows], lower[rows] = self._search(points[rows], nearest[rows], second[rows])

    def _undecided(self, rows: np.ndarray, nearest: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
        bound = np.maximum(lower[rows], self.half_way[nearest[rows]])
        return rows[upper[rows] * (1 + SAFETY) >= bound * (1 - SAFETY)]

    def _search(self, points: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        to_a, to_b = squared(points, self.values[a]), squared(points, self.values[b])
        closer = (to_b < to_a) | (to_b == to_a) & (b < a)
        a, b = np.where(closer, b, a), np.where(closer, a, b)
        to_a, to_b = np.where(closer, to_b, to_a), np.where(closer, to_a, to_b)
        start, reach, rows = a.copy(), np.sqrt(to_a), np.arange(len(points))
        for step in range(self.neighbours.shape[1]):
            rows = rows[self.gaps[start[rows], step] * (1 - SAFETY) <= reach[rows] + np.sqrt(to_b[rows])]
            if not len(rows):
                break
            other = self.neighbours[start[rows], step]
            distance = squared(points[rows], self.values[other])
            first = (distance < to_a[rows]) | (distance == to_a[rows]) & (other < a[rows])
            then = ~first & (distance < to_b[rows])
            b[rows] = np.where(first, a[rows], np.where(then, other, b[rows]))
            to_b[rows] = np.where(first, to_a[rows], np.where(then, distance, to_b[rows]))
            a[rows], to_a[rows] = np.where(first, other, a[rows]), np.where(first, distance, to_a[rows])
        return a, b, np.sqrt(to_a), np.sqrt(to_b)


def _assigned(batches, centroids: Centroids) -> Iterator[pa.RecordBatch]:
    k, size = centroids.values.shape
    for batch in batches:
        points = points_of(batch, size)
        if "nearest" in batch.schema.names:
            state = [batch.column(name).to_numpy().copy() for name in STATE[:4]]
        else:  # nothing is known yet, so every vector is searched for
            state = [np.zeros(len(points), np.int32), np.full(len(points), min(1, k - 1), np.int32), np.full(len(points), np.inf), np.zeros(len(points))]
        centroids.assign(points, *state)
        distance = squared(points, centroids.values[state[0]])
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists(points.astype(np.int32)), *map(pa.array, state), pa.array(distance)], names=["vec_id", "point", *STATE])
