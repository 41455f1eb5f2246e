"""Clustering of vectors around centroids, with distances to fixed pivots to rule centroids out.

Vectors become integers, so that distances, sums and centroids are exact and no
order of summing changes the result.  The distance of every vector to a few pivots
is stored once.  By the triangle inequality, a vector is at least as far from a
centroid as their distances to any pivot differ: in each round only centroids
that could be the nearest by this bound are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.work import saved
from logtally.session import python_workers_import_logtally

PIVOTS = 12
# Pivots are chosen among so many vectors, those with the smallest hashes.
PIVOT_POOL = 256
# Components stay below this, so that a squared distance fits into 64 bits.
LARGEST = 1 << 26

_STORED = pa.schema([("id", pa.int64()), ("point", pa.binary()), ("to_pivots", pa.binary())])
_ASSIGNED = pa.schema([("id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])


def _squared(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return ((points - other) ** 2).sum(axis=1)


def _rows(column: pa.Array, dtype, width: int) -> np.ndarray:
    """A binary column of rows of ``width`` numbers as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), width)


def whole_numbers(vectors: np.ndarray, scale: float) -> np.ndarray:
    points = np.floor(vectors * scale)
    if len(points) and np.abs(points).max() >= LARGEST:
        raise ValueError(f"a component times {scale} is {LARGEST} or more: use a smaller scale")
    return points.astype(np.int64)


def choose_pivots(pool: np.ndarray, n: int) -> np.ndarray:
    """``n`` vectors of the pool, each the farthest from those before it."""
    chosen = [0]
    nearest = _squared(pool, pool[0])
    while len(chosen) < min(n, len(pool)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squared(pool, pool[chosen[-1]]))
    return pool[chosen]


def assign(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every point, the first of equally near ones, and its squared distance."""
    to_centroids = np.sqrt(np.stack([_squared(pivots, c) for c in centroids]).astype(float))
    bound = np.zeros((len(points), len(centroids)))
    for own, theirs in zip(to_pivots.T, to_centroids.T):
        np.maximum(bound, np.abs(own[:, None] - theirs), out=bound)
    likely = bound.argmin(axis=1)
    distance, cluster = _squared(points, centroids[likely]), likely
    for number, centroid in enumerate(centroids):
        # A little more than the distance, as square roots are rounded.
        left = np.flatnonzero((bound[:, number] <= np.sqrt(distance.astype(float)) * (1 + 1e-9) + 1e-6) & (likely != number))
        exact = _squared(points[left], centroid)
        nearer = (exact < distance[left]) | ((exact == distance[left]) & (number < cluster[left]))
        distance[left[nearer]], cluster[left[nearer]] = exact[nearer], number
    return cluster, distance


def centroid_clusters(
    rows: DataFrame, k: int = 8, rounds: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", width: int = 64, scale: float = 1024, seed: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Cluster the vectors of ``rows``: (id, cluster, distance) per vector and (cluster, centroid) per cluster.

    A component x counts as floor(``scale`` * x).  The ``k`` vectors with the
    smallest hashes of their ids are the first centroids.  In each of ``rounds``
    rounds every vector goes to the nearest centroid, the lowest number among
    equally near ones, and every centroid that has vectors moves to their mean,
    rounded down.  ``distance`` is squared.  Vectors that are null, of another
    width than ``width`` or hold a null or non-finite component take no part.
    Rows that repeat an id count as vectors of their own; fewer vectors than
    ``k`` make fewer clusters.
    """
    spark = rows.sparkSession
    python_workers_import_logtally(spark)
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).filter((F.size("vector") == width) & finite)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    pool = whole_numbers(np.array([r.vector for r in kept.orderBy(digest, "vector").limit(max(k, PIVOT_POOL)).collect()]).reshape(-1, width), scale)
    centroids = pool[:k]
    pivots = choose_pivots(pool, PIVOTS) if len(pool) else pool

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = whole_numbers(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width), scale)
            to_pivots = np.sqrt(np.column_stack([_squared(points, p) for p in pivots]).astype(float))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([row.tobytes() for row in m], pa.binary()) for m in (points.astype(np.int32), to_pivots))], schema=_STORED)

    table = saved(kept.mapInArrow(describe, "id long, point binary, to_pivots binary"), "points")

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                points = _rows(batch.column(0), np.int32, width).astype(np.int64)
                cluster, _ = assign(points, _rows(batch.column(1), float, len(pivots)), centroids, pivots)
                for number in np.unique(cluster):
                    own = points[cluster == number]
                    sums[number] += own.sum(axis=0)
                    counts[number] += len(own)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

        parts = table.select("point", "to_pivots").mapInArrow(add, "cluster long, n long, sums array<long>")
        totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
        after = centroids.copy()
        for r in totals.filter("n > 0").collect():  # at most k rows
            after[r.cluster] = [total // r.n for total in r.sums]
        return after

    for _ in range(rounds if len(centroids) else 0):
        before, centroids = centroids, moved(centroids)
        if (before == centroids).all():  # further rounds would change nothing
            break

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = assign(_rows(batch.column(1), np.int32, width).astype(np.int64), _rows(batch.column(2), float, len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], schema=_ASSIGNED)

    placed = saved(table.mapInArrow(place, "id long, cluster int, distance long"), "clusters").withColumnRenamed("id", id_col)
    return placed, spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")


def with_inertia(placed: DataFrame, centroids: DataFrame) -> DataFrame:
    """``placed`` with the summed squared distances of its cluster and of all, and its centroid's SHA-256.

    The digest is that of the components in decimal, joined by commas.
    """
    all_clusters = Window.partitionBy(F.lit(0))  # one row per cluster
    sums = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn("inertia", F.sum("cluster_inertia").over(all_clusters))
    return placed.join(sums.join(centroids.select("cluster", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")), "cluster"), "cluster")
