"""Centroid clustering of vectors, with distances to fixed pivots that rule out most centroids."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.llm.vectors import matrix
from contango.session import cut_lineage

PIVOTS = 8
# Vectors compared at a time.
BLOCK = 1024


class Clusters(NamedTuple):
    rows: DataFrame  # (vec_id, cluster, distance)
    centroids: np.ndarray
    inertia: list[int]  # squared distances summed over each cluster


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two matrices of whole numbers, pair by pair."""
    d = x.astype(np.int64) - y
    return np.einsum("ij,ij->i", d, d)


def _to_all(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.column_stack([squared(x, p) for p in points])


def choose_pivots(points: np.ndarray, wanted: int = PIVOTS) -> np.ndarray:
    """Points far from each other: each next one has the largest sum of distances to those chosen."""
    far, chosen = np.zeros(len(points)), [0]
    while len(chosen) < min(wanted, len(points)):
        far += np.sqrt(squared(points, points[chosen[-1]]))
        chosen.append(int(np.argmax(np.where(np.isin(np.arange(len(points)), chosen), -1.0, far))))
    return points[chosen]


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row of `x`, the smaller number if several are, and its squared distance.

    By the triangle inequality a centroid is at least as far from a vector as
    their distances to any pivot differ. The most promising centroid is
    measured first; of the others only those that may be as near.
    """
    theirs = np.sqrt(_to_all(centroids, pivots))
    gap = np.abs(to_pivots[:, None, :] - theirs) - 1e-12 * (to_pivots[:, None, :] + theirs)  # less any rounding error
    low = gap.max(axis=2).clip(0) ** 2
    rows = np.arange(len(x))
    first = low.argmin(axis=1)
    found = np.full(low.shape, np.iinfo(np.int64).max)
    found[rows, first] = squared(x, centroids[first])
    row, other = np.nonzero(low * (1 - 1e-12) <= found[rows, first][:, None])
    found[row, other] = squared(x[row], centroids[other])
    best = found.argmin(axis=1)
    return best, found[rows, best]


def _with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            far = np.sqrt(_to_all(matrix(b.column("x"), shared.value.shape[1]), shared.value))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(list(far), pa.list_(pa.float64()))],
                                             ["vec_id", "x", "to_pivots"])

    return vectors.select("vec_id", "x").mapInArrow(run, "vec_id long, x array<int>, to_pivots array<double>")


def _assigned(shared, b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, clusters and distances of one batch, a block at a time."""
    centroids, pivots = shared.value
    x, far = matrix(b.column("x"), centroids.shape[1]), matrix(b.column("to_pivots"), len(pivots))
    blocks = [nearest(x[at:at + BLOCK], far[at:at + BLOCK], centroids, pivots) for at in range(0, len(x), BLOCK)]
    cluster, distance = (np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*blocks)) if blocks else ([], [])
    return x, cluster, distance


def _next_centroids(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The floored means of all clusters, from one row of sums per task and cluster; empty clusters stay."""
    shared = table.sparkSession.sparkContext.broadcast((centroids, pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for b in batches:
            x, cluster, _ = _assigned(shared, b)
            for c in np.unique(cluster):
                count[c] += (cluster == c).sum()
                sums[c] += x[cluster == c].sum(axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(count))), pa.array(count),
                                          pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = table.mapInArrow(run, "cluster long, n long, sums array<long>").where("n > 0")
    out = centroids.copy()
    for r in parts.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(
            F.sum("col").alias("sum"), F.sum("n").alias("n")).collect():
        out[r.cluster, r.pos] = r["sum"] // r.n
    return out


def cluster(vectors: DataFrame, starts: np.ndarray, rounds: int = 3) -> Clusters:
    """Clusters rows of `(vec_id, x)`, all as long as the rows of `starts`, the first centroids.

    Each round gives every vector to its nearest centroid and moves the
    centroids to the floored means; then all vectors are assigned once more.
    All numbers are whole, so results do not depend on the order of rows. Only
    the centroids and sums per cluster reach the driver.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, cluster int, distance long"
    if not len(starts):
        return Clusters(spark.createDataFrame([], schema), starts, [])
    pivots = choose_pivots(starts)
    table = cut_lineage(_with_pivots(vectors, pivots))
    centroids = starts
    for _ in range(rounds):
        centroids = _next_centroids(table, centroids, pivots)
    shared = spark.sparkContext.broadcast((centroids, pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            _, found, distance = _assigned(shared, b)
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), pa.array(found, pa.int32()),
                                              pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])

    rows = cut_lineage(table.mapInArrow(run, schema))
    inertia = [0] * len(centroids)
    for r in rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect():
        inertia[r.cluster] = int(r["sum"])
    return Clusters(rows, centroids, inertia)


def draw_starts(vectors: DataFrame, k: int, seed: int = 1) -> np.ndarray:
    """`k` vectors, or all if there are fewer: those with the smallest SHA-256 of the seed and their id."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.select("x", order.alias("place")).orderBy(F.asc_nulls_last("place"), "x").limit(k).collect()
    return np.array([r.x for r in rows], np.int64)
