"""Embedding whitening: principal components by spectral divide and conquer, and vectors scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.llm.vectors import matrix
from contango.session import cut_lineage

EPS = np.finfo(float).eps
# Components with a smaller share of the variance than this count as having none.
FLAT = 1e-12


class Whitening(NamedTuple):
    n: int  # different vectors
    sums: list[int]  # of each dimension over those
    axes: np.ndarray  # dimensions x components, unit columns, most variance first
    variances: np.ndarray
    total: float  # variance of all dimensions
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    @property
    def projection(self) -> np.ndarray:
        """Maps centred vectors to components of variance 1; components without variance become 0."""
        flat = self.variances <= FLAT * self.total
        return np.where(flat, 0.0, self.axes / np.sqrt(np.where(flat, 1.0, self.variances)))


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: 1 and -1 in place of its eigenvalues.

    Dynamically weighted Halley steps. `low` bounds the smallest singular value
    from below and drives the weights; it reaches 1 after six or seven steps.
    """
    n = len(a)
    x, low = a / np.linalg.norm(a), EPS
    for _ in range(9):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        u = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q = np.linalg.qr(np.vstack([np.sqrt(w) * x, np.eye(n)]))[0]
        x = v / w * x + (u - v / w) / np.sqrt(w) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(low * (u + v * low**2) / (1 + w * low**2), 1.0)
    return x


def _halves(block: np.ndarray, mean: float, spread: float) -> tuple[np.ndarray, np.ndarray]:
    """Bases of the two invariant subspaces with eigenvalues above and below a point near their mean.

    Some eigenvalue lies at least spread / n to each side of the mean, so both
    are non-empty. Should an eigenvalue meet the point itself, the subspaces
    are not invariant, and the next point is tried.
    """
    n, best = len(block), None
    start = np.random.default_rng(n).standard_normal((n, n))
    for step in (0.0, 0.5, -0.5, 0.25, -0.25, 0.75, -0.75):
        above = (np.eye(n) + polar_factor(block - (mean + step * spread / n) * np.eye(n))) / 2
        k = min(max(round(np.trace(above)), 1), n - 1)
        q = np.linalg.qr(above @ start[:, :k], mode="complete")[0]
        q = np.linalg.qr(above @ q[:, :k], mode="complete")[0]
        left = np.linalg.norm(q[:, k:].T @ block @ q[:, :k])
        if best is None or left < best[0]:
            best = left, q[:, :k], q[:, k:]
        if left <= n * EPS * np.linalg.norm(block):
            break
    return best[1], best[2]


def eigenpairs(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors, as columns, of a symmetric matrix.

    Invariant subspaces are split until each has one dimension or one eigenvalue.
    """
    scale, open_, axes = np.linalg.norm(a), [np.eye(len(a))], []
    while open_:
        basis = open_.pop()
        block = basis.T @ a @ basis
        n, mean = len(block), np.trace(block) / len(block)
        spread = np.linalg.norm(block - mean * np.eye(n))
        if n == 1 or spread <= n * EPS * scale:
            axes.append(basis)
        else:
            open_.extend(basis @ half for half in _halves((block + block.T) / 2, mean, spread))
    axes = np.hstack(axes)
    values = np.einsum("ij,ij->j", axes, a @ axes)
    order = np.argsort(-values, kind="stable")
    axes = axes[:, order]
    # Of the two possible signs, the one that makes the largest entry positive.
    return values[order], axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(a))])


def _covariance(points: DataFrame, n: int, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The covariance of `(x - mean) @ projection` over all rows: one small matrix per task, added up by cell."""
    shared = points.sparkSession.sparkContext.broadcast((mean, projection))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, projection = shared.value
        total = np.zeros((projection.shape[1],) * 2)
        for b in batches:
            y = (matrix(b.column("x"), len(mean)) - mean) @ projection
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "part"])

    size = projection.shape[1]
    out = np.zeros(size * size)
    for r in points.mapInArrow(run, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("all")).collect():
        out[r.cell] = r["all"]
    return out.reshape(size, size) / n


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """The leading components of `(vec_id, x)`, counting each different vector once; None without vectors.

    Shorter vectors count as if zeros followed their last entry. Only sums per
    dimension and a matrix of dimensions squared reach the driver.
    """
    width = vectors.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return None
    points = cut_lineage(_padded(vectors, width).select("x").distinct())
    sums = points.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum(F.col("col").cast("long")).alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    n, totals = sums[0].n, [r["sum"] for r in sums]
    mean = np.array([s / n for s in totals])
    covariance = _covariance(points, n, mean, np.eye(width))
    values, axes = eigenpairs(covariance)
    found = Whitening(n, totals, axes[:, :components], values[:components].clip(0), float(np.trace(covariance)), 0.0)
    scaled = found.projection
    scaled = scaled[:, scaled.any(axis=0)]
    error = np.abs(_covariance(points, n, mean, scaled) - np.eye(scaled.shape[1])).max() if scaled.size else 0.0
    return found._replace(identity_error=float(error))


def _padded(vectors: DataFrame, width: int) -> DataFrame:
    return vectors.withColumn("x", F.concat("x", F.array_repeat(F.lit(0), F.lit(width) - F.size("x"))))


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """`(vec_id, deviation, whitened)` of every row of `(vec_id, x)`, with one whitened number per component.

    `deviation` is the squared distance from the mean times n squared, an exact
    whole number, or null if it does not fit into 64 bits.
    """
    schema = "vec_id long, deviation long, whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Whitening(*shared.value)
        n, mean, projection = model.n, model.mean, model.projection
        # n * x - sum = n * y - rest, where y and rest are small enough for exact products.
        near = [(2 * s + n) // (2 * n) for s in model.sums]
        rest = np.array([s - n * m for s, m in zip(model.sums, near)])
        tail = sum(int(r) ** 2 for r in rest)
        for b in batches:
            x = matrix(b.column("x"), len(mean))
            y = x - np.array(near)
            square, cross = (y * y).sum(axis=1, dtype=object), (y * rest).sum(axis=1, dtype=object)
            exact = [n * n * s - 2 * n * c + tail for s, c in zip(square, cross)]
            found = (x - mean) @ projection
            yield pa.RecordBatch.from_arrays([
                b.column("vec_id"), pa.array([d if d < 1 << 63 else None for d in exact], pa.int64()),
                pa.array(list(found), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    return _padded(vectors, len(model.sums)).mapInArrow(run, schema)
