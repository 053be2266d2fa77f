"""Whitening and centroid clustering of vectors against plain numpy, over a small table and odd rows made for the tests."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from contango.llm import centroids, queries, whitening
from contango.llm.vectors import LIMIT, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, x int, vec string"


def odd_rows(size=64):
    """Nulls, entries that are null or not finite, one vector repeated many times, ties, a very large entry."""
    rng = np.random.default_rng(3)
    some = [(i, rng.normal(0, 0.2, size).astype(np.float32).tolist()) for i in range(40)]
    bad = [None, [None] + [0.1] * (size - 1), [math.nan] * size, [math.inf] + [0.0] * (size - 1)]
    return some + [(100 + i, some[0][1]) for i in range(60)] + some[5:7] + [(200 + i, v) for i, v in enumerate(bad)] + [
        (None, some[3][1]), (300, [-0.0] * size), (301, [2.5] * size)]


@pytest.fixture(scope="module", params=["odd", "embeddings"])
def vectors(request, spark, sf001):
    if request.param == "odd":
        return spark.createDataFrame([(*r, 1, "v") for r in odd_rows()], SCHEMA)
    return spark.read.parquet(f"{sf001}/embeddings.parquet")


def whole(vectors, scale):
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    rows = [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    return [i for i, _ in rows], np.array([[math.floor(scale * c) for c in v] for _, v in rows], np.int64)


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 3, 3, 0], [2, 2, 2], [1, 2, 3, 2, 2], [7], [0, 0], [1e12, 1, 1e-3, 5], range(1, 70)])
def test_eigenpairs(spectrum):
    """Also with repeated eigenvalues, some of them where the spectrum is first split."""
    n = len(spectrum)
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((n, n)))[0]
    a = turn * np.array(spectrum, float) @ turn.T
    values, axes = whitening.eigenpairs((a + a.T) / 2)
    scale = max(max(spectrum), 1)
    assert np.allclose(values, sorted(spectrum, reverse=True), rtol=0, atol=1e-13 * scale)
    assert np.allclose(axes.T @ axes, np.eye(n), atol=1e-13)
    assert np.allclose(a @ axes, axes * values, rtol=0, atol=1e-13 * scale * n)


def test_whitening(vectors):
    ids, x = whole(vectors, 256)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = (distinct - sums / n).T @ (distinct - sums / n) / n
    values, axes = np.linalg.eigh(covariance)
    grid = whole_vectors(vectors, 256)
    model = whitening.fit(grid)
    assert (model.n, model.sums) == (n, sums.tolist()) and model.identity_error < 1e-9
    assert np.allclose(model.variances, values[::-1][:4]) and model.total == pytest.approx(np.trace(covariance))
    want = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    want *= np.sign((axes[:, ::-1][:, :4] * model.axes).sum(axis=0))
    got = sorted(((r.vec_id or -1, r.deviation, *r.whitened) for r in whitening.whiten(grid, model).collect()))
    plain = sorted((i or -1, int(d), *w) for i, d, w in zip(ids, ((n * x - sums) ** 2).sum(axis=1), want))
    assert [g[:2] for g in got] == [p[:2] for p in plain]
    assert np.allclose([g[2:] for g in got], [p[2:] for p in plain], atol=1e-8)


def test_whitening_without_variance_and_with_short_vectors(spark):
    """Equal vectors have no variance and become 0; a shorter vector counts as if zeros followed."""
    frame = lambda rows: whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 1)
    for rows, n, deviations in (([(1, [3.0, 4.0]), (2, [3.0, 4.0])], 1, {0}), ([(1, [2.0]), (2, [2.0, 0.0]), (3, [0.0, 4.0])], 2, {20})):
        model = whitening.fit(frame(rows))
        got = whitening.whiten(frame(rows), model).collect()
        assert model.n == n and {r.deviation for r in got} == deviations and len(got) == len(rows)
        assert all(len(r.whitened) == 2 and r.whitened[1] == 0 for r in got)
    far = frame([(1, [1e300]), (2, [-1e300]), (3, [0.0])])
    assert {r.deviation for r in whitening.whiten(far, whitening.fit(far)).collect()} == {(3 * LIMIT) ** 2, 0}


def test_clusters(vectors):
    ids, x = whole(vectors, 64)
    place = lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest() if ids[i] is not None else "~"
    middle = x[sorted(range(len(ids)), key=lambda i: (place(i), x[i].tolist()))[:16]]
    for _ in range(3):
        nearest = ((x[:, None] - middle) ** 2).sum(axis=2).argmin(axis=1)
        middle = np.array([x[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else middle[c]
                           for c in range(16)])
    distances = ((x[:, None] - middle) ** 2).sum(axis=2)
    grid = whole_vectors(vectors, 64, 64)
    found = centroids.cluster(grid, centroids.draw_starts(grid, 16))
    assert (found.centroids == middle).all()
    want = sorted((i or -1, int(d.argmin()), int(d.min())) for i, d in zip(ids, distances))
    assert sorted((r.vec_id or -1, r.cluster, r.distance) for r in found.rows.collect()) == want
    assert found.inertia == [sum(d for _, c, d in want if c == k) for k in range(16)]


def test_pivots_rule_out_centroids_but_not_the_nearest():
    """Tied and equal centroids go to the smaller number, as without pivots."""
    rng = np.random.default_rng(5)
    spots = rng.integers(-2000, 2000, (12, 8))
    middle = np.vstack([spots, spots[:4], spots[:1] + 1])
    x = spots[rng.integers(0, 12, 3000)] + rng.integers(-3, 4, (3000, 8))
    pivots = centroids.choose_pivots(middle, 5)
    far = np.sqrt(((x[:, None] - pivots) ** 2).sum(axis=2))
    all_pairs = ((x[:, None] - middle) ** 2).sum(axis=2)
    best, distance = centroids.nearest(x, far, middle, pivots)
    assert (best == all_pairs.argmin(axis=1)).all() and (distance == all_pairs.min(axis=1)).all()


def test_jobs_over_empty_and_few_vectors(spark, tmp_path):
    for rows in ([], [(1, [0.5] * 64), (2, None)]):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.mode("overwrite").parquet(
            f"{tmp_path}/embeddings.parquet")
        kept = [r for r in rows if r[1]]
        assert queries.whitened_embeddings(spark, str(tmp_path)).count() == 4 * len(kept)
        got = queries.embedding_clusters(spark, str(tmp_path)).select("vec_id", "distance", F.length("centroid_sha256"))
        assert [tuple(r) for r in got.collect()] == [(r[0], 0, 64) for r in kept]
