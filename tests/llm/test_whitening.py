"""Whitened embeddings against a plain eigendecomposition and exact integer sums."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.whitening import factor, orthogonal_columns, whiten


@pytest.mark.parametrize("rank", [1, 5, 9])
def test_factor_and_rotations_give_the_eigenvalues(rank):
    x = np.random.default_rng(rank).normal(size=(rank, 9)) * 10.0 ** -np.arange(9)
    covariance = x.T @ x
    left = factor(covariance)
    assert np.allclose(left @ left.T, covariance, rtol=0, atol=1e-12 * np.trace(covariance))
    columns = orthogonal_columns(left)
    want = np.linalg.eigvalsh(covariance)[::-1][: columns.shape[1]]
    assert np.allclose((columns**2).sum(0), want, rtol=1e-6, atol=1e-14 * want[0])


def test_equals_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(700, 7)) @ rng.normal(size=(7, 7)) + 40).astype(np.float32)
    vectors[200:450] = vectors[5]  # a common vector counts once
    odd = [(900, None), (901, [None] * 7), (902, [float("nan")] * 7), (903, [float("inf")] * 7), (904, []), (905, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, vectors[0].tolist()), (1, vectors[1].tolist())]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("x", F.lit(0)).repartition(5)
    got = whiten(df).collect()
    assert len(got) == 4 * len(rows)
    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - sums / n) @ axes / np.sqrt(values)
    for k in range(4):
        own = {r.vec_id: r for r in got if r.component == k + 1 and r.vec_id is not None}
        white = np.array([own[i].whitened for i in range(700)])
        assert np.allclose(white * np.sign(white[0] * want[0, k]), want[:, k], atol=1e-9)
        assert all(own[i].deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[i], sums)) for i in range(0, 700, 90))
        assert own[0].n == n and own[0].identity_error < 1e-9 and np.isclose(own[0].explained, values[k] / values.sum())


def test_too_little_to_fit(spark):
    df = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<double>")
    assert whiten(df).count() == whiten(df.limit(0)).count() == 0
    two = whiten(df.union(spark.createDataFrame([(3, [0.5, 2.0])], df.schema))).orderBy("vec_id").collect()
    assert [(r.vec_id, r.component, r.n, r.deviation, abs(r.whitened)) for r in two] == [(i, 1, 2, 256**2, 1.0) for i in (1, 2, 3)]
