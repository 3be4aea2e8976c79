"""Whitening of embeddings: projections on principal components, scaled to unit variance.

Sums and products over all vectors are formed by Spark on whole numbers, so they are
exact and do not depend on how rows are dealt or tasks repeated. The small matrix that is
left, as large as a vector is long, is decomposed on the driver: a Cholesky
factorisation with pivoting, then one-sided Jacobi rotations of the factor's columns
until they are orthogonal. Their squared lengths are the eigenvalues of the
covariance, their directions its components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import new_run_id, shared_folder

SCALE = 256
EXACT = 2**53  # whole numbers up to here are exact as doubles


@dataclass
class Whitening:
    """Fitted on ``n`` vectors; ``center`` is the rounded mean and ``rest`` is ``sums - n * center``."""

    n: int
    center: np.ndarray
    rest: np.ndarray
    components: np.ndarray  # one column each, by falling eigenvalue
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, x``: each component times ``scale``, rounded down.

    Rows with a null or empty vector, or a component that is null or not finite, are left out.
    """
    values = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return values.filter((F.size("embedding") > 0) & finite).select("vec_id", F.transform("embedding", lambda c: F.floor(c * scale)).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("x").flatten()).reshape(batch.num_rows, -1)


def factor(covariance: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to ``covariance``: Cholesky, largest remaining pivot first.

    A column for each pivot above rounding error; rows stay in the order of ``covariance``.
    """
    left = covariance.diagonal().copy()
    least = np.finfo(float).eps * len(left) * left.max(initial=0)
    columns = np.zeros((len(left), 0))
    for _ in range(len(left)):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            break
        column = (covariance[:, pivot] - columns @ columns[pivot]) / np.sqrt(left[pivot])
        column[left == -np.inf] = 0
        columns = np.column_stack([columns, column])
        left = np.where(left == -np.inf, left, left - column**2)
        left[pivot] = -np.inf
    return columns


def _rounds(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of columns, as rounds of disjoint pairs."""
    seats = np.arange(size + size % 2)
    for _ in range(len(seats) - 1):
        a, b = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
        real = np.maximum(a, b) < size
        yield a[real], b[real]
        seats[1:] = np.roll(seats[1:], 1)


def orthogonal_columns(columns: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; sorted by falling length."""
    columns = columns.copy()
    for _ in range(sweeps):
        worst = 0.0
        for a, b in _rounds(columns.shape[1]):
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            worst = max(worst, float((np.abs(xy) / np.sqrt(xx * yy)).max(initial=0)))
            turn = np.where(xy == 0, 0.0, 1.0)
            zeta = (yy - xx) / np.where(xy == 0, 1.0, 2 * xy)
            t = turn * np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1, zeta))
            c = 1 / np.hypot(1, t)
            columns[:, a], columns[:, b] = c * (x - t * y), c * (y + t * x)
        if worst < 1e-15 * len(columns):
            break
    return columns[:, np.argsort(-(columns**2).sum(0), kind="stable")]


def _sums(vectors: DataFrame, dimensions: int) -> tuple[int, list[int]]:
    """Row count and exact sum of each dimension."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(dimensions, np.int64), 0
        for batch in batches:
            total += _matrix(batch).sum(axis=0)
            n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, dimensions)), pa.array(np.concatenate([[n], total]))], ["i", "value"])

    rows = vectors.select("x").mapInArrow(run, "i long, value long").groupBy("i").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    n, *sums = (int(r.value) for r in sorted(rows.collect()))
    return n, sums


def _products(vectors: DataFrame, center: np.ndarray) -> dict[tuple[int, int], int]:
    """Exact sums of the products of each two dimensions, after taking off ``center``."""
    upper = np.triu_indices(len(center))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(center), len(center)), np.int64)
        for batch in batches:
            y = (_matrix(batch) - center).astype(np.float64)
            rows = int(EXACT // max(np.abs(y).max() ** 2, 1))
            if not rows:
                raise ValueError("an embedding holds entries too large for exact products")
            for a in range(0, len(y), rows):
                part = y[a : a + rows]
                total += (part.T @ part).astype(np.int64)
        yield pa.RecordBatch.from_arrays([*map(pa.array, upper), pa.array(total[upper])], ["i", "j", "value"])

    rows = vectors.select("x").mapInArrow(run, "i long, j long, value long").groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    return {(r.i, r.j): int(r.value) for r in rows.collect()}


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit on each distinct ``x`` of ``vectors``, all of one length; None without rows.

    What reaches the driver has the size of the covariance matrix, whatever the row count.
    """
    spark = vectors.sparkSession
    path = f"{shared_folder(spark, 'whitening')}/run={new_run_id()}"
    vectors.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    some = distinct.select(F.size("x")).first()
    if some is None:
        return None
    n, sums = _sums(distinct, some[0])
    center = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, center)]
    covariance = np.zeros((len(sums), len(sums)))
    for (i, j), value in _products(distinct, np.array(center, np.int64)).items():
        covariance[i, j] = covariance[j, i] = (n * value - rest[i] * rest[j]) / (n * n)
    columns = orthogonal_columns(factor(covariance))[:, :components]
    eigenvalues = (columns**2).sum(axis=0)
    columns /= np.sqrt(eigenvalues)
    scaled = columns / np.sqrt(eigenvalues)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(eigenvalues))).max(initial=0)
    explained = eigenvalues / max(np.trace(covariance), np.finfo(float).tiny)
    return Whitening(n, np.array(center, np.int64), np.array(rest, np.int64), columns, eigenvalues, explained, float(error))


def common_length(vectors: DataFrame) -> DataFrame:
    """The rows whose vectors have the commonest length, the greatest of several."""
    sizes = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.filter(F.size("x") == (sizes[0] if sizes else 0))


def whiten(embeddings: DataFrame, components: int = 4, scale: int = SCALE) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``.

    One row for each vector and component, numbered from 1 by falling variance. Vectors
    are first multiplied by ``scale`` and rounded down; ``deviation`` is the exact sum over
    dimensions of ``(n * x - sum) ** 2``. Repeated vectors count once for the fit and all get
    rows. Left out are vectors that are null, empty, hold null or non-finite entries or
    are not of the commonest length. Components without variance are left out, so equal
    vectors alone give no rows. Other columns are ignored.
    """
    vectors = common_length(integer_vectors(embeddings, scale))
    fitted = fit_whitening(vectors, components)
    schema = "vec_id long, squares long, mixed long, whitened array<double>"
    if fitted is None:
        fitted = Whitening(0, *[np.zeros(0, np.int64)] * 2, np.zeros((0, 0)), *[np.zeros(0)] * 2, 0.0)
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            y = _matrix(batch) - own.center
            white = (y - own.rest / own.n) @ (own.components / np.sqrt(own.eigenvalues))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((y * y).sum(axis=1)), pa.array(y @ own.rest), pa.array(white.tolist(), pa.list_(pa.float64()))],
                ["vec_id", "squares", "mixed", "whitened"],
            )

    number = lambda v: F.lit(str(v)).cast("decimal(38,0)")
    squares = sum(int(r) ** 2 for r in fitted.rest)
    deviation = F.col("squares") * number(fitted.n**2) - F.col("mixed") * number(2 * fitted.n) + number(squares)
    rows = vectors.mapInArrow(run, schema).select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(fitted.explained.tolist()).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of all embeddings; a deviation beyond 64 bits is null."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet")).withColumn("deviation", F.col("deviation").try_cast("long"))
