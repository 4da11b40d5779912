"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix. Its Gram matrix is a sum over rows:
every task adds up its own and Spark adds the tasks'. The triangular factor ``R`` of that
sum makes the rows nearly orthonormal when solved against them. The first pass adds a small
multiple of the identity, so that the factor exists however close the columns are to being
dependent; further passes over the solved rows remove what that distorted. The product of
the factors is the ``R`` of the whole matrix, and its singular values and vectors are those
of the data, at full precision: no squared condition number enters them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.storage import keep, read_table

SCALE = 256
COMPONENTS = 4
PASSES = 3

# Rows of a batch that are turned into a matrix of doubles at once.
_ROWS_AT_ONCE = 4096


def usable(vector: Column) -> Column:
    """True for vectors that are there and hold finite numbers only."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * c)`` of every component, as 64-bit integers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long"))


def _matrices(batch: pa.RecordBatch, at: int, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, matrix of integers) of the vectors in a column; shorter ones end in zeros."""
    for first in range(0, len(batch), _ROWS_AT_ONCE):
        column = batch.column(at).slice(first, _ROWS_AT_ONCE)
        sizes = column.value_lengths().to_numpy()
        out = np.zeros((len(column), width), np.int64)
        out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
        yield first, out


def _summed(rows: DataFrame, add: object, shape: tuple[int, int], kind: str = "double") -> np.ndarray:
    """The sum over all tasks of the matrices that ``add`` makes of their batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64 if kind == "long" else np.float64)
        for batch in batches:
            total += add(batch)
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["slot", "value"])

    found = rows.mapInArrow(run, f"slot long, value {kind}").groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(shape, np.int64 if kind == "long" else np.float64)
    out.ravel()[found["slot"].to_numpy()] = found["value"].to_numpy()
    return out


def _triangle(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper triangular factor of ``gram``, after a shift at the level of its rounding
    if asked for or if dependent columns leave no factor without one."""
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    shift = 11 * (len(gram) + 1) * np.finfo(float).eps * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T


@dataclass
class Whitening:
    """Centre ``total / n`` and, for each component, a unit direction and an eigenvalue."""

    n: int
    total: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.total / self.n) @ self.directions / np.sqrt(self.eigenvalues)

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Squared distances from the centre, times n squared, as exact integers."""
        most = max(int(np.abs(x).max(initial=0)) * self.n, int(np.abs(self.total).max(initial=0)))
        exact = np.int64 if 4 * most * most * x.shape[1] < 1 << 63 else object
        away = x.astype(exact) * self.n - self.total.astype(exact)
        return (away * away).sum(axis=1)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, passes: int = PASSES) -> Whitening | None:
    """The whitening of (x array<long>) rows; none without a row that has a component.

    Eigenvectors come by falling eigenvalue. Directions in which all vectors agree have no
    spread to scale and are left out, so there may be fewer than ``components``.
    """
    about = vectors.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("width")).first()
    n, width = about["n"], about["width"] or 0
    if not width:
        return None
    total = _summed(vectors, lambda batch: sum(x.sum(axis=0, keepdims=True) for _, x in _matrices(batch, 0, width)), (1, width), "long")[0]
    center = total / n
    factor = np.eye(width)
    for turn in range(passes):
        def gram(batch: pa.RecordBatch, factor: np.ndarray = factor) -> np.ndarray:
            out = np.zeros((width, width))
            for _, x in _matrices(batch, 0, width):
                columns = np.linalg.solve(factor.T, (x - center).T)
                out += columns @ columns.T
            return out

        summed = _summed(vectors, gram, (width, width))
        if turn == 0:
            trace = float(np.trace(summed))
            if not trace:
                return Whitening(n, total, np.zeros((width, 0)), np.zeros(0), 0.0)
        factor = _triangle(summed, shifted=turn == 0) @ factor
    _, spread, directions = np.linalg.svd(factor)
    kept = np.flatnonzero(spread[:components] > spread[0] * 1e-7)
    return Whitening(n, total, directions[kept].T, spread[kept] ** 2 / n, trace / n)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    size, width = len(fitted.eigenvalues), len(fitted.total)
    if not size:
        return 0.0
    whitened = lambda batch: (fitted.whiten(x) for _, x in _matrices(batch, 0, width))
    center = _summed(vectors, lambda batch: sum(w.sum(axis=0, keepdims=True) for w in whitened(batch)), (1, size)) / fitted.n
    covariance = _summed(vectors, lambda batch: sum((w - center).T @ (w - center) for w in whitened(batch)), (size, size)) / fitted.n
    return float(np.abs(covariance - np.eye(size)).max())


def whiten_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) of every row and component.

    Vectors are scaled to integers, and each different one counts once for the fit. Null
    vectors and those with a null or non-finite entry take no part; vectors shorter than the
    longest one end in zeros. Rows that repeat an id or a vector each have their results, a
    null id included. ``deviation`` is exact, and a value beyond 64 bits is an error. Without
    any spread in the data, or without data, there are no components and so no rows. Other
    columns are not looked at.
    """
    rows = keep(vectors.where(usable(F.col(vector_column))).select(F.col(id_column).alias("id"), quantised(F.col(vector_column), scale).alias("x")), "scaled-vectors")
    distinct = keep(rows.select("x").distinct(), "distinct-vectors")
    fitted = fit_whitening(distinct, components)
    kind = vectors.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.eigenvalues):
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    size, width, error = len(fitted.eigenvalues), len(fitted.total), identity_error(distinct, fitted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in _matrices(batch, 1, width):
                each = np.repeat(np.arange(len(x)), size)
                yield pa.record_batch([
                    batch.column(0).slice(first, len(x)).take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), fitted.n)), pa.array(fitted.deviation(x)[each], pa.int64()), pa.array(fitted.whiten(x).ravel()),
                    pa.array(np.tile(fitted.eigenvalues / fitted.trace, len(x))), pa.array(np.full(len(each), error)),
                ], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten_vectors(read_table(spark, root, "embeddings"))
