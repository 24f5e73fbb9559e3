"""Whitening of embeddings: rotated and scaled so that their components have no correlation
and unit variance.

Components are whole numbers here, so the sums over all vectors are exact, however Spark
splits them.  The scatter matrix, as small as the vectors are long, is factored on its own: a
pivoted Cholesky gives a triangular factor, and one-sided Jacobi rotations make its columns
orthogonal.  Their norms are then the eigenvalues' roots, and the normalised columns the
principal components.  The scatter is never squared, so small eigenvalues stay precise."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import ship_package

SCALE, SHIFT = 1024, 100_000
# Components beyond this size can't be turned into whole numbers without loss.
LARGEST = float(1 << 42)
EPSILON = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors: per dimension their ``sums``, and the principal
    ``components`` (one a row) with their ``variances``, out of ``total`` variance."""
    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def usable(vector: Column) -> Column:
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))


def whole_numbers(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a table of whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).astype(np.int64).reshape(len(column), -1) + SHIFT


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, 0
    for batch in batches:
        if batch.num_rows:
            x = whole_numbers(batch["vector"])
            n, total = n + len(x), total + x.sum(axis=0)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(total))), pa.array([n, *total.tolist()])], ["dimension", "sum"])


def products(y: np.ndarray) -> np.ndarray:
    """The exact sum of the outer products of whole-number rows."""
    if float(np.abs(y).max(initial=0)) ** 2 * len(y) < 2 ** 53:  # doubles are exact
        y = y.astype(np.float64)
        return (y.T @ y).astype(np.int64).astype(object)
    y = y.astype(object)
    return y.T @ y


def _scatter(centre: np.ndarray):
    """Products of the vectors' distances from ``centre``: one row per pair of dimensions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + products(whole_numbers(batch["vector"]) - centre)
        if not isinstance(total, int):
            i, j = np.triu_indices(len(centre))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j].tolist(), pa.decimal128(38, 0))], ["i", "j", "sum"])
    return run


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """A factor L with L L' = ``a`` (symmetric, without negative eigenvalues): triangular but
    for the order of its rows.  It has as many columns as ``a`` has rank."""
    rest, columns = a.astype(np.float64).copy(), []
    least = len(a) * EPSILON * np.diag(a).max(initial=0)
    for _ in range(len(a)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0, 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(a)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times the rotation that makes its columns orthogonal (one-sided Jacobi).
    Each step rotates disjoint pairs of columns at once, as in a tournament where all meet."""
    rows = factor.T.copy()
    if len(rows) % 2:
        rows = np.vstack([rows, np.zeros(factor.shape[0])])
    order, turned = np.arange(len(rows)), True
    while turned:
        turned = False
        for _ in range(len(rows) - 1):
            p, q = order[:len(order) // 2], order[len(order) // 2:][::-1]
            a, b = rows[p], rows[q]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            turn = np.abs(ab) > len(factor) * EPSILON * np.sqrt(aa * bb)
            if turn.any():
                turned = True
                p, q, a, b = p[turn], q[turn], a[turn], b[turn]
                ratio = (bb - aa)[turn] / (2 * ab[turn])
                tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = tangent[:, None] * cosine
                rows[p], rows[q] = cosine * a - sine * b, sine * a + cosine * b
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    return rows.T


def principal(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues (fewer, if the rank is lower) and their eigenvectors."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    roots = np.linalg.norm(columns, axis=0)
    largest = [c for c in np.argsort(-roots, kind="stable")[:k] if roots[c] > 0]
    return roots[largest] ** 2, (columns[:, largest] / roots[largest]).T


def vectors_of(rows: DataFrame, column: str) -> DataFrame:
    """The usable vectors of the commonest length (of equally common ones, the longest)."""
    found = rows.where(usable(F.col(column))).withColumn("vector", F.col(column).cast("array<double>"))
    length = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("vector") == (length["length"] if length else 0))


def learn(vectors: DataFrame, components: int = 8) -> Whitening:
    """Fits the whitening on every row's ``vector`` (equally long, see ``vectors_of``)."""
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vector")
    n, *sums = [int(r[1]) for r in vectors.mapInArrow(_sums, "dimension long, sum long").groupBy("dimension").agg(
        F.sum(F.col("sum").cast("decimal(38,0)"))).orderBy("dimension").collect()] or [0]
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    centre = np.array([s // n for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    covariance = np.zeros((len(sums), len(sums)))
    for i, j, s in vectors.mapInArrow(_scatter(centre), "i long, j long, sum decimal(38,0)").groupBy("i", "j").agg(F.sum("sum")).collect():
        covariance[i, j] = covariance[j, i] = (n * int(s) - rest[i] * rest[j]) / (n * n)
    variances, found = principal(covariance, components)
    return Whitening(n, sums, found, variances, float(np.trace(covariance)))


def _whiten(model: Whitening):
    centre = np.array([s // model.n for s in model.sums], np.int64) if model.n else np.zeros(0, np.int64)
    rest = np.array([s - model.n * int(c) for s, c in zip(model.sums, centre)], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            y = whole_numbers(batch["vector"]) - centre
            far = float(model.n) * np.abs(y).max(initial=0) + model.n
            d = model.n * (y if far ** 2 * len(centre) < 2 ** 63 else y.astype(object)) - rest
            deviation = [v if v < 10 ** 38 else None for v in (d * d).sum(axis=1).tolist()]
            white = (y - rest / model.n) @ model.components.T / np.sqrt(model.variances)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(deviation, pa.decimal128(38, 0)), lists], ["row", "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``row`` (the input row), ``whitened`` (one value per principal component, the most
    important first) and ``deviation``: the sum over the dimensions of the squares of
    n * x - sum, exact (null from 10^38 on).

    ``vectors`` has ``vector``, as ``vectors_of`` gives it.  Vectors that are null, empty or
    hold null, non-finite or huge entries are left out there, as are those of a length other
    than the commonest.  A table without usable vectors gives no rows.  Vectors that are all
    equal have no components, so ``whitened`` is empty."""
    frame = vectors.select(F.struct(*[vectors[c] for c in vectors.columns if c != "vector"]).alias("row"), "vector")
    schema = frame.select("row", F.lit(0).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened")).schema
    return frame.mapInArrow(_whiten(model), schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the whitened values' covariance minus the identity."""
    values = [F.col("whitened")[i] for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.covar_pop(values[i], values[j]) for i, j in pairs]).first() if pairs else []
    return max((abs(v - (i == j)) for v, (i, j) in zip(found, pairs)), default=0.0)
