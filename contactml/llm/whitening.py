"""Whitening of embeddings by pivoted Cholesky and one-sided Jacobi rotations.

Entries are first put on a grid of whole numbers, so counts, sums and deviations are
exact. The scatter matrix is summed over each distinct vector once, centred before it is
multiplied. Its pivoted Cholesky factor is a triangular matrix whose columns Jacobi
rotations make orthogonal: their squared norms are the eigenvalues, and the columns
themselves, at unit length, the principal components. The scatter matrix is never
decomposed as such, so small eigenvalues keep their precision.

Rows whose vector is null or holds null or non-finite entries are left out, and so are
vectors of another length than most have. Components along which the vectors don't vary
can't be whitened and are left out; an empty table, or one distinct vector, gives no
rows. Repeated rows are each returned but counted once. Only ``vec_id`` and
``embedding`` are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactml.session import stored

GRID, SHIFT = 64, 1_000_000
COMPONENTS = 16


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T`` equal to a positive semidefinite matrix.

    The largest remaining diagonal entry is taken first, so ``L`` is triangular up to the
    order of its rows, and has as many columns as the matrix has rank.
    """
    rest = np.array(np.diag(matrix), float)
    enough = 8 * len(matrix) * np.finfo(float).eps * rest.max(initial=0.0)
    columns: list[np.ndarray] = []
    while len(columns) < len(matrix) and rest.max(initial=0.0) > enough:
        pivot = int(rest.argmax())
        column = matrix[:, pivot].astype(float)
        for c in columns:
            column -= c * c[pivot]
        column /= np.sqrt(rest[pivot])
        columns.append(column)
        rest -= column**2
        rest[pivot] = 0.0
    return np.array(columns).T.reshape(len(matrix), len(columns))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to working precision.

    Each round of a sweep rotates disjoint pairs at once; a sweep meets every pair.
    """
    a = factor.copy()
    n = a.shape[1]
    seats = np.arange(n + n % 2)
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(len(seats) - 1):
            p, q = seats[: len(seats) // 2], seats[::-1][: len(seats) // 2]
            real = np.maximum(p, q) < n
            p, q = p[real], q[real]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            scale = np.sqrt(xx * yy)
            turn = np.abs(xy) > np.finfo(float).eps * scale
            largest = max(largest, np.max(np.abs(xy[turn]) / scale[turn], initial=0.0))
            ratio = (yy - xx) / np.where(turn, 2 * xy, 1.0)
            t = np.where(turn, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
            c = 1 / np.hypot(1.0, t)
            a[:, p], a[:, q] = c * x - c * t * y, c * t * x + c * y
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if largest < 1e-15 * max(n, 1):
            break
    return a


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors, as columns, of a scatter matrix."""
    rotated = orthogonal_columns(pivoted_cholesky(scatter))
    norms = np.sqrt((rotated**2).sum(0))
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, rotated[:, order] / norms[order]


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector as whole numbers, of each usable row."""
    finite = lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))
    usable = vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    entry = lambda c: (F.floor(c.cast("double") * GRID) + SHIFT).cast("long")
    return usable.select(F.col("vec_id").cast("long"), F.transform("embedding", entry).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum ``part`` of all vectors: once in each task, then over the tasks by position."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = rows.select("x").mapInArrow(scan, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("at").collect()])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector's coordinates on the first principal components, at unit variance.

    Columns: ``vec_id``, ``component`` from 1, ``n`` distinct vectors, ``deviation`` (the
    squared distance from the mean, times ``n`` squared), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened vectors is from the identity).
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = on_grid(vectors)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not lengths or not lengths[0]["size"]:
        return spark.createDataFrame([], schema)
    size, n = lengths[0]
    rows, distinct = rows.where(F.size("x") == size), distinct.where(F.size("x") == size)
    sums = _summed(distinct, lambda x: x.sum(0), "long")
    # The mean's whole part is taken off in whole numbers, so nothing is lost to the shift.
    whole, fraction = sums // n, (sums % n) / n
    centred = lambda x: (x - whole) - fraction

    def products(x: np.ndarray) -> np.ndarray:
        return (centred(x).T @ centred(x)).ravel()

    scatter = _summed(distinct, products).reshape(size, size)
    values, axes = principal_components(scatter)
    k = min(components, len(values))
    if not k:
        return spark.createDataFrame([], schema)
    project = axes[:, :k] / np.sqrt(values[:k] / n)
    explained = values[:k] / np.trace(scatter)

    def moments(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ project
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    found = _summed(distinct, moments) / n
    error = float(np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                ids = batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k)))
                deviation = ((n * x - sums) ** 2).sum(1)
                columns = [np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(x) * k, n), np.repeat(deviation, k)]
                columns += [(centred(x) @ project).ravel(), np.tile(explained, len(x)), np.full(len(x) * k, error)]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], [c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(apply, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten every embedding of a folder of tables."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
