"""Whitening of embedding vectors by shifted Cholesky QR.

Whitened vectors have mean zero and uncorrelated components of variance one, so that
distances between them don't depend on a few dominant directions.

The centred rows form a tall matrix A. Its factor R of A = QR is found without ever holding
A in one place: every pass adds up the Gram matrix of the rows over all tasks, and its
Cholesky factor orthogonalises the rows by a triangular solve. The first pass adds a small
shift, which keeps the factorisation possible however badly conditioned A is; two more passes
remove what the shift and the rounding left. The product of the passes' factors is R, and the
singular values and vectors of this small matrix are those of A. Nothing ever squares the
condition of A, as the covariance matrix does.

Only matrices of (dimensions x dimensions) reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSES = 3
# The first pass' shift, as a part of the largest eigenvalue: far above the rounding of the sums.
SHIFT = 1e-12
# Directions in which rows deviate by less than this part of the largest deviation count as constant.
LEAST_DEVIATION = 1e-9


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening of vectors with ``len(mean)`` entries.

    ``components`` holds one unit direction a row, by falling ``variance``; ``total_variance`` is the sum over
    all directions, kept or not. ``identity_error`` is the largest absolute entry of the covariance of the
    whitened fit rows minus the identity, as measured on them. Without any usable row there are no components.
    """

    rows: int
    mean: np.ndarray
    components: np.ndarray
    variance: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """Each component's part of the total variance."""
        return self.variance / self.total_variance

    def apply(self, block: np.ndarray) -> np.ndarray:
        """Whiten vectors that stand in the rows of a matrix."""
        return (block - self.mean) @ (self.components.T / np.sqrt(self.variance))


def usable(vector: str | Column) -> Column:
    """True for vectors without null, NaN or infinite entries. Null and empty vectors aren't usable."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def commonest_length(vectors: DataFrame, vector_col: str) -> int:
    """The length of most vectors, of equally common ones the smallest; 0 for an empty table."""
    counts = vectors.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return counts["size"] if counts else 0


def fit_whitening(vectors: DataFrame, vector_col: str, components: int | None = None) -> Whitening:
    """Fit the whitening of a column of vectors on all its usable rows.

    Keeps the ``components`` directions with the largest variance, by default all. Directions in which the rows
    don't differ can't be whitened and are left out. If lengths differ, the commonest counts (of equally
    common ones the smallest) and other rows take no part. Repeated rows count as often as they occur.
    """
    rows = vectors.where(usable(vector_col)).select(F.col(vector_col).cast("array<double>").alias("vector"))
    size = commonest_length(rows, "vector")
    rows = rows.where(F.size("vector") == size)
    count = rows.count()
    if count == 0:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    mean = _total(rows, lambda block: block.sum(axis=0)[:, None])[:, 0] / count
    mean = mean + _total(rows, lambda block: (block - mean).sum(axis=0)[:, None])[:, 0] / count  # what rounding left

    triangle, total_variance = np.eye(size), 0.0
    for number in range(PASSES):
        gram = _total(rows, lambda block: _gram(np.linalg.solve(triangle.T, (block - mean).T).T))
        if number == 0:
            total_variance = float(np.trace(gram)) / count
            if total_variance == 0:
                return Whitening(count, mean, np.zeros((0, size)), np.zeros(0), 0.0)
        triangle = _factor(gram, shifted=number == 0) @ triangle
    _, deviation, directions = np.linalg.svd(triangle)
    kept = np.flatnonzero(deviation > LEAST_DEVIATION * deviation[0])[:components]
    fitted = Whitening(count, mean, directions[kept], deviation[kept] ** 2 / count, total_variance)
    covariance = _total(rows, lambda block: _gram(fitted.apply(block))) / count
    return replace(fitted, identity_error=float(np.abs(covariance - np.eye(len(kept))).max()))


def whiten(vectors: DataFrame, fitted: Whitening, vector_col: str, *, whitened_col: str = "whitened") -> DataFrame:
    """Add the whitened vector as ``whitened_col``, one entry for each component.

    It is null where the vector isn't usable or has another length than the fitted ones. All columns and rows
    stay; a column that is already called ``whitened_col`` is replaced.
    """
    vectors = vectors.drop(*[c for c in [whitened_col] if c != vector_col])
    fits = usable(vector_col) & (F.size(vector_col) == len(fitted.mean))
    source = F.when(fits, F.col(vector_col).cast("array<double>"))
    rows = vectors.withColumn("__source", source)
    shape = vectors.withColumn(whitened_col, source).schema

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            there = column.is_valid().to_numpy(zero_copy_only=False)
            found = fitted.apply(_matrix(column)) if there.any() else np.zeros((0, 0))
            # A null entry at a row's end leaves that row null.
            ends = np.cumsum([0, *(there * found.shape[1])], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()), mask=pa.array(~there))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=shape.names)

    return rows.mapInArrow(applied, shape)


def _matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of a column, null ones left out, as the rows of a matrix."""
    column = column.drop_null()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _gram(block: np.ndarray) -> np.ndarray:
    return block.T @ block


def _factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor; rows that span fewer dimensions need a shift in every pass."""
    shift = SHIFT * np.linalg.norm(gram, 2) * np.eye(len(gram))
    try:
        return np.linalg.cholesky(gram + shift if shifted else gram).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(gram + shift).T


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up a matrix that ``part`` computes from each block of vectors, over all blocks of all tasks."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "entries": total.tolist()})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, entries in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)) if batch.num_rows else ()):
                lines[line] = lines.get(line, 0) + entries
        yield pa.RecordBatch.from_arrays([pa.array(list(lines), pa.int32()),
                                          pa.array([v.tolist() for v in lines.values()], pa.list_(pa.float64()))],
                                         names=["line", "entries"])

    shape = "line int, entries array<double>"
    lines = rows.mapInArrow(summed, shape).repartition("line").mapInArrow(joined, shape).collect()
    return np.array([line.entries for line in sorted(lines)])
