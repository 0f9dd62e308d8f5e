"""Whitening of vectors: projections on principal components, scaled to unit variance.

The centred rows are reduced to one triangular matrix R, block by block, so the
covariance is never formed and no digits are lost to it.  Householder
reflections make R bidiagonal; the differential quotient-difference algorithm
with shifts (dqds) gives its singular values, and twisted factorisations the
direction of each.

Components c count as whole numbers x = floor(64 c) + 1,000,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.llm.vectors import floored, matrix_of, usable

SCALE, OFFSET = 64, 1_000_000
MAX_COMPONENT = 1e9
COMPONENTS = 32
#: Tasks that merge the triangles of all blocks.
MERGE_TASKS = 16
#: Singular values below this share of the largest count as zero.
RANK_SHARE = 1e-12
#: Eigenvalues closer than this share of themselves get their directions together.
CLOSE = 1e-6
EPSILON = np.finfo(float).eps


class Whitening(NamedTuple):
    """Fitted from `count` vectors with the sums `sums`; column k of `directions` gives component k + 1."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def _mirror(along: np.ndarray) -> np.ndarray:
    """Normal vector, of squared length 2, of the reflection that leaves only the first entry of `along`."""
    largest = np.abs(along[1:]).max(initial=0)
    if not largest:
        return np.zeros(len(along))
    mirror = along / max(largest, abs(along[0]))
    mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
    return mirror * (np.sqrt(2) / np.linalg.norm(mirror))


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor Q of a square matrix = P B Q', by Householder reflections."""
    work, right = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(work)):
        mirror = _mirror(work[k:, k])
        work[k:, k:] -= np.outer(mirror, mirror @ work[k:, k:])
        mirror = _mirror(work[k, k + 1 :])
        work[k:, k + 1 :] -= np.outer(work[k:, k + 1 :] @ mirror, mirror)
        right[:, k + 1 :] -= np.outer(right[:, k + 1 :] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, falling, by dqds."""
    q, e = (diagonal**2).tolist(), (above**2).tolist()
    found, shifted = [], 0.0
    while q:
        last = len(q) - 1
        if not last or e[-1] <= EPSILON**2 * (shifted + q[-1]):
            found.append(shifted + q.pop())
            if e:
                e.pop()
            continue
        # The smaller eigenvalue of the last two rows is near the smallest of all; a shift beyond that fails.
        a, b, c = q[-2], q[-1], e[-1]
        half = (a + b + c) / 2
        shift = a * b / (half + max(0.0, half * half - a * b) ** 0.5) * (1 - 4 * EPSILON)
        while True:
            rest, new_q, new_e = q[0] - shift, [], []
            for k in range(last):
                new_q.append(rest + e[k])
                if rest < 0 or new_q[-1] <= 0:
                    break
                share = q[k + 1] / new_q[-1]
                new_e.append(e[k] * share)
                rest = rest * share - shift
            if len(new_e) == last and rest >= 0:
                break
            if not shift:  # a zero in the middle: nothing is left to divide by
                return np.sort(np.linalg.svd(np.diag(diagonal) + np.diag(above, 1), compute_uv=False) ** 2)[::-1]
            shift = shift / 4 if shift > EPSILON * q[-1] else 0.0
        q, e, shifted = [*new_q, rest], new_e, shifted + shift
    return np.sort(found)[::-1]


def right_directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of an upper bidiagonal matrix B, one column for each of all its squared singular values.

    B'B = L D L' less a value is factorised from the top and from the bottom.
    The two meet in the row where the remainder is smallest, and the vector
    follows from there in both directions.  Where values lie too close to tell
    their vectors apart, these span what the other vectors leave.
    """
    size, tiny = len(values), np.finfo(float).tiny**0.5 * max(1.0, values[0])

    def safe(divisor: np.ndarray) -> np.ndarray:
        return np.where(np.abs(divisor) < tiny, tiny, divisor)

    pivots = safe(diagonal**2)
    lower = above * diagonal[:-1] / pivots[:-1]
    down, up = np.zeros((size, size)), np.zeros((size, size))
    rest = np.empty((size, size))
    top = -values
    for k in range(size):
        rest[k] = top
        if k < size - 1:
            down[k] = pivots[k] * lower[k] / safe(top + pivots[k])
            top = down[k] * lower[k] * top - values
    bottom = pivots[-1] - values
    for k in reversed(range(size)):
        rest[k] += bottom + values
        if k:
            share = pivots[k - 1] / safe(pivots[k - 1] * lower[k - 1] ** 2 + bottom)
            up[k - 1] = lower[k - 1] * share
            bottom = bottom * share - values
    twist = np.abs(rest).argmin(axis=0)
    vectors = (np.arange(size)[:, None] == twist).astype(float)
    for k in range(1, size):
        vectors[k] = np.where(k > twist, -up[k - 1] * vectors[k - 1], vectors[k])
    for k in reversed(range(size - 1)):
        vectors[k] = np.where(k < twist, -down[k] * vectors[k + 1], vectors[k])
    vectors /= np.linalg.norm(vectors, axis=0)
    near = -np.diff(values) <= CLOSE * values[:-1]
    together = np.append(near, False) | np.insert(near, 0, False)
    if together.any():
        full = np.linalg.qr(vectors[:, ~together], mode="complete")[0][:, (~together).sum() :]
        turned = (np.diag(diagonal) + np.diag(above, 1)) @ full
        vectors[:, together] = full @ np.linalg.svd(turned)[2].T
    return vectors


def _triangle(batches: Iterator[np.ndarray]) -> np.ndarray | None:
    """R of the QR factorisation of all rows, taking in one block after another."""
    triangle = None
    for block in batches:
        triangle = np.linalg.qr(block if triangle is None else np.concatenate([triangle, block]), mode="r")
    return triangle


def _rows(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def _whole(column: pa.Array) -> np.ndarray:
    return floored(matrix_of(column), SCALE, MAX_COMPONENT) + OFFSET


def _centred(column: pa.Array, count: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean; its whole part is taken off exactly."""
    return (_whole(column) - sums // count) - (sums % count) / count


def fit_whitening(table: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all usable vectors of `table` (`embedding`); None without any.

    There are at most `components` components, and no more than the vectors
    span: a direction without variance can't be scaled to unit variance.
    """
    vectors = usable(table).select("embedding")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = _whole(batch.column("embedding")).sum(axis=0)
                columns = [pa.array(np.arange(len(sums))), pa.array(np.full(len(sums), batch.num_rows)), pa.array(sums)]
                yield pa.RecordBatch.from_arrays(columns, names=["place", "n", "total"])

    found = vectors.mapInArrow(totals, "place long, n long, total long").groupBy("place").agg(F.sum("n"), F.sum("total"))
    rows = sorted(tuple(row) for row in found.collect())
    if not rows:
        return None
    if len({n for _, n, _ in rows}) > 1:
        raise ValueError("vectors have several lengths; one length is needed")
    count, sums = rows[0][1], np.array([total for *_, total in rows], np.int64)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (_centred(batch.column("embedding"), count, sums) for batch in batches if batch.num_rows)
        if (triangle := _triangle(blocks)) is not None:
            yield pa.RecordBatch.from_arrays([_rows(triangle)], names=["row"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (triangle := _triangle(matrix_of(batch.column("row")) for batch in batches if batch.num_rows)) is not None:
            yield pa.RecordBatch.from_arrays([_rows(triangle)], names=["row"])

    merged = vectors.mapInArrow(reduce_rows, "row array<double>").repartition(MERGE_TASKS).mapInArrow(merge, "row array<double>")
    triangle = np.zeros((len(sums), len(sums)))
    last = _triangle(iter([matrix_of(merged.toArrow()["row"].combine_chunks())]))
    triangle[: len(last)] = last
    diagonal, above, right = bidiagonal(triangle)
    values = squared_singular_values(diagonal, above)
    if not values[0]:
        return Whitening(count, sums, np.zeros((len(sums), 0)), np.zeros(0))
    directions = right @ right_directions(diagonal, above, values)
    kept = min(components, int((values > RANK_SHARE**2 * values[0]).sum()))
    scaled = directions[:, :kept] / np.sqrt(values[:kept] / count)
    return Whitening(count, sums, scaled, values[:kept] / values.sum())


def _deviations(vectors: np.ndarray, count: int, sums: np.ndarray) -> pa.Array:
    """Sum over dimensions of (count x - sum)^2, exactly."""
    away, rest = vectors - sums // count, sums % count
    if vectors.shape[1] * (float(count) * (np.abs(away).max(initial=0) + 1)) ** 2 < 2**63:
        return pa.array(((count * away - rest) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    exact = ((count * away.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
    return pa.array([Decimal(value) for value in exact], pa.decimal128(38, 0))


def whiten(table: DataFrame, fitted: Whitening | None) -> DataFrame:
    """The usable rows of `table` with `deviation` and `whitened` instead of `embedding`.

    `whitened` holds the vector's value in each component, `deviation` its
    exact squared distance from the mean times the squared number of fitted
    vectors.  Columns of `table` with these names are replaced.
    """
    rows = usable(table).drop("deviation", "whitened")
    kept = [name for name in rows.columns if name != "embedding"]
    added = [T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if fitted else ():
            vectors = batch.column("embedding")
            columns = [_deviations(_whole(vectors), fitted.count, fitted.sums), _rows(_centred(vectors, fitted.count, fitted.sums) @ fitted.directions)]
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in kept], *columns], names=[*kept, "deviation", "whitened"])

    return rows.mapInArrow(project, T.StructType([*[rows.schema[name] for name in kept], *added]))


def identity_error(table: DataFrame, fitted: Whitening | None) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, measured over all usable rows."""
    if fitted is None or not fitted.directions.size:
        return 0.0
    size = fitted.directions.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            values = _centred(batch.column("embedding"), fitted.count, fitted.sums) @ fitted.directions
            values = np.concatenate([values, np.ones((len(values), 1))], axis=1)
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    found = usable(table).select("embedding").mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total"))
    total = np.zeros((size + 1) ** 2)
    for place, value in found.collect():
        total[place] = value
    total = total.reshape(size + 1, size + 1) / max(1.0, total[-1])
    covariance = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])
    return float(np.abs(covariance - np.eye(size)).max())
