"""Whiten vectors: uncorrelated components of unit variance, from a bidiagonal qd solver.

The centred vectors are never multiplied with each other, which would square
their errors.  Every task reduces its rows to a triangle by blockwise QR, and
triangles are stacked and reduced again until one is left; it has as many rows
as a vector has components, whatever the number of vectors.  Householder
reflections turn it into a bidiagonal matrix.  The differential qd algorithm
with shifts finds the squares of its singular values to high relative accuracy,
and a twisted factorisation gives each whitening direction.

Components are floored after scaling, so sums over the table are exact.
Vectors that are null, empty or hold a null or non-finite entry take no part,
nor do those of another length than most (of equally many, the shorter).
Directions in which the vectors do not vary are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize
from tidewater.sources.tables import read_table

SCALE, OFFSET = 1024, 100_000
#: Entries from here on count as not finite, since whole numbers of 64 bits can't hold their sums.
LARGEST = 2.0**30
COMPONENTS = 8
#: Rows per block of the QR reduction, and triangles that are stacked in one task.
BLOCK_ROWS, FAN_IN = 4096, 64
_EPS = np.finfo(float).eps


class Fit(NamedTuple):
    """Whitening of the vectors of one table."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one unit vector per column, by falling variance
    variances: np.ndarray
    total_variance: float


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right transformation: ``matrix = U (bidiagonal) right.T``, by Householder reflections."""
    a, n = matrix.astype(float).copy(), matrix.shape[1]
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first, by dqds.

    The shift is what the last sweep proves to lie below the smallest value left:
    its pivots are the reciprocals of the diagonal of the inverse.
    """
    q, e, found, moved, shift = list(diagonal**2), [*(upper**2), 0.0], [], 0.0, 0.0
    while q:
        n = len(q)
        if n == 1 or e[n - 2] <= _EPS * _EPS * (moved + q[-1]):
            found.append(moved + q.pop())
            e = [*e[: n - 2], 0.0] if n > 1 else []
            shift = 0.0
            continue
        new_q, new_e, pivots, d = [], [], [], q[0] - shift
        for i in range(n - 1):
            pivots.append(d)
            new_q.append(d + e[i])
            ratio = q[i + 1] / new_q[i] if new_q[i] else 1.0
            new_e.append(e[i] * ratio)
            d = d * ratio - shift
        pivots.append(d)
        if min(pivots) < 0:  # rounding took the shift too far
            shift = 0.0 if shift < _EPS * (moved + max(q)) else shift / 2
            continue
        q, e, moved = [*new_q, d], [*new_e, 0.0], moved + shift
        shift = 0.0 if min(pivots) == 0 else (1 - 4 * _EPS * n) / sum(1 / p for p in pivots)
    return np.array(sorted(found, reverse=True))


def twisted_vector(diagonal: np.ndarray, off: np.ndarray, value: float) -> np.ndarray:
    """Unit eigenvector of a symmetric tridiagonal matrix: factorised from both ends, solved from where the two meet best."""
    n, tiny = len(diagonal), _EPS * _EPS * max(abs(value), 1e-300)
    down, up = diagonal - value, diagonal - value
    for i in range(1, n):
        down[i] -= off[i - 1] ** 2 / (down[i - 1] or tiny)
        up[n - 1 - i] -= off[n - 1 - i] ** 2 / (up[n - i] or tiny)
    twist = int(np.argmin(np.abs(down + up - (diagonal - value))))
    z = np.zeros(n)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -off[i] / (down[i] or tiny) * z[i + 1]
    for i in range(twist + 1, n):
        z[i] = -off[i - 1] / (up[i] or tiny) * z[i - 1]
    return z / np.linalg.norm(z)


def right_singular(triangle: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest squared singular values of a square matrix, without zeros, and their right vectors as columns."""
    diagonal, upper, right = bidiagonalise(triangle)
    values, vectors = [], []
    largest = max(float((diagonal**2).sum() + (upper**2).sum()), 1e-300)
    cuts = [0, *(np.flatnonzero(np.abs(upper) <= _EPS * math.sqrt(largest)) + 1), len(diagonal)]
    for start, stop in zip(cuts, cuts[1:], strict=False):  # parts that don't touch have vectors of their own
        d, u = diagonal[start:stop], upper[start : stop - 1]
        square, off = d**2 + np.append(0, u**2), d[:-1] * u
        own: list[np.ndarray] = []
        for i, value in enumerate(squared_singular_values(d, u)[:k]):
            z = twisted_vector(square, off, value)
            for _ in range(3 if i else 0):  # close values have mixed vectors: take out those found, and solve once more
                rest = z - sum((o @ z) * o for o in own)
                if np.linalg.norm(rest) > 1 - 1e-8:
                    break
                shifted = np.diag(square - value * (1 + 4 * _EPS)) + np.diag(off, 1) + np.diag(off, -1)
                z = np.linalg.lstsq(shifted, rest / np.linalg.norm(rest), rcond=None)[0]
                z -= sum((o @ z) * o for o in own)
                z /= np.linalg.norm(z)
            own.append(z)
            values.append(value)
            vectors.append(np.concatenate([np.zeros(start), z, np.zeros(len(diagonal) - stop)]))
    order = [i for i in np.argsort(-np.array(values), kind="stable")[:k] if values[i] > len(diagonal) * _EPS**2 * largest]
    return np.array([values[i] for i in order]), right @ np.array([vectors[i] for i in order]).reshape(-1, len(diagonal)).T


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def scaled(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, x) for the vectors that take part: ``x = floor(SCALE * entry) + OFFSET``."""
    entries = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    finite = F.forall("v", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    usable = vectors.select(F.col(id_col).alias("vec_id"), entries.alias("v")).where(F.coalesce(F.size("v") > 0, F.lit(False)) & finite)
    length = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return usable.where(F.size("v") == (length["length"] if length else 0)).select("vec_id", F.transform("v", lambda c: F.floor(F.when(F.abs(c) < LARGEST, c) * SCALE) + OFFSET).alias("x"))


def _centre(n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Whole part of each mean, and what is left of the sum: centring loses no digits this way."""
    return np.array([s // n for s in sums]), np.array([s % n for s in sums])


def _triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def fit(x: DataFrame, components: int = COMPONENTS) -> Fit | None:
    """Whitening directions of the vectors of ``scaled``; None for a table without any."""
    by_place = x.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("sum")).orderBy("place").collect()
    if not by_place:
        return None
    n, sums = by_place[0]["n"], [r["sum"] for r in by_place]
    size, (whole, rest) = len(sums), _centre(n, sums)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, size))
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = (_matrix(batch.column(0).slice(start, BLOCK_ROWS)) - whole) - rest / n
                triangle = _triangle(np.vstack([triangle, block]))
        if len(triangle):
            yield pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()])], ["triangle"])

    def stack(triangles: pa.Table) -> pa.Table:
        rows = np.vstack([np.frombuffer(t.as_buffer()).reshape(-1, size) for t in triangles["triangle"]])
        return pa.table({"triangle": pa.array([_triangle(rows).tobytes()])})

    triangles = materialize(x.select("x").mapInArrow(reduce_rows, "triangle binary"), "triangles")
    while (left := triangles.count()) > FAN_IN:
        group = F.pmod(F.xxhash64("triangle"), F.lit(-(-left // FAN_IN)))
        triangles = materialize(triangles.groupBy(group.alias("group")).applyInArrow(stack, "triangle binary"), "triangles")
    last = _triangle(np.vstack([np.frombuffer(r["triangle"]).reshape(-1, size) for r in triangles.collect()] + [np.zeros((size, size))]))
    squares, directions = right_singular(last, components)
    return Fit(n, sums, directions, squares / n, float((last**2).sum()) / n)


def whiten(x: DataFrame, fitted: Fit) -> DataFrame:
    """(vec_id, deviation, whitened) for the vectors of ``scaled``.

    ``deviation`` is the sum of ``(n * x - sum)**2`` over the components, exact;
    null where it exceeds 64 bits, from some millions of rows on.
    """
    n, directions = fitted.n, fitted.directions / np.sqrt(fitted.variances)
    whole, rest = _centre(n, fitted.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            from_whole = _matrix(batch.column(1)) - whole
            times_n = n * from_whole - rest
            fits = (times_n.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((np.where(fits[:, None], times_n, 0) ** 2).sum(axis=1), mask=~fits)
            white = (from_whole - rest / n) @ directions
            ends = np.arange(len(batch) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.ListArray.from_arrays(ends, white.ravel())], ["vec_id", "deviation", "whitened"])

    return x.select(F.col("vec_id").cast("long"), "x").mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def identity_error(white: DataFrame, components: int) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""

    def at(i: int) -> Column:
        return F.get("whitened", F.lit(i))

    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    if not pairs:
        return 0.0
    covariance = white.agg(*[F.covar_pop(at(i), at(j)).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max((abs(c - (i == j)) for (i, j), c in zip(pairs, covariance, strict=True)))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first whitened components of every usable row of ``embeddings``, one row each."""
    x = scaled(read_table(spark, tables, "embeddings"))
    fitted = fit(x) or Fit(1, [0], np.zeros((1, 0)), np.zeros(0), 1.0)
    white = whiten(x, fitted)
    explained = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances]).cast("array<double>")
    rows = white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(white, len(fitted.variances))).alias("identity_error"),
    )
