"""Whitening of embeddings: pivoted Cholesky of the centred scatter, then one-sided Jacobi on its factor.

Vectors are first put on a grid of whole numbers, so that copies are recognised exactly and sums
don't depend on the order of rows.  The components are fitted on each distinct vector once.  Rotating
the columns of the triangular factor until they are orthogonal yields the eigenvalues as squared
column norms and the components as the normalised columns; unlike an eigensolver on the covariance,
this keeps small eigenvalues accurate when dimensions differ in scale.

Only the sums per dimension and one square matrix of that many lines reach the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.shared import pin

EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """Components fitted on ``n`` distinct vectors with ``sums`` per dimension (Python integers).

    Row i of ``components`` is a unit vector with ``eigenvalues[i]``, falling; ``trace`` is the whole
    variance.  Vectors come as whole numbers, one per row."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray | None = None
    components: np.ndarray | None = None
    trace: float = 0.0

    def _from_mean(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``x`` less the whole part of the mean, exactly, and the rest of the sums."""
        whole, rest = self.sums // self.n, self.sums % self.n
        if _fits(x) and _fits(whole):
            return x - whole.astype(np.int64), rest.astype(np.int64)
        return x.astype(object) - whole, rest

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x - sums / n``; what all vectors have in common cancels before anything is rounded."""
        apart, rest = self._from_mean(x)
        return apart.astype(float) - rest.astype(float) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.eigenvalues)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact sum over dimensions of ``(n * x - sums) ** 2``; null where 64 bits can't hold it."""
        apart, rest = self._from_mean(x)
        if (((np.abs(apart.astype(float)) + 1) * self.n) ** 2).sum(axis=1).max(initial=0) > 2.0 ** 62:
            apart, rest = apart.astype(object), rest.astype(object)
        sums = ((apart * self.n - rest) ** 2).sum(axis=1)
        return [int(v) if v < 1 << 63 else None for v in sums]


def _fits(x: np.ndarray) -> bool:
    """Whether sums and differences of a batch of such numbers stay far from 64 bits."""
    return not x.size or max(-int(x.min()), int(x.max())) < 1 << 40


def cholesky_factor(scatter: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T = scatter``, pivoting on the largest rest; its columns are as many as the rank.

    A dimension counts as used up when its rest is rounding error against its own scatter, not against
    the largest one, so small dimensions beside large ones are kept."""
    rest, left = np.diag(scatter).copy(), scatter.copy()
    least = np.diag(scatter) * len(scatter) * EPS * 8
    columns = []
    while (open_ := rest > least).any():
        pivot = int(np.argmax(np.where(open_, rest, 0)))
        column = left[:, pivot] / np.sqrt(rest[pivot])
        column[np.isinf(least)] = 0                       # earlier pivots: zero but for rounding
        columns.append(column)
        left = left - np.outer(column, column)
        rest = np.diag(left).copy()
        least[pivot] = np.inf
    return np.array(columns).reshape(-1, len(scatter)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to double precision (one-sided Jacobi).

    The pairs of a round have no column in common, so each round is one set of array operations."""
    a = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    order = list(range(a.shape[1]))
    for _ in range(sweeps):
        turned = False
        for _ in range(len(order) - 1):
            i, j = order[:len(order) // 2], order[len(order) // 2:][::-1]
            x, y = a[:, i], a[:, j]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            turn = np.abs(xy) > EPS * np.sqrt(xx * yy)
            turned |= bool(turn.any())
            zeta = (yy - xx) / np.where(turn, 2 * xy, 1)
            t = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            c = 1 / np.hypot(1, t)
            a[:, i], a[:, j] = c * (x - t * y), c * (y + t * x)
            order = [order[0], order[-1], *order[1:-1]]
        if not turned:
            break
    return a


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, dims)


def _scatter(points: DataFrame, dims: int, features) -> np.ndarray:
    """Sum over ``points (x)`` of the outer product of ``features(x)`` with itself.

    Every task sends one matrix, and its lines are added up on the executors."""
    schema = "line int, cells array<double>"

    def run(stream):
        total = None
        for batch in stream:
            for at in range(0, batch.num_rows, 4096):
                y = features(_matrix(batch.slice(at, 4096), dims))
                total = y.T @ y + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                                             ["line", "cells"])

    def add(key, lines):
        cells = lines.column("cells").combine_chunks().flatten().to_numpy().reshape(len(lines), -1).sum(axis=0)
        return pa.table({"line": pa.array([key[0].as_py()], pa.int32()), "cells": pa.array([cells], pa.list_(pa.float64()))})

    lines = points.mapInArrow(run, schema).groupBy("line").applyInArrow(add, schema).collect()      # dimensions squared
    return np.array([r.cells for r in sorted(lines)])


def _sums(points: DataFrame, dims: int) -> Whitening:
    """Number of ``points (x)`` and their exact sum per dimension."""
    def run(stream):
        for batch in stream:
            x = _matrix(batch, dims)
            total = (x if _fits(x) else x.astype(object)).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array([len(x)] * dims, pa.int64()),
                                              pa.array([str(v) for v in total])], ["dimension", "n", "total"])
    totals = (points.mapInArrow(run, "dimension int, n bigint, total string").groupBy("dimension")
              .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    return Whitening(totals[0].n, np.array([int(r.total) for r in sorted(totals)], dtype=object))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4,
           steps: int = 256) -> DataFrame:
    """One row per usable vector and component: ``id``, ``component`` (from 1, by falling variance),
    ``n`` (distinct vectors fitted on), ``deviation`` (exact squared distance from the mean, times
    ``n`` squared, in grid steps), ``whitened`` (the coordinate, with unit variance), ``explained``
    (the component's share of all variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity).

    steps: grid steps per unit; an entry c becomes ``floor(steps * c)``.

    Vectors that are null or hold a null or non-finite entry are left out, and so are those of another
    length than the commonest.  Copies of a vector count once in the fit, rows with equal ids are
    treated one by one, and other columns are ignored.  Directions without variance are no
    components: there are fewer than asked for if the vectors span less, and no rows if all vectors
    are equal or the table is empty.
    """
    entries = F.col(vector_col).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))       # NaN is above infinity
    points = vectors.where(usable).select(F.col(id_col).alias("id"), F.transform(entries, lambda c: F.floor(c * steps)).alias("x"))
    kind = points.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    length = points.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    nothing = vectors.sparkSession.createDataFrame([], schema)
    if length is None or not length.dims:
        return nothing
    dims = length.dims
    points = points.where(F.size("x") == dims)
    distinct = pin(points.select("x").distinct())
    found = _sums(distinct, dims)
    scatter = _scatter(distinct, dims, found.centred)
    columns = orthogonal_columns(cholesky_factor(scatter))
    norms = np.sqrt((columns ** 2).sum(axis=0))
    best = [i for i in np.argsort(-norms, kind="stable")[:components] if norms[i] > 0]
    if not best:
        return nothing
    found.eigenvalues, found.components = norms[best] ** 2 / found.n, (columns[:, best] / norms[best]).T
    found.trace = float(np.trace(scatter)) / found.n
    error = float(np.abs(_scatter(distinct, dims, found.whitened) / found.n - np.eye(len(best))).max())

    def run(stream):
        k = len(best)
        for batch in stream:
            x = _matrix(batch, dims)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), found.n)), pa.array(found.deviation(x), pa.int64()).take(each),
                 pa.array(found.whitened(x).ravel()), pa.array(np.tile(found.eigenvalues / found.trace, len(x))),
                 pa.array(np.full(len(each), error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return points.mapInArrow(run, schema)
