"""Whitening against exact arithmetic and NumPy's eigensolver, on vectors made up for the tests."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from ordermill.llm.whitening import cholesky_factor, orthogonal_columns, whiten

SCHEMA = "vec_id bigint, embedding array<double>, component string, n string"


def made_up_vectors() -> list[tuple]:
    """Correlated dimensions of very different scales and offsets, copies, repeated ids, unusable rows."""
    draw = np.random.default_rng(3)
    mixed = draw.normal(size=(300, 6)) * [90, 20, 7, 1, 0.5, 0] @ draw.normal(size=(6, 6)) + [1e6, 0, -5, 0, 3, 0]
    rows = [(i, v.tolist(), "x", None) for i, v in enumerate(mixed)]
    rows += [(1000 + i, rows[0][1], "x", None) for i in range(50)] + [(7, rows[1][1], "x", None)]
    unusable = [None, [], [1.0] * 5, [None] + [1.0] * 5, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [-math.inf] + [0.0] * 5]
    return rows + [(None if i == 1 else -i, v, "x", None) for i, v in enumerate(unusable)]


def test_whitening_matches_exact_sums_and_an_eigensolver(spark):
    rows = [(i, [math.floor(256 * c) for c in v]) for i, v, *_ in made_up_vectors()
            if v and len(v) == 6 and all(c is not None and math.isfinite(c) for c in v)]
    distinct = sorted({tuple(x) for _, x in rows})
    n, sums = len(distinct), [sum(x[d] for x in distinct) for d in range(6)]
    centred = np.array([[float(Fraction(n * v - s, n)) for v, s in zip(x, sums)] for x in distinct])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    got = whiten(spark.createDataFrame(made_up_vectors(), SCHEMA).repartition(3)).collect()
    assert len(got) == 4 * len(rows)
    want: dict = {}
    for i, x in rows:
        own = np.array([float(Fraction(n * v - s, n)) for v, s in zip(x, sums)])
        want.setdefault(i, []).append((sum((n * v - s) ** 2 for v, s in zip(x, sums)), own @ vectors / np.sqrt(values)))
    signs = {k: np.sign(next(r.whitened for r in got if (r["id"], r.component) == (0, k)) * want[0][0][1][k - 1]) for k in (1, 2, 3, 4)}
    for r in got:
        assert r.n == n and r.identity_error < 1e-9
        assert math.isclose(r.explained, values[r.component - 1] / np.trace(centred.T @ centred / n), rel_tol=1e-9)
        assert any(r.deviation == deviation and math.isclose(r.whitened, signs[r.component] * y[r.component - 1], rel_tol=1e-6, abs_tol=1e-6)
                   for deviation, y in want[r["id"]])


@pytest.mark.parametrize("size, scale", [(1, 1), (7, 1), (8, 1e7)])
def test_small_directions_beside_large_ones(size, scale):
    draw = np.random.default_rng(size)
    scales = scale ** np.linspace(0, -1, size)
    root = draw.normal(size=(size, size)) + 3 * np.eye(size)
    scatter = root @ root.T * np.outer(scales, scales)
    factor = cholesky_factor(scatter)
    assert np.allclose(factor @ factor.T / np.outer(scales, scales), root @ root.T)
    columns = orthogonal_columns(factor)
    norms = np.linalg.norm(columns[:, :size], axis=0)
    assert np.allclose((columns[:, :size] / norms).T @ (columns[:, :size] / norms), np.eye(size), atol=1e-12)
    assert np.isclose(np.prod(norms), abs(np.linalg.det(root)) * np.prod(scales), rtol=1e-9)


def test_vectors_that_do_not_span_four_directions(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert whiten(frame([])).count() == whiten(frame([(1, None), (2, [])])).count() == 0
    assert whiten(frame([(1, [0.5, 0.25]), (2, [0.5, 0.25])])).count() == 0
    line = whiten(frame([(1, [0.5, 1.0]), (2, [1.0, 2.0]), (3, [-0.0, 0.0])])).collect()
    assert [(r.component, round(r.explained, 9)) for r in line] == [(1, 1.0)] * 3
    huge = whiten(frame([(1, [3e30, 1.0]), (2, [-3e30, 2.0]), (3, [0.0, 0.0])])).collect()      # beyond 64 bits
    assert len(huge) == 6 and {r.deviation for r in huge if r["id"] < 3} == {None}
