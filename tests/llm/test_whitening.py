"""Whitening against NumPy's full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from fathom.llm.whitening import leading_pairs, whiten

SCHEMA = "vec_id long, embedding array<float>, n int"


def _expected(vectors, k):
    """Fitted vectors, covariance and leading pairs by brute force."""
    x = np.unique(np.floor(256 * np.asarray(vectors, dtype=np.float32).astype(float)), axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    return x, values[::-1][:k], directions[:, ::-1][:, :k]


@pytest.mark.parametrize("dims,rank", [(1, 1), (3, 3), (30, 30), (300, 300), (200, 2)])
def test_pairs_equal_the_full_decomposition(dims, rank):
    a = np.random.default_rng(dims).standard_normal((dims, rank)) * np.linspace(1, 3, rank)
    full = a @ a.T
    values, found = leading_pairs(lambda t: full @ t, full @ np.random.default_rng(1).standard_normal((dims, min(dims, 16))), 4)
    want = np.linalg.eigvalsh(full)[::-1][: len(values)]
    assert len(values) >= min(4, rank) and values == pytest.approx(want, rel=1e-13, abs=1e-12 * want[0])
    assert np.linalg.norm(full @ found - found * values, axis=0).max() < 1e-12 * want[0]


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((500, 6)) * [3, 2.5, 2, 1, 0.5, 0.1]).tolist()
    rows = list(enumerate(vectors + vectors[:40] + [vectors[0]] * 300))
    odd = [(9001, None), (9002, []), (9003, [1.0] * 5), (9004, [None] * 6), (9005, [float("nan")] * 6), (9006, [float("inf")] * 6)]
    table = spark.createDataFrame([(i, v, 7) for i, v in [*rows, (None, vectors[3]), *odd]], SCHEMA).repartition(5)
    found = whiten(table).collect()
    x, values, directions = _expected(vectors, 4)
    total = x.astype(int).sum(axis=0)
    assert len(found) == 4 * (len(rows) + 1) and {r.n for r in found} == {len(x)}
    assert max(r.identity_error for r in found) < 1e-9
    of = dict(rows) | {None: vectors[3]}
    signs = {}
    for r in found:
        own = np.floor(256 * np.float32(of[r.vec_id]).astype(float))
        assert r.deviation == sum((len(x) * int(a) - int(t)) ** 2 for a, t in zip(own, total, strict=True))
        want = (own - x.mean(axis=0)) @ directions[:, r.component - 1] / np.sqrt(values[r.component - 1])
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert sign * r.whitened == pytest.approx(want, abs=1e-9)
        assert r.explained == pytest.approx(values[r.component - 1] / np.cov(x.T, bias=True).trace(), rel=1e-9)


def test_without_spread_there_are_no_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, None, 1)], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, [0.5, 2.0], 1), (2, [0.5, 2.0], 1)], SCHEMA)).collect() == []


def test_deviation_beyond_a_long_is_null(spark):
    rows = [(1, [1e10, 0.0], 1), (2, [0.0, 1.0], 1), (3, [2.0, 5.0], 1)]
    found = {r.vec_id: r.deviation for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: None, 2: None, 3: None}
