"""Whitening against a direct covariance in exact or double arithmetic, on small made-up vectors."""

from __future__ import annotations

import os

import numpy as np
import pytest

from riskpanel.llm.queries import whitened_vectors
from riskpanel.llm.whitening import fit_whitening, whiten

SCHEMA = "id long, x array<long>, whitened string"


def test_whitened_vectors_are_uncorrelated_and_copies_count_once(spark):
    random = np.random.default_rng(1)
    x = np.round(random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) * 50).astype(int) + 10**6
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    rows += [(None, x[0].tolist(), None)] * 200 + [(900, None, ""), (901, [], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    model = fit_whitening(table, "x", most=4)
    got = whiten(table, "x", model).collect()
    assert model.n == 300 and len(got) == 500 and model.identity_error < 1e-9
    value, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.explained == pytest.approx(value[::-1][:4] / value.sum())
    for axis in range(4):
        assert abs(vectors[:, -1 - axis] @ model.axes[:, axis]) == pytest.approx(1)
    total = x.sum(axis=0)
    for r in got:
        assert int(r.deviation) == int(((300 * np.array(r.x) - total) ** 2).sum())
    whitened = np.array([r.whitened for r in got if r.id is not None])
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(4), abs=1e-9)


def test_large_numbers_stay_exact(spark):
    x = [[10**12 + i * 7**9, -(10**12) - i * i * 11**7] for i in range(40)]
    table = spark.createDataFrame([(i, v, "") for i, v in enumerate(x)], SCHEMA)
    model = fit_whitening(table, "x")
    total = [sum(v[k] for v in x) for k in (0, 1)]
    for r in whiten(table, "x", model).collect():
        assert int(r.deviation) == sum((40 * a - s) ** 2 for a, s in zip(r.x, total))
    assert model.identity_error < 1e-6 and len(model.variances) == 2


def test_vectors_without_variance(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert whiten(empty, "x", fit_whitening(empty, "x")).count() == 0
    same = spark.createDataFrame([(1, [3, 4], ""), (2, [3, 4], "")], SCHEMA)
    assert [r.whitened for r in whiten(same, "x", fit_whitening(same, "x")).collect()] == [[], []]
    flat = spark.createDataFrame([(1, [3, 4], ""), (2, [5, 4], "")], SCHEMA)
    assert {r.whitened[0] for r in whiten(flat, "x", fit_whitening(flat, "x")).collect()} == {1, -1}
    with pytest.raises(ValueError, match="dimensions"):
        fit_whitening(spark.createDataFrame([(1, [3], ""), (2, [5, 4], "")], SCHEMA), "x")


def test_query_over_odd_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    usable = [r for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()
              if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)]
    x = np.floor(64 * np.array([r.embedding for r in usable])) + 10**6
    fit = np.unique(x, axis=0)
    got = whitened_vectors(spark, root).collect()
    assert len(got) == 16 * len(usable) and {r.n for r in got} == {len(fit)}
    assert sorted({(r.vec_id, r.deviation) for r in got}) == sorted(
        {(r.vec_id, int(d)) for r, d in zip(
            usable, ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1))})
    value = np.linalg.eigvalsh(np.cov(fit.T, bias=True))[::-1]
    assert {r.component: r.explained for r in got} == pytest.approx(
        {i + 1: value[i] / value.sum() for i in range(16)})
    assert max(r.identity_error for r in got) < 1e-9
