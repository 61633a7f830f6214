"""Whitening against plain integer arithmetic, on vectors that the tests make up."""

import math

import numpy as np
import pytest

from cellgauge.llm.whitening import cross_products, whiten

SCHEMA = "vec_id long, embedding array<float>, key string, n string"


def rows_from(vectors):
    return [(i, None if v is None else [None if c is None else float(c) for c in v], "clash", "clash") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("spread", [1, 300, 1 << 40])
def test_cross_products_are_exact(spread):
    x = np.random.default_rng(1).integers(-spread, spread, (131, 5))
    whole = x.astype(object)
    sums, products = cross_products(x)
    assert (sums == whole.sum(axis=0)).all() and (products == whole.T @ whole).all()


def test_whitened_rows_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 3).astype(np.float32)
    odd = [None, [], [1, 2], [1, 2, None, 4, 5, 6], [math.nan] * 6, [math.inf, 0, 0, 0, 0, 0]]
    frame = spark.createDataFrame(rows_from([*good, good[0], *odd]), SCHEMA).repartition(5)
    got = {r.vec_id: r for r in whiten(frame, components=4).collect()}
    assert sorted(got) == list(range(301))
    x = [[math.floor(64 * float(c)) + 1_000_000 for c in v] for v in [*good, good[0]]]
    sums = [sum(column) for column in zip(*x)]
    assert all(got[i].deviation == sum((301 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x))
    values, axes = np.linalg.eigh(np.cov(np.array(x).T, bias=True))
    white = np.array([got[i].whitened for i in range(301)])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9 and got[0].identity_error < 1e-9
    for k in range(4):
        wanted = (np.array(x) - np.mean(x, axis=0)) @ axes[:, -1 - k] / math.sqrt(values[-1 - k])
        assert min(np.abs(white[:, k] - wanted).max(), np.abs(white[:, k] + wanted).max()) < 1e-8
        assert got[5].explained[k] == pytest.approx(values[-1 - k] / values.sum())


def test_vectors_without_variance(spark):
    same = whiten(spark.createDataFrame(rows_from([[1, 2]] * 3), SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(3, 0, [None, None], [0, 0])] * 3
    line = whiten(spark.createDataFrame(rows_from([[0, 5], [2, 5]]), SCHEMA)).collect()
    assert sorted(abs(r.whitened[0]) for r in line) == [1, 1] and line[0].whitened[1] is None
    huge = whiten(spark.createDataFrame(rows_from([[3e38, 1], [0, 2]]), SCHEMA)).collect()
    assert len(huge) == 2 and all(abs(r.whitened[0]) == pytest.approx(1) for r in huge)


def test_tables_without_vectors(spark):
    for vectors in ([], [None, []]):
        assert whiten(spark.createDataFrame(rows_from(vectors), SCHEMA)).collect() == []
