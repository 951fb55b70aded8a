"""Whitening against plain whole-number and floating-point arithmetic."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from vintagekit.llm.whitening import centred_covariance, cross_products, fit_whitening, whiten

ROWS = "vec_id long, embedding array<double>, n long, dims string"  # the last two clash with inner names


@pytest.mark.parametrize("rows, dims, width", [(1, 1, 1), (63, 3, 5), (65, 4, 600), (1000, 7, 1 << 20), (70, 3, 1 << 61)])
def test_cross_products_are_exact(rows, dims, width):
    x = np.random.default_rng(rows).integers(-width, width, (rows, dims))
    sums, products = cross_products(x)
    plain = x.astype(object)
    assert (sums == plain.sum(axis=0)).all() and (products == plain.T @ plain).all()


def test_covariance_is_centred_before_it_is_rounded():
    x = np.array([[10**9], [10**9 + 1]])
    sums, products = cross_products(x)
    assert centred_covariance(2, sums, products)[0, 0] == 0.25


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, None, "x") for i, v in vectors], ROWS).repartition(3)


def test_whitened_rows_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((500, 12)) * np.linspace(2, 0.5, 12) @ rng.standard_normal((12, 12))
    held = [(i, row.tolist()) for i, row in enumerate(x)]
    held += [(7, x[7].tolist())] * 3  # repeated rows count
    odd = [(900, None), (901, []), (902, [None] + [0.0] * 11), (903, [math.nan] * 12), (904, [math.inf] * 12)]
    df = _frame(spark, held + odd)
    rows = whiten(df, fit_whitening(df)).collect()
    whole = np.floor(1024 * np.array([v for _, v in held])).astype(int) + 100_000
    n, total = len(held), whole.sum(axis=0)
    assert len(rows) == 8 * n and {r.vec_id for r in rows} == {i for i, _ in held}
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9

    centred = whole - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    deviation = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(w, total)) for (i, _), w in zip(held, whole)}
    place = {i: k for k, (i, _) in enumerate(held)}
    for r in rows:
        k = len(values) - r.component
        want = centred[place[r.vec_id]] @ axes[:, k] / math.sqrt(values[k])
        assert abs(abs(r.whitened) - abs(want)) < 1e-8
        assert int(r.deviation) == deviation[r.vec_id]
        assert abs(r.explained - values[k] / values.sum()) < 1e-12
    table = np.zeros((n, 8))
    kept = {}
    for r in rows:
        kept.setdefault((r.vec_id, r.component), r.whitened)
    for k, (i, _) in enumerate(held):
        table[k] = [kept[i, c] for c in range(1, 9)]
    assert np.abs(table.T @ table / n - np.eye(8)).max() < 1e-9


def test_lengths_are_fitted_apart_and_odd_tables_work(spark):
    same = _frame(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [1.0]), (4, [2.0]), (5, [1e300, -1e300, 0.0]), (6, [0.0] * 3)])
    rows = {(r.vec_id, r.component): r for r in whiten(same, fit_whitening(same)).collect()}
    assert len(rows) == 2 * 2 + 2 + 2 * 3
    assert rows[1, 1].whitened is None and rows[1, 1].deviation == 0 and rows[1, 1].identity_error is None
    assert abs(rows[3, 1].whitened) == 1 and rows[3, 1].explained == 1
    assert abs(rows[5, 1].whitened) == pytest.approx(1) and int(rows[5, 1].deviation) == 2**123  # entries end at 2**61
    assert Fraction(int(rows[3, 1].deviation)) == 1024**2
    empty = same.limit(0)
    assert fit_whitening(empty) == {} and whiten(empty, {}).count() == 0
