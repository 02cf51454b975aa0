"""Solvers on distributed statistics against numpy on made-up designs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from toxlake.operators import linear


def _design(spark, n=400, d=12, seed=0, duplicate=True, constant=True):
    rng = np.random.default_rng(seed)
    x = rng.random((n, d))
    if duplicate:
        x[:, 3] = x[:, 2]          # rank-deficient: two equal columns
    if constant:
        x[:, 5] = 0.0              # a constant column
    y = x @ rng.normal(size=d) + 0.1 * rng.normal(size=n)
    folds = np.arange(n) % 4
    rows = [(i, int(folds[i]), float(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "row_id long, fold int, y double, x array<double>").repartition(5)
    return df, x, y, folds


def test_stats_and_ols_min_norm(spark):
    df, x, y, _ = _design(spark)
    stats = linear.design_stats(df, x.shape[1])[0]
    assert stats.n == len(y)
    np.testing.assert_allclose(stats.sxx, x.T @ x, rtol=1e-10)
    w, b = linear.ols(stats)
    xc = x - x.mean(0)
    want = np.linalg.lstsq(xc, y - y.mean(), rcond=None)[0]
    np.testing.assert_allclose(w, want, atol=1e-8)
    assert b == pytest.approx(y.mean() - x.mean(0) @ want, abs=1e-8)


def test_fold_complements_equal_direct_fit(spark):
    df, x, y, folds = _design(spark, seed=1)
    per = linear.design_stats(df, x.shape[1], group_col="fold", groups=[0, 1, 2, 3])
    total = linear.total(per)
    for f in range(4):
        w, _ = linear.ols(total - per[f])
        m = folds != f
        xc = x[m] - x[m].mean(0)
        want = np.linalg.lstsq(xc, y[m] - y[m].mean(), rcond=None)[0]
        np.testing.assert_allclose(w, want, atol=1e-8)


def test_ridge_closed_form(spark):
    df, x, y, _ = _design(spark, seed=2)
    w, b = linear.ridge(linear.design_stats(df, x.shape[1])[0], 1.0)
    xc, yc = x - x.mean(0), y - y.mean()
    np.testing.assert_allclose(w, np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ yc), atol=1e-9)


@pytest.mark.parametrize("alpha", [1e-4, 1e-3, 1e-2, 1.0])
def test_lasso_optimality(spark, alpha):
    df, x, y, _ = _design(spark, seed=3)
    w, b = linear.lasso(linear.design_stats(df, x.shape[1])[0], alpha)
    xc, yc = x - x.mean(0), y - y.mean()
    grad = xc.T @ (yc - xc @ w) / len(y)
    on = w != 0
    np.testing.assert_allclose(grad[on], alpha * np.sign(w[on]), atol=1e-7)
    assert np.all(np.abs(grad[~on]) <= alpha + 1e-7)


def test_pca_and_f_scores(spark):
    df, x, y, _ = _design(spark, seed=4, duplicate=False)
    stats = linear.design_stats(df, x.shape[1])[0]
    vals, _ = linear.principal_components(stats)
    want = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    np.testing.assert_allclose(vals, np.clip(want, 0, None), atol=1e-10)
    f = linear.f_scores(stats)
    for j in range(x.shape[1]):
        if np.ptp(x[:, j]) == 0:
            assert np.isnan(f[j])
        else:
            r = np.corrcoef(x[:, j], y)[0, 1]
            assert f[j] == pytest.approx(r * r / (1 - r * r) * (len(y) - 2), rel=1e-8)


def test_prediction_expression(spark):
    df, x, y, _ = _design(spark, n=50, seed=5)
    w = np.arange(x.shape[1], dtype=float)
    got = {r["row_id"]: r["p"] for r in df.select("row_id", linear.dot_expr(F.col("x"), w, 2.0).alias("p")).collect()}
    for i in range(len(y)):
        assert got[i] == pytest.approx(2.0 + x[i] @ w, rel=1e-12)


def test_empty_design(spark):
    df, x, _, _ = _design(spark, n=10)
    stats = linear.design_stats(df.filter("false"), x.shape[1])[0]
    w, b = linear.ols(stats)
    assert stats.n == 0 and not w.any() and np.isnan(b)
