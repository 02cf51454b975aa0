"""Model jobs: identities that hold whatever the data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from toxlake.operators import linear
from toxlake.plans import models


def test_holdout_fit_matches_numpy(spark, data_dir):
    design, stats, w, b = models.fit_holdout_ols(spark, data_dir)
    rows = design.df.filter(F.col("split") == "train").select("x", "y").collect()
    x = np.array([r["x"] for r in rows])
    y = np.array([r["y"] for r in rows])
    pred = x @ w + b
    xc = x - x.mean(0)
    want = xc @ np.linalg.lstsq(xc, y - y.mean(), rcond=None)[0] + y.mean()
    # Predictions agree where the design is well determined; compare the fit quality.
    assert np.sum((y - pred) ** 2) == pytest.approx(np.sum((y - want) ** 2), rel=1e-6)


def test_shap_additivity(spark, data_dir, tmp_path):
    design, stats, w, b = models.fit_holdout_ols(spark, data_dir)
    models.linear_shap_ranking(spark, data_dir, out_dir=str(tmp_path))
    phi = spark.read.parquet(str(tmp_path / "contributions")).groupBy("row_id").agg(F.sum("phi").alias("s"))
    pred = design.df.filter(F.col("split") == "test").select(
        "row_id", linear.dot_expr(F.col("x"), w, b).alias("p"))
    base = b + float(stats.mean_x() @ w)
    for r in phi.join(pred, "row_id").collect():
        assert r["s"] + base == pytest.approx(r["p"], abs=1e-8)


def test_report_and_top10(spark, data_dir, tmp_path):
    report = {r["split"]: r for r in models.ols_holdout_report(spark, data_dir, out_dir=str(tmp_path)).collect()}
    assert set(report) == {"train", "test"}
    top = models.ols_coefficients_top10(spark, data_dir).collect()
    assert sum(r["top10"] for r in top) == 10
    ranks = sorted(r["rank"] for r in top if r["rank"] is not None)
    assert ranks == list(range(1, len(ranks) + 1))


def test_pca_shares(spark, data_dir, tmp_path):
    rows = models.pca_variance(spark, data_dir, out_dir=str(tmp_path)).orderBy("component").collect()
    assert sum(r["share"] for r in rows) == pytest.approx(1.0)
    kept = [r for r in rows if r["kept"]]
    assert kept[-1]["cumulative"] > 0.95 and (len(kept) == 1 or kept[-2]["cumulative"] <= 0.95)


def test_weight_filter_and_summary(spark, data_dir):
    folds = models.weight_filter_cv(spark, data_dir).collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3, 4]
    summary = {(r["kind"], r["metric"]): r for r in models.fold_score_summary(spark, data_dir).collect()}
    mapes = np.array([r["mape"] for r in folds])
    assert summary[("score", "mape")]["mean"] == pytest.approx(mapes.mean())
    assert summary[("score", "mape")]["std"] == pytest.approx(mapes.std())


def test_truncated_svd_matches_numpy(spark, data_dir):
    from toxlake.operators import encode
    design = models.design_d(spark, data_dir)
    rows = (design.df.filter((F.col("split") == "train") & encode.maccs_valid(F.col("maccs"))
                             & F.col("morgan_on").isNotNull())
            .select(F.concat("x", encode.fingerprint_vector("maccs", "morgan_on")).alias("x")).collect())
    x = np.array([r["x"] for r in rows])
    sigma = np.linalg.svd(x, compute_uv=False)
    got = models.truncated_svd(spark, data_dir).orderBy("component").collect()
    k = len(got)
    assert k <= 600
    np.testing.assert_allclose([r["sigma"] for r in got], sigma[:k], rtol=1e-6, atol=1e-6)
    _, _, vt = np.linalg.svd(x, full_matrices=False)
    scores = x @ vt[:k].T
    share = scores.var(axis=0) / x.var(axis=0).sum()
    np.testing.assert_allclose([r["share"] for r in got], share, rtol=1e-5, atol=1e-9)


def test_end_to_end_stores_model_and_report(spark, data_dir, tmp_path):
    report = {r["split"]: r for r in models.end_to_end_ld50_model(spark, data_dir, out_dir=str(tmp_path)).collect()}
    assert set(report) == {"train", "test"}
    model = spark.read.parquet(str(tmp_path / "model"))
    names = spark.read.parquet(str(tmp_path / "feature_names")).count()
    assert model.count() == names + 1


def test_log_scale_report_matches_numpy(spark, data_dir):
    """The scaled and the unscaled model against a solver on the rows themselves."""
    report = {(r["model"], r["split"]): r for r in models.log_scale_holdout_report(spark, data_dir).collect()}
    assert set(report) == {(m, s) for m in ("unscaled", "scaled", "selected") for s in ("train", "test")}
    design = models.design_v1(spark, data_dir)
    splits = models.split.holdout_split(design.df, "row_id", models.SPLIT_SEED, 0.25).select("row_id", "split")
    rows = design.df.join(splits, "row_id").select("row_id", "x", "y", "split").toPandas().set_index("row_id")
    raw = models.prepare_variant1(models.features(spark, data_dir)).select("row_id", *models.CATEGORY_COLUMNS, *models.DESCRIPTOR_COLUMNS)
    raw = raw.toPandas().set_index("row_id").loc[rows.index]
    raw = pd.get_dummies(raw, columns=models.CATEGORY_COLUMNS).to_numpy(float)
    y, train = rows["y"].to_numpy(), (rows["split"] == "train").to_numpy()
    for name, x in (("scaled", np.array(rows["x"].tolist())), ("unscaled", raw)):
        x = x - x[train].mean(axis=0)
        pred = y[train].mean() + x @ np.linalg.lstsq(x[train], y[train] - y[train].mean(), rcond=None)[0]
        for split, part in (("train", train), ("test", ~train)):
            r2 = 1 - np.sum((y - pred)[part] ** 2) / np.sum((y[part] - y[part].mean()) ** 2)
            mape = np.mean(np.abs((y - pred)[part]) / np.maximum(np.abs(y[part]), np.finfo(float).eps))
            got = report[name, split]
            assert (got["n"], got["r2"], got["mape"]) == (part.sum(), pytest.approx(r2, rel=1e-5), pytest.approx(mape, rel=1e-5))


def test_elastic_net_is_optimal(spark, data_dir, tmp_path):
    rows = models.elastic_net_holdout(spark, data_dir, out_dir=str(tmp_path)).collect()
    assert {r["split"] for r in rows} == {"train", "test"} and len({r["alpha"] for r in rows}) == 1
    alpha, design = rows[0]["alpha"], models.design_d(spark, data_dir)
    stored = {r["feature"]: r["coef"] for r in spark.read.parquet(str(tmp_path / "model")).collect()}
    w = np.array([stored[n] for n in design.names])
    train = design.df.filter(F.col("split") == "train").select("x", "y").collect()
    x, y = np.array([r["x"] for r in train]), np.array([r["y"] for r in train])
    slope = x.T @ (y - stored[models.INTERCEPT] - x @ w) / len(y) - 0.5 * alpha * w
    assert np.all(np.abs(slope) <= 0.5 * alpha + 1e-6)
    assert np.allclose(slope[w != 0], 0.5 * alpha * np.sign(w[w != 0]), atol=1e-6)


def test_feature_domains_match_a_direct_ridge(spark, data_dir):
    from toxlake.operators import encode
    report = {(r["domain"], r["split"]): r for r in models.feature_domain_comparison(spark, data_dir).collect()}
    assert set(report) == {(d, s) for d in ("descriptors", "maccs", "morgan", "all") for s in ("train", "test")}
    design = models.design_d(spark, data_dir)
    rows = (design.df.where(encode.maccs_valid(F.col("maccs")) & F.col("morgan_on").isNotNull()).select("split", "y", "x", "maccs", "morgan_on").toPandas())
    x, k = np.array(rows["x"].tolist()), len(design.categories)
    keys = np.array([[float(c) for c in bits] for bits in rows["maccs"]])
    circular = np.array([[float(i in set(on)) for i in range(1024)] for on in rows["morgan_on"]])
    parts = {"descriptors": [x[:, k:]], "maccs": [keys], "morgan": [circular], "all": [x[:, k:], keys, circular]}
    y, train = rows["y"].to_numpy(), (rows["split"] == "train").to_numpy()
    for domain, blocks in parts.items():
        f = np.column_stack([x[:, :k], *blocks])
        f = f - f[train].mean(axis=0)
        w = np.linalg.solve(f[train].T @ f[train] + np.eye(f.shape[1]), f[train].T @ (y[train] - y[train].mean()))
        actual, pred = np.exp(y), np.exp(f @ w + y[train].mean())
        for split, part in (("train", train), ("test", ~train)):
            a, p, got = actual[part], pred[part], report[domain, split]
            assert (got["n_features"], got["n"]) == (f.shape[1], part.sum())
            assert got["r2"] == pytest.approx(1 - np.sum((a - p) ** 2) / np.sum((a - a.mean()) ** 2), rel=1e-5)
            assert got["mape"] == pytest.approx(np.mean(np.abs(a - p) / a), rel=1e-5)
