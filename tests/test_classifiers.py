"""Endpoint classifiers and predictions of stored models, against numpy on the raw table."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from toxlake.operators import logistic
from toxlake.plans import classifiers, models
from toxlake.sources.schemas import DESCRIPTOR_COLUMNS


def raw_rows(data_dir, endpoint):
    """First complete rows per key that are labelled, with their split, straight from the file."""
    import hashlib

    import pandas as pd
    rows = pd.read_parquet(f"{data_dir}/tox_features.parquet").sort_values("row_id")
    rows = rows.drop_duplicates(["smiles", "exp_animal", "route"]).dropna(subset=DESCRIPTOR_COLUMNS)
    rows = rows[rows[endpoint].isin([0, 1])].copy()
    order = sorted(rows["row_id"], key=lambda i: (hashlib.md5(f"{i}:123".encode()).hexdigest(), i))
    rows["test"] = rows["row_id"].isin(order[:math.ceil(len(order) / 4)])
    return rows


def encode(rows):
    train, parts = rows[~rows["test"]], []
    for column in ("exp_animal", "route"):
        for value in sorted(train[column].dropna().unique(), key=str.encode)[1:]:
            parts.append((rows[column] == value).to_numpy(float))
    for column in DESCRIPTOR_COLUMNS:
        low, high = train[column].min(), train[column].max()
        parts.append(((rows[column] - low) / (high - low) if high > low else rows[column] * 0).to_numpy(float))
    return np.array(parts).T


def newton(x, y):
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    ridge = np.append(np.ones(len(w) - 1), 0)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
    return w


def test_classifiers_match_a_direct_solver(spark, data_dir, tmp_path):
    report = {(r["endpoint"], r["split"]): r for r in classifiers.toxicity_endpoint_classifiers(spark, data_dir, str(tmp_path)).collect()}
    assert len(report) == 8
    for endpoint in classifiers.ENDPOINTS:
        rows = raw_rows(data_dir, endpoint)
        x, y, test = encode(rows), rows[endpoint].to_numpy(), rows["test"].to_numpy()
        fits = len(set(y[~test])) == 2
        w = newton(x[~test], y[~test]) if fits else None
        for split, part in (("train", ~test), ("test", test)):
            got = report[endpoint, split]
            assert (got["n"], got["n_positive"]) == (part.sum(), y[part].sum())
            if not fits:
                assert got["log_loss"] is got["accuracy"] is got["auc"] is None
                continue
            p = 1 / (1 + np.exp(-(x[part] @ w[:-1] + w[-1])))
            hit = y[part] == 1
            assert got["log_loss"] == pytest.approx(-np.log(np.where(hit, p, 1 - p)).mean(), rel=1e-6)
            assert got["accuracy"] == pytest.approx(((p >= 0.5) == hit).mean())
            if 0 < hit.sum() < len(hit):
                pairs = p[hit][:, None] - p[~hit][None]
                assert got["auc"] == pytest.approx(((pairs > 1e-12) + 0.5 * (abs(pairs) <= 1e-12)).mean())
            else:
                assert got["auc"] is None
        if fits:
            assert spark.read.parquet(str(tmp_path / endpoint / "model")).count() == len(w)


def test_classifiers_on_odd_rows(spark, odd_dir):
    assert classifiers.toxicity_endpoint_classifiers(spark, odd_dir).count() == 8


def test_auc_counts_ties_half(spark):
    rng = np.random.default_rng(3)
    rows = [(g, i, int(rng.integers(2)), float(rng.integers(4))) for i, g in enumerate("aab" * 40)] + [("c", 500, 1, 0.5), ("c", 501, 1, 0.5)]
    got = {r["g"]: r["auc"] for r in logistic.auc(spark.createDataFrame(rows, "g string, id long, y int, p double"), ["g"], "y", "p", "id").collect()}
    for g in "ab":
        ones, zeros = ([p for h, _, y, p in rows if h == g and y == k] for k in (1, 0))
        assert got[g] == pytest.approx(np.mean([(a > b) + 0.5 * (a == b) for a in ones for b in zeros]))
    assert got["c"] is None


def test_unmeasured_rows_get_the_stored_models_prediction(spark, data_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    models.ols_holdout_report(spark, data_dir, model_dir)
    got = {r["row_id"]: r for r in models.predict_unmeasured_ld50(spark, data_dir, model_dir, str(tmp_path / "out")).collect()}
    table = models.features(spark, data_dir)
    assert set(got) == {r["row_id"] for r in table.where("ld50 IS NULL OR isnan(ld50)").select("row_id").collect()}
    assert {r["status"] for r in got.values()} == {"scored", "incomplete"}
    assert all((r["predicted_log"] is None) == (r["status"] == "incomplete") for r in got.values())
    # One row alone gets the same prediction, and rows of the design get that of the fitted model.
    one = next(i for i, r in got.items() if r["status"] == "scored")
    alone = models.with_stored_prediction(table.where(F.col("row_id") == one), model_dir).first()
    assert alone["prediction"] == got[one]["predicted_log"] and got[one]["predicted_ld50"] == pytest.approx(math.exp(alone["prediction"]))
    design, _, w, b = models.fit_holdout_ols(spark, data_dir)
    known = {r["row_id"]: float(np.dot(r["x"], w) + b) for r in design.df.select("row_id", "x").limit(50).collect()}
    again = models.with_stored_prediction(table.where(F.col("row_id").isin(list(known))), model_dir).select("row_id", "prediction").collect()
    assert len(again) == len(known) and all(r["prediction"] == pytest.approx(known[r["row_id"]], abs=1e-6) for r in again)


def test_unmeasured_odd_rows(spark, odd_dir):
    wanted = models.features(spark, odd_dir).where("ld50 IS NULL OR isnan(ld50)").count()
    assert models.predict_unmeasured_ld50(spark, odd_dir).count() == wanted
