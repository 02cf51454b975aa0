"""The random forest against least squares on the same rows."""

import os

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from toxlake.plans import modelling_table, models, trees


def r2(y, predicted):
    return 1 - np.sum((y - predicted) ** 2) / np.sum((y - np.mean(y)) ** 2)


def test_forest_keeps_up_with_least_squares(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = trees.tree_ensemble_ld50(spark, data_dir, str(tmp_path / "out")).toPandas().set_index("row_id").sort_index()
    design, _, w, b = models.fit_holdout_ols(spark, data_dir)
    rows = design.df.select("row_id", "split", "y", "x").toPandas().set_index("row_id").sort_index()
    assert got.index.equals(rows.index) and (got["split"] == rows["split"]).all() and np.isfinite(got["predicted_log"]).all()
    np.testing.assert_allclose(got["predicted_ld50"], np.exp(got["predicted_log"]))
    test = rows["split"] == "test"
    linear = r2(rows["y"][test], np.array(rows["x"][test].tolist()) @ w + b)
    assert r2(got["y"][test], got["predicted_log"][test]) >= 0.8 * linear

    # One row alone gets the same prediction from the stored forest.
    forest = RandomForestRegressionModel.load(str(tmp_path / "out" / "forest"))
    one = design.df.where(design.df["row_id"] == int(rows.index[0])).select(array_to_vector("x").alias("features"))
    assert forest.transform(one).first()["predicted_log"] == got["predicted_log"].iloc[0]
    report = {r["split"]: r for r in spark.read.parquet(str(tmp_path / "out" / "report")).collect()}
    assert report["test"]["n"] == test.sum() and report["train"]["r2"] > 0


def test_nothing_to_fit(spark):
    """All records of this table lack an input."""
    assert trees.tree_ensemble_ld50(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).collect() == []


def test_forest_grows_on_equal_shares(spark, tmp_path, monkeypatch):
    """One large partition and small ones, one more than there are cores."""
    cores = spark.sparkContext.defaultParallelism
    x = F.array(F.rand(1), F.rand(2))
    rows = spark.range(0, 4000 * (cores + 1), 1, cores + 1).where("id < 4000 or id % 4000 = 0")
    design = models.Design(rows.select(F.col("id").alias("row_id"), F.lit("train").alias("split"), F.rand(3).alias("y"), x.alias("x")), ["a", "b"])
    shares = []
    fit = trees.RandomForestRegressor.fit

    def watched(self, train):
        shares.extend(r["n"] for r in train.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect())
        return fit(self.setNumTrees(2), train)

    monkeypatch.setattr(trees, "design_d", lambda *_: design)
    monkeypatch.setattr(trees.RandomForestRegressor, "fit", watched)
    assert trees.tree_ensemble_ld50(spark, "", str(tmp_path / "out")).count() == 4000 + cores
    assert len(shares) == cores and max(shares) < 1.5 * min(shares)


def test_design_stores_its_rows_three_times_only(spark, data_dir, monkeypatch):
    """With a target, prepared and encoded; steps between them are plain filters."""
    stored = []
    for module in (modelling_table, models):
        monkeypatch.setattr(module, "freeze", lambda df, keep=module.freeze: stored.append(df) or keep(df))
    prepared, dropped = modelling_table.prepare_variant2(modelling_table.features(spark, data_dir))
    design = models._design_from_prepared(modelling_table.freeze(prepared), dropped)
    assert len(stored) == 3 and design.df.count() == prepared.count() > 0
