"""Global positions and exact percentiles against numpy, with a hot group."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from toxlake import session
from toxlake.operators.ranking import fold_of_position, global_positions, grouped_percentiles


def test_positions_are_a_permutation_in_order(spark):
    rng = np.random.default_rng(3)
    vals = rng.permutation(5000)
    df = spark.createDataFrame([(int(v),) for v in vals], "k bigint").repartition(7)
    got = {r["k"]: r["pos"] for r in global_positions(df, ["k"], "pos", num_partitions=5).collect()}
    assert got == {int(v): int(v) for v in vals}


def test_small_input_positions(spark, many_partitions):
    df = spark.createDataFrame([(i, -i) for i in range(50)], "k bigint, v bigint")
    got = {r["k"]: r["pos"] for r in global_positions(df, ["v"], "pos").collect()}
    assert got == {i: 49 - i for i in range(50)}


def test_grouped_percentiles_with_hot_group(spark, many_partitions):
    rng = np.random.default_rng(5)
    # Made-up numbers: one group holds a third of all rows, some values are NaN or null.
    rows = [("hot", float(v)) for v in rng.normal(size=3000)]
    rows += [(f"g{i % 40}", float(v)) for i, v in enumerate(rng.exponential(size=6000))]
    rows += [("hot", float("nan")), ("g1", None), ("single", 2.5), (None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r["g"], r["p"]): r["value"] for r in grouped_percentiles(df, ["g"], "v", probs).collect()}
    groups = {}
    for g, v in rows:
        if v is not None and not np.isnan(v):
            groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        for p in probs:
            assert got[(g, p)] == pytest.approx(np.quantile(vs, p, method="linear"), rel=1e-12, abs=1e-12)


def test_common_value_is_ordered_once(spark, many_partitions):
    """A column of mostly zeros stores and orders one row for them."""
    df = spark.range(100_000).select(F.when(F.col("id") % 500 == 0, F.col("id")).otherwise(0).cast("double").alias("v"), F.lit("c").alias("g"))
    got = {r["p"]: (r["n"], r["value"]) for r in grouped_percentiles(df, ["g"], "v", [0.5, 0.999]).collect()}
    assert got[0.5] == (100_000, 0.0)
    values = np.where(np.arange(100_000) % 500 == 0, np.arange(100_000), 0)
    assert got[0.999] == (100_000, pytest.approx(np.quantile(values, 0.999)))
    assert spark.read.parquet(next(reversed(session._FROZEN))).count() == 200


@pytest.mark.parametrize("n, k", [(0, 5), (1, 5), (4, 5), (5, 5), (23, 5), (100, 4)])
def test_fold_sizes(spark, n, k):
    df = spark.range(n).select(F.col("id").alias("pos"))
    folds = [r["f"] for r in df.select(fold_of_position(F.col("pos"), F.lit(n), k).alias("f"))
             .orderBy("pos").collect()]
    sizes = [folds.count(f) for f in range(k)]
    assert sizes == [n // k + (1 if f < n % k else 0) for f in range(k)]
    assert folds == sorted(folds)
