"""Tree ensembles for LD50, where linear models predict poorly."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, functions as F

from toxlake.plans.models import design_d, exp_report, store_encoders
from toxlake.session import run_folder

TREES, DEPTH, SEED = 60, 10, 42


def even_shares(rows: DataFrame) -> DataFrame:
    """``rows`` in equal shares, one per core; a small table in one partition stays as it is.

    A forest passes over its rows once per tree level and more, and every pass
    waits for its largest share.  Each share also holds and sends statistics of
    all open nodes, so more shares than cores cost time and memory.
    """
    shares = min(rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(shares, "row_id").sortWithinPartitions("row_id") if shares > 1 else rows


def tree_ensemble_ld50(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """LD50 of every record of the hold-out design, predicted by a random forest fitted to ln(LD50) on its train rows.

    The forest, its encoders, the scores of both splits and the predictions are
    stored under ``out_dir``.  Without train rows nothing can be fitted and the
    result is empty.
    """
    design = design_d(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "tree_ensemble_ld50")
    rows = design.df.select("row_id", "split", "y", array_to_vector("x").alias("features"))
    train = rows.where("split = 'train'")
    if not train.limit(1).count():
        return rows.select("row_id", "split", "y", F.lit(None).cast("double").alias("predicted_log"),
                           F.lit(None).cast("double").alias("predicted_ld50")).limit(0)
    forest = RandomForestRegressor(labelCol="y", predictionCol="predicted_log", numTrees=TREES, maxDepth=DEPTH,
                                   featureSubsetStrategy="onethird", minInstancesPerNode=2, seed=SEED).fit(even_shares(train))
    forest.write().save(f"{out_dir}/forest")
    store_encoders(spark, design, out_dir)
    (forest.transform(rows).select("row_id", "split", "y", "predicted_log", F.exp("predicted_log").alias("predicted_ld50"))
     .write.parquet(f"{out_dir}/predictions"))
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    exp_report(predictions.withColumn("pred", F.col("predicted_log")), ["split"]).select("split", "n", "r2", "mape").write.parquet(f"{out_dir}/report")
    return predictions
