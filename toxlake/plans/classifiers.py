"""Classifiers of the yes/no toxicity endpoints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from toxlake.operators import clean, linear, logistic, split
from toxlake.plans import models
from toxlake.plans.modelling_table import DEDUP_KEY, descriptors_complete, features
from toxlake.session import freeze, run_folder
from toxlake.sources.schemas import DESCRIPTOR_COLUMNS

ENDPOINTS = ["carcinogenicity", "hepatotoxicity", "mutagenicity", "eye_irritation"]
#: Weight of half the sum of squared weights beside the summed loss.
PENALTY = 1.0


def endpoint_design(rows: DataFrame, endpoint: str) -> models.Design:
    """Rows labelled for one endpoint with their split and features; encoders fitted on its train rows."""
    labelled = rows.where(F.col(endpoint).isin(0.0, 1.0)).withColumn("y", F.col(endpoint).cast("int"))
    splits = split.holdout_split(labelled, "row_id", models.SPLIT_SEED, 0.25)
    labelled = labelled.join(splits, "row_id")
    return models.build_design(labelled, labelled.where("split = 'train'"), models.CATEGORY_COLUMNS, DESCRIPTOR_COLUMNS, ["row_id", "split", "y"])


def toxicity_endpoint_classifiers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and test scores of one logistic regression per toxicity endpoint.

    Takes the first record per structure, animal and route with complete
    descriptors.  The weights, category lists and ranges of each fitted model are stored.
    An endpoint whose train rows lack a class gets counts only.
    """
    table = features(spark, data_dir)
    first = clean.first_per_key(table, DEDUP_KEY)
    rows = freeze(first.where(descriptors_complete(first, DESCRIPTOR_COLUMNS))
                  .select("row_id", *ENDPOINTS, *models.CATEGORY_COLUMNS, *DESCRIPTOR_COLUMNS))
    designs = [endpoint_design(rows, e) for e in ENDPOINTS]
    union = lambda parts: reduce(DataFrame.unionByName, parts)
    train = union([d.df.where("split = 'train'").select(F.lit(g).alias("g"), "x", "y") for g, d in enumerate(designs)])
    both = [r["g"] for r in train.groupBy("g").agg(F.countDistinct("y").alias("classes")).where("classes = 2").collect()]
    fitted = logistic.fit(train, {g: designs[g].d for g in both}, PENALTY)
    out_dir = out_dir or run_folder(spark, "toxicity_endpoint_classifiers")
    for g, (w, b) in fitted.items():
        models.store_model(spark, designs[g], w, b, f"{out_dir}/{ENDPOINTS[g]}")
    score = lambda g: linear.dot_expr(F.col("x"), *fitted[g]) if g in fitted else F.lit(None).cast("double")
    scored = freeze(union([d.df.select(F.lit(ENDPOINTS[g]).alias("endpoint"), "split", "row_id", "y", score(g).alias("score"))
                           for g, d in enumerate(designs)]).withColumn("p", logistic.probability(F.col("score"))))
    hit = (F.col("p") >= 0.5) == (F.col("y") == 1)
    totals = scored.groupBy("endpoint", "split").agg(
        F.count("*").alias("n"), F.sum("y").alias("n_positive"), F.avg(logistic.log_loss(F.col("score"), F.col("y"))).alias("log_loss"),
        F.avg(hit.cast("int")).alias("accuracy"))
    areas = logistic.auc(scored.where("p IS NOT NULL"), ["endpoint", "split"], "y", "p", "row_id")
    every = spark.createDataFrame([(e, s) for e in ENDPOINTS for s in ("train", "test")], "endpoint string, split string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return every.join(totals, ["endpoint", "split"], "left").join(areas, ["endpoint", "split"], "left").select(
        "endpoint", "split", count("n"), count("n_positive"), "log_loss", "accuracy", "auc")
