"""Profiles: numeric summaries, text profiles, frequencies, histograms and
dictionary codes, all computed in long form."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from toxlake.functions.nulls import nan_to_null
from toxlake.operators.ranking import global_positions, grouped_percentiles
from toxlake.operators.reshape import melt

QUARTILES = [0.25, 0.5, 0.75]


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, std (n−1), min, exact quartiles and max of each column.

    Null and NaN are not counted; a column without values gets nulls.
    """
    long = melt(df, [], columns, value_col="v", cast="double") \
        .withColumn("v", nan_to_null(F.col("v")))
    base = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    quart = grouped_percentiles(long, ["column_name"], "v", QUARTILES)
    quart_wide = quart.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
          for p, name in zip(QUARTILES, ["p25", "p50", "p75"])])
    return (base.join(quart_wide, "column_name", "left")
            .select("column_name", F.col("count").cast("bigint").alias("count"), "mean",
                    F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                    "min", "p25", "p50", "p75", "max"))


def text_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: non-null count, distinct values, most frequent value
    (ties: smallest in binary order) and its frequency."""
    long = melt(df, [], columns, value_col="value", cast="string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    present = F.col("value").isNotNull()
    # min over (−count, value): the largest count, then the smallest value.
    best = F.min(F.when(present, F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("v"))))
    per_col = counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(present, F.col("cnt"))), F.lit(0)).cast("bigint").alias("n"),
        F.count(F.when(present, F.lit(1))).cast("bigint").alias("n_unique"),
        best.alias("_best"))
    return per_col.select("column_name", "n", "n_unique",
                          F.col("_best.v").alias("top"),
                          (-F.col("_best.neg")).cast("bigint").alias("freq"))


def value_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and non-null value: count and share of the column's non-null values."""
    long = melt(df, [], columns, value_col="value", cast="string").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_total"))
    # totals holds one row per profiled column: bounded by the column list.
    return (counts.join(F.broadcast(totals), "column_name")
            .select("column_name", "value", "n", (F.col("n") / F.col("_total")).alias("share")))


def equal_width_histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins over [min, max]; the last bin includes max.

    One row per bin (empty bins count 0) with its edges.  When all values are
    equal every bin has ``lo = hi = min`` and bin 0 holds all values.
    """
    spark = df.sparkSession
    v = nan_to_null(F.col(column))
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lo"),
                               F.lit(None).cast("double").alias("hi"), F.lit(0).cast("bigint").alias("n"))
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = vals.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    edge_lo = F.lit(lo) + F.col("bin") * F.lit(width)
    edge_hi = F.lit(lo) + (F.col("bin") + 1) * F.lit(width)
    return (all_bins.join(counts, "bin", "left")
            .select("bin", edge_lo.alias("lo"), edge_hi.alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def dictionary_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per (column, distinct non-null value): 0-based code in binary order and row count.

    Codes come from a global ranking of the distinct (column, value) pairs,
    so a column with millions of values is not numbered in one task.
    """
    long = melt(df, [], columns, value_col="value", cast="string").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = global_positions(counts, ["column_name", "value"], "_pos")
    starts = ranked.groupBy("column_name").agg(F.min("_pos").alias("_start"))
    return (ranked.join(F.broadcast(starts), "column_name")
            .select("column_name", "value", (F.col("_pos") - F.col("_start")).cast("int").alias("code"),
                    "n_rows"))
