"""Global row positions and exact percentiles without a single-task window.

``row_number() OVER (ORDER BY x)`` without a partition moves every row into
one task.  Here rows are range-partitioned on the order key, numbered inside
each sorted partition, and shifted by the number of rows in all earlier
partitions (a table with one row per partition).  Contiguous folds and
hold-out ranks build on that.  Percentiles count equal values first, so a value
that most rows share is one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from toxlake.functions.nulls import nan_to_null
from toxlake.session import freeze

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_positions(df: DataFrame, order_cols, pos_col: str = "pos",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in ascending ``order_cols``.

    The order key must be unique for the positions to be reproducible.  The
    numbered table is stored once, so that partition assignment cannot change
    between the count and the join that follow.  Without ``num_partitions``
    adaptive execution sizes the partitions.
    """
    order = _cols(order_cols)
    dealt = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    numbered = dealt.sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
    numbered = freeze(numbered)
    numbered = (numbered
                .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
                .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    # One row per partition: small by construction, so the window and the
    # broadcast below are bounded by the partition count.
    offsets = (numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_cnt").over(Window.orderBy("_part")
                                      .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select("_part", "_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_mid", "_part", "_local", "_offset"))


def grouped_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                        probs: list[float]) -> DataFrame:
    """Exact percentiles with linear interpolation per group.

    For each group with n present values (null and NaN left out), percentile
    p is the value at position p·(n−1) of the ascending values, interpolated
    between the two neighbouring positions.  Returns one row per (group, p):
    ``group_cols..., p, n, value``.  Only the counts of different values are
    ordered, over many tasks, so neither a large group nor a common value
    gathers in one of them.
    """
    counts = (df.select(*group_cols, nan_to_null(F.col(value_col)).alias("_v")).filter(F.col("_v").isNotNull())
              .groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_n")))
    order = [*group_cols, "_v"]
    counts = freeze(counts.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    # A group's values lie in consecutive partitions; one row per group and partition tells where each part begins.
    parts = counts.groupBy(*group_cols, "_part").agg(F.sum("_n").alias("_size"))
    group = Window.partitionBy(*group_cols)
    parts = parts.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)], F.col("_part").alias("_p"),
                         F.coalesce(F.sum("_size").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
                         F.sum("_size").over(group).alias("n"))
    inside = F.sum("_n").over(Window.partitionBy("_part", *group_cols).orderBy("_v"))
    same = F.col("_part") == F.col("_p")
    for i, c in enumerate(group_cols):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    placed = counts.withColumn("_upto", inside).join(parts, same).select(
        *group_cols, "_v", "n", (F.col("_before") + F.col("_upto")).alias("_end"), (F.col("_before") + F.col("_upto") - F.col("_n")).alias("_start"))

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("_start") <= position) & (position < F.col("_end")), F.col("_v")))

    found = []
    for p in map(float, probs):
        exact = F.lit(p) * (F.col("n") - 1)
        found.append(F.struct(F.lit(p).alias("p"), at(F.floor(exact)).alias("low"), at(F.ceil(exact)).alias("high")))
    values = placed.groupBy(*group_cols, "n").agg(F.array(*found).alias("_found")).select(*group_cols, "n", F.explode("_found").alias("_f"))
    exact = F.col("_f.p") * (F.col("n") - 1)
    return values.select(*group_cols, F.col("_f.p").alias("p"), "n",
                         (F.col("_f.low") + (exact - F.floor(exact)) * (F.col("_f.high") - F.col("_f.low"))).alias("value"))


def percentiles_row(df: DataFrame, value_col: str, probs: list[float]) -> DataFrame:
    """One row: ``n`` and one column ``p_<i>`` per requested percentile (null when n = 0)."""
    long = grouped_percentiles(df.withColumn("_g", F.lit(1)), ["_g"], value_col, probs)
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(f"p_{i}")
            for i, p in enumerate(probs)]
    one = long.groupBy().agg(F.max("n").alias("n"), *aggs)
    return one.select(F.coalesce(F.col("n"), F.lit(0)).alias("n"),
                      *[F.col(f"p_{i}") for i in range(len(probs))])


def fold_of_position(pos: Column, n: Column, k: int) -> Column:
    """Fold 0…k−1 of a 0-based position when n rows go to k near-equal folds.

    The first ``n mod k`` folds hold ``floor(n/k) + 1`` rows, the others
    ``floor(n/k)``; fold 0 takes the first positions.
    """
    q = F.floor(n / F.lit(k))
    big = n - q * F.lit(k)
    cut = big * (q + 1)
    return F.when(pos < cut, F.floor(pos / (q + 1))) \
        .otherwise(big + F.floor((pos - cut) / F.greatest(q, F.lit(1)))).cast("int")
