"""Cleaning operators: keyed dedup, range and fence filters, column pruning
reports, missing counts, numeric narrowing and storage footprint."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from toxlake.functions.nulls import is_missing, nan_to_null
from toxlake.operators.ranking import percentiles_row
from toxlake.operators.reshape import FLOAT_TYPES, INTEGER_TYPES, melt, value_counts_long


def first_per_key(df: DataFrame, keys: list[str], order_col: str = "row_id") -> DataFrame:
    """The first row (smallest ``order_col``, which must be unique) of every key.

    Null keys are equal.  The first ``order_col`` per key is an aggregate that
    combines on the map side, so a key holding a third of all rows sends one
    row per map task; the rows are then kept by a semi join on the unique
    ``order_col`` (broadcast by adaptive execution when the key table is small).
    """
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(order_col)
    return df.join(firsts, order_col, "left_semi")


def first_row_ids(df: DataFrame, keys: list[str], order_col: str = "row_id") -> DataFrame:
    """``row_id`` of the first row per key and ``n_rows`` of the key."""
    return df.groupBy(*keys).agg(F.min(order_col).alias(order_col),
                                 F.count(F.lit(1)).alias("n_rows")).select(order_col, "n_rows")


def strict_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows with ``low < column < high``; null and NaN values are dropped.

    Plain comparisons suffice: Spark orders NaN above every number, so NaN
    fails ``< high``; and plain comparisons reach the Parquet scan as pushed
    filters.
    """
    v = F.col(column)
    return df.filter((v > low) & (v < high))


def fence_bounds(df: DataFrame, column: str, width: float = 1.5,
                 low_p: float = 0.1, high_p: float = 0.9,
                 approx_accuracy: int | None = None) -> dict:
    """Fence ``q_lo − w·(q_hi − q_lo) … q_hi + w·(q_hi − q_lo)`` as a dict.

    Exact percentiles by default; with ``approx_accuracy`` Spark's
    ``percentile_approx`` (rank error at most n/accuracy) replaces the exact
    ranking for tables too large to sort.
    """
    if approx_accuracy:
        v = nan_to_null(column)
        row = (df.select(v.alias("_v")).filter(F.col("_v").isNotNull())
               .agg(F.percentile_approx("_v", [low_p, high_p], approx_accuracy).alias("q"),
                    F.count(F.lit(1)).alias("n"))
               .first())
        q_lo, q_hi = (row["q"] or [None, None])
        n = row["n"]
    else:
        row = percentiles_row(df, column, [low_p, high_p]).first()
        n, q_lo, q_hi = row["n"], row["p_0"], row["p_1"]
    if q_lo is None:
        return {"n": n, "q_lo": None, "q_hi": None, "lo": None, "hi": None}
    spread = q_hi - q_lo
    return {"n": n, "q_lo": q_lo, "q_hi": q_hi,
            "lo": q_lo - width * spread, "hi": q_hi + width * spread}


def within_fence(df: DataFrame, column: str, bounds: dict) -> DataFrame:
    """Rows with ``lo <= column <= hi`` (ends included); missing values dropped.

    NaN sorts above every number in Spark, so it fails ``<= hi``.
    """
    v = F.col(column)
    if bounds["lo"] is None:
        return df.filter(F.lit(False))
    return df.filter((v >= F.lit(bounds["lo"])) & (v <= F.lit(bounds["hi"])))


def near_constant_report(df: DataFrame, columns: list[str], threshold: float) -> DataFrame:
    """Per column: present count, share of its most frequent present value, dropped flag.

    All-missing columns have ``top_share`` null and are kept.
    """
    counts = value_counts_long(df, columns)
    per_col = counts.groupBy("column_name").agg(
        F.sum(F.when(F.col("present"), F.col("cnt"))).alias("n_present"),
        F.max(F.when(F.col("present"), F.col("cnt"))).alias("_top"))
    n_present = F.coalesce(F.col("n_present"), F.lit(0)).cast("bigint")
    share = F.when(n_present > 0, F.col("_top") / n_present)
    return per_col.select(
        "column_name", n_present.alias("n_present"), share.alias("top_share"),
        F.coalesce(share >= F.lit(threshold), F.lit(False)).alias("dropped"))


def constant_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: number of distinct present values and whether it is exactly one."""
    counts = value_counts_long(df, columns)
    per_col = counts.groupBy("column_name").agg(
        F.count(F.when(F.col("present"), F.lit(1))).cast("bigint").alias("n_distinct"))
    return per_col.withColumn("constant", F.col("n_distinct") == 1)


def missing_report(df: DataFrame) -> DataFrame:
    """Per column: rows with null (or NaN for floating columns) and their share."""
    flags = df.select(*[is_missing(F.col(f.name), f.dataType).cast("int").alias(f.name)
                        for f in df.schema.fields])
    long = melt(flags, [], flags.columns, value_col="m")
    return (long.groupBy("column_name")
            .agg(F.sum("m").cast("bigint").alias("n_missing"), F.count(F.lit(1)).alias("_n"))
            .select("column_name", "n_missing", (F.col("n_missing") / F.col("_n")).alias("share")))


FLOAT_TOLERANCE = 5e-4
INTEGER_RANGES = [("tinyint", -128, 127), ("smallint", -32768, 32767),
                  ("int", -2147483648, 2147483647)]


def narrowing_plan(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Smallest type per numeric column that keeps its values.

    Doubles become float when every present value round-trips through float32
    within 5e-4; integers take the first of tinyint, smallint, int, bigint that
    holds their minimum and maximum.  One aggregate pass in long form.
    """
    fields = [f for f in df.schema.fields
              if isinstance(f.dataType, FLOAT_TYPES + INTEGER_TYPES)
              and (columns is None or f.name in columns)]
    floats = [f.name for f in fields if isinstance(f.dataType, FLOAT_TYPES)]
    ints = [f.name for f in fields if f.name not in floats]
    from_type = {f.name: f.dataType.simpleString() for f in fields}
    parts = []
    if floats:
        errs = df.select(*[F.abs(nan_to_null(F.col(c).cast("double"))
                                 - nan_to_null(F.col(c).cast("double")).cast("float").cast("double")).alias(c)
                           for c in floats])
        parts.append(melt(errs, [], floats, value_col="err")
                     .groupBy("column_name").agg(F.max("err").alias("max_err"))
                     .select("column_name", F.lit(True).alias("is_float"), "max_err",
                             F.lit(None).cast("bigint").alias("lo"), F.lit(None).cast("bigint").alias("hi")))
    if ints:
        parts.append(melt(df, [], ints, value_col="v", cast="bigint")
                     .groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
                     .select("column_name", F.lit(False).alias("is_float"),
                             F.lit(None).cast("double").alias("max_err"), "lo", "hi"))
    stats = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    int_type = F.lit("bigint")
    for name, lo, hi in reversed(INTEGER_RANGES):
        int_type = F.when((F.col("lo") >= lo) & (F.col("hi") <= hi), F.lit(name)).otherwise(int_type)
    int_type = F.when(F.col("lo").isNull(), F.lit("tinyint")).otherwise(int_type)
    float_type = F.when(F.col("max_err").isNull() | (F.col("max_err") <= FLOAT_TOLERANCE),
                        F.lit("float")).otherwise(F.lit("double"))
    types = F.create_map(*[x for c in from_type for x in (F.lit(c), F.lit(from_type[c]))])
    return stats.select("column_name", F.element_at(types, F.col("column_name")).alias("from_type"),
                        F.when(F.col("is_float"), float_type).otherwise(int_type).alias("to_type"))


def apply_narrowing(df: DataFrame, plan: dict[str, str]) -> DataFrame:
    """Cast columns to the types chosen by :func:`narrowing_plan`."""
    return df.select(*[F.col(c).cast(plan[c]).alias(c) if c in plan else F.col(c)
                       for c in df.columns])


TYPE_WIDTH = {"double": 8, "bigint": 8, "int": 4, "float": 4, "smallint": 2, "tinyint": 1}


def string_bytes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: sum of UTF-8 byte lengths of non-null values."""
    lengths = df.select(*[F.octet_length(F.col(c)).cast("bigint").alias(c) for c in columns])
    return (melt(lengths, [], columns, value_col="b").groupBy("column_name")
            .agg(F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bytes")))
