"""Feature encoding: indicators, one-hot with a dropped first category,
min-max and standard scaling fitted on training rows, fingerprint bits and
the assembled feature vector.

Category lists and scaling parameters are fitted with aggregates and are
bounded by the number of categories or features, never by rows.  Joins with
them are left to adaptive execution, which broadcasts a side it measured as
small and splits skewed keys otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from toxlake.functions.nulls import nan_to_null
from toxlake.operators.reshape import melt

MACCS_BITS = 166
MORGAN_BITS = 1024
ROWS_AT_ONCE = 512
MACCS_VALID = rf"^[01]{{{MACCS_BITS}}}\z"  # \z, as $ would also match before a final line break


def categories_of(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null values per column: ``column_name, category``."""
    return (melt(df, [], columns, value_col="category", cast="string")
            .filter(F.col("category").isNotNull()).distinct())


def drop_first_category(categories: DataFrame) -> DataFrame:
    """Remove the first category (binary order) of each column."""
    first = categories.groupBy("column_name").agg(F.min("category").alias("category"))
    return categories.join(first, ["column_name", "category"], "left_anti")


def long_indicators(df: DataFrame, id_cols: list[str], columns: list[str],
                    categories: DataFrame) -> DataFrame:
    """One row per (row, column, category): ``feature = column_category`` and 0/1 ``v``.

    A null or unseen value gives 0 for every category of its column.
    """
    values = melt(df, id_cols, columns, value_col="value", cast="string")
    joined = values.join(categories, "column_name")
    return joined.select(
        *id_cols,
        F.concat(F.col("column_name"), F.lit("_"), F.col("category")).alias("feature"),
        F.when(F.col("value") == F.col("category"), 1).otherwise(0).alias("v"))


def indicator_columns(df: DataFrame, columns: list[str],
                      categories: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Add one 0/1 column per category (wide form) and return the name table.

    Categories that differ only in case or blanks would collide as column
    names, so the columns are named ``<column>__<code>``; the returned table
    maps ``indicator`` to ``column_name`` and ``category``.
    """
    cats = categories if categories is not None else categories_of(df, columns)
    rows = cats.orderBy("column_name", "category").collect()  # one column each
    names, extra, seen = [], [], {}
    for r in rows:
        code = seen.get(r["column_name"], 0)
        seen[r["column_name"]] = code + 1
        name = f"{r['column_name']}__{code:04d}"
        names.append((name, r["column_name"], r["category"]))
        extra.append(F.when(F.col(r["column_name"]).cast("string") == F.lit(r["category"]), 1)
                     .otherwise(0).alias(name))
    name_table = df.sparkSession.createDataFrame(
        names, "indicator string, column_name string, category string")
    return df.select("*", *extra), name_table


def fit_ranges(df: DataFrame, features: list[str]) -> DataFrame:
    """min, max, mean and population std per feature (null and NaN ignored)."""
    long = melt(df, [], features, name_col="feature", value_col="x", cast="double") \
        .withColumn("x", nan_to_null(F.col("x")))
    return long.groupBy("feature").agg(
        F.min("x").alias("min"), F.max("x").alias("max"),
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))


def indicator_array(column: str, categories: list[str]) -> Column:
    """1.0 for the category that a row has and 0.0 for the others, in their order."""
    text = F.col(column).cast("string")
    return F.transform(F.array(*map(F.lit, categories)).cast("array<string>"), lambda c: F.when(text == c, 1.0).otherwise(0.0))


def minmax_array(columns: list[str], ranges: dict[str, tuple[float | None, float | None]]) -> Column:
    """The min-max scaled values of ``columns`` in one array, scaled in one loop against an array of ranges."""
    kind = "array<struct<lo:double,hi:double>>"
    fitted = F.array(*[F.struct(*[F.lit(v).cast("double").alias(n) for n, v in zip(("lo", "hi"), ranges.get(c, (None, None)), strict=True)])
                       for c in columns]).cast(kind)
    values = F.array(*[F.col(c).cast("double") for c in columns]).cast("array<double>")
    return F.zip_with(values, fitted, lambda x, r: minmax_expr(x, r["lo"], r["hi"]))


def minmax_expr(x: Column, lo: Column, hi: Column) -> Column:
    """(x − min)/(max − min); 0 for a constant feature; null when x or the fit is missing."""
    x = nan_to_null(x)
    return F.when(x.isNull() | lo.isNull(), F.lit(None).cast("double")) \
        .when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def standard_expr(x: Column, mean: Column, std: Column) -> Column:
    """(x − mean)/std; 0 for a constant feature; null when x or the fit is missing."""
    x = nan_to_null(x)
    return F.when(x.isNull() | mean.isNull(), F.lit(None).cast("double")) \
        .when(std == 0, F.lit(0.0)).otherwise((x - mean) / std)


def long_scaled(df: DataFrame, id_cols: list[str], features: list[str], params: DataFrame,
                method: str = "minmax", out_col: str = "scaled") -> DataFrame:
    """Scale every (row, feature) with fitted ``params`` (one row per feature)."""
    long = melt(df, id_cols, features, name_col="feature", value_col="x", cast="double")
    joined = long.join(params, "feature", "left")
    if method == "minmax":
        value = minmax_expr(F.col("x"), F.col("min"), F.col("max"))
    else:
        value = standard_expr(F.col("x"), F.col("mean"), F.col("std"))
    return joined.select(*id_cols, "feature", value.alias(out_col))


def maccs_valid(c: Column) -> Column:
    return F.coalesce(c.rlike(MACCS_VALID), F.lit(False))


def maccs_bits(c: Column) -> Column:
    """Array of 166 one-character texts of a bit string (null when invalid)."""
    chars = F.transform(F.sequence(F.lit(0), F.lit(MACCS_BITS - 1)),
                        lambda i: F.substring(c, i + 1, 1))
    return F.when(maccs_valid(c), chars)


def fingerprint_matrix(maccs: pa.Array, morgan: pa.Array) -> np.ndarray:
    """166 + 1,024 bit values per row."""
    n, width = len(maccs), MACCS_BITS + MORGAN_BITS
    out = np.zeros((n, width))
    for i, bits in enumerate(maccs.to_pylist()):
        if bits is not None and len(bits) == MACCS_BITS and set(bits) <= {"0", "1"}:
            out[i, :MACCS_BITS] = np.frombuffer(bits.encode("ascii"), dtype=np.uint8) - 48
        else:
            out[i, :MACCS_BITS] = np.nan
    out[morgan.is_null().to_numpy(zero_copy_only=False), MACCS_BITS:] = np.nan
    row = np.repeat(np.arange(n), pc.fill_null(pc.list_value_length(morgan), 0).to_numpy())
    pos = pc.fill_null(morgan.flatten(), -1).to_numpy()
    known = (pos >= 0) & (pos < MORGAN_BITS)
    out[row[known], MACCS_BITS + pos[known]] = 1.0
    return out


def _dense_bits(maccs: pa.Array, morgan: pa.Array) -> pa.Array:
    out = fingerprint_matrix(maccs, morgan)
    n, width = out.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(out.ravel()))


def _fingerprint_rows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The bits of a few rows at a time: written out, they take far more memory than the fingerprints."""
    for maccs, morgan in batches:
        for start in range(0, len(maccs), ROWS_AT_ONCE):
            yield _dense_bits(maccs.slice(start, ROWS_AT_ONCE), morgan.slice(start, ROWS_AT_ONCE))


fingerprint_vector = arrow_udf(_fingerprint_rows, T.ArrayType(T.DoubleType()))
fingerprint_vector.__doc__ = """MACCS bits (1.0/0.0, NaN when the string is not 166 characters of 0/1)
followed by 1,024 Morgan bits (1.0 when set, NaN for a null array), as one array."""


def nan_as_null(arr: Column) -> Column:
    return F.transform(arr, lambda v: F.nanvl(v, F.lit(None).cast("double")))


def feature_names(descriptors: list[str]) -> list[str]:
    return (list(descriptors) + [f"maccs_{i:03d}" for i in range(MACCS_BITS)]
            + [f"morgan_{j:04d}" for j in range(MORGAN_BITS)])


def assemble(df: DataFrame, descriptors: list[str], id_col: str = "row_id") -> DataFrame:
    """``id_col, features``: descriptors (NaN → null), MACCS bits, Morgan bits."""
    desc = F.array(*[nan_to_null(F.col(c).cast("double")) for c in descriptors])
    bits = nan_as_null(fingerprint_vector(F.col("maccs"), F.col("morgan_on")))
    return df.select(id_col, F.concat(desc, bits).alias("features"))
