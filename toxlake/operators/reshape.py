"""Wide-to-long reshaping for per-column statistics.

A table with hundreds of columns is profiled in long form: one generated row
per (row, column) and a grouped aggregate, instead of hundreds of aggregate
expressions in one projection (which loses code generation and plans slowly).
Map-side partial aggregation keeps the shuffle at distinct (column, value)
pairs per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def columns_of_type(df: DataFrame, types, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, types) and f.name not in exclude]


def melt(df: DataFrame, id_cols: list[str], value_cols: list[str],
         name_col: str = "column_name", value_col: str = "value",
         cast: str | None = None) -> DataFrame:
    """One row per (input row, value column): ``id_cols..., name_col, value_col``.

    The values go into one array (so they must share a type, hence ``cast``)
    and are exploded with their position; the position picks the column name
    from a literal array.  This keeps the generated code small for hundreds
    of columns.
    """
    if not value_cols:
        raise ValueError("no columns to melt")
    return _exploded(df, id_cols, value_cols, value_col, cast).select(*id_cols, _name_at(value_cols).alias(name_col), value_col)


def _exploded(df: DataFrame, id_cols: list[str], value_cols: list[str], value_col: str, cast: str | None) -> DataFrame:
    values = F.array(*[(F.col(c).cast(cast) if cast else F.col(c)) for c in value_cols])
    return df.select(*id_cols, F.posexplode(values).alias("_pos", value_col))


def _name_at(columns: list[str]) -> Column:
    return F.get(F.array(*[F.lit(c) for c in columns]), F.col("_pos"))


def value_counts_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """Counts per (column_name, value): ``column_name, whole, num, txt, present, cnt``.

    Integers land in ``whole`` (bigint), other numbers in ``num`` (double), text
    in ``txt``; ``present`` is false for null and NaN.  Numbers are compared by
    value, large integers included, and text exactly.  Each kind is grouped by
    column position and value alone, because short keys of plain numbers group
    much faster than names beside three values.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    kinds = {"whole": "bigint", "num": "double", "txt": "string"}
    groups = {kind: [] for kind in kinds}
    for c in columns:
        groups["whole" if isinstance(types[c], INTEGER_TYPES) else "num" if isinstance(types[c], NUMERIC_TYPES) else "txt"].append(c)
    parts = []
    for kind, members in groups.items():
        if members:
            present = F.col(kind).isNotNull() & ~F.isnan(kind) if kind == "num" else F.col(kind).isNotNull()
            counts = _exploded(df, [], members, kind, kinds[kind]).groupBy("_pos", kind).agg(F.count(F.lit(1)).alias("cnt"))
            parts.append(counts.select(
                _name_at(members).alias("column_name"), *[F.col(k) if k == kind else F.lit(None).cast(t).alias(k) for k, t in kinds.items()],
                present.alias("present"), "cnt"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
