"""Column-level operators: strict rename and drop, reindexing with null
columns, provenance tags, selection by type, and the union of many sources
onto one schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T


def strip_header(df: DataFrame) -> DataFrame:
    """Remove blanks around column names (a header written with a leading space)."""
    return df.toDF(*[c.strip() for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; a name missing from the table is an error, not a no-op."""
    unknown = [c for c in mapping if c not in df.columns]
    if unknown:
        raise KeyError(f"columns not in table: {unknown}")
    return df.withColumnsRenamed(mapping)


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns; unlike ``DataFrame.drop`` an unknown name is an error."""
    unknown = [c for c in names if c not in df.columns]
    if unknown:
        raise KeyError(f"columns not in table: {unknown}")
    return df.drop(*names)


def reindex_columns(df: DataFrame, names: list[str], types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Select ``names`` in this order; a name the table lacks becomes an all-null column."""
    types = types or {}
    return df.select(*[F.col(c) if c in df.columns
                       else F.lit(None).cast(types.get(c, T.StringType())).alias(c) for c in names])


def with_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column, e.g. the provenance of every row."""
    return df.withColumn(name, F.lit(value))


def union_to_schema(sources: list[tuple[DataFrame, dict[str, str], str]], names: list[str],
                    tag_column: str = "source", types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Stack several sources onto one schema.

    Each source is ``(table, renames, tag)``: its columns are renamed, tagged,
    reindexed onto ``names`` (missing columns null) and the results are
    unioned by name.  All rows are kept.
    """
    parts = [reindex_columns(with_constant(rename_columns(df, renames), tag_column, tag),
                             [tag_column, *names], types) for df, renames, tag in sources]
    return reduce(lambda a, b: a.unionByName(b), parts)
