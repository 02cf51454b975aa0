"""Missing-value rules as column expressions.

Spark and the table exports disagree on missing values: a double may be NaN,
and Spark orders NaN above every number (``NaN > 1`` is true) and lets it
poison ``avg``/``max``.  Every numeric rule here treats NaN as missing.  Text
filters keep rows whose value is null, as a data team expects from
"not equal to x".
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

# Whitespace removed around text keys: ASCII white space and every Unicode
# space separator (the no-break space among them).
EDGE_SPACE_PATTERN = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """The value, with NaN turned into null."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """True for null, and for NaN when the column is floating point."""
    c = col_of(c)
    if data_type is None or isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(c: str | Column, data_type: T.DataType | None = None) -> Column:
    return ~is_missing(c, data_type)


def not_in_keep_null(c: str | Column, values: list[str]) -> Column:
    """``c NOT IN values`` where a null value passes (it is not one of them)."""
    return F.coalesce(~col_of(c).isin(values), F.lit(True))


def not_equal_keep_null(c: str | Column, value) -> Column:
    return ~col_of(c).eqNullSafe(F.lit(value))


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, no-break spaces included."""
    return F.regexp_replace(col_of(c), EDGE_SPACE_PATTERN, "")
