"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_STEPS = 1 << 63


def _draw(key: str) -> Column:
    """A number from 0 up to, but not including, _STEPS that depends on the key alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("sample"), F.col(key).cast("string")), 1)


def last_draw(most: int, n: int) -> int:
    """The greatest draw that is chosen, so that about ``most`` of ``n`` rows are."""
    return min(_STEPS, most * _STEPS // n) - 1


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the key as text leaves ``part`` when divided by ``parts``; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def bounded_sample(rows: DataFrame, group: str, most: int) -> tuple[DataFrame, dict]:
    """About ``most`` rows of each value of ``group`` at most, chosen by ``doc_id``, and the rows of each value.

    The choice is the same in every run.  Rows with a null id or group are left out.
    """
    rows = rows.where(F.col("doc_id").isNotNull() & F.col(group).isNotNull())
    sizes = {r[group]: r["n"] for r in rows.groupBy(group).agg(F.count("*").alias("n")).collect()}
    chosen = F.lit(False)
    for value, n in sizes.items():
        chosen |= (F.col(group) == value) & (_draw("doc_id") <= last_draw(most, n))
    return rows.where(chosen), sizes
