"""Hash expressions that give the same value in every engine and run.

Splits and folds rank rows by ``md5(text)``; the text is the row key followed
by ``:`` and a seed, so another seed gives an independent order.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def seeded_md5(key: str | Column, seed: int) -> Column:
    """Lower-case hex md5 of ``<key>:<seed>``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(key.cast("string"), F.lit(f":{seed}")))


def hex8_unsigned(hex_text: Column) -> Column:
    """The first 8 hex digits of ``hex_text`` as an unsigned 32-bit number (bigint)."""
    return F.conv(F.substring(hex_text, 1, 8), 16, 10).cast("bigint")


def md5_u32(text: Column) -> Column:
    """First 8 hex digits of the md5 of ``text`` as an unsigned integer."""
    return hex8_unsigned(F.md5(text))
