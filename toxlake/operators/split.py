"""Reproducible splits and folds.

Rows are ordered by ``md5(<row_id>:<seed>)`` (ties by row_id), a rank that any
engine computes the same way; the global rank comes from
:func:`toxlake.operators.ranking.global_positions`.  The hash-threshold split
needs no ranking at all and is the one to use when sorting is too costly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from toxlake.functions.hashing import hex8_unsigned, seeded_md5
from toxlake.operators.ranking import fold_of_position, global_positions


def holdout_split(df: DataFrame, key: str = "row_id", seed: int = 123,
                  test_share: float = 0.25) -> DataFrame:
    """``key, split``: the first ceil(n·share) rows in hash order are 'test'."""
    ranked = global_positions(df.select(key, seeded_md5(key, seed).alias("_h")),
                              ["_h", key], "_pos")
    n = ranked.count()
    n_test = math.ceil(n * test_share)
    return ranked.select(key, F.when(F.col("_pos") < n_test, "test").otherwise("train").alias("split"))


def hash_split(df: DataFrame, key: str = "row_id", seed: int = 123,
               test_share: float = 0.25) -> DataFrame:
    """``key, split``: 'test' when the first 8 hex digits of the hash fall below share·2³²."""
    u = hex8_unsigned(seeded_md5(key, seed))
    return df.select(key, F.when(u < F.lit(test_share * 2 ** 32), "test").otherwise("train").alias("split"))


def kfold(df: DataFrame, k: int, key: str = "row_id", seed: int | None = None) -> DataFrame:
    """``key, fold``: k near-equal folds of consecutive positions.

    With a ``seed`` the positions follow the seeded hash order (shuffled
    folds); without one they follow ``key`` (contiguous folds).
    """
    if seed is None:
        ranked = global_positions(df.select(key), [key], "_pos")
    else:
        ranked = global_positions(df.select(key, seeded_md5(key, seed).alias("_h")),
                                  ["_h", key], "_pos")
    n = ranked.count()
    return ranked.select(key, fold_of_position(F.col("_pos"), F.lit(n), k).alias("fold"))
