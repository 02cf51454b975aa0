"""Reuse of materialised intermediate results within one application.

Several jobs start from the same prepared table (for example the rows of
preparation variant 2).  Once materialised, such a result is kept for the
rest of the application under a key made of the data folder and the size and
modification time of the input table, so a changed input builds it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from toxlake import session as session_module
from toxlake.sources import storage
from toxlake.sources.tables import table_path

_RESULTS: dict[tuple, object] = {}
session_module._RELEASE_HOOKS.append(_RESULTS.clear)


def input_files(spark: SparkSession, data_dir: str, table: str) -> tuple:
    """Size and modification time of an input table and the files in it."""
    path = table_path(data_dir, table)
    return storage.file_status(spark, path), tuple(sorted(storage.list_children(spark, path)))


def input_signature(spark: SparkSession, data_dir: str, table: str) -> tuple:
    return spark.sparkContext.applicationId, data_dir.rstrip("/"), table, *input_files(spark, data_dir, table)


def reuse(spark: SparkSession, data_dir: str, table: str, kind: str, build: Callable[[], object]):
    """The result of ``build()`` for this input, built once per application."""
    key = (kind, *input_signature(spark, data_dir, table))
    if key not in _RESULTS:
        _RESULTS[key] = build()
    return _RESULTS[key]
