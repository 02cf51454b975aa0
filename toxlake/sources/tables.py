"""Reading the input tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from toxlake.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed_path(data_dir: str, name: str) -> str:
    """Path by which table ``name`` is read as a stream, be it one file or a folder of files.

    Spark streams take no path of a single file, but a pattern that fits only that file.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str,
               declared: bool = True) -> DataFrame:
    """Read one table; with ``declared`` the declared schema is enforced."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
