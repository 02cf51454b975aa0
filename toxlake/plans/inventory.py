"""Jobs about the data folder itself: schema inventory, object manifest and
the layered storage of job outputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from toxlake.plans import harmonise, modelling_table
from toxlake.session import run_folder
from toxlake.sources import storage
from toxlake.sources.schemas import PROJECT_TABLES
from toxlake.sources.tables import read_table

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "table string, name string, size_bytes bigint"


def schema_profile(spark: SparkSession, data_dir: str,
                   tables: list[str] | None = None) -> DataFrame:
    """Column names, positions, types and row counts of every input table, as stored."""
    tables = tables or PROJECT_TABLES
    meta, counts = [], None
    for name in tables:
        df = read_table(spark, data_dir, name, declared=False)
        for pos, field in enumerate(df.schema.fields):
            meta.append((name, field.name, pos, field.dataType.simpleString(), len(df.columns)))
        one = df.select(F.lit(name).alias("table_name")).groupBy("table_name").count()
        counts = one if counts is None else counts.unionByName(one)
    # One row per column of the listed tables: metadata, bounded by the schemas.
    meta_df = spark.createDataFrame(
        meta, "table_name string, column_name string, position int, spark_type string, n_columns int")
    return meta_df.join(F.broadcast(counts), "table_name", "left").select(
        "table_name", "column_name", "position", "spark_type",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n_rows"), "n_columns")


def object_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parquet files directly under a folder or bucket prefix, with their sizes.

    Only the listing is read.  A prefix that does not exist gives no rows and a
    warning.
    """
    if not storage.path_exists(spark, data_dir):
        log.warning("object manifest: prefix %s is missing", data_dir)
    files = [(name.removesuffix(".parquet"), name, length) for name, is_folder, length in storage.list_children(spark, data_dir)
             if not is_folder and name.endswith(".parquet")]
    return spark.createDataFrame(files, MANIFEST_SCHEMA)


LAYERS = ("raw", "interim", "processed")


def layered_storage_write(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write raw, interim and processed layers under ``root``; one row per dataset written.

    raw: both exports as read.  interim: the union of the exports and the
    unit-filtered measurements.  processed: the unified source table and the
    prepared modelling rows.  A rerun overwrites each dataset whole.
    """
    root = (root or run_folder(spark, "layered_storage")).rstrip("/")
    a, b = harmonise.exports(spark, data_dir)
    datasets = [
        ("raw", "tox_export_a", a),
        ("raw", "tox_export_b", b),
        ("interim", "union_sources", harmonise.union_all(spark, data_dir, tag="export")),
        ("interim", "unit_filtered", harmonise.unit_filtered(spark, data_dir)),
        ("processed", "source_harmonise", harmonise.source_harmonise(spark, data_dir)),
        ("processed", "modelling_prep_variant2", modelling_table.prepared_variant2(spark, data_dir)[0]),
    ]
    counts = None
    for layer, name, df in datasets:
        df.write.mode("overwrite").parquet(f"{root}/{layer}/{name}")
        one = (spark.read.parquet(f"{root}/{layer}/{name}").agg(F.count(F.lit(1)).alias("n_rows"))
               .select(F.lit(layer).alias("layer"), F.lit(name).alias("name"), "n_rows"))
        counts = one if counts is None else counts.unionByName(one)
    return counts
