"""Harmonising database exports: union by name, pruning, exact dedup, unit
filters and conversion, and structure resolution through a dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from toxlake.functions.nulls import nan_to_null, not_in_keep_null, trim_space
from toxlake.operators.columns import union_to_schema

# Columns kept from an export for the unified source table.
MEASUREMENT_COLUMNS = ["dtxsid", "casrn", "name", "toxval_type", "qualifier", "toxval_numeric",
                       "toxval_units", "species_common", "exposure_route"]
# Units dropped before harmonisation (activity units and air concentrations).
EXCLUDED_UNITS = ["IU/kg", "units/kg", "ppm"]
# Value written when a registry number has no structure.
NOT_FOUND = "SMILES not found"
# Resolution failures dropped from the unified table.
DROPPED_SENTINELS = ["SMILES not found", "PUGREST.ServerBusy"]
# Every failure text a lookup can leave in place of a structure.
FAILURE_TEXTS = ["SMILES not found", "PUGREST.ServerBusy", "HTTP Error 503: Service Unavailable"]
SOURCE_TAG = "CompTox"


def union_exports(a: DataFrame, b: DataFrame, tag: str | None = None) -> DataFrame:
    """All rows of both exports, columns matched by name; missing columns are null."""
    if tag:
        a = a.withColumn(tag, F.lit("a"))
        b = b.withColumn(tag, F.lit("b"))
    return a.unionByName(b, allowMissingColumns=True)


def measurements(union: DataFrame) -> DataFrame:
    """The measurement columns with exact repeated rows dropped (null = null, NaN = NaN)."""
    return union.select(*MEASUREMENT_COLUMNS).distinct()


def drop_excluded_units(df: DataFrame, units: list[str] = EXCLUDED_UNITS) -> DataFrame:
    """Rows whose unit is not one of ``units``; rows without a unit stay."""
    return df.filter(not_in_keep_null("toxval_units", units))


def structure_dictionary(identifiers: DataFrame) -> DataFrame:
    """One structure per lookup key: lowest rank (null last), then smallest text (null last).

    Exact repeated dictionary rows count once.
    """
    best = F.min(F.struct(F.col("rank").isNull().alias("a"), F.col("rank").alias("b"),
                          F.col("smiles").isNull().alias("c"), F.col("smiles").alias("d")))
    return (identifiers.distinct().groupBy("lookup_key").agg(best.alias("_best"))
            .select("lookup_key", F.col("_best.d").alias("_smiles")))


def resolve_structures(df: DataFrame, dictionary: DataFrame, key: str = "casrn") -> DataFrame:
    """Add ``smiles`` (the not-found text when no hit or no structure) and ``found``."""
    joined = df.join(dictionary, df[key] == dictionary["lookup_key"], "left")
    return joined.select(
        *[df[c] for c in df.columns],
        F.coalesce(F.col("_smiles"), F.lit(NOT_FOUND)).alias("smiles"),
        F.col("lookup_key").isNotNull().alias("found"))


# Export columns renamed into the unified source schema.
UNIFIED_RENAMES = {"species_common": "exp_animal", "exposure_route": "route",
                   "toxval_numeric": "metric_value", "toxval_units": "metric_unit"}
UNIFIED_COLUMNS = ["smiles", "exp_animal", "route", "metric_value", "metric_unit"]


def unified_rows(resolved: DataFrame) -> DataFrame:
    """The unified source table: provenance, structure, animal, route, value, unit."""
    return union_to_schema([(resolved, UNIFIED_RENAMES, SOURCE_TAG)], UNIFIED_COLUMNS)


def unit_key(c: str = "toxval_units") -> F.Column:
    return trim_space(F.col(c))


def to_base_units(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``base_unit`` and ``base_value`` through the unit-factor table.

    The unit is matched after trimming white space (case kept).  Unknown units,
    units without a factor, and missing values give a null value.
    """
    keyed = df.withColumn("_unit_key", unit_key())
    f = factors.select(F.col("unit").alias("_unit_key"), F.col("base_unit").alias("_base"),
                       F.col("factor").alias("_factor"), F.lit(True).alias("_known"))
    joined = keyed.join(f, "_unit_key", "left")
    return joined.withColumn("base_unit", F.col("_base")).withColumn(
        "base_value", nan_to_null("toxval_numeric") * F.col("_factor"))


def unmatched_units(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Units without a conversion: ``unit_key, reason ('unknown'|'no_factor'), n_rows``."""
    keyed = df.select(unit_key().alias("unit_key")).filter(F.col("unit_key").isNotNull())
    counts = keyed.groupBy("unit_key").agg(F.count(F.lit(1)).alias("n_rows"))
    f = factors.select(F.col("unit").alias("unit_key"), "factor", F.lit(True).alias("_known"))
    joined = counts.join(f, "unit_key", "left")
    reason = F.when(F.col("_known").isNull(), "unknown").when(F.col("factor").isNull(), "no_factor")
    return joined.select("unit_key", reason.alias("reason"), F.col("n_rows").cast("bigint")) \
        .filter(F.col("reason").isNotNull())
