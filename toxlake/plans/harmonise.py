"""Jobs over the two toxicity-value exports: union, profiles, dedup reports,
unit inventory and conversion, structure resolution, the unified source table
and the long-to-wide metric table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from toxlake.functions.nulls import nan_to_null, trim_space
from toxlake.operators import harmonise as H
from toxlake.operators.columns import union_to_schema
from toxlake.operators.profile import text_profile
from toxlake.operators.ranking import grouped_percentiles
from toxlake.plans.modelling_table import descriptors_complete
from toxlake.plans.sqltext import lit, q
from toxlake.session import freeze, run_folder
from toxlake.sources.schemas import DESCRIPTOR_COLUMNS
from toxlake.sources.tables import read_table

def _molecular_weight_sql() -> str:
    from toxlake.plans.molecules import MOLECULAR_WEIGHT_SQL
    return MOLECULAR_WEIGHT_SQL


def _graph_validate_sql() -> str:
    from toxlake.plans.molecules import GRAPH_VALIDATE_SQL
    return GRAPH_VALIDATE_SQL


UNION_COLUMNS = ["dtxsid", "casrn", "name", "toxval_type", "qualifier", "toxval_numeric",
                 "toxval_units", "species_common", "exposure_route", "source", "study_type",
                 "study_duration_value", "study_duration_units", "year", "critical_effect",
                 "risk_class"]
UNION_TEXT_COLUMNS = [c for c in UNION_COLUMNS
                      if c not in ("toxval_numeric", "study_duration_value", "year")]
WIDE_METRICS = ["LD50", "LC50", "NOAEL", "LOAEL"]


def exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tox_export_a"), read_table(spark, data_dir, "tox_export_b")


def union_all(spark: SparkSession, data_dir: str, tag: str | None = None) -> DataFrame:
    a, b = exports(spark, data_dir)
    return H.union_exports(a, b, tag)


def unit_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.drop_excluded_units(H.measurements(union_all(spark, data_dir)))


def resolved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-filtered measurements with their structure text, before the sentinel drop."""
    dictionary = H.structure_dictionary(read_table(spark, data_dir, "identifiers"))
    return H.resolve_structures(unit_filtered(spark, data_dir), dictionary)


# --------------------------------------------------------------------------

def exact_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the first export with how often each occurs."""
    a = read_table(spark, data_dir, "tox_export_a")
    return a.groupBy(*a.columns).agg(F.count(F.lit(1)).alias("n_copies"))


EXACT_DISTINCT_SQL = "SELECT *, count(*) AS n_copies FROM tox_export_a GROUP BY ALL"


def union_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both exports stacked by column name with an ``export`` tag; written as a table."""
    out_dir = out_dir or run_folder(spark, "union_sources")
    union = union_all(spark, data_dir, tag="export").select("export", *UNION_COLUMNS)
    union.write.mode("overwrite").parquet(f"{out_dir}/union")
    return spark.read.parquet(f"{out_dir}/union")


_UNION_SQL = ("SELECT 'a' AS export, * FROM tox_export_a UNION ALL BY NAME "
              "SELECT 'b' AS export, * FROM tox_export_b")

UNION_SOURCES_SQL = f"SELECT export, {', '.join(UNION_COLUMNS)} FROM ({_UNION_SQL})"


def describe_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its count of every text column."""
    return text_profile(union_all(spark, data_dir), UNION_TEXT_COLUMNS)


DESCRIBE_EXPORTS_SQL = (
    f"WITH u AS ({_UNION_SQL}), long AS (" + " UNION ALL ".join(
        f"SELECT {lit(c)} AS column_name, {q(c)} AS value FROM u" for c in UNION_TEXT_COLUMNS) + "),\n"
    "c AS (SELECT column_name, value, count(*) AS cnt FROM long GROUP BY ALL),\n"
    "r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) AS rk "
    "FROM c WHERE value IS NOT NULL),\n"
    "s AS (SELECT column_name, sum(cnt) FILTER (WHERE value IS NOT NULL) AS n, "
    "count(value) AS n_unique FROM c GROUP BY column_name)\n"
    "SELECT s.column_name, coalesce(s.n, 0)::BIGINT AS n, s.n_unique::BIGINT AS n_unique, r.value AS top, "
    "r.cnt::BIGINT AS freq FROM s LEFT JOIN r ON r.column_name = s.column_name AND r.rk = 1")


_MEASURE = ", ".join(H.MEASUREMENT_COLUMNS)
_DISTINCT_SQL = f"SELECT DISTINCT {_MEASURE} FROM ({_UNION_SQL})"
_FILTERED_SQL = (f"SELECT * FROM ({_DISTINCT_SQL}) WHERE toxval_units IS NULL "
                 f"OR toxval_units NOT IN ('IU/kg', 'units/kg', 'ppm')")
_DICT_SQL = """
SELECT lookup_key, arg_min(smiles, (rank IS NULL, rank, smiles IS NULL, smiles)) AS smiles
FROM (SELECT DISTINCT * FROM identifiers) GROUP BY lookup_key
"""
_RESOLVED_SQL = (f"SELECT f.*, coalesce(d.smiles, 'SMILES not found') AS smiles, d.lookup_key IS NOT NULL AS found "
                 f"FROM ({_FILTERED_SQL}) f LEFT JOIN ({_DICT_SQL}) d ON f.casrn = d.lookup_key")


def source_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, keys and rows beyond the first per measurement key after exact dedup."""
    d = H.measurements(union_all(spark, data_dir))
    keys = [c for c in H.MEASUREMENT_COLUMNS if c != "toxval_numeric"]
    per_key = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(F.sum("c").cast("bigint").alias("n_rows"),
                       F.count(F.lit(1)).cast("bigint").alias("n_keys")) \
        .select("n_rows", "n_keys", (F.col("n_rows") - F.col("n_keys")).alias("n_duplicates"))


SOURCE_DUPLICATE_REPORT_SQL = f"""
WITH d AS ({_DISTINCT_SQL}),
k AS (SELECT count(*) AS c FROM d GROUP BY dtxsid, casrn, name, toxval_type, qualifier, toxval_units,
      species_common, exposure_route)
SELECT sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_keys, (sum(c) - count(*))::BIGINT AS n_duplicates FROM k
"""


def source_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per unit after exact dedup ('before') and after the unit filter ('after')."""
    before = H.measurements(union_all(spark, data_dir))
    after = H.drop_excluded_units(before)
    stages = (before.select(F.lit("before").alias("stage"), F.col("toxval_units").alias("unit"))
              .unionByName(after.select(F.lit("after").alias("stage"), F.col("toxval_units").alias("unit"))))
    return (stages.filter(F.col("unit").isNotNull()).groupBy("stage", "unit")
            .agg(F.count(F.lit(1)).alias("n_rows")))


SOURCE_UNIT_COUNTS_SQL = f"""
SELECT 'before' AS stage, toxval_units AS unit, count(*) AS n_rows FROM ({_DISTINCT_SQL})
WHERE toxval_units IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'after' AS stage, toxval_units AS unit, count(*) AS n_rows FROM ({_FILTERED_SQL})
WHERE toxval_units IS NOT NULL GROUP BY ALL
"""


def identifier_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure text for every registry number of the exports, or the not-found text."""
    casrn = union_all(spark, data_dir).select("casrn").filter(F.col("casrn").isNotNull()).distinct()
    dictionary = H.structure_dictionary(read_table(spark, data_dir, "identifiers"))
    return H.resolve_structures(casrn, dictionary).select("casrn", "smiles", "found")


IDENTIFIER_RESOLVE_SQL = f"""
WITH c AS (SELECT DISTINCT casrn FROM ({_UNION_SQL}) WHERE casrn IS NOT NULL)
SELECT c.casrn, coalesce(d.smiles, 'SMILES not found') AS smiles, d.lookup_key IS NOT NULL AS found
FROM c LEFT JOIN ({_DICT_SQL}) d ON c.casrn = d.lookup_key
"""


def source_harmonise(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The unified source table from both exports; every stage is written.

    Stages under ``out_dir``: ``union`` (before pruning), ``unit_filtered``
    (before resolution), ``resolved`` (kept rows) and ``unresolved`` (rows
    whose structure lookup failed, kept apart).
    """
    out_dir = out_dir or run_folder(spark, "source_harmonise")
    union_all(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/union")
    union = spark.read.parquet(f"{out_dir}/union")
    filtered = H.drop_excluded_units(H.measurements(union))
    filtered.write.mode("overwrite").parquet(f"{out_dir}/unit_filtered")
    filtered = spark.read.parquet(f"{out_dir}/unit_filtered")
    dictionary = H.structure_dictionary(read_table(spark, data_dir, "identifiers"))
    resolved = freeze(H.resolve_structures(filtered, dictionary))
    failed = F.col("smiles").isin(H.DROPPED_SENTINELS)
    resolved.filter(failed).write.mode("overwrite").parquet(f"{out_dir}/unresolved")
    H.unified_rows(resolved.filter(~failed)).write.mode("overwrite").parquet(f"{out_dir}/resolved")
    return spark.read.parquet(f"{out_dir}/resolved")


SOURCE_HARMONISE_SQL = f"""
SELECT 'CompTox' AS source, smiles, species_common AS exp_animal, exposure_route AS route,
       toxval_numeric AS metric_value, toxval_units AS metric_unit
FROM ({_RESOLVED_SQL}) WHERE smiles NOT IN ('SMILES not found', 'PUGREST.ServerBusy')
"""


def unresolved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per failure text of the structure lookup, with distinct registry numbers."""
    resolved = resolved_rows(spark, data_dir).filter(F.col("smiles").isin(H.FAILURE_TEXTS))
    return resolved.groupBy("smiles").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.countDistinct("casrn").alias("n_casrn"))


UNRESOLVED_ROWS_SQL = f"""
SELECT smiles, count(*) AS n_rows, count(DISTINCT casrn) AS n_casrn FROM ({_RESOLVED_SQL})
WHERE smiles IN ('SMILES not found', 'PUGREST.ServerBusy', 'HTTP Error 503: Service Unavailable')
GROUP BY smiles
"""


def unit_harmonise(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every export value in its metric's base unit; writes the unmatched-unit report."""
    union = union_all(spark, data_dir)
    factors = read_table(spark, data_dir, "unit_factors")
    out_dir = out_dir or run_folder(spark, "unit_harmonise")
    H.unmatched_units(union, factors).write.mode("overwrite").parquet(f"{out_dir}/unmatched_units")
    return H.to_base_units(union, factors).select(
        "dtxsid", "toxval_type", "toxval_numeric", "toxval_units", "base_unit", "base_value")


_TRIM_SQL = r"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"

UNIT_HARMONISE_SQL = f"""
WITH u AS (SELECT *, {_TRIM_SQL.format(c='toxval_units')} AS unit_key FROM ({_UNION_SQL}))
SELECT dtxsid, toxval_type, toxval_numeric, toxval_units, f.base_unit,
       CASE WHEN isnan(toxval_numeric) THEN NULL ELSE toxval_numeric * f.factor END AS base_value
FROM u LEFT JOIN unit_factors f ON u.unit_key = f.unit
"""


def unit_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of the exports that cannot be converted, why, and how often they occur."""
    return H.unmatched_units(union_all(spark, data_dir), read_table(spark, data_dir, "unit_factors"))


UNIT_MISMATCH_REPORT_SQL = f"""
WITH u AS (SELECT {_TRIM_SQL.format(c='toxval_units')} AS unit_key FROM ({_UNION_SQL})),
c AS (SELECT unit_key, count(*) AS n_rows FROM u WHERE unit_key IS NOT NULL GROUP BY unit_key)
SELECT c.unit_key, CASE WHEN f.unit IS NULL THEN 'unknown' ELSE 'no_factor' END AS reason, n_rows::BIGINT AS n_rows
FROM c LEFT JOIN unit_factors f ON c.unit_key = f.unit WHERE f.unit IS NULL OR f.factor IS NULL
"""


def metrics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median LD50, LC50, NOAEL and LOAEL per (substance, species, route)."""
    d = H.measurements(union_all(spark, data_dir))
    norm = d.select("dtxsid",
                    F.upper(trim_space("toxval_type")).alias("metric"),
                    F.lower(trim_space("species_common")).alias("exp_animal"),
                    F.lower(trim_space("exposure_route")).alias("route"),
                    "toxval_numeric").filter(F.col("exp_animal").isNotNull() & F.col("route").isNotNull())
    norm = freeze(norm)
    keys = ["dtxsid", "exp_animal", "route"]
    all_keys = norm.select(*keys).distinct()
    medians = grouped_percentiles(norm.filter(F.col("metric").isin(WIDE_METRICS)),
                                  [*keys, "metric"], "toxval_numeric", [0.5])
    wide = medians.groupBy(*keys).pivot("metric", WIDE_METRICS).agg(F.first("value"))
    return all_keys.join(wide, keys, "left").select(
        *keys, *[F.col(m).cast("double").alias(m.lower()) for m in WIDE_METRICS])


METRICS_WIDE_SQL = f"""
WITH n AS (SELECT dtxsid, upper({_TRIM_SQL.format(c='toxval_type')}) AS metric,
                  lower({_TRIM_SQL.format(c='species_common')}) AS exp_animal,
                  lower({_TRIM_SQL.format(c='exposure_route')}) AS route,
                  CASE WHEN isnan(toxval_numeric) THEN NULL ELSE toxval_numeric END AS v
           FROM ({_DISTINCT_SQL}))
SELECT dtxsid, exp_animal, route,
       quantile_cont(v, 0.5) FILTER (WHERE metric = 'LD50') AS ld50,
       quantile_cont(v, 0.5) FILTER (WHERE metric = 'LC50') AS lc50,
       quantile_cont(v, 0.5) FILTER (WHERE metric = 'NOAEL') AS noael,
       quantile_cont(v, 0.5) FILTER (WHERE metric = 'LOAEL') AS loael
FROM n WHERE exp_animal IS NOT NULL AND route IS NOT NULL GROUP BY ALL
"""


def metrics_wide_base_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median LD50, LC50, NOAEL and LOAEL per (substance, species, route, base unit) after unit conversion.

    Medians of mixed units are not comparable; here every value is first
    expressed in its base unit, rows whose unit has no conversion are left
    out, and each base unit gets its own row.
    """
    d = H.measurements(union_all(spark, data_dir))
    converted = H.to_base_units(d, read_table(spark, data_dir, "unit_factors"))
    norm = converted.select("dtxsid",
                            F.upper(trim_space("toxval_type")).alias("metric"),
                            F.lower(trim_space("species_common")).alias("exp_animal"),
                            F.lower(trim_space("exposure_route")).alias("route"),
                            "base_unit", "base_value") \
        .filter(F.col("exp_animal").isNotNull() & F.col("route").isNotNull() & F.col("base_unit").isNotNull())
    keys = ["dtxsid", "exp_animal", "route", "base_unit"]
    medians = grouped_percentiles(norm.filter(F.col("metric").isin(WIDE_METRICS)),
                                  [*keys, "metric"], "base_value", [0.5])
    wide = medians.groupBy(*keys).pivot("metric", WIDE_METRICS).agg(F.first("value"))
    return norm.select(*keys).distinct().join(wide, keys, "left").select(
        *keys, *[F.col(m).cast("double").alias(m.lower()) for m in WIDE_METRICS])


METRICS_WIDE_BASE_UNITS_SQL = f"""
WITH d AS ({_DISTINCT_SQL}),
c AS (SELECT d.*, f.base_unit, CASE WHEN isnan(toxval_numeric) THEN NULL ELSE toxval_numeric * f.factor END AS v
      FROM d LEFT JOIN unit_factors f ON {_TRIM_SQL.format(c='d.toxval_units')} = f.unit),
n AS (SELECT dtxsid, upper({_TRIM_SQL.format(c='toxval_type')}) AS metric,
             lower({_TRIM_SQL.format(c='species_common')}) AS exp_animal,
             lower({_TRIM_SQL.format(c='exposure_route')}) AS route, base_unit, v FROM c)
SELECT dtxsid, exp_animal, route, base_unit,
       quantile_cont(v, 0.5) FILTER (WHERE metric = 'LD50') AS ld50,
       quantile_cont(v, 0.5) FILTER (WHERE metric = 'LC50') AS lc50,
       quantile_cont(v, 0.5) FILTER (WHERE metric = 'NOAEL') AS noael,
       quantile_cont(v, 0.5) FILTER (WHERE metric = 'LOAEL') AS loael
FROM n WHERE exp_animal IS NOT NULL AND route IS NOT NULL AND base_unit IS NOT NULL GROUP BY ALL
"""


def structures_of_compounds(responses: DataFrame) -> DataFrame:
    """One structure text per compound id from lookup responses (smallest text when several resolve to it)."""
    from toxlake.plans.ingest import resolve_lookups
    return (resolve_lookups(responses).filter(F.col("cid").isNotNull())
            .groupBy("cid").agg(F.min("query").alias("smiles")))


def measure_sources_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export measurements and parsed response texts stacked into one table.

    Export rows come from the unit-filtered, structure-resolved measurements
    (resolution failures left out); response rows are the parsed metric texts
    of each compound's latest good full response, given a structure through
    the lookup responses.  Columns: source, smiles, cid, exp_animal, route,
    metric, qualifier, metric_value, metric_unit.
    """
    from toxlake.plans.ingest import parsed_measures
    names = ["smiles", "cid", "exp_animal", "route", "metric", "qualifier", "metric_value", "metric_unit"]
    exports = resolved_rows(spark, data_dir).filter(~F.col("smiles").isin(H.DROPPED_SENTINELS)).select(
        "smiles", "species_common", "exposure_route", F.upper(trim_space("toxval_type")).alias("metric"),
        "qualifier", "toxval_numeric", "toxval_units")
    responses = read_table(spark, data_dir, "responses")
    parsed = parsed_measures(responses).filter(F.col("ok")).join(
        structures_of_compounds(responses), "cid", "left")
    return union_to_schema(
        [(exports, {"species_common": "exp_animal", "exposure_route": "route",
                    "toxval_numeric": "metric_value", "toxval_units": "metric_unit"}, H.SOURCE_TAG),
         (parsed.select("smiles", "cid", F.col("species").alias("exp_animal"), "route", "metric", "qualifier",
                        F.col("value").alias("metric_value"), F.col("unit").alias("metric_unit")),
          {}, "PubChem")],
        names, types={"cid": T.LongType(), "metric_value": T.DoubleType()})


def harmonised_structures_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which structures of the unified source table have a usable molecule graph.

    One row per structure text of the unified table: its rows there, the
    molecule graph the modelling table links to that structure (smallest
    mol_id when several), the graph's molecular weight and whether the graph
    passes validation.  Structures without a graph get nulls.
    """
    from toxlake.operators import graph
    unified = H.unified_rows(resolved_rows(spark, data_dir).filter(~F.col("smiles").isin(H.DROPPED_SENTINELS)))
    per_structure = unified.groupBy("smiles").agg(F.count(F.lit(1)).alias("n_rows"))
    links = (read_table(spark, data_dir, "tox_features")
             .filter(F.col("smiles").isNotNull() & F.col("mol_id").isNotNull())
             .groupBy("smiles").agg(F.min("mol_id").alias("mol_id")))
    atoms, bonds, elements = (read_table(spark, data_dir, t) for t in ("atoms", "bonds", "elements"))
    weights = graph.molecular_weight(atoms, elements).select("mol_id", "mol_wt")
    checks = graph.validate(atoms, bonds, elements).select("mol_id", F.col("valid").alias("valid_graph"))
    return (per_structure.join(links, "smiles", "left")
            .join(weights, "mol_id", "left").join(checks, "mol_id", "left")
            .select("smiles", F.col("n_rows").cast("bigint"), "mol_id", "mol_wt", "valid_graph"))


HARMONISED_STRUCTURES_WEIGHT_SQL = f"""
WITH u AS ({SOURCE_HARMONISE_SQL}),
s AS (SELECT smiles, count(*) AS n_rows FROM u GROUP BY smiles),
l AS (SELECT smiles, min(mol_id) AS mol_id FROM tox_features
      WHERE smiles IS NOT NULL AND mol_id IS NOT NULL GROUP BY smiles),
w AS ({_molecular_weight_sql()}),
g AS (SELECT mol_id, valid FROM ({_graph_validate_sql()}))
SELECT s.smiles, s.n_rows::BIGINT AS n_rows, l.mol_id, w.mol_wt, g.valid AS valid_graph
FROM s LEFT JOIN l USING (smiles) LEFT JOIN w ON w.mol_id = l.mol_id LEFT JOIN g ON g.mol_id = l.mol_id
"""


TARGET_UNIT = "mg/kg"


def unit_converted_modelling_target(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The modelling target in mg/kg for every record, and where it comes from; writes the modelling table with it.

    A stored LD50 in another unit gives way to the median of the unified source
    values for the same structure, animal and route; without one it is converted
    by its unit's factor.
    """
    factors = read_table(spark, data_dir, "unit_factors")
    values = H.to_base_units(resolved_rows(spark, data_dir).filter(~F.col("smiles").isin(H.DROPPED_SENTINELS)), factors)
    normal = lambda c: F.lower(trim_space(c))
    keys = ["smiles", "_animal", "_route"]
    values = values.filter((F.upper(trim_space("toxval_type")) == "LD50") & (F.col("base_unit") == TARGET_UNIT) & F.col("base_value").isNotNull()) \
        .select("smiles", normal("species_common").alias("_animal"), normal("exposure_route").alias("_route"), "base_value").dropna()
    medians = grouped_percentiles(values, keys, "base_value", [0.5]).select(*keys, F.col("value").alias("source_ld50"), F.col("n").alias("n_source"))

    records = read_table(spark, data_dir, "tox_features")
    unit = trim_space("ld50_unit")
    to_target = factors.filter(F.col("base_unit") == TARGET_UNIT).select(F.col("unit").alias("_unit"), F.col("factor").alias("_factor"))
    joined = (records.withColumns({"_animal": normal("exp_animal"), "_route": normal("route"), "_unit": unit})
              .join(medians, keys, "left").join(to_target, "_unit", "left"))
    agrees = F.col("_unit").isNull() | (F.col("_unit") == TARGET_UNIT)
    stored = nan_to_null("ld50")
    target = F.when(agrees, stored).otherwise(F.coalesce("source_ld50", stored * F.col("_factor")))
    origin = (F.when(F.col("target_ld50").isNull(), "none").when(agrees, "stored")
              .when(F.col("source_ld50").isNotNull(), "source").otherwise("converted"))
    result = joined.withColumn("target_ld50", target).withColumns({
        "origin": origin, "n_source": F.coalesce("n_source", F.lit(0)).cast("bigint")}).drop("_animal", "_route", "_unit", "_factor")
    out_dir = out_dir or run_folder(spark, "unit_converted_modelling_target")
    result.write.mode("overwrite").parquet(f"{out_dir}/modelling_table")
    return spark.read.parquet(f"{out_dir}/modelling_table").select(
        "row_id", "ld50", "ld50_unit", "source_ld50", "n_source", "target_ld50", "origin")


UNIT_CONVERTED_MODELLING_TARGET_SQL = f"""
WITH s AS (SELECT smiles, lower({_TRIM_SQL.format(c='species_common')}) AS animal, lower({_TRIM_SQL.format(c='exposure_route')}) AS route,
                  toxval_numeric * f.factor AS v
           FROM ({_RESOLVED_SQL}) r JOIN unit_factors f ON {_TRIM_SQL.format(c='r.toxval_units')} = f.unit
           WHERE smiles NOT IN ('SMILES not found', 'PUGREST.ServerBusy') AND upper({_TRIM_SQL.format(c='toxval_type')}) = 'LD50'
             AND f.base_unit = 'mg/kg' AND NOT isnan(toxval_numeric) AND f.factor IS NOT NULL),
m AS (SELECT smiles, animal, route, quantile_cont(v, 0.5) AS source_ld50, count(v) AS n FROM s WHERE v IS NOT NULL GROUP BY ALL),
t AS (SELECT x.*, {_TRIM_SQL.format(c='ld50_unit')} AS u, CASE WHEN isnan(ld50) THEN NULL ELSE ld50 END AS v FROM tox_features x),
j AS (SELECT t.row_id, t.ld50, t.ld50_unit, m.source_ld50, coalesce(m.n, 0)::BIGINT AS n_source, t.u IS NULL OR t.u = 'mg/kg' AS agrees, t.v,
             t.v * f.factor AS converted
      FROM t LEFT JOIN m ON t.smiles = m.smiles AND lower({_TRIM_SQL.format(c='t.exp_animal')}) = m.animal AND lower({_TRIM_SQL.format(c='t.route')}) = m.route
      LEFT JOIN (SELECT * FROM unit_factors WHERE base_unit = 'mg/kg') f ON t.u = f.unit),
k AS (SELECT *, CASE WHEN agrees THEN v ELSE coalesce(source_ld50, converted) END AS target_ld50 FROM j)
SELECT row_id, ld50, ld50_unit, source_ld50, n_source, target_ld50,
       CASE WHEN target_ld50 IS NULL THEN 'none' WHEN agrees THEN 'stored' WHEN source_ld50 IS NOT NULL THEN 'source' ELSE 'converted' END AS origin
FROM k
"""


# --------------------------------------------------------------------------
# what sources hold, and the dataset built from them

def source_usefulness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, substances and measurements of each source, and how many measurements no other source has.

    A measurement is a substance, metric, animal and route; values don't
    matter.  To tell whether it has one owner, its first and last source by name are enough.
    """
    measurement = ["dtxsid", "metric", "animal", "route"]
    rows = union_all(spark, data_dir).select(
        "source", "dtxsid", F.upper(trim_space("toxval_type")).alias("metric"), F.lower(trim_space("species_common")).alias("animal"),
        F.lower(trim_space("exposure_route")).alias("route"))
    held = freeze(rows.groupBy("source", *measurement).agg(F.count("*").alias("n_rows")))
    owners = held.groupBy(*measurement).agg(F.min("source").alias("source"), F.max("source").alias("last"))
    alone = owners.where(F.col("source") == F.col("last")).groupBy("source").agg(F.count("*").alias("n_exclusive"))
    substances = held.select("source", "dtxsid").distinct().groupBy("source").agg(F.count("*").alias("n_substances"))
    totals = held.groupBy("source").agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_measurements"))
    exclusive = F.coalesce("n_exclusive", F.lit(0)).cast("bigint")
    return totals.join(substances, "source").join(alone, "source", "left").select(
        "source", "n_rows", "n_substances", "n_measurements", exclusive.alias("n_exclusive"), (exclusive / F.col("n_measurements")).alias("exclusive_share"))


SOURCE_USEFULNESS_REPORT_SQL = f"""
WITH r AS (SELECT source, dtxsid, upper({_TRIM_SQL.format(c='toxval_type')}) AS metric,
                  lower({_TRIM_SQL.format(c='species_common')}) AS animal,
                  lower({_TRIM_SQL.format(c='exposure_route')}) AS route FROM ({_UNION_SQL})),
m AS (SELECT dtxsid, metric, animal, route, min(source) AS owner FROM r GROUP BY ALL HAVING count(DISTINCT source) = 1),
d AS (SELECT source, count(*) AS n FROM (SELECT DISTINCT * FROM r) GROUP BY source),
x AS (SELECT owner, count(*) AS n FROM m GROUP BY owner)
SELECT r.source, count(*) AS n_rows, count(DISTINCT dtxsid) AS n_substances, any_value(d.n) AS n_measurements,
       coalesce(any_value(x.n), 0) AS n_exclusive, coalesce(any_value(x.n), 0) / any_value(d.n) AS exclusive_share
FROM r JOIN d USING (source) LEFT JOIN x ON x.owner = r.source GROUP BY r.source
"""

def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values of every two sources agree where both have the same measurement.

    A measurement is a substance, metric, animal, route and base unit; a
    source's value is the median of its own.  ``median_ratio`` shows whether one
    source is higher throughout, ``median_factor`` how far they are apart either way.
    """
    stored = ["dtxsid", "source", "toxval_type", "toxval_numeric", "toxval_units", "species_common", "exposure_route"]
    converted = H.to_base_units(union_all(spark, data_dir).select(*stored).distinct(), read_table(spark, data_dir, "unit_factors"))
    measurement = ["dtxsid", "metric", "animal", "route", "base_unit"]
    values = converted.where((F.col("base_value") > 0) & (F.col("base_value") < float("inf"))).select(
        "dtxsid", F.upper(trim_space("toxval_type")).alias("metric"), F.lower(trim_space("species_common")).alias("animal"),
        F.lower(trim_space("exposure_route")).alias("route"), "base_unit", "source", "base_value")
    held = freeze(grouped_percentiles(values, [*measurement, "source"], "base_value", [0.5]).select(*measurement, "source", "value"))
    same = F.col("x.source") < F.col("y.source")
    for name in measurement:
        same &= F.col(f"x.{name}").eqNullSafe(F.col(f"y.{name}"))
    ratio = F.col("x.value") / F.col("y.value")
    factor = F.greatest("x.value", "y.value") / F.least("x.value", "y.value")
    compared = held.alias("x").join(held.alias("y"), same).select(
        F.col("x.source").alias("source_1"), F.col("y.source").alias("source_2"),
        F.explode(F.create_map(F.lit("ratio"), ratio, F.lit("factor"), factor)).alias("measure", "value"))
    medians = grouped_percentiles(compared, ["source_1", "source_2", "measure"], "value", [0.5])
    of = lambda name: F.max(F.when(F.col("measure") == name, F.col("value"))).alias(f"median_{name}")
    return medians.groupBy("source_1", "source_2").agg(F.max("n").alias("n_shared"), of("ratio"), of("factor"))


SOURCE_AGREEMENT_SQL = f"""
WITH r AS (SELECT DISTINCT dtxsid, source, toxval_type, toxval_numeric, toxval_units, species_common, exposure_route FROM ({_UNION_SQL})),
v AS (SELECT dtxsid, upper({_TRIM_SQL.format(c='toxval_type')}) AS metric, lower({_TRIM_SQL.format(c='species_common')}) AS animal,
             lower({_TRIM_SQL.format(c='exposure_route')}) AS route, base_unit, source, toxval_numeric * factor AS v
      FROM r JOIN unit_factors f ON {_TRIM_SQL.format(c='toxval_units')} = f.unit),
m AS (SELECT dtxsid, metric, animal, route, base_unit, source, median(v) AS v FROM v WHERE isfinite(v) AND v > 0 GROUP BY ALL)
SELECT x.source AS source_1, y.source AS source_2, count(*) AS n_shared, median(x.v / y.v) AS median_ratio,
       median(greatest(x.v, y.v) / least(x.v, y.v)) AS median_factor
FROM m x JOIN m y ON x.source < y.source AND x.dtxsid = y.dtxsid AND x.metric = y.metric AND x.animal IS NOT DISTINCT FROM y.animal
                 AND x.route IS NOT DISTINCT FROM y.route AND x.base_unit IS NOT DISTINCT FROM y.base_unit
GROUP BY ALL
"""

#: The unit in which each metric of the final dataset is given.
DATASET_UNITS = {"LD50": "mg/kg", "LC50": "mg/m3", "NOAEL": "mg/kg-day"}


def structure_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``smiles, features``: the descriptors of each structure's first complete record in the modelling table."""
    table = read_table(spark, data_dir, "tox_features").where("smiles IS NOT NULL")
    complete = table.where(descriptors_complete(table, DESCRIPTOR_COLUMNS))
    first = complete.groupBy("smiles").agg(F.min("row_id").alias("row_id"))
    return complete.join(first.select("row_id"), "row_id", "left_semi").select(
        "smiles", F.array(*[F.col(c).cast("double") for c in DESCRIPTOR_COLUMNS]).alias("features"))


def modelling_table_from_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The final dataset: per structure, animal and route the median LD50, LC50 and NOAEL, each in one unit, with descriptors.

    Export rows are pruned, resolved to structures and converted; values in
    another unit than the metric's don't count.  ``features`` is null for structures without a
    complete record in the modelling table.  The dataset is written as a table.
    """
    resolved = resolved_rows(spark, data_dir).where(~F.col("smiles").isin(H.FAILURE_TEXTS))
    converted = H.to_base_units(resolved, read_table(spark, data_dir, "unit_factors")).select(
        "smiles", F.lower(trim_space("species_common")).alias("exp_animal"), F.lower(trim_space("exposure_route")).alias("route"),
        F.upper(trim_space("toxval_type")).alias("metric"), "base_unit", "base_value")
    right_unit = F.lit(False)
    for metric, unit in DATASET_UNITS.items():
        right_unit |= (F.col("metric") == metric) & (F.col("base_unit") == unit)
    counted = converted.where(right_unit).dropna(subset=["exp_animal", "route", "base_value"])
    keys = ["smiles", "exp_animal", "route"]
    medians = grouped_percentiles(counted, [*keys, "metric"], "base_value", [0.5])
    metric = lambda name: F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name.lower())
    wide = medians.groupBy(*keys).agg(*map(metric, DATASET_UNITS), F.sum("n").alias("n_values"))
    out_dir = out_dir or run_folder(spark, "modelling_table_from_sources")
    (wide.join(structure_descriptors(spark, data_dir), "smiles", "left").select(*keys, *[m.lower() for m in DATASET_UNITS], "n_values", "features")
     .write.mode("overwrite").parquet(f"{out_dir}/dataset"))
    return spark.read.parquet(f"{out_dir}/dataset")


_DESCRIPTORS_SQL = ", ".join(f"{c}::DOUBLE" for c in DESCRIPTOR_COLUMNS)
MODELLING_TABLE_FROM_SOURCES_SQL = f"""
WITH c AS (SELECT smiles, lower({_TRIM_SQL.format(c='species_common')}) AS exp_animal, lower({_TRIM_SQL.format(c='exposure_route')}) AS route,
                  upper({_TRIM_SQL.format(c='toxval_type')}) AS metric, f.base_unit,
                  CASE WHEN isnan(toxval_numeric) THEN NULL ELSE toxval_numeric * f.factor END AS v
           FROM ({_RESOLVED_SQL}) r JOIN unit_factors f ON {_TRIM_SQL.format(c='r.toxval_units')} = f.unit
           WHERE smiles NOT IN ('SMILES not found', 'PUGREST.ServerBusy', 'HTTP Error 503: Service Unavailable')),
k AS (SELECT * FROM c WHERE v IS NOT NULL AND exp_animal IS NOT NULL AND route IS NOT NULL
      AND (metric, base_unit) IN (('LD50', 'mg/kg'), ('LC50', 'mg/m3'), ('NOAEL', 'mg/kg-day'))),
d AS (SELECT smiles, row_id, [{_DESCRIPTORS_SQL}] AS features FROM tox_features),
e AS (SELECT smiles, arg_min(features, row_id) AS features FROM d
      WHERE len(list_filter(features, lambda x: x IS NULL OR isnan(x))) = 0 GROUP BY smiles)
SELECT k.smiles, exp_animal, route, quantile_cont(v, 0.5) FILTER (WHERE metric = 'LD50') AS ld50,
       quantile_cont(v, 0.5) FILTER (WHERE metric = 'LC50') AS lc50, quantile_cont(v, 0.5) FILTER (WHERE metric = 'NOAEL') AS noael,
       count(*) AS n_values, any_value(e.features) AS features
FROM k LEFT JOIN e ON e.smiles = k.smiles GROUP BY k.smiles, exp_animal, route
"""
