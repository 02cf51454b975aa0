"""Jobs over the modelling table ``tox_features``: dedup, target filters,
outlier fences, column pruning reports, type narrowing, profiles and the two
row preparations used before model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from toxlake.functions.nulls import is_present, nan_to_null, not_equal_keep_null
from toxlake.operators import clean, profile
from toxlake.operators.encode import indicator_columns
from toxlake.operators.reshape import columns_of_type
from toxlake.plans.sqltext import lit, present_sql, q, values_list
from toxlake.plans.reuse import reuse
from toxlake.session import freeze, run_folder
from toxlake.sources.schemas import DESCRIPTOR_COLUMNS, TOX_FEATURES
from toxlake.sources.tables import read_table

DEDUP_KEY = ["smiles", "exp_animal", "route"]
LD50_LOW, LD50_HIGH = 1.0, 15000.0
FENCE_WIDTH = 1.5
NEAR_CONSTANT_ALL = 0.996
NEAR_CONSTANT_FEATURES = 0.995

_TYPES = {f.name: f.dataType for f in TOX_FEATURES.fields}
_FLOATS = {n for n, t in _TYPES.items() if isinstance(t, T.DoubleType)}
_NUMERIC = [n for n, t in _TYPES.items()
            if isinstance(t, (T.DoubleType, T.IntegerType, T.LongType))]
_STRINGS = [n for n, t in _TYPES.items() if isinstance(t, T.StringType)]
PROFILE_COLUMNS = [n for n in _TYPES if n not in ("row_id", "morgan_on")]
CONSTANT_COLUMNS = [n for n in _TYPES if n != "morgan_on"]
DESCRIBE_COLUMNS = [n for n in _NUMERIC if n not in ("row_id", "mol_id")]
DICTIONARY_COLUMNS = [n for n in _STRINGS if n not in ("smiles", "maccs")]
FREQUENCY_COLUMNS = ["exp_animal", "route", "source"]
VARIANT2_CANDIDATES = ["exp_animal", "route", "ld50"] + DESCRIPTOR_COLUMNS


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tox_features")


# --------------------------------------------------------------------------
# keyed dedup, target filters, fences

def keyed_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First record per (smiles, exp_animal, route) by row_id, with the key's row count."""
    return clean.first_row_ids(features(spark, data_dir), DEDUP_KEY)


KEYED_DEDUP_FIRST_SQL = """
SELECT min(row_id) AS row_id, count(*) AS n_rows
FROM tox_features GROUP BY smiles, exp_animal, route
"""


def target_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose LD50 lies strictly between 1 and 15,000 mg/kg."""
    df = features(spark, data_dir).select("row_id", "ld50")
    return clean.strict_range(df, "ld50", LD50_LOW, LD50_HIGH)


TARGET_RANGE_FILTER_SQL = """
SELECT row_id, ld50 FROM tox_features
WHERE ld50 > 1 AND ld50 < 15000 AND NOT isnan(ld50)
"""


def _fenced(df: DataFrame, bounds: dict) -> DataFrame:
    kept = clean.within_fence(df, "ld50", bounds)
    return kept.filter(not_equal_keep_null("ld50", 0.0))


def outlier_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inside the inter-decile fence of LD50 (exact deciles), zero targets dropped."""
    df = features(spark, data_dir).select("row_id", "ld50")
    bounds = clean.fence_bounds(df, "ld50", FENCE_WIDTH)
    return _fenced(df, bounds).select(
        "row_id", "ld50", F.lit(bounds["lo"]).cast("double").alias("lo"),
        F.lit(bounds["hi"]).cast("double").alias("hi"))


OUTLIER_FENCE_SQL = """
WITH v AS (SELECT row_id, ld50 FROM tox_features WHERE ld50 IS NOT NULL AND NOT isnan(ld50)),
q AS (SELECT quantile_cont(ld50, 0.1) AS q10, quantile_cont(ld50, 0.9) AS q90 FROM v),
b AS (SELECT q10 - 1.5 * (q90 - q10) AS lo, q90 + 1.5 * (q90 - q10) AS hi FROM q)
SELECT row_id, ld50, lo, hi FROM v, b WHERE ld50 BETWEEN lo AND hi AND ld50 <> 0
"""


def outlier_fence_approx(spark: SparkSession, data_dir: str,
                         accuracy: int = 10000) -> DataFrame:
    """Inter-decile fence from approximate deciles (rank error ≤ n/accuracy) and rows kept."""
    df = features(spark, data_dir).select("row_id", "ld50")
    b = clean.fence_bounds(df, "ld50", FENCE_WIDTH, approx_accuracy=accuracy)
    kept = _fenced(df, b).agg(F.count(F.lit(1)).alias("n_kept"))
    return kept.select(*[F.lit(b[k]).cast("double").alias(n) for k, n in
                         [("q_lo", "q10"), ("q_hi", "q90"), ("lo", "lo"), ("hi", "hi")]],
                       F.col("n_kept").cast("bigint"))


# --------------------------------------------------------------------------
# column reports

def near_constant_columns(spark: SparkSession, data_dir: str,
                          threshold: float = NEAR_CONSTANT_ALL) -> DataFrame:
    """Columns whose most frequent present value covers ≥ threshold of present values."""
    return clean.near_constant_report(features(spark, data_dir), PROFILE_COLUMNS, threshold)


def _share_sql(col: str, source: str) -> str:
    pres = present_sql(col, col in _FLOATS)
    return (f"SELECT {lit(col)} AS column_name, "
            f"(SELECT count(*) FROM {source} WHERE {pres}) AS n, "
            f"(SELECT max(c) FROM (SELECT count(*) AS c FROM {source} WHERE {pres} GROUP BY {q(col)})) AS top")


NEAR_CONSTANT_COLUMNS_SQL = (
    "WITH s AS (" + " UNION ALL ".join(_share_sql(c, "tox_features") for c in PROFILE_COLUMNS) + ")\n"
    "SELECT column_name, n::BIGINT AS n_present, CASE WHEN n > 0 THEN top / n END AS top_share,\n"
    "coalesce(CASE WHEN n > 0 THEN top / n END >= 0.996, false) AS dropped FROM s")


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns holding exactly one distinct value apart from missing ones."""
    return clean.constant_report(features(spark, data_dir), CONSTANT_COLUMNS)


CONSTANT_COLUMNS_SQL = (
    "WITH s AS (" + " UNION ALL ".join(
        f"SELECT {lit(c)} AS column_name, count(DISTINCT {q(c)}) FILTER (WHERE {present_sql(c, c in _FLOATS)}) AS n "
        f"FROM tox_features" for c in CONSTANT_COLUMNS) + ")\n"
    "SELECT column_name, n::BIGINT AS n_distinct, n = 1 AS constant FROM s")


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in double columns) per column and their share."""
    return clean.missing_report(features(spark, data_dir))


MISSING_COUNTS_SQL = (
    "WITH s AS (" + " UNION ALL ".join(
        f"SELECT {lit(c)} AS column_name, count(*) FILTER (WHERE NOT {present_sql(c, c in _FLOATS)}) AS m, "
        f"count(*) AS n FROM tox_features" for c in _TYPES) + ")\n"
    "SELECT column_name, m::BIGINT AS n_missing, m / n AS share FROM s")


def numeric_narrowing(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Smallest numeric type per column; writes the table cast to those types."""
    df = features(spark, data_dir)
    plan = clean.narrowing_plan(df)
    chosen = {r["column_name"]: r["to_type"] for r in plan.collect()}
    out_dir = out_dir or run_folder(spark, "numeric_narrowing")
    clean.apply_narrowing(df, chosen).write.mode("overwrite").parquet(f"{out_dir}/tox_features_narrow")
    return plan


def _narrow_sql_row(c: str) -> str:
    t = _TYPES[c]
    if isinstance(t, T.DoubleType):
        return (f"SELECT {lit(c)} AS column_name, 'double' AS from_type, "
                f"CASE WHEN coalesce(max(abs({q(c)} - {q(c)}::FLOAT::DOUBLE)) FILTER (WHERE NOT isnan({q(c)})), 0) <= 0.0005 "
                f"THEN 'float' ELSE 'double' END AS to_type FROM tox_features")
    from_type = "bigint" if isinstance(t, T.LongType) else "int"
    lo, hi = f"min({q(c)})", f"max({q(c)})"
    return (f"SELECT {lit(c)} AS column_name, {lit(from_type)} AS from_type, CASE "
            f"WHEN {lo} IS NULL THEN 'tinyint' "
            f"WHEN {lo} >= -128 AND {hi} <= 127 THEN 'tinyint' "
            f"WHEN {lo} >= -32768 AND {hi} <= 32767 THEN 'smallint' "
            f"WHEN {lo} >= -2147483648 AND {hi} <= 2147483647 THEN 'int' ELSE 'bigint' END AS to_type "
            f"FROM tox_features")


NUMERIC_NARROWING_SQL = " UNION ALL ".join(_narrow_sql_row(c) for c in _NUMERIC)


def column_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per column before and after type narrowing (text: UTF-8 bytes of values)."""
    df = features(spark, data_dir)
    cols = [c for c in df.columns if c != "morgan_on"]
    n_rows = df.count()
    plan = {r["column_name"]: (r["from_type"], r["to_type"])
            for r in clean.narrowing_plan(df).collect()}
    text = clean.string_bytes(df, [c for c in cols if c in _STRINGS])
    numeric = [(c, n_rows * clean.TYPE_WIDTH[plan[c][0]], n_rows * clean.TYPE_WIDTH[plan[c][1]])
               for c in cols if c in plan]
    num_df = spark.createDataFrame(numeric, "column_name string, bytes_before bigint, bytes_after bigint")
    text_df = text.select("column_name", F.col("bytes").alias("bytes_before"),
                          F.col("bytes").alias("bytes_after"))
    return num_df.unionByName(text_df).select(
        "column_name", F.lit(n_rows).cast("bigint").alias("n_rows"), "bytes_before", "bytes_after")


def _footprint_sql_row(c: str) -> str:
    t = _TYPES[c]
    if isinstance(t, T.StringType):
        return (f"SELECT {lit(c)} AS column_name, count(*) AS n_rows, coalesce(sum(octet_length({q(c)}::BLOB)), 0) AS b, "
                f"coalesce(sum(octet_length({q(c)}::BLOB)), 0) AS a FROM tox_features")
    width = 8 if isinstance(t, (T.DoubleType, T.LongType)) else 4
    narrow = _narrow_sql_row(c)
    after = ("CASE to_type WHEN 'double' THEN 8 WHEN 'bigint' THEN 8 WHEN 'int' THEN 4 "
             "WHEN 'float' THEN 4 WHEN 'smallint' THEN 2 ELSE 1 END")
    return (f"SELECT {lit(c)} AS column_name, (SELECT count(*) FROM tox_features) AS n_rows, "
            f"(SELECT count(*) FROM tox_features) * {width} AS b, "
            f"(SELECT count(*) FROM tox_features) * (SELECT {after} FROM ({narrow})) AS a")


COLUMN_FOOTPRINT_SQL = (
    "SELECT column_name, n_rows::BIGINT AS n_rows, b::BIGINT AS bytes_before, a::BIGINT AS bytes_after FROM ("
    + " UNION ALL ".join(_footprint_sql_row(c) for c in _TYPES if c != "morgan_on") + ")")


# --------------------------------------------------------------------------
# profiles

def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every numeric column."""
    df = features(spark, data_dir)
    numeric = columns_of_type(df, (T.IntegerType, T.LongType, T.DoubleType), exclude=("row_id", "mol_id"))
    return profile.describe_numeric(df, numeric)


DESCRIBE_NUMERIC_SQL = (
    "WITH long AS (" + " UNION ALL ".join(
        f"SELECT {lit(c)} AS column_name, {q(c)}::DOUBLE AS v FROM tox_features WHERE {present_sql(c, c in _FLOATS)}"
        for c in DESCRIBE_COLUMNS) + "),\n"
    "s AS (SELECT column_name, count(v) AS cnt, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn, "
    "quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS mx "
    "FROM long GROUP BY column_name)\n"
    f"SELECT c.column_name, coalesce(cnt, 0)::BIGINT AS count, mean, CASE WHEN cnt >= 2 THEN std END AS std, "
    f"mn AS min, p25, p50, p75, mx AS max FROM {values_list(DESCRIBE_COLUMNS)} c LEFT JOIN s USING (column_name)")


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer code per distinct value of each text column, in binary order, with row counts."""
    return profile.dictionary_codes(features(spark, data_dir), DICTIONARY_COLUMNS)


CATEGORY_DICTIONARY_SQL = (
    "WITH long AS (" + " UNION ALL ".join(
        f"SELECT {lit(c)} AS column_name, {q(c)} AS value FROM tox_features" for c in DICTIONARY_COLUMNS) + "),\n"
    "c AS (SELECT column_name, value, count(*) AS n_rows FROM long WHERE value IS NOT NULL GROUP BY ALL)\n"
    "SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code, "
    "n_rows FROM c")


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of each animal, route and source value."""
    return profile.value_frequencies(features(spark, data_dir), FREQUENCY_COLUMNS)


VALUE_FREQUENCIES_SQL = (
    "WITH long AS (" + " UNION ALL ".join(
        f"SELECT {lit(c)} AS column_name, {q(c)} AS value FROM tox_features WHERE {q(c)} IS NOT NULL"
        for c in FREQUENCY_COLUMNS) + "),\n"
    "c AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY ALL)\n"
    "SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share FROM c")


def target_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of ln(LD50) between its minimum and maximum."""
    df = features(spark, data_dir)
    ld50 = nan_to_null("ld50")
    y = df.select(F.when(ld50 > 0, F.ln(ld50)).alias("y"))
    return profile.equal_width_histogram(y, "y", bins)


TARGET_HISTOGRAM_SQL = """
WITH v AS (SELECT ln(ld50) AS y FROM tox_features WHERE ld50 > 0 AND NOT isnan(ld50)),
b AS (SELECT min(y) AS lo, max(y) AS hi, (max(y) - min(y)) / 10 AS w FROM v),
bins AS (SELECT range::INT AS bin FROM range(10)),
c AS (SELECT CASE WHEN w = 0 THEN 0 ELSE least(floor((y - lo) / w), 9)::INT END AS bin, count(*) AS n
      FROM v, b GROUP BY 1)
SELECT bins.bin, lo + bins.bin * w AS lo, lo + (bins.bin + 1) * w AS hi, coalesce(n, 0)::BIGINT AS n
FROM bins CROSS JOIN b LEFT JOIN c USING (bin)
"""


# --------------------------------------------------------------------------
# CSV delivery

NA_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"]
CSV_COLUMNS = [("row_id", "bigint"), ("source", "string"), ("smiles", "string"),
               ("exp_animal", "string"), ("route", "string"), ("ld50", "double"), ("mol_wt", "double")]
CSV_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n, _ in CSV_COLUMNS])


def read_delivered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivered modelling CSV: header, quoted fields, missing-value tokens to null.

    The file is read with a declared all-text schema (never inferred); every
    missing-value token becomes null and the columns then take their declared
    types.  A numeric text that does not parse becomes null.
    """
    raw = (spark.read.schema(CSV_TEXT_SCHEMA)
           .options(header="true", quote='"', escape='"', multiLine="true", mode="FAILFAST")
           .csv(path))
    out = []
    for name, kind in CSV_COLUMNS:
        c = F.when(F.col(name).isin(NA_TOKENS), F.lit(None)).otherwise(F.col(name))
        out.append((c if kind == "string" else nan_to_null(c.try_cast(kind)) if kind == "double"
                    else c.try_cast(kind)).alias(name))
    return raw.select(*out)


# --------------------------------------------------------------------------
# row preparations before modelling

def descriptors_complete(df: DataFrame, columns: list[str]) -> F.Column:
    """Whether a row has a value (not null, not NaN) in all ``columns``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_present(F.col(c), _TYPES.get(c))
    return cond


def prepare_variant1(df: DataFrame) -> DataFrame:
    """First row per key, 1 < LD50 < 15,000, complete descriptors; adds ``y = ln(ld50)``."""
    first = clean.first_per_key(df, DEDUP_KEY)
    ranged = clean.strict_range(first, "ld50", LD50_LOW, LD50_HIGH)
    complete = ranged.filter(descriptors_complete(ranged, DESCRIPTOR_COLUMNS))
    return complete.withColumn("y", F.ln("ld50"))


def modelling_prep_variant1(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Rows of preparation variant 1 (first row per key, LD50 in range, complete descriptors).

    Writes them with animal and route indicator columns.
    """
    prepared = prepare_variant1(features(spark, data_dir))
    out_dir = out_dir or run_folder(spark, "modelling_prep_variant1")
    indicators, names = indicator_columns(prepared, ["exp_animal", "route"])
    indicators.write.mode("overwrite").parquet(f"{out_dir}/prepared")
    names.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/indicator_names")
    return spark.read.parquet(f"{out_dir}/prepared").select("row_id", "y")


def _complete_sql(cols: list[str]) -> str:
    return " AND ".join(present_sql(c, c in _FLOATS) for c in cols)


MODELLING_PREP_VARIANT1_SQL = f"""
WITH d AS (SELECT * FROM tox_features WHERE row_id IN
           (SELECT min(row_id) FROM tox_features GROUP BY smiles, exp_animal, route))
SELECT row_id, ln(ld50) AS y FROM d
WHERE ld50 > 1 AND ld50 < 15000 AND NOT isnan(ld50) AND {_complete_sql(DESCRIPTOR_COLUMNS)}
"""


def prepare_variant2(df: DataFrame, threshold: float = NEAR_CONSTANT_ALL) -> tuple[DataFrame, list[str]]:
    """Rows and pruned columns of preparation variant 2.

    First row per key → LD50 present → inter-decile fence on the rows left →
    LD50 ≠ 0 → near-constant pruning of the candidate columns on the rows
    left → complete rows in the kept candidates; adds ``y = ln(ld50)``.
    The rows with a target are materialised once: the fence, the pruning report
    and the final filter all read them.
    """
    first = clean.first_per_key(df, DEDUP_KEY)
    with_target = freeze(first.filter(is_present(F.col("ld50"))))
    bounds = clean.fence_bounds(with_target, "ld50", FENCE_WIDTH)
    fenced = _fenced(with_target, bounds)
    report = clean.near_constant_report(fenced, VARIANT2_CANDIDATES, threshold)
    dropped = sorted(r["column_name"] for r in report.filter("dropped").select("column_name").collect())
    kept = [c for c in VARIANT2_CANDIDATES if c not in dropped]
    complete = fenced.filter(descriptors_complete(fenced, kept))
    return complete.withColumn("y", F.ln("ld50")), dropped


def prepared_variant2(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Variant-2 rows of the data folder, materialised once per application and input."""
    def build():
        prepared, dropped = prepare_variant2(features(spark, data_dir))
        return freeze(prepared), dropped
    return reuse(spark, data_dir, "tox_features", "prepared:variant2", build)


def modelling_prep_variant2(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Rows of preparation variant 2 with the list of pruned columns; writes them."""
    prepared, dropped = prepared_variant2(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "modelling_prep_variant2")
    prepared.drop(*dropped).write.mode("overwrite").parquet(f"{out_dir}/prepared")
    dropped_lit = F.array(*[F.lit(c) for c in dropped]).cast("array<string>")
    return (spark.read.parquet(f"{out_dir}/prepared")
            .select("row_id", "y", dropped_lit.alias("dropped_columns")))


def _variant2_sql() -> str:
    shares = ",\n".join(
        f"(SELECT max(c)::DOUBLE / sum(c) FROM (SELECT count(*) AS c FROM f WHERE {present_sql(c, c in _FLOATS)} "
        f"GROUP BY {q(c)})) AS {q('s_' + c)}" for c in VARIANT2_CANDIDATES)
    flags = [f"coalesce({q('s_' + c)} >= 0.996, false)" for c in VARIANT2_CANDIDATES]
    keep_rows = " AND ".join(f"({flag} OR {present_sql(c, c in _FLOATS)})"
                             for flag, c in zip(flags, VARIANT2_CANDIDATES))
    names = ", ".join(f"CASE WHEN {flag} THEN {lit(c)} END" for flag, c in zip(flags, VARIANT2_CANDIDATES))
    return f"""
WITH d AS (SELECT * FROM tox_features WHERE row_id IN
           (SELECT min(row_id) FROM tox_features GROUP BY smiles, exp_animal, route)),
t AS (SELECT * FROM d WHERE ld50 IS NOT NULL AND NOT isnan(ld50)),
qq AS (SELECT quantile_cont(ld50, 0.1) AS q10, quantile_cont(ld50, 0.9) AS q90 FROM t),
f AS (SELECT t.* FROM t, qq WHERE ld50 BETWEEN q10 - 1.5 * (q90 - q10) AND q90 + 1.5 * (q90 - q10) AND ld50 <> 0),
s AS (SELECT {shares})
SELECT row_id, ln(ld50) AS y,
       list_sort(list_filter([{names}], lambda x: x IS NOT NULL))::VARCHAR[] AS dropped_columns
FROM f, s WHERE {keep_rows}
"""


MODELLING_PREP_VARIANT2_SQL = _variant2_sql()
