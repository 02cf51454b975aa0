"""Jobs that encode the modelling table: indicators, one-hot, scaling,
fingerprint bits, the assembled feature vector, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from toxlake.operators import encode, split
from toxlake.plans.sqltext import lit, q
from toxlake.session import run_folder
from toxlake.sources.schemas import DESCRIPTOR_COLUMNS, METRIC_COLUMNS, TOX_FEATURES
from toxlake.sources.tables import read_table

CATEGORY_COLUMNS = ["exp_animal", "route"]
SPLIT_SEED = 123
FOLD_SEED = 42
_TYPES = {f.name: f.dataType for f in TOX_FEATURES.fields}
SCALED_FEATURES = [n for n, t in _TYPES.items()
                   if isinstance(t, (T.DoubleType, T.IntegerType, T.LongType))
                   and n not in ("row_id", "mol_id") and n not in METRIC_COLUMNS]


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tox_features")


# --------------------------------------------------------------------------
# splits and folds

def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """75/25 train/test split by seeded md5 rank (seed 123)."""
    return split.holdout_split(features(spark, data_dir), "row_id", SPLIT_SEED, 0.25)


_SPLIT_CTE = """
h AS (SELECT row_id, md5(row_id::VARCHAR || ':123') AS h FROM tox_features),
r AS (SELECT row_id, row_number() OVER (ORDER BY h, row_id) - 1 AS pos, count(*) OVER () AS n FROM h),
sp AS (SELECT row_id, CASE WHEN pos < ceil(n / 4.0) THEN 'test' ELSE 'train' END AS split FROM r)
"""

HOLDOUT_SPLIT_SQL = "WITH " + _SPLIT_CTE + "SELECT row_id, split FROM sp"


def holdout_split_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split by hash threshold; no ranking, stable when rows are added."""
    return split.hash_split(features(spark, data_dir), "row_id", SPLIT_SEED, 0.25)


HOLDOUT_SPLIT_HASH_SQL = """
SELECT row_id, CASE WHEN ('0x' || substr(md5(row_id::VARCHAR || ':123'), 1, 8))::BIGINT < 1073741824
                    THEN 'test' ELSE 'train' END AS split
FROM tox_features
"""


def kfold_shuffled(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five shuffled folds of near-equal size (seed 42)."""
    return split.kfold(features(spark, data_dir), k, "row_id", FOLD_SEED)


def _fold_sql(order: str, k: int) -> str:
    return f"""
WITH r AS (SELECT row_id, row_number() OVER (ORDER BY {order}) - 1 AS pos, count(*) OVER () AS n FROM tox_features),
s AS (SELECT row_id, pos, n // {k} AS qq, n % {k} AS big FROM r)
SELECT row_id, (CASE WHEN pos < big * (qq + 1) THEN pos // (qq + 1)
                     ELSE big + (pos - big * (qq + 1)) // greatest(qq, 1) END)::INT AS fold FROM s
"""


KFOLD_SHUFFLED_SQL = _fold_sql("md5(row_id::VARCHAR || ':42'), row_id", 5)


def kfold_contiguous(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k unshuffled folds of consecutive rows in row_id order."""
    return split.kfold(features(spark, data_dir), k, "row_id", None)


KFOLD_CONTIGUOUS_SQL = _fold_sql("row_id", 5)


# --------------------------------------------------------------------------
# categorical encodings

def dummies_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form indicators for every animal and route category (all kept)."""
    df = features(spark, data_dir)
    cats = encode.categories_of(df, CATEGORY_COLUMNS)
    return encode.long_indicators(df, ["row_id"], CATEGORY_COLUMNS, cats)


_CAT_LONG = " UNION ALL ".join(
    f"SELECT row_id, {lit(c)} AS column_name, {q(c)} AS value FROM tox_features" for c in CATEGORY_COLUMNS)

DUMMIES_ALL_SQL = f"""
WITH long AS ({_CAT_LONG}),
cats AS (SELECT DISTINCT column_name, value AS category FROM long WHERE value IS NOT NULL)
SELECT l.row_id, c.column_name || '_' || c.category AS feature,
       CASE WHEN l.value = c.category THEN 1 ELSE 0 END AS v
FROM long l JOIN cats c USING (column_name)
"""


def onehot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot of animal and route fitted on train rows, first category dropped."""
    df = features(spark, data_dir)
    splits = split.holdout_split(df, "row_id", SPLIT_SEED, 0.25)
    rows = df.select("row_id", *CATEGORY_COLUMNS).join(splits, "row_id")
    cats = encode.drop_first_category(
        encode.categories_of(rows.filter(F.col("split") == "train"), CATEGORY_COLUMNS))
    return encode.long_indicators(rows, ["row_id", "split"], CATEGORY_COLUMNS, cats)


ONEHOT_DROP_FIRST_SQL = f"""
WITH {_SPLIT_CTE},
long AS (SELECT l.*, sp.split FROM ({_CAT_LONG}) l JOIN sp USING (row_id)),
cats AS (SELECT DISTINCT column_name, value AS category FROM long WHERE value IS NOT NULL AND split = 'train'),
kept AS (SELECT * FROM cats WHERE (column_name, category) NOT IN
         (SELECT (column_name, min(category)) FROM cats GROUP BY column_name))
SELECT l.row_id, l.split, k.column_name || '_' || k.category AS feature,
       CASE WHEN l.value = k.category THEN 1 ELSE 0 END AS v
FROM long l JOIN kept k USING (column_name)
"""


# --------------------------------------------------------------------------
# scaling

def _scaled(spark: SparkSession, data_dir: str, method: str, out_col: str) -> DataFrame:
    df = features(spark, data_dir)
    splits = split.holdout_split(df, "row_id", SPLIT_SEED, 0.25)
    rows = df.select("row_id", *SCALED_FEATURES)
    train = rows.join(splits.filter(F.col("split") == "train"), "row_id", "left_semi")
    params = encode.fit_ranges(train, SCALED_FEATURES)
    return encode.long_scaled(rows, ["row_id"], SCALED_FEATURES, params, method, out_col)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled descriptors, ranges fitted on train rows, long form."""
    return _scaled(spark, data_dir, "minmax", "scaled")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised descriptors (train mean and population std), long form."""
    return _scaled(spark, data_dir, "standard", "z")


_FEATURE_LONG = " UNION ALL ".join(
    f"SELECT row_id, {lit(c)} AS feature, "
    + (f"CASE WHEN isnan({q(c)}) THEN NULL ELSE {q(c)} END" if isinstance(_TYPES[c], T.DoubleType)
       else f"{q(c)}::DOUBLE") + " AS x FROM tox_features"
    for c in SCALED_FEATURES)

_SCALE_BASE = f"""
WITH {_SPLIT_CTE},
long AS ({_FEATURE_LONG}),
p AS (SELECT feature, min(x) AS mn, max(x) AS mx, avg(x) AS mean, stddev_pop(x) AS sd
      FROM long JOIN sp USING (row_id) WHERE split = 'train' GROUP BY feature)
"""

MINMAX_SCALE_SQL = _SCALE_BASE + """
SELECT row_id, feature, CASE WHEN x IS NULL OR mn IS NULL THEN NULL WHEN mx = mn THEN 0.0
                             ELSE (x - mn) / (mx - mn) END AS scaled
FROM long LEFT JOIN p USING (feature)
"""

STANDARD_SCALE_SQL = _SCALE_BASE + """
SELECT row_id, feature, CASE WHEN x IS NULL OR mean IS NULL THEN NULL WHEN sd = 0 THEN 0.0
                             ELSE (x - mean) / sd END AS z
FROM long LEFT JOIN p USING (feature)
"""


# --------------------------------------------------------------------------
# fingerprints and the assembled vector

def feature_assembly(spark: SparkSession, data_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """One 1,374-entry feature vector per row; writes the position → name table."""
    df = features(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "feature_assembly")
    names = encode.feature_names(DESCRIPTOR_COLUMNS)
    # The name table is one row per feature: its size is the feature count.
    spark.createDataFrame(list(enumerate(names)), "position int, name string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/feature_names")
    return encode.assemble(df, DESCRIPTOR_COLUMNS)


def _desc_sql(c: str) -> str:
    if isinstance(_TYPES[c], T.DoubleType):
        return f"CASE WHEN isnan({q(c)}) THEN NULL ELSE {q(c)} END"
    return f"{q(c)}::DOUBLE"


FEATURE_ASSEMBLY_SQL = f"""
SELECT row_id,
  [{", ".join(_desc_sql(c) for c in DESCRIPTOR_COLUMNS)}]::DOUBLE[]
  || list_transform(range(166), lambda i: CASE WHEN regexp_full_match(coalesce(maccs, ''), '[01]{{166}}')
                                          THEN substr(maccs, (i + 1)::INT, 1)::DOUBLE END)
  || list_transform(range(1024), lambda j: CASE WHEN morgan_on IS NULL THEN NULL
                                           WHEN list_contains(morgan_on, j) THEN 1.0 ELSE 0.0 END)::DOUBLE[]
  AS features
FROM tox_features
"""


def maccs_bit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many valid rows set each of the 166 structural-key bits, and the share."""
    df = features(spark, data_dir)
    valid = df.filter(encode.maccs_valid(F.col("maccs")))
    n_valid = valid.count()
    on = (valid.select(F.posexplode(encode.maccs_bits(F.col("maccs"))).alias("pos", "ch"))
          .filter(F.col("ch") == "1").groupBy("pos").agg(F.count(F.lit(1)).alias("n_on")))
    positions = spark.range(encode.MACCS_BITS).select(F.col("id").cast("int").alias("pos"))
    n_on = F.coalesce(F.col("n_on"), F.lit(0)).cast("bigint")
    return (positions.join(on, "pos", "left")
            .select("pos", n_on.alias("n_on"),
                    (n_on / F.lit(n_valid) if n_valid else F.lit(None).cast("double")).alias("share"),
                    F.lit(n_valid).cast("bigint").alias("n_valid")))


MACCS_BIT_FREQUENCY_SQL = """
WITH v AS (SELECT maccs FROM tox_features WHERE regexp_full_match(maccs, '[01]{166}')),
nv AS (SELECT count(*) AS n FROM v),
p AS (SELECT range::INT AS pos FROM range(166)),
c AS (SELECT p.pos, count(v.maccs) AS n_on FROM p LEFT JOIN v ON substr(v.maccs, p.pos + 1, 1) = '1' GROUP BY p.pos)
SELECT pos, n_on::BIGINT AS n_on, CASE WHEN n > 0 THEN n_on / n END AS share, n::BIGINT AS n_valid FROM c, nv
"""


def maccs_bit_meanings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set of meanings of the set bits of each valid structural-key string."""
    df = features(spark, data_dir)
    keys = read_table(spark, data_dir, "maccs_keys").filter(
        F.col("pos").between(0, encode.MACCS_BITS - 1))
    # pos is unique, so at most 166 rows reach the driver.
    meaning_at = {r["pos"]: r["meaning"] for r in keys.collect()}
    lookup = F.array(*[F.lit(meaning_at.get(i)).cast("string") for i in range(encode.MACCS_BITS)])
    idx = F.sequence(F.lit(0), F.lit(encode.MACCS_BITS - 1))
    # Each position reads its own character; the rows are valid bit strings.
    set_meanings = F.transform(
        idx, lambda i: F.when(F.substring(F.col("maccs"), i + 1, 1) == "1", F.get(lookup, i)))
    meanings = F.array_sort(F.array_distinct(F.filter(set_meanings, lambda m: m.isNotNull())))
    return (df.filter(encode.maccs_valid(F.col("maccs")))
            .select("row_id", meanings.alias("meanings"),
                    F.col("maccs").contains("0").alias("has_zero"),
                    (F.length("maccs") - F.length(F.regexp_replace("maccs", "1", ""))).cast("int").alias("n_on")))


MACCS_BIT_MEANINGS_SQL = """
WITH v AS (SELECT row_id, maccs FROM tox_features WHERE regexp_full_match(maccs, '[01]{166}')),
b AS (SELECT v.row_id, r.range::INT AS pos, substr(v.maccs, (r.range + 1)::INT, 1) AS ch FROM v, range(166) r)
SELECT b.row_id,
       coalesce(list_sort(list_distinct(list(k.meaning) FILTER (WHERE b.ch = '1' AND k.meaning IS NOT NULL))), [])::VARCHAR[] AS meanings,
       bool_or(b.ch = '0') AS has_zero,
       (count(*) FILTER (WHERE b.ch = '1'))::INT AS n_on
FROM b LEFT JOIN maccs_keys k USING (pos) GROUP BY b.row_id
"""


def morgan_bit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows setting each of the 1,024 circular-fingerprint bits (zeros included)."""
    df = features(spark, data_dir)
    on = (df.select(F.explode(F.array_distinct("morgan_on")).alias("pos"))
          .filter(F.col("pos").between(0, encode.MORGAN_BITS - 1))
          .groupBy("pos").agg(F.count(F.lit(1)).alias("n_on")))
    positions = spark.range(encode.MORGAN_BITS).select(F.col("id").cast("int").alias("pos"))
    return positions.join(on, "pos", "left").select(
        "pos", F.coalesce(F.col("n_on"), F.lit(0)).cast("bigint").alias("n_on"))


MORGAN_BIT_FREQUENCY_SQL = """
WITH e AS (SELECT DISTINCT row_id, p FROM (SELECT row_id, unnest(morgan_on) AS p FROM tox_features)),
c AS (SELECT p, count(*) AS n FROM e WHERE p BETWEEN 0 AND 1023 GROUP BY p)
SELECT r.range::INT AS pos, coalesce(n, 0)::BIGINT AS n_on FROM range(1024) r LEFT JOIN c ON c.p = r.range
"""


def fingerprint_bit_pruning(spark: SparkSession, data_dir: str,
                            threshold: float = 0.995) -> DataFrame:
    """Fingerprint bits to keep: a bit is pruned when one value covers ≥ threshold of its rows.

    One row per structural-key bit (rows with a valid key string) and per
    circular-fingerprint bit (rows with a fingerprint array): rows counted,
    rows with the bit set, share set, and whether the bit is kept as a feature.
    """
    df = features(spark, data_dir)
    maccs = maccs_bit_frequency(spark, data_dir).select(
        F.format_string("maccs_%03d", F.col("pos")).alias("feature"), F.col("n_valid").alias("n_rows"),
        "n_on")
    n_morgan = df.filter(F.col("morgan_on").isNotNull()).count()
    morgan = morgan_bit_frequency(spark, data_dir).select(
        F.format_string("morgan_%04d", F.col("pos")).alias("feature"), F.lit(n_morgan).cast("bigint").alias("n_rows"),
        "n_on")
    both = maccs.unionByName(morgan)
    share = F.when(F.col("n_rows") > 0, F.col("n_on") / F.col("n_rows"))
    top = F.greatest(share, 1 - share)
    return both.select("feature", "n_rows", "n_on", share.alias("share"),
                       F.coalesce(top < threshold, F.lit(False)).alias("kept"))


FINGERPRINT_BIT_PRUNING_SQL = f"""
WITH m AS ({MACCS_BIT_FREQUENCY_SQL}),
nm AS (SELECT count(*) AS n FROM tox_features WHERE morgan_on IS NOT NULL),
g AS ({MORGAN_BIT_FREQUENCY_SQL}),
b AS (SELECT printf('maccs_%03d', pos) AS feature, n_valid AS n_rows, n_on FROM m
      UNION ALL SELECT printf('morgan_%04d', pos), nm.n, n_on FROM g, nm)
SELECT feature, n_rows::BIGINT AS n_rows, n_on::BIGINT AS n_on,
       CASE WHEN n_rows > 0 THEN n_on / n_rows END AS share,
       coalesce(greatest(n_on / n_rows, 1 - n_on / n_rows) < 0.995, false) AS kept
FROM b
"""
