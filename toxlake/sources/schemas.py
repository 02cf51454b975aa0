"""Declared schemas of the input tables.

Jobs read with these schemas instead of trusting what a file says about
itself, so a changed upstream type fails at read time, not in a join.
"""

from __future__ import annotations

from pyspark.sql import types as T

WORKLIST = T.StructType([
    T.StructField("cid", T.LongType(), False),
    T.StructField("status_code", T.ShortType()),
    T.StructField("toxicity_data_info", T.StringType()),
    T.StructField("toxicity_data_value", T.ArrayType(T.StringType())),
    T.StructField("version", T.StringType()),
    T.StructField("list_pos", T.LongType(), False),
])

RESPONSES = T.StructType([
    T.StructField("cid", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

_EXPORT_COMMON = [
    ("dtxsid", T.StringType()), ("casrn", T.StringType()), ("name", T.StringType()),
    ("toxval_type", T.StringType()), ("qualifier", T.StringType()),
    ("toxval_numeric", T.DoubleType()), ("toxval_units", T.StringType()),
    ("species_common", T.StringType()), ("exposure_route", T.StringType()),
    ("source", T.StringType()), ("study_type", T.StringType()),
]

TOX_EXPORT_A = T.StructType(
    [T.StructField(n, t) for n, t in _EXPORT_COMMON]
    + [T.StructField("study_duration_value", T.DoubleType()),
       T.StructField("study_duration_units", T.StringType()),
       T.StructField("year", T.IntegerType()),
       T.StructField("critical_effect", T.StringType())])

TOX_EXPORT_B = T.StructType([
    T.StructField("dtxsid", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("casrn", T.StringType()), T.StructField("toxval_type", T.StringType()),
    T.StructField("toxval_numeric", T.DoubleType()), T.StructField("qualifier", T.StringType()),
    T.StructField("toxval_units", T.StringType()), T.StructField("species_common", T.StringType()),
    T.StructField("exposure_route", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("study_type", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("critical_effect", T.StringType()), T.StructField("risk_class", T.StringType()),
])

IDENTIFIERS = T.StructType([
    T.StructField("lookup_key", T.StringType()),
    T.StructField("smiles", T.StringType()),
    T.StructField("rank", T.IntegerType()),
])

# Named descriptors of the modelling table, in table column order.
NAMED_DESCRIPTORS = [
    ("mol_wt", T.DoubleType()), ("logp", T.DoubleType()), ("tpsa", T.DoubleType()),
    ("n_hdonor", T.IntegerType()), ("n_hacceptor", T.IntegerType()),
    ("n_rotbond", T.IntegerType()), ("n_ring", T.IntegerType()),
    ("n_arom_ring", T.IntegerType()), ("n_heavy", T.IntegerType()),
    ("frac_sp3", T.DoubleType()), ("formal_charge", T.IntegerType()),
    ("n_halogen", T.IntegerType()), ("n_nitrogen", T.IntegerType()),
    ("n_oxygen", T.IntegerType()), ("n_sulfur", T.IntegerType()),
    ("qed", T.DoubleType()), ("labute_asa", T.DoubleType()), ("balaban_j", T.DoubleType()),
    ("bertz_ct", T.DoubleType()), ("chi0", T.DoubleType()), ("kappa1", T.DoubleType()),
    ("mr", T.DoubleType()), ("n_radical", T.IntegerType()), ("has_metal", T.IntegerType()),
]
NUMBERED_DESCRIPTOR_COUNT = 160
NUMBERED_DESCRIPTORS = [f"dsc_{i:03d}" for i in range(NUMBERED_DESCRIPTOR_COUNT)]
DESCRIPTOR_COLUMNS = [n for n, _ in NAMED_DESCRIPTORS] + NUMBERED_DESCRIPTORS
METRIC_COLUMNS = ["ld50", "lc50", "noael", "carcinogenicity", "hepatotoxicity",
                  "mutagenicity", "eye_irritation"]

TOX_FEATURES = T.StructType(
    [T.StructField("row_id", T.LongType(), False), T.StructField("source", T.StringType()),
     T.StructField("smiles", T.StringType()), T.StructField("mol_id", T.LongType()),
     T.StructField("exp_animal", T.StringType()), T.StructField("route", T.StringType()),
     T.StructField("ld50", T.DoubleType()), T.StructField("ld50_unit", T.StringType()),
     T.StructField("lc50", T.DoubleType()), T.StructField("lc50_unit", T.StringType()),
     T.StructField("noael", T.DoubleType()), T.StructField("noael_unit", T.StringType()),
     T.StructField("carcinogenicity", T.DoubleType()),
     T.StructField("hepatotoxicity", T.DoubleType()),
     T.StructField("mutagenicity", T.DoubleType()),
     T.StructField("eye_irritation", T.DoubleType())]
    + [T.StructField(n, t) for n, t in NAMED_DESCRIPTORS]
    + [T.StructField(n, T.DoubleType()) for n in NUMBERED_DESCRIPTORS]
    + [T.StructField("maccs", T.StringType()),
       T.StructField("morgan_on", T.ArrayType(T.IntegerType()))])

ATOMS = T.StructType([
    T.StructField("mol_id", T.LongType()), T.StructField("atom_id", T.IntegerType()),
    T.StructField("element", T.StringType()), T.StructField("h_count", T.IntegerType()),
])
BONDS = T.StructType([
    T.StructField("mol_id", T.LongType()), T.StructField("src", T.IntegerType()),
    T.StructField("dst", T.IntegerType()), T.StructField("bond_order", T.IntegerType()),
])
ELEMENTS = T.StructType([
    T.StructField("element", T.StringType()), T.StructField("mass", T.DoubleType()),
])
MACCS_KEYS = T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("meaning", T.StringType()),
])
UNIT_FACTORS = T.StructType([
    T.StructField("unit", T.StringType()), T.StructField("base_unit", T.StringType()),
    T.StructField("factor", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "worklist": WORKLIST,
    "responses": RESPONSES,
    "tox_export_a": TOX_EXPORT_A,
    "tox_export_b": TOX_EXPORT_B,
    "identifiers": IDENTIFIERS,
    "tox_features": TOX_FEATURES,
    "atoms": ATOMS,
    "bonds": BONDS,
    "elements": ELEMENTS,
    "maccs_keys": MACCS_KEYS,
    "unit_factors": UNIT_FACTORS,
}

PROJECT_TABLES = list(SCHEMAS)
