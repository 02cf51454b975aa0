"""Measurement-text parsing on hand-written texts of each shape."""

import re

import pytest
from pyspark.sql import functions as F

from toxlake.functions.measure import first_measurement, is_parsed, parse_measure
from toxlake.plans import ingest

CASES = [
    ("LD50; rat; oral; > 1,463 mg/kg/4H", ("LD50", "rat", "oral", ">", 1463.0, "mg/kg", "4H")),
    ("LC50 (rat) > 800,000 ppm/15m", ("LC50", "rat", None, ">", 800000.0, "ppm", "15m")),
    ("guinea pig TD50 dermal: 367.23 mg/kg", ("TD50", "guinea pig", "dermal", "=", 367.23, "mg/kg", None)),
    ("LD50 Guinea pig inhalation ~103.04 mL/kg/96H", ("LD50", "guinea pig", "inhalation", "~", 103.04, "mL/kg", "96H")),
    ("Ldlo (human) <= 2.53 µg/kg", ("LDLO", "human", None, "<=", 2.53, "µg/kg", None)),
]


@pytest.mark.parametrize("text, want", CASES)
def test_parse(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string").select(parse_measure(F.col("t")).alias("m"))
    got = df.select("m.*").first()
    assert tuple(got) == (*want, None)


@pytest.mark.parametrize("text, value, unit, value_to", [
    ("500 mg/kg bw", 500, "mg/kg bw", None), ("5.5 g/kg/day", 5.5, "g/kg/day", None), ("1.5E3 mg/kg", 1500, "mg/kg", None),
    ("100-200 mg/kg", 100, "mg/kg", 200), ("5 mg/m^3", 5, "mg/m^3", None), ("> 1,000 to 2,000 mg/m3/4H", 1000, "mg/m3", 2000)])
def test_values_and_units(spark, text, value, unit, value_to):
    df = spark.createDataFrame([(f"LD50; rat; oral; {text}",), (f"LD50 (rat) {text}",)], "t string")
    for row in df.select(parse_measure(F.col("t")).alias("m")).select("m.*").collect():
        assert (row["value"], row["unit"], row["value_to"]) == (value, unit, value_to)


@pytest.mark.parametrize("text", ['see "String": "LD50" note in reference 8', "no metric 5 mg/kg", ""])
def test_rejects(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert not df.select(is_parsed(parse_measure(F.col("t"))).alias("ok")).first()["ok"]


def test_qualifier_is_not_a_route(spark):
    df = spark.createDataFrame([("LD50 Human oral < 1,954 mg/m3/4H",)], "t string")
    got = df.select(parse_measure(F.col("t")).alias("m")).select("m.*").first()
    assert (got["species"], got["route"], got["qualifier"], got["value"]) == ("human", "oral", "<", 1954.0)


UNITS = ["mg/kg", "g/kg", "µg/kg", "mg/kg bw", "mg/kg-day", "mg/m3", "ppm"]


@pytest.mark.parametrize("text, want", [
    ("LD50; rat; oral; > 1,463 mg/kg/4H", (">", 1463.0, 1463.0, "mg/kg")),
    ("LD50 (rat) 100-200 mg/kg", ("=", 100.0, 200.0, "mg/kg")),
    ("LD50 rat 0.09 g/kg; then 5 mg/kg", ("=", 0.09, 0.09, "g/kg")),
    ("LD50 = 1.5E3mg/kg.", ("=", 1500.0, 1500.0, "mg/kg")),
    ("rat LD50 oral: >= 12 mg/kg bw", (">=", 12.0, 12.0, "mg/kg bw")),
    ("(LD50 ~ 7 µg/kg)", ("~", 7.0, 7.0, "µg/kg")),
    ("LD50 5 g/kg/day", None), ("LD50 5 g/kg/day, or 3 ppm", ("=", 3.0, 3.0, "ppm")),
    ("LD50 5 mg/kg-day", ("=", 5.0, 5.0, "mg/kg-day")), ("LD50 mg/kg", None), ("LD50mg/kg", None), ("LD50 5 MG/KG", None),
    ("in group A12 mg/kg", None), ("see LD50 note 9", None), (None, None), ("", None), ("LD50 1,2,300 mg/kg", None),
    ("LD50 .5 mg/kg", ("=", 0.5, 0.5, "mg/kg")), ("rat,500 mg/kg", ("=", 500.0, 500.0, "mg/kg")), ("LD50 <5 mg/kgs", None),
])
def test_first_measurement(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(first_measurement(F.col("t"), UNITS)).first()[0]
    assert (tuple(got) if got else None) == want


def test_compound_values_are_converted(spark, data_dir):
    rows = ingest.compound_ld50_values(spark, data_dir).collect()
    assert len({(r["cid"], r["text"]) for r in rows}) == len(rows) > 0
    factors = {"mg/kg": 1, "g/kg": 1000, "ug/kg": 0.001, "µg/kg": 0.001, "mg/kg bw": 1}
    simple = re.compile(r"LD50 \([a-z ]+\) ([0-9.]+) ([^\s/]+/[^\s/]+|ppm)")
    checked = 0
    for r in rows:
        assert "ld50" in r["text"].lower() and (r["low"] is None) == (r["qualifier"] is None) == (r["high"] is None)
        if m := simple.fullmatch(r["text"]):
            want = float(m[1]) * factors[m[2]] if m[2] in factors else None
            assert r["low"] == r["high"] == (None if want is None else pytest.approx(want))
            checked += 1
    assert checked > 10
