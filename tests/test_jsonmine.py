"""JSON mining against a plain-Python walker of the parsed document."""

import json
import random

import pytest
from pyspark.sql import functions as F

from toxlake.functions.jsonmine import DEFAULT_PATTERNS, fixed_path_string, is_valid_json, mine_strings


def walk(text, patterns=DEFAULT_PATTERNS):
    """Reference: every String member with a string value mentioning a pattern, document order."""
    try:
        doc = json.loads(text, object_pairs_hook=lambda pairs: pairs)
    except ValueError:
        return None
    found = []

    def visit(node):
        if isinstance(node, list) and all(isinstance(p, tuple) and len(p) == 2 for p in node) and node:
            for key, value in node:
                if key == "String" and isinstance(value, str):
                    if any(p in value.lower() for p in patterns):
                        found.append(value)
                visit(value)
        elif isinstance(node, list):
            for item in node:
                visit(item)
    visit(doc)
    return found


HAND_CASES = [
    '{"Record": {"Section": [{"Section": [{"Information": [{"Value": {"StringWithMarkup": [{"String": "LC50 (rat) > 800,000 ppm/15m"}]}}]}]}]}}',
    '{"a": [{"String": "first LD50"}, {"String": "no metric"}, {"String": "second ld50"}]}',
    '{"b": {"String": "LDLo x"}, "a": {"String": "TD50 y"}}',
    '{"String": "nothing here"}',
    '{"t": "a \\"quoted\\" LD50", "String": "with \\"quotes\\" and \\u00e9 LD50"}',
    '{"Name": "see \\"String\\": \\"LD50\\" decoy", "Description": "LD50 under another key"}',
    '{"String": "Bcf UPPER"}',
    '{}',
    '{"String": "LD50", ',
    '{"String": 50, "x": {"String": ["LD50"]}, "y": {"String": "ld50 kept"}}',
    '{"\\u0053tring": "escaped key LC50"}',
    '[{"String": "top-level array lc50"}]',
]


def test_hand_cases(spark):
    df = spark.createDataFrame([(t,) for t in HAND_CASES], "body string")
    got = [r["m"] for r in df.select(mine_strings(F.col("body")).alias("m")).collect()]
    assert got == [walk(t) for t in HAND_CASES]


def _random_doc(rng, depth=0):
    words = ["LD50", "ld50", "LDlo", "lc50", "TD50", "bcf", "rat", "mouse", "\"q\"", "\\", "é", "String", ":"]
    kind = rng.random()
    if depth > 4 or kind < 0.3:
        return " ".join(rng.choice(words) for _ in range(rng.randint(0, 4)))
    if kind < 0.5:
        return [_random_doc(rng, depth + 1) for _ in range(rng.randint(0, 3))]
    if kind < 0.55:
        return rng.randint(-5, 5)
    keys = ["String", "Name", "Section", "Value", "Description"]
    return {rng.choice(keys) + ("" if rng.random() < 0.8 else "x"): _random_doc(rng, depth + 1)
            for _ in range(rng.randint(0, 4))}


def test_random_documents(spark):
    rng = random.Random(7)
    texts = [json.dumps(_random_doc(rng), ensure_ascii=rng.random() < 0.5) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    got = [r["m"] for r in df.select(mine_strings(F.col("body")).alias("m")).collect()]
    assert got == [walk(t) for t in texts]


def test_long_string_does_not_overflow(spark):
    body = json.dumps({"String": "LD50 " + "x" * 2_000_000})
    df = spark.createDataFrame([(body,)], "body string")
    got = df.select(F.size(mine_strings(F.col("body"))).alias("n")).first()["n"]
    assert got == 1


@pytest.mark.parametrize("body, expected", [
    ('{"Record": {"Section": [{"Section": [{"Section": [{"Information": [{"Value": {"StringWithMarkup": [{"String": "LD50 x"}]}}]}]}]}]}}', "LD50 x"),
    ('{"Record": {"Section": [{"Section": [{"Section": [{"Information": [{"Value": {"StringWithMarkup": [{"String": 5}]}}]}]}]}]}}', None),
    ('{"Record": {"Section": []}}', None),
    ('not json', None),
])
def test_fixed_path(spark, body, expected):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(fixed_path_string(F.col("body")).alias("v")).first()["v"] == expected


def test_validity_and_fixed_path_on_odd_texts(spark):
    """Broken texts below are made up for the test."""
    leaf = '{"Record":{"Section":[{"Section":[{"Section":[{"Information":[{"Value":{"StringWithMarkup":[{"String":%s}]}}]}]}]}]}}'
    texts = ['{"a":1,"a":2}', '{"String":"LD50 x"} trailing', '{"a":1}{"b":2}', "{}", "[]", "", " ", "null", "1", '"x"', "1,2", '1,"x":2', '1],"x":[2',
             "{'a':1}", "NaN", '{"a":NaN}', '{"a":1,}', '{"a":"b', ' {"a" : [1, {"b":null}]} \n', '{"~end":1}', '{"v":1,"~end":', "{a:1}",
             leaf % '"LD50 5"', leaf % "5", leaf % "null", leaf % '"one","String":"two"', leaf % '"x"' + "x"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "i int, t string")

    def strict(text):
        try:
            return json.loads(text, parse_constant=lambda c: 1 / 0)
        except (ValueError, ZeroDivisionError):
            return ...

    def at_path(doc):
        try:
            found = doc["Record"]["Section"][0]["Section"][0]["Section"][0]["Information"][0]["Value"]["StringWithMarkup"][0]["String"]
        except (TypeError, KeyError, IndexError):
            return None
        return found if isinstance(found, str) else None

    got = {r["i"]: (r["ok"], r["v"]) for r in rows.select("i", is_valid_json(F.col("t")).alias("ok"), fixed_path_string(F.col("t")).alias("v")).collect()}
    want = {i: (strict(t) is not ..., at_path(strict(t))) for i, t in enumerate(texts)} | {len(texts): (False, None)}
    assert got == want
