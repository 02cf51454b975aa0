"""Strict column operators and the union of sources onto one schema."""

import pytest

from toxlake.operators import columns


def test_strict_rename_and_drop(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    assert columns.rename_columns(df, {"x": "z"}).columns == ["z", "y"]
    with pytest.raises(KeyError):
        columns.rename_columns(df, {"nope": "z"})
    with pytest.raises(KeyError):
        columns.drop_columns(df, ["nope"])
    assert columns.drop_columns(df, ["y"]).columns == ["x"]


def test_header_and_reindex(spark):
    df = spark.createDataFrame([(1, "a")], "` x` int, y string")
    df = columns.strip_header(df)
    out = columns.reindex_columns(df, ["y", "missing", "x"])
    assert out.columns == ["y", "missing", "x"]
    assert tuple(out.first()) == ("a", None, 1)


def test_union_to_schema(spark):
    a = spark.createDataFrame([("s1", 1.0)], "smiles string, value double")
    b = spark.createDataFrame([("s2", "kg")], "structure string, unit string")
    out = columns.union_to_schema([(a, {}, "a"), (b, {"structure": "smiles"}, "b")],
                                  ["smiles", "value", "unit"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", "s1", 1.0, None), ("b", "s2", None, "kg")]
