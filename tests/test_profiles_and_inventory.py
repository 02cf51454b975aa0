"""Approximate answers within their promised error, and the folder inventory."""

import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from toxlake.operators import clean, encode
from toxlake.plans import ingest, inventory, modelling_table
from toxlake.sources.schemas import PROJECT_TABLES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r["kind"], r["status_code"]): r["n_cids"]
           for r in ingest.approx_distinct_compounds(spark, data_dir).collect()}
    exact = duckdb.sql(f"SELECT kind, status_code, count(DISTINCT cid) FROM '{data_dir}/responses.parquet' "
                       f"WHERE cid IS NOT NULL GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for kind, status, n in exact:
        est = got[(kind, status)]
        assert abs(est - n) <= 2 if n <= 100 else abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_fence_rank_bound(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    row = modelling_table.outlier_fence_approx(spark, data_dir).first()
    vals = sorted(v for (v,) in duckdb.sql(
        f"SELECT ld50 FROM '{data_dir}/tox_features.parquet' WHERE ld50 IS NOT NULL AND NOT isnan(ld50)").fetchall())
    n = len(vals)
    for q, p in ((row["q10"], 0.1), (row["q90"], 0.9)):
        ranks = [i for i, v in enumerate(vals) if v == q]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.001 * n + 1
    spread = row["q90"] - row["q10"]
    assert row["lo"] == pytest.approx(row["q10"] - 1.5 * spread)
    assert row["hi"] == pytest.approx(row["q90"] + 1.5 * spread)
    assert row["n_kept"] == sum(1 for v in vals if row["lo"] <= v <= row["hi"] and v != 0)


def test_schema_profile(spark, data_dir):
    got = {(r["table_name"], r["column_name"]): r for r in inventory.schema_profile(spark, data_dir).collect()}
    for table in PROJECT_TABLES:
        meta = pq.read_metadata(f"{data_dir}/{table}.parquet")
        names = pq.read_schema(f"{data_dir}/{table}.parquet").names
        for pos, name in enumerate(names):
            r = got[(table, name)]
            assert r["position"] == pos and r["n_rows"] == meta.num_rows and r["n_columns"] == len(names)


def test_object_manifest(spark, data_dir, tmp_path):
    got = {r["name"]: (r["table"], r["size_bytes"]) for r in inventory.object_manifest(spark, data_dir).collect()}
    want = {f: (f[:-8], os.path.getsize(os.path.join(data_dir, f)))
            for f in os.listdir(data_dir) if f.endswith(".parquet") and os.path.isfile(os.path.join(data_dir, f))}
    assert got == want
    assert inventory.object_manifest(spark, str(tmp_path / "missing")).count() == 0


def test_layers_rerun_overwrites(spark, data_dir, tmp_path):
    first = {(r["layer"], r["name"]): r["n_rows"] for r in
             inventory.layered_storage_write(spark, data_dir, root=str(tmp_path)).collect()}
    again = {(r["layer"], r["name"]): r["n_rows"] for r in
             inventory.layered_storage_write(spark, data_dir, root=str(tmp_path)).collect()}
    assert first == again and len(first) == 6


def test_large_integers_are_distinct_values(spark):
    df = spark.createDataFrame([(2**60, 1.5), (2**60 + 1, 1.5)], "id long, x double")
    assert {r["column_name"]: r["n_distinct"] for r in clean.constant_report(df, ["id", "x"]).collect()} == {"id": 2, "x": 1}


def test_structural_keys_have_exactly_166_characters(spark):
    rows = [("0" * 166,), ("1" * 166 + "\n",), ("0" * 165,), (None,)]
    flags = spark.createDataFrame(rows, "maccs string").select(F.coalesce(F.col("maccs").rlike(encode.MACCS_VALID), F.lit(False)))
    assert [r[0] for r in flags.collect()] == [True, False, False, False]


def test_manifest_lists_files_beside_subfolders(spark, tmp_path):
    (tmp_path / "chunk=0").mkdir()
    (tmp_path / "chunk=0" / "inner.parquet").write_bytes(b"12")
    (tmp_path / "direct.parquet").write_bytes(b"123")
    assert [tuple(r) for r in inventory.object_manifest(spark, str(tmp_path)).collect()] == [("direct", "direct.parquet", 3)]


def test_layers_hold_only_the_reported_datasets(spark, data_dir, tmp_path):
    rows = inventory.layered_storage_write(spark, data_dir, root=str(tmp_path)).collect()
    assert {(r["layer"], r["name"]) for r in rows} == {(p.parent.name, p.name) for p in tmp_path.glob("*/*")}
