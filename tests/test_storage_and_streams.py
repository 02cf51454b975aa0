"""Chunked snapshots and stream restarts."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from toxlake.sources import storage


def test_chunk_rewrite_leaves_other_chunks(spark, tmp_path):
    df = spark.range(35_000).select(F.col("id").alias("list_pos"), (F.col("id") * 2).alias("cid"))
    path = str(tmp_path / "snap")
    storage.write_chunks(df, path)
    assert sorted(storage.written_chunks(spark, path)) == [0, 1, 2, 3]
    before = {n: sorted(os.listdir(os.path.join(path, n))) for n in os.listdir(path) if n.startswith("chunk=")}
    changed = df.withColumn("cid", F.col("cid") + 1)
    storage.write_chunks(changed, path, chunks=(2, 2))
    after = {n: sorted(os.listdir(os.path.join(path, n))) for n in os.listdir(path) if n.startswith("chunk=")}
    for name in ("chunk=0", "chunk=1", "chunk=3"):
        assert after[name] == before[name]
    stored = spark.read.parquet(path)
    assert stored.count() == 35_000
    assert stored.filter("chunk = 2 AND cid % 2 = 1").count() == 10_000
    assert stored.filter("chunk <> 2 AND cid % 2 = 1").count() == 0


def test_row_that_moves_leaves_its_old_chunk(spark, tmp_path):
    df = spark.createDataFrame([(1, 5), (2, 6), (5, 10_001)], "cid long, list_pos long")
    path = str(tmp_path / "table")
    storage.write_chunks(df, path)
    storage.merge_chunks(spark.createDataFrame([(5, 7), (1, 20_000)], "cid long, list_pos long"), path)
    stored = sorted((r["cid"], r["list_pos"], r["chunk"]) for r in spark.read.parquet(path).collect())
    assert stored == [(1, 20_000, 2), (2, 6, 0), (5, 7, 0)]


def test_stopped_merge_repeats_only_missing_parts(spark, tmp_path, monkeypatch):
    df = spark.range(80_000).select(F.col("id").alias("cid"), F.col("id").alias("list_pos"), F.lit("old").alias("v"))
    table, run = str(tmp_path / "table"), str(tmp_path / "run")
    storage.write_chunks(df, table)
    storage.write_snapshot(df.withColumn("v", F.lit("new")), f"{run}/rows")
    rows, merge, calls = spark.read.parquet(f"{run}/rows"), storage.merge_chunks, []

    def stops(*args):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        merge(*args)

    monkeypatch.setattr(storage, "merge_chunks", stops)
    with pytest.raises(RuntimeError):
        storage.merge_run(rows, table, run)
    assert storage.merge_run(rows, table, run) == storage.MERGE_PARTS - 2
    assert [tuple(r) for r in spark.read.parquet(table).groupBy("v").count().collect()] == [("new", 80_000)]


def test_merge_rewrites_only_touched_chunks(spark, tmp_path):
    df = spark.range(30_000).select(F.col("id").alias("list_pos"), F.col("id").alias("cid"),
                                    F.lit("old").alias("v"))
    path = str(tmp_path / "table")
    storage.write_chunks(df, path)
    before = {n: sorted(os.listdir(os.path.join(path, n))) for n in ("chunk=0", "chunk=2")}
    updates = df.filter("cid IN (10005, 19999)").withColumn("v", F.lit("new"))
    storage.merge_chunks(updates, path)
    storage.merge_chunks(updates, path)  # replayed: same table
    stored = spark.read.parquet(path)
    assert stored.count() == 30_000
    assert sorted(r["cid"] for r in stored.filter("v = 'new'").collect()) == [10005, 19999]
    assert {n: sorted(os.listdir(os.path.join(path, n))) for n in ("chunk=0", "chunk=2")} == before


def test_release_frozen_removes_only_own_tables(spark, tmp_path):
    from toxlake import session
    keep = tmp_path / "keep"
    keep.mkdir()
    frozen = session.freeze(spark.range(5))
    path = next(reversed(session._FROZEN))
    assert frozen.count() == 5
    assert session.release_frozen(spark) >= 1
    assert not os.path.exists(session.local_path(path))
    assert keep.exists()
