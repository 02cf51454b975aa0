"""Writing snapshots and layers.

Chunked snapshots are Parquet tables partitioned by ``chunk`` (a block of
list positions).  Chunks are written with dynamic partition overwrite, so a
rewrite replaces exactly the chunks present in the written rows and leaves
every other chunk alone.

A run that changes such a table first stages its rows, then merges them in a
few jobs over parts of the chunks.  Each finished part leaves a mark in the
run's own folder, so a restart redoes only the parts that are missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from toxlake.session import discard, freeze

DEFAULT_CHUNK_SIZE = 10_000
#: Jobs that merge one run into a table; a stop loses one of them at most.
MERGE_PARTS = 4


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool, int]]:
    """(name, is_folder, length) of the entries directly under ``path``."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory()), int(s.getLen()))
            for s in fs.listStatus(jpath)]


def file_status(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """(length, modification time) of a path, or None when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    st = fs.getFileStatus(jpath)
    return int(st.getLen()), int(st.getModificationTime())


def written_chunks(spark: SparkSession, path: str, column: str = "chunk") -> set[int]:
    """Chunk ids that already have a committed folder under ``path``."""
    done = set()
    for name, is_dir, _ in list_children(spark, path):
        if is_dir and name.startswith(f"{column}="):
            try:
                done.add(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return done


def with_chunk(df: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE,
               position_col: str = "list_pos") -> DataFrame:
    return df.withColumn("chunk", F.floor(F.col(position_col) / F.lit(chunk_size)).cast("bigint"))


def _write_by_chunk(chunked: DataFrame, path: str) -> None:
    (chunked.repartition("chunk").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("chunk").parquet(path))


def write_snapshot(df: DataFrame, path: str, chunk_size: int = DEFAULT_CHUNK_SIZE, position_col: str = "list_pos") -> None:
    """Write ``df`` by chunk as the whole content of ``path``; it is complete once ``_SUCCESS`` is there."""
    (with_chunk(df, chunk_size, position_col).repartition("chunk").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("chunk").parquet(path))


def write_chunks(df: DataFrame, path: str, chunk_size: int = DEFAULT_CHUNK_SIZE,
                 position_col: str = "list_pos", chunks: tuple[int, int] | None = None) -> None:
    """Write ``df`` partitioned by chunk of ``position_col``, in one job.

    ``chunks`` = (first, last) limits the write to that inclusive range of
    chunk ids; chunks that get no rows stay untouched.
    """
    if chunks is not None:
        pos = F.col(position_col)
        df = df.filter((pos >= chunks[0] * chunk_size) & (pos < (chunks[1] + 1) * chunk_size))
    _write_by_chunk(with_chunk(df, chunk_size, position_col), path)


def merge_chunks(updates: DataFrame, table: str, key: str = "cid",
                 chunk_size: int = DEFAULT_CHUNK_SIZE, position_col: str = "list_pos") -> None:
    """Merge ``updates`` into a chunked table by ``key``; the table need not exist.

    Rewritten are the chunks that get updated rows and those that held the
    updated keys before, so a row whose position moved leaves its old chunk.
    Applying the same updates twice gives the same table.
    """
    spark = updates.sparkSession
    upd = with_chunk(updates, chunk_size, position_col)
    if not written_chunks(spark, table):
        _write_by_chunk(upd, table)
        return
    stored = spark.read.parquet(table)
    keys = upd.select(key)
    moved_from = stored.select(key, "chunk").join(keys, key, "left_semi").select("chunk")
    touched = freeze(upd.select("chunk").union(moved_from).distinct())
    # Stored before writing: the write replaces folders that this plan reads.
    kept = freeze(stored.join(touched, "chunk", "left_semi").join(keys, key, "left_anti").select(*upd.columns))
    filled = upd.select("chunk").union(kept.select("chunk")).distinct()
    emptied = [r["chunk"] for r in touched.join(filled, "chunk", "left_anti").collect()]  # chunk numbers only
    _write_by_chunk(upd.unionByName(kept), table)
    for chunk in emptied:
        kept.drop("chunk").limit(0).write.mode("overwrite").parquet(f"{table}/chunk={chunk}")
    discard(kept)
    discard(touched)


def _mark(spark: SparkSession, path: str) -> None:
    spark.range(0).write.mode("overwrite").parquet(path)


def unfinished_run(spark: SparkSession, runs: str, inputs: str) -> str:
    """Folder of the run over the same ``inputs`` that stopped under ``runs``, or of a new one."""
    for name, is_folder, _ in list_children(spark, runs):
        if is_folder and name.startswith(f"{inputs}-") and not path_exists(spark, f"{runs}/{name}/finished/_SUCCESS"):
            return f"{runs}/{name}"
    return f"{runs}/{inputs}-{uuid.uuid4().hex[:12]}"


def merge_run(rows: DataFrame, table: str, run: str, key: str = "cid") -> int:
    """Merge the staged ``rows`` of a run into ``table``; return the number of parts merged now.

    A new table is written in one job, an existing one in MERGE_PARTS parts.
    Parts that an earlier attempt of the same run finished are not repeated.
    """
    spark = rows.sparkSession
    if not written_chunks(spark, table):
        _write_by_chunk(rows, table)
        return 1
    merged = 0
    for part in range(MERGE_PARTS):
        if not path_exists(spark, f"{run}/merged/{part}/_SUCCESS"):
            merge_chunks(rows.filter(F.pmod("chunk", F.lit(MERGE_PARTS)) == part).drop("chunk"), table, key)
            _mark(spark, f"{run}/merged/{part}")
            merged += 1
    return merged


def finish_run(spark: SparkSession, run: str) -> None:
    """Mark a run as done, so that the same inputs start a new one."""
    _mark(spark, f"{run}/finished")
