"""Session construction and the shared work folder.

Jobs that must cut lineage or store intermediate tables write them under the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a private temporary folder (tests, notebooks).
"""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are coalesced or split towards this size at run time,
    # and scans read splits of the same size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
#: Whether Spark deletes a query's shuffle files at its end, not only once the driver's memory is cleaned up.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "toxlake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in _DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  A local session without one gets a fresh temporary
    folder; a cluster session without one is an error, because a folder on
    one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="toxlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for the outputs of one run of ``job``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/toxlake-runs/{job}-{uuid.uuid4().hex[:12]}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Cuts the lineage in one job (a reliable ``checkpoint()`` of an
    unpersisted plan computes it twice) and survives lost executors, since
    the table lives in the shared folder.  Used where a plan holds a
    non-deterministic step (partition ids, range bounds drawn from a sample)
    that later steps read more than once, and around multi-pass model fitting.
    The shuffle files of the job are deleted as soon as the table is written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/toxlake-frozen/{uuid.uuid4().hex}"
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    # The schema is known, so reading back needs no job to infer it.
    frozen = spark.read.schema(df.schema).parquet(path)
    _FROZEN[path] = weakref.ref(frozen)
    return frozen


#: Path of each intermediate table this process wrote, with the DataFrame that freeze() returned for it.
_FROZEN: dict[str, weakref.ref] = {}
_RELEASE_HOOKS: list = []


def _delete(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.delete(jpath, True)


def discard(frozen: DataFrame) -> None:
    """Delete the table behind a DataFrame that :func:`freeze` returned, once nothing lazy reads it any more."""
    for path, ref in list(_FROZEN.items()):
        if ref() is frozen:
            del _FROZEN[path]
            _delete(frozen.sparkSession, path)


def release_frozen(spark: SparkSession) -> int:
    """Delete the intermediate tables this process materialised; return how many.

    Only paths created by :func:`freeze` in this process are removed.  Call it
    when no DataFrame that reads them is needed any more (end of a job).
    """
    removed = 0
    while _FROZEN:
        removed += _delete(spark, _FROZEN.popitem()[0])
    for hook in _RELEASE_HOOKS:
        hook()
    return removed


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file functions can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
