"""Keeping the work-list current while responses land as a stream.

Applying the upgrade rules to every response in fetch-time order has a
closed form per compound: the earliest successful response (2xx with a JSON
body; among equal times the greatest body) decides the row, and without one
any failed fetch (no status, or a 2xx body that is not JSON) marks it as an
error.  Both are associative aggregates, so the stream keeps one state row
per compound: ``max(struct(−fetch time, body, status))`` over successes and
``max(error)``.  Late or re-landed responses fold into the same state.

Each micro-batch upserts the changed state rows and the changed work-list
rows (idempotent per batch id); a restart from the checkpoint does not apply
a response twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from toxlake.functions.jsonmine import is_valid_json, mine_strings
from toxlake.operators import worklist as W
from toxlake.operators.responses import is_2xx
from toxlake.sources.schemas import RESPONSES
from toxlake.sources import storage
from toxlake.sources.storage import path_exists
from toxlake.streaming import sinks


def zone_free_micros(time: Column) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, whatever the session's zone."""
    minutes = (F.unix_date(F.to_date(time)) * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes.cast("long") * 60_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")


def response_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per cid: earliest success and whether any fetch failed."""
    full = stream.filter((F.col("kind") == "full") & F.col("cid").isNotNull())
    ok = is_2xx(F.col("status_code")) & is_valid_json(F.col("body"))
    failed = F.col("status_code").isNull() | (is_2xx(F.col("status_code")) & ~is_valid_json(F.col("body")))
    micros = zone_free_micros(F.col("fetched_at"))
    best = F.max(F.when(ok, F.struct((-micros).alias("neg_time"), F.col("body").alias("body"),
                                     F.col("status_code").alias("status"))))
    return full.groupBy("cid").agg(best.alias("best"), F.max(failed.cast("int")).alias("failed"))


def apply_state(worklist: DataFrame, state: DataFrame) -> DataFrame:
    """Work-list rows after all responses summarised in ``state`` (cid, best, failed)."""
    joined = worklist.select(*W.COLUMNS).join(state, "cid", "left")
    status, version = F.col("status_code"), F.col("version")
    is200 = F.coalesce(status == 200, F.lit(False))
    need = W.needs_fetch(status, version, refetch_old=True)
    decoded = W.stored_json(F.col("toxicity_data_info"))
    has_best = F.col("best").isNotNull()
    action = (F.when(is200 & version.eqNullSafe(W.REPARSED_VERSION),
                     F.when(decoded.isNotNull(), "reparse").otherwise("reject"))
              .when(need & has_best, "replace")
              .when(need & F.coalesce(F.col("failed") == 1, F.lit(False)), "error")
              .otherwise("unchanged"))
    staged = joined.withColumn("action", action).withColumn("_decoded", decoded)
    a = F.col("action")
    body = F.col("best.body")
    return staged.select(
        "cid",
        F.when(a == "replace", F.col("best.status").cast("smallint"))
         .when(a == "error", F.lit(0).cast("smallint")).otherwise(status).alias("status_code"),
        F.when(a == "replace", body).when(a == "error", F.lit(None).cast("string"))
         .otherwise(F.col("toxicity_data_info")).alias("toxicity_data_info"),
        F.when(a == "replace", mine_strings(body)).when(a == "reparse", mine_strings(F.col("_decoded")))
         .when(a == "error", F.lit(None).cast(T.ArrayType(T.StringType())))
         .otherwise(F.col("toxicity_data_value")).alias("toxicity_data_value"),
        F.when(a.isin("replace", "reparse"), F.lit(W.TARGET_VERSION)).otherwise(version).alias("version"),
        "list_pos")


def run_stream_upgrade(spark: SparkSession, worklist: DataFrame, source: str, out_dir: str,
                       files_per_trigger: int | None = None,
                       file_glob: str | None = None) -> DataFrame:
    """Stream ``source`` into the work-list table under ``out_dir``; return the current table.

    The table starts as the work-list with the stored-text re-parse applied.
    Every micro-batch writes the changed per-compound states and upserts the
    changed work-list rows into the table by cid.  Rerunning with the same
    folder continues from the checkpoint.
    """
    base_path, table = f"{out_dir}/worklist_base", f"{out_dir}/worklist"
    state_table = f"{out_dir}/state"
    if not path_exists(spark, base_path):
        worklist.select(*W.COLUMNS).write.mode("overwrite").parquet(base_path)
    base = spark.read.parquet(base_path)
    if not storage.written_chunks(spark, table):
        empty = spark.createDataFrame([], STATE_SCHEMA)
        storage.write_chunks(apply_state(base, empty), table)
    reader = spark.readStream.schema(RESPONSES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    state = response_state(reader.parquet(source))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, state_table, batch_id)
        changed = spark.read.parquet(f"{state_table}/batch={batch_id}")
        rows = apply_state(base.join(changed.select("cid"), "cid", "left_semi"), changed)
        storage.merge_chunks(rows, table)

    query = (state.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table).drop("chunk")


STATE_SCHEMA = "cid bigint, best struct<neg_time:bigint,body:string,status:int>, failed int"
