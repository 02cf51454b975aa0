"""The work-list state machine as one join and one column of actions.

A work-list row holds the last fetch state of one compound: HTTP status,
stored response text, mined metric texts and the parser version.  An upgrade
run joins every row with the chosen landed response of its compound, decides
one action per row, and derives each output column from that action.  The
rows are never updated in place; the run produces a new snapshot.

Actions: ``keep``, ``reparse`` (stored text mined again), ``reject`` (stored
text undecodable), ``unknown_version``, ``pending`` (no response yet),
``replace`` (new response applied), ``error`` (the fetch failed: status 0,
text and values cleared), ``http_failure`` (left as is), and for the first
load ``narrow`` and ``full``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from toxlake.functions.jsonmine import (DEFAULT_PATTERNS, fixed_path_string, is_valid_json,
                                        mine_strings)
from toxlake.functions.literal import literal_to_json
from toxlake.operators.responses import is_2xx

COLUMNS = ["cid", "status_code", "toxicity_data_info", "toxicity_data_value", "version", "list_pos"]
TARGET_VERSION = "0.1.2"
REFETCHED_VERSION = "0.1.0"
REPARSED_VERSION = "0.1.1"
NARROW_VERSION = "0.1.0"
FULL_VERSION = "0.1.1"


def seed(worklist: DataFrame) -> DataFrame:
    """Every compound with empty fetch state, in the declared snapshot types."""
    return worklist.select(
        F.col("cid").cast("bigint").alias("cid"),
        F.lit(None).cast("smallint").alias("status_code"),
        F.lit(None).cast("string").alias("toxicity_data_info"),
        F.lit(None).cast(T.ArrayType(T.StringType())).alias("toxicity_data_value"),
        F.lit(None).cast("string").alias("version"),
        F.col("list_pos").cast("bigint").alias("list_pos"))


def carried_on(worklist: DataFrame, stored: DataFrame) -> DataFrame:
    """The work-list with the fetch state that an earlier run stored; compounds without one keep their own."""
    state = [c for c in COLUMNS if c not in ("cid", "list_pos")]
    before = stored.select("cid", F.struct(*state).alias("_stored"))
    return worklist.join(before, "cid", "left").select(
        "cid", *[F.when(F.col("_stored").isNotNull(), F.col(f"_stored.{c}")).otherwise(F.col(c)).alias(c) for c in state], "list_pos")


def stored_json(info: Column) -> Column:
    """Stored response as JSON text: as is when it is JSON, else decoded from a Python literal."""
    valid = is_valid_json(info)
    return F.when(valid, info).otherwise(literal_to_json(F.when(~valid, info)))


def needs_fetch(status: Column, version: Column, refetch_old: bool = True) -> Column:
    """Rows a fetcher must visit: no 200 status, or (with ``refetch_old``) version 0.1.0.

    Written without ``coalesce`` so the predicate reaches the Parquet scan.
    """
    not_ok = status.isNull() | (status != 200)
    if refetch_old:
        return not_ok | version.eqNullSafe(REFETCHED_VERSION)
    return not_ok


def upgrade(worklist: DataFrame, latest: DataFrame, refetch_old: bool = True,
            patterns: list[str] | None = None) -> DataFrame:
    """Apply the upgrade rules; ``latest`` holds one response per cid.

    With ``refetch_old`` rows at version 0.1.0 are fetched again and unknown
    versions are reported; without it every row with status 200 is kept.
    """
    patterns = patterns or DEFAULT_PATTERNS
    resp = latest.select(F.col("cid"), F.col("status_code").alias("_r_status"),
                         F.col("body").alias("_r_body"), F.lit(True).alias("_r_exists"))
    joined = worklist.select(*COLUMNS).join(resp, "cid", "left")

    status, version = F.col("status_code"), F.col("version")
    is200 = F.coalesce(status == 200, F.lit(False))
    decoded = stored_json(F.col("toxicity_data_info"))
    reparse = F.when(decoded.isNotNull(), "reparse").otherwise("reject")
    r_status, r_body = F.col("_r_status"), F.col("_r_body")
    r_ok = is_2xx(r_status) & is_valid_json(r_body)
    r_error = r_status.isNull() | (is_2xx(r_status) & ~is_valid_json(r_body))
    fetch = (F.when(F.col("_r_exists").isNull(), "pending").when(r_ok, "replace")
             .when(r_error, "error").otherwise("http_failure"))
    if refetch_old:
        action = (F.when(is200 & version.eqNullSafe(TARGET_VERSION), "keep")
                  .when(is200 & version.eqNullSafe(REPARSED_VERSION), reparse)
                  .when(is200 & ~version.eqNullSafe(REFETCHED_VERSION), "unknown_version")
                  .otherwise(fetch))
    else:
        action = (F.when(is200 & version.eqNullSafe(REPARSED_VERSION), reparse)
                  .when(is200, "keep").otherwise(fetch))
    staged = joined.withColumn("action", action).withColumn("_decoded", decoded)
    a = F.col("action")
    return staged.select(
        "cid",
        F.when(a == "replace", r_status.cast("smallint")).when(a == "error", F.lit(0).cast("smallint"))
         .otherwise(status).alias("status_code"),
        F.when(a == "replace", r_body).when(a == "error", F.lit(None).cast("string"))
         .otherwise(F.col("toxicity_data_info")).alias("toxicity_data_info"),
        F.when(a == "replace", mine_strings(r_body, patterns))
         .when(a == "reparse", mine_strings(F.col("_decoded"), patterns))
         .when(a == "error", F.lit(None).cast(T.ArrayType(T.StringType())))
         .otherwise(F.col("toxicity_data_value")).alias("toxicity_data_value"),
        F.when(a.isin("replace", "reparse"), F.lit(TARGET_VERSION)).otherwise(version).alias("version"),
        "list_pos", "action")


def first_load(worklist: DataFrame, narrow: DataFrame, full: DataFrame) -> DataFrame:
    """First-load rules: narrow response first, the full section as fallback."""
    n = narrow.select("cid", F.col("status_code").alias("_n_status"), F.col("body").alias("_n_body"),
                      F.lit(True).alias("_n_exists"))
    f = full.select("cid", F.col("status_code").alias("_f_status"), F.col("body").alias("_f_body"),
                    F.lit(True).alias("_f_exists"))
    joined = worklist.select(*COLUMNS).join(n, "cid", "left").join(f, "cid", "left")
    status = F.col("status_code")
    is200 = F.coalesce(status == 200, F.lit(False))
    n_status, f_status = F.col("_n_status"), F.col("_f_status")
    n_value = fixed_path_string(F.col("_n_body"))
    n_exists, f_exists = F.col("_n_exists").isNotNull(), F.col("_f_exists").isNotNull()
    n_used = n_exists & (n_status.isNull() | is_2xx(n_status))
    f_ok = is_2xx(f_status) & is_valid_json(F.col("_f_body"))
    f_error = f_exists & (f_status.isNull() | (is_2xx(f_status) & ~is_valid_json(F.col("_f_body"))))
    action = (F.when(is200, "keep")
              .when(n_used & is_2xx(n_status) & n_value.isNotNull(), "narrow")
              .when(n_used, "error")
              .when(f_ok, "full").when(f_error, "error")
              .when(~n_exists & ~f_exists, "pending").otherwise("http_failure"))
    staged = joined.withColumn("action", action)
    a = F.col("action")
    return staged.select(
        "cid",
        F.when(a == "narrow", n_status.cast("smallint")).when(a == "full", f_status.cast("smallint"))
         .when(a == "error", F.lit(0).cast("smallint")).otherwise(status).alias("status_code"),
        F.when(a == "narrow", F.col("_n_body")).when(a == "full", F.col("_f_body"))
         .when(a == "error", F.lit(None).cast("string"))
         .otherwise(F.col("toxicity_data_info")).alias("toxicity_data_info"),
        F.when(a == "narrow", F.array(n_value))
         .when(a == "error", F.lit(None).cast(T.ArrayType(T.StringType())))
         .otherwise(F.col("toxicity_data_value")).alias("toxicity_data_value"),
        F.when(a == "narrow", F.lit(NARROW_VERSION)).when(a == "full", F.lit(FULL_VERSION))
         .otherwise(F.col("version")).alias("version"),
        "list_pos", "action")
