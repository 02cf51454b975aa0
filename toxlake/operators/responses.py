"""Choosing landed responses: the latest attempt per compound and kind.

Every upgrade decision rests on one response per (cid, kind): the latest by
``fetched_at``; among equal times a 2xx answer wins, then the greatest body
(a missing body loses).  Written as ``max(struct(...))`` per key so the
aggregate combines on the map side: a compound retried a hundred thousand
times sends one row per map task, not all of its attempts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from toxlake.functions.jsonmine import is_valid_json


def is_2xx(status: Column) -> Column:
    return F.coalesce(status.between(200, 299), F.lit(False))


def _pick(df: DataFrame) -> Column:
    return F.max(F.struct(
        F.col("fetched_at").alias("fetched_at"), is_2xx(F.col("status_code")).alias("ok"),
        F.col("body").alias("body"), F.col("status_code").alias("status_code"),
        F.col("query").alias("query")))


def latest_response(responses: DataFrame, kinds: list[str] | None = None,
                    keys: tuple[str, ...] = ("cid", "kind")) -> DataFrame:
    """One row per key: ``cid, kind, status_code, body, fetched_at``."""
    df = responses.filter(F.col("cid").isNotNull())
    if kinds:
        df = df.filter(F.col("kind").isin(kinds))
    picked = df.groupBy(*keys).agg(_pick(df).alias("_r"))
    return picked.select(*keys, F.col("_r.status_code").alias("status_code"),
                         F.col("_r.body").alias("body"), F.col("_r.fetched_at").alias("fetched_at"))


def latest_with_attempts(responses: DataFrame) -> DataFrame:
    """Latest response per (cid, kind) and the number of distinct attempts.

    Exact repeated rows count once: a first aggregate removes them (combining
    on the map side), the second picks the latest and counts.
    """
    distinct = responses.filter(F.col("cid").isNotNull()).distinct()
    picked = distinct.groupBy("cid", "kind").agg(_pick(distinct).alias("_r"),
                                                 F.count(F.lit(1)).alias("n_attempts"))
    return picked.select("cid", "kind", F.col("_r.status_code").alias("status_code"),
                         F.col("_r.body").alias("body"), F.col("_r.fetched_at").alias("fetched_at"),
                         F.col("n_attempts").cast("bigint"))


def latest_success(responses: DataFrame, kind: str) -> DataFrame:
    """Per cid: the latest ``kind`` response with a 2xx status and a valid JSON body."""
    ok = responses.filter(F.col("cid").isNotNull() & (F.col("kind") == kind)
                          & is_2xx(F.col("status_code")) & is_valid_json(F.col("body")))
    return latest_response(ok, keys=("cid",))
