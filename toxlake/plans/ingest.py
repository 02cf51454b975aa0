"""Jobs of the incremental ingest: landed responses, JSON mining and the
work-list snapshots moved through the status/version state machine."""

from __future__ import annotations

import hashlib
import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from toxlake.functions.jsonmine import DEFAULT_PATTERNS, fixed_path_string, is_valid_json, mine_strings
from toxlake.functions.literal import literal_to_json
from toxlake.functions.measure import first_measurement, is_parsed, parse_measure
from toxlake.operators import worklist as W
from toxlake.operators.ranking import global_positions
from toxlake.operators.responses import is_2xx, latest_response, latest_success, latest_with_attempts
from toxlake.plans.reuse import input_files
from toxlake.session import freeze, run_folder
from toxlake.sources import storage
from toxlake.sources.schemas import WORKLIST
from toxlake.sources.tables import read_table

DEFAULT_HEADING = "Non-Human Toxicity Values"


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def _worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "worklist")


# --------------------------------------------------------------------------
# landed responses

def response_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last landed response per (cid, kind) and the number of distinct attempts."""
    return latest_with_attempts(_responses(spark, data_dir))


RESPONSE_LATEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM responses WHERE cid IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY cid, kind ORDER BY fetched_at DESC,
             coalesce(status_code BETWEEN 200 AND 299, false) DESC, body DESC NULLS LAST,
             status_code DESC NULLS LAST, query DESC NULLS LAST) AS rk,
             count(*) OVER (PARTITION BY cid, kind) AS n FROM d)
SELECT cid, kind, status_code, body, fetched_at, n::BIGINT AS n_attempts FROM r WHERE rk = 1
"""


def cid_lookup_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound id for each looked-up structure text: first id of the latest good answer."""
    return resolve_lookups(_responses(spark, data_dir))


def resolve_lookups(responses: DataFrame) -> DataFrame:
    """``query, cid, n_attempts`` from lookup responses."""
    lookups = responses.filter((F.col("kind") == "lookup") & F.col("query").isNotNull())
    ids = F.get_json_object("body", "$.IdentifierList.CID")
    good = (is_2xx(F.col("status_code")) & is_valid_json(F.col("body"))
            & F.coalesce(F.json_array_length(ids) > 0, F.lit(False)))
    best = F.max(F.when(good, F.struct(F.col("fetched_at"), F.col("body"))))
    per_query = lookups.groupBy("query").agg(best.alias("_b"), F.count(F.lit(1)).alias("n_attempts"))
    first_id = F.get_json_object(F.col("_b.body"), "$.IdentifierList.CID[0]").try_cast("bigint")
    return per_query.select("query", first_id.alias("cid"), F.col("n_attempts").cast("bigint"))


CID_LOOKUP_RESOLVE_SQL = """
WITH l AS (SELECT * FROM responses WHERE kind = 'lookup' AND query IS NOT NULL),
n AS (SELECT query, count(*) AS n_attempts FROM l GROUP BY query),
ok AS (SELECT query, fetched_at, body FROM l WHERE status_code BETWEEN 200 AND 299 AND json_valid(body)
       AND json_array_length(body, '$.IdentifierList.CID') > 0),
best AS (SELECT query, arg_max(body, (fetched_at, body)) AS body FROM ok GROUP BY query)
SELECT n.query, TRY_CAST(json_extract(best.body, '$.IdentifierList.CID[0]') AS BIGINT) AS cid, n.n_attempts::BIGINT AS n_attempts
FROM n LEFT JOIN best USING (query)
"""


def approx_distinct_compounds(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct compounds per (kind, status) with a HyperLogLog++ sketch."""
    df = _responses(spark, data_dir).filter(F.col("cid").isNotNull())
    return df.groupBy("kind", "status_code").agg(
        F.approx_count_distinct("cid", rsd).cast("bigint").alias("n_cids"))


# --------------------------------------------------------------------------
# JSON mining

def json_mine_strings(spark: SparkSession, data_dir: str,
                      patterns: list[str] | None = None) -> DataFrame:
    """Metric texts under ``String`` keys of every full or narrow response, in document order."""
    df = _responses(spark, data_dir).filter(
        F.col("body").isNotNull() & F.col("kind").isin("full", "narrow"))
    return df.select("cid", "kind", "fetched_at",
                     mine_strings(F.col("body"), patterns or DEFAULT_PATTERNS).alias("matches"))


def json_fixed_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric text at the fixed nested path of each narrow response."""
    df = _responses(spark, data_dir).filter(F.col("kind") == "narrow")
    value = fixed_path_string(F.col("body"))
    return df.select("cid", "fetched_at", "status_code", value.isNotNull().alias("found"),
                     value.alias("value"))


JSON_FIXED_PATH_SQL = """
WITH r AS (SELECT cid, fetched_at, status_code,
    CASE WHEN json_valid(body) AND json_type(body, '$.Record.Section[0].Section[0].Section[0].Information[0].Value.StringWithMarkup[0].String') = 'VARCHAR'
         THEN json_extract_string(body, '$.Record.Section[0].Section[0].Section[0].Information[0].Value.StringWithMarkup[0].String') END AS value
    FROM responses WHERE kind = 'narrow')
SELECT cid, fetched_at, status_code, value IS NOT NULL AS found, value FROM r
"""


def _first_section(text: str | None, heading: str) -> tuple[str | None, int | None]:
    if text is None:
        return None, None
    try:
        doc = json.loads(text)
    except (ValueError, RecursionError):
        return None, None
    record = doc.get("Record") if isinstance(doc, dict) else None
    stack = [record.get("Section")] if isinstance(record, dict) else []
    # Depth-first, pre-order over nested Section lists: document order of objects.
    pending = [iter(s) for s in stack if isinstance(s, list)]
    while pending:
        try:
            section = next(pending[-1])
        except StopIteration:
            pending.pop()
            continue
        if not isinstance(section, dict):
            continue
        if section.get("TOCHeading") == heading:
            info = section.get("Information")
            return json.dumps(section, ensure_ascii=False), len(info) if isinstance(info, list) else 0
        children = section.get("Section")
        if isinstance(children, list):
            pending.append(iter(children))
    return None, None


def section_by_heading(heading: str):
    """Pandas UDF: (section JSON, Information count) of the first section with ``heading``."""
    @pandas_udf(T.StructType([T.StructField("section_json", T.StringType()),
                              T.StructField("n_information", T.IntegerType())]))
    def pick(bodies: pd.Series) -> pd.DataFrame:
        found = [_first_section(b, heading) for b in bodies]
        return pd.DataFrame({"section_json": [f[0] for f in found],
                             "n_information": pd.array([f[1] for f in found], dtype="Int32")})
    return pick


def json_section_by_heading(spark: SparkSession, data_dir: str,
                            heading: str = DEFAULT_HEADING) -> DataFrame:
    """The first section titled ``heading`` of every full response with a JSON body."""
    df = _responses(spark, data_dir).filter((F.col("kind") == "full") & is_valid_json(F.col("body")))
    picked = df.select("cid", "fetched_at", section_by_heading(heading)(F.col("body")).alias("s"))
    return picked.select("cid", "fetched_at", "s.section_json", "s.n_information")


def metric_mention_counts(spark: SparkSession, data_dir: str,
                          patterns: list[str] | None = None) -> DataFrame:
    """Compounds and texts mentioning each metric in each compound's latest good full response."""
    patterns = patterns or DEFAULT_PATTERNS
    latest = latest_success(_responses(spark, data_dir), "full")
    texts = latest.select("cid", F.explode(mine_strings(F.col("body"), patterns)).alias("text"))
    pats = spark.createDataFrame([(p,) for p in patterns], "pattern string")
    hits = texts.select("cid", F.lower("text").alias("t"),
                        F.explode(F.array(*[F.lit(p) for p in patterns])).alias("pattern")) \
        .filter(F.contains(F.col("t"), F.col("pattern")))
    counts = hits.groupBy("pattern").agg(F.countDistinct("cid").alias("n_compounds"),
                                         F.count(F.lit(1)).alias("n_strings"))
    return pats.join(counts, "pattern", "left").select(
        "pattern", F.coalesce("n_compounds", F.lit(0)).cast("bigint").alias("n_compounds"),
        F.coalesce("n_strings", F.lit(0)).cast("bigint").alias("n_strings"))


def measure_text_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Metric, species, route, qualifier, value, unit and duration of every mined metric text.

    Texts come from each compound's latest successful full response; texts
    that do not parse are written to a reject table.
    """
    parsed = freeze(parsed_measures(_responses(spark, data_dir)))
    out_dir = out_dir or run_folder(spark, "measure_text_parse")
    parsed.filter(~F.col("ok")).select("cid", "position", "text") \
        .write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return parsed.filter(F.col("ok")).drop("ok")


def parsed_measures(responses: DataFrame) -> DataFrame:
    """Mined texts of each compound's latest good full response, parsed; ``ok`` marks parsed ones."""
    latest = latest_success(responses, "full")
    texts = latest.select("cid", F.posexplode(mine_strings(F.col("body"))).alias("position", "text"))
    m = parse_measure(F.col("text"))
    return texts.select("cid", "position", "text", m.alias("m"), is_parsed(m).alias("ok")) \
        .select("cid", "position", "text", "m.*", "ok")


def compound_ld50_values(spark: SparkSession, data_dir: str, target_unit: str = "mg/kg") -> DataFrame:
    """LD50 texts of each compound's latest good full response, with the first value in each, in mg/kg.

    ``low`` and ``high`` are equal for a single number, and null where a text has
    no measurement or one that cannot be converted.
    """
    factors = read_table(spark, data_dir, "unit_factors")
    units = [r["unit"] for r in factors.select("unit").distinct().collect()]  # a small dictionary of known units
    latest = latest_success(_responses(spark, data_dir), "full")
    texts = latest.select("cid", F.explode(F.array_distinct(mine_strings(F.col("body")))).alias("text")).where(F.contains(F.lower("text"), F.lit("ld50")))
    read = texts.withColumn("m", first_measurement(F.col("text"), units)).withColumn("unit", F.col("m.unit"))
    known = factors.where((F.col("base_unit") == target_unit) & F.col("factor").isNotNull()).select("unit", "factor")
    return read.join(known, "unit", "left").select(
        "cid", "text", F.when(F.col("factor").isNotNull(), F.col("m.qualifier")).alias("qualifier"),
        (F.col("m.low") * F.col("factor")).alias("low"), (F.col("m.high") * F.col("factor")).alias("high"))


# --------------------------------------------------------------------------
# work-list snapshots

def worklist_seed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Empty typed snapshot of every compound id; written as a table."""
    out_dir = out_dir or run_folder(spark, "worklist_seed")
    W.seed(_worklist(spark, data_dir)).write.mode("overwrite").parquet(f"{out_dir}/worklist")
    return spark.read.schema(WORKLIST).parquet(f"{out_dir}/worklist")


WORKLIST_SEED_SQL = """
SELECT cid, NULL::SMALLINT AS status_code, NULL::VARCHAR AS toxicity_data_info,
       NULL::VARCHAR[] AS toxicity_data_value, NULL::VARCHAR AS version, list_pos FROM worklist
"""


def worklist_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a fetcher still has to visit under the upgrade rules."""
    wl = _worklist(spark, data_dir)
    return wl.filter(W.needs_fetch(F.col("status_code"), F.col("version"))) \
        .select("cid", "list_pos", "status_code", "version")


WORKLIST_PENDING_SQL = """
SELECT cid, list_pos, status_code, version FROM worklist
WHERE status_code IS NULL OR status_code <> 200 OR version = '0.1.0'
"""


def run_upgrade(spark: SparkSession, worklist: DataFrame, responses: DataFrame,
                refetch_old: bool = True) -> DataFrame:
    """Upgrade result of every work-list row (with ``action``), materialised once."""
    latest = latest_response(responses, ["full"], keys=("cid",))
    return freeze(W.upgrade(worklist, latest, refetch_old=refetch_old))


def upgrade_stored(spark: SparkSession, data_dir: str, out_dir: str, refetch_old: bool) -> DataFrame:
    """Upgrade the work-list and merge the result into the table under ``out_dir``.

    A run starts from the stored table where there is one.  Its rows are staged
    in a folder of its own, then merged by cid; rejected rows are kept apart
    with their stored text.  After a stop, a run over the same input files goes
    on with what was staged and merged; other inputs start a new run.
    """
    table = f"{out_dir}/worklist"
    inputs = hashlib.md5(repr([refetch_old, *(input_files(spark, data_dir, t) for t in ("worklist", "responses"))]).encode()).hexdigest()
    run = storage.unfinished_run(spark, f"{out_dir}/runs", inputs)
    if not storage.path_exists(spark, f"{run}/rows/_SUCCESS"):
        worklist = _worklist(spark, data_dir)
        if storage.written_chunks(spark, table):
            worklist = W.carried_on(worklist, spark.read.parquet(table))
        latest = latest_response(_responses(spark, data_dir), ["full"], keys=("cid",))
        storage.write_snapshot(W.upgrade(worklist, latest, refetch_old=refetch_old), f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    storage.merge_run(rows, table, run)
    (rows.filter(F.col("action") == "reject").select("cid", "list_pos", "version", "toxicity_data_info")
     .write.mode("overwrite").parquet(f"{out_dir}/rejected"))
    storage.finish_run(spark, run)
    return rows.drop("chunk")


def worklist_upgrade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every work-list row brought to version 0.1.2 (rows at 0.1.0 fetched again); stored in chunks."""
    return upgrade_stored(spark, data_dir, out_dir or run_folder(spark, "worklist_upgrade"), True)


def worklist_upgrade_keep_010(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Keep-200 rules: rows with status 200 are never fetched again, whatever their version."""
    return upgrade_stored(spark, data_dir, out_dir or run_folder(spark, "worklist_upgrade_keep_010"), False)


def worklist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (action, resulting status, resulting version) of an upgrade run."""
    latest = latest_response(_responses(spark, data_dir), ["full"], keys=("cid",))
    result = W.upgrade(_worklist(spark, data_dir), latest)
    return result.groupBy("action", "status_code", "version").agg(
        F.count(F.lit(1)).alias("n_rows"))


def quartile_range(worklist: DataFrame) -> tuple[int, int]:
    """25th and 75th percentile of list_pos, each the nearest lower value."""
    ranked = global_positions(worklist.select("list_pos"), ["list_pos"], "_pos")
    n = ranked.count()
    if n == 0:
        return 0, -1
    want = {(n - 1) // 4: "begin", (3 * (n - 1)) // 4: "end"}
    rows = ranked.filter(F.col("_pos").isin(list(want))).collect()
    got = {want[r["_pos"]]: r["list_pos"] for r in rows}
    return int(got["begin"]), int(got["end"])


def worklist_range_upgrade(spark: SparkSession, data_dir: str, begin: int | None = None,
                           end: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Upgrade only rows with begin ≤ list_pos ≤ end; rewrite only the chunks they touch.

    Without ``begin``/``end`` the range runs from the 25th to the 75th
    percentile of list_pos (each the nearest lower value).
    """
    wl = _worklist(spark, data_dir)
    if begin is None or end is None:
        begin, end = quartile_range(wl)
    out_dir = out_dir or run_folder(spark, "worklist_range_upgrade")
    table = f"{out_dir}/worklist"
    in_range = F.col("list_pos").between(begin, end)
    if storage.written_chunks(spark, table):
        # What an earlier run stored goes on; frozen, as the merge replaces the files behind it.
        wl = freeze(W.carried_on(wl, spark.read.parquet(table)))
    else:
        storage.write_chunks(wl.withColumn("action", F.lit("out_of_range")), table)
    upgraded = run_upgrade(spark, wl.filter(in_range), _responses(spark, data_dir), True)
    storage.merge_chunks(upgraded, table)
    outside = wl.filter(~in_range).select(*W.COLUMNS, F.lit("out_of_range").alias("action"))
    return upgraded.unionByName(outside)


def worklist_first_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First load: narrow response first, full section as fallback; snapshot written."""
    responses = _responses(spark, data_dir)
    narrow = latest_response(responses, ["narrow"], keys=("cid",))
    full = latest_response(responses, ["full"], keys=("cid",))
    result = freeze(W.first_load(_worklist(spark, data_dir), narrow, full))
    out_dir = out_dir or run_folder(spark, "worklist_first_load")
    result.write.mode("overwrite").parquet(f"{out_dir}/worklist")
    return result


def worklist_legacy_decode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored response text as JSON: 'json', decoded 'literal', or quarantined 'invalid'."""
    wl = _worklist(spark, data_dir).filter(F.col("toxicity_data_info").isNotNull())
    info = F.col("toxicity_data_info")
    valid = is_valid_json(info)
    decoded = literal_to_json(F.when(~valid, info))
    staged = freeze(wl.select("cid", "list_pos", info.alias("text"), valid.alias("_json"),
                              decoded.alias("_lit")))
    form = F.when(F.col("_json"), "json").when(F.col("_lit").isNotNull(), "literal").otherwise("invalid")
    result = staged.select("cid", "list_pos", "text", form.alias("form"),
                           F.when(F.col("_json"), F.col("text")).otherwise(F.col("_lit")).alias("info_json"))
    out_dir = out_dir or run_folder(spark, "worklist_legacy_decode")
    result.filter(F.col("form") == "invalid").select("cid", "list_pos", "text") \
        .write.mode("overwrite").parquet(f"{out_dir}/invalid")
    return result.select("cid", "form", "info_json")


def worklist_chunk_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the work-list in chunks of 10,000 list positions; report each chunk."""
    out_dir = out_dir or run_folder(spark, "worklist_chunk_snapshot")
    storage.write_snapshot(_worklist(spark, data_dir), f"{out_dir}/worklist")
    stored = spark.read.parquet(f"{out_dir}/worklist")
    return stored.groupBy("chunk").agg(F.count(F.lit(1)).alias("n_rows"), F.min("cid").alias("min_cid"),
                                       F.max("cid").alias("max_cid"))


WORKLIST_CHUNK_SNAPSHOT_SQL = """
SELECT list_pos // 10000 AS chunk, count(*) AS n_rows, min(cid) AS min_cid, max(cid) AS max_cid
FROM worklist GROUP BY 1
"""

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}

WORKLIST_CSV_SCHEMA = T.StructType([
    T.StructField("cid", T.LongType()), T.StructField("status_code", T.ShortType()),
    T.StructField("toxicity_data_info", T.StringType()), T.StructField("value_json", T.StringType()),
    T.StructField("version", T.StringType()), T.StructField("list_pos", T.LongType()),
])


def worklist_export_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Work-list written as CSV (metric lists as JSON text) and read back with its declared schema."""
    out_dir = out_dir or run_folder(spark, "worklist_export_csv")
    wl = _worklist(spark, data_dir)
    as_text = wl.select("cid", "status_code", "toxicity_data_info",
                        F.to_json("toxicity_data_value").alias("value_json"), "version", "list_pos")
    as_text.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out_dir}/worklist_csv")
    # An unquoted empty field is null, a quoted one ("") is the empty string.
    read_opts = dict(CSV_OPTIONS, nullValue="\u0000", emptyValue="", mode="FAILFAST")
    return spark.read.schema(WORKLIST_CSV_SCHEMA).options(**read_opts).csv(f"{out_dir}/worklist_csv")


WORKLIST_EXPORT_CSV_SQL = """
SELECT cid, status_code, toxicity_data_info, to_json(toxicity_data_value)::VARCHAR AS value_json, version, list_pos
FROM worklist
"""
