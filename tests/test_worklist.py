"""Work-list jobs against the row-by-row rules in ``tests.reference_models``."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests import reference_models as ref
from toxlake.plans import ingest
from toxlake.streaming import worklist_stream

FOLDERS = ["sf0.01", "odd"]
COLS = ["cid", "status_code", "toxicity_data_info", "toxicity_data_value", "version", "list_pos"]


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _as_dict(rows, with_action=True):
    return {r["cid"]: tuple(r[c] for c in COLS + (["action"] if with_action else [])) for r in rows}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("refetch_old", [True, False])
def test_upgrade_rules(spark, folder, refetch_old, tmp_path):
    data_dir = _dir(folder)
    job = ingest.worklist_upgrade if refetch_old else ingest.worklist_upgrade_keep_010
    got = _as_dict(job(spark, data_dir, out_dir=str(tmp_path)).collect())
    responses = ref.latest(ref.load(data_dir, "responses"), "full")
    want = {}
    for row in ref.load(data_dir, "worklist"):
        out, action = ref.upgrade(row, responses.get(row["cid"]), refetch_old)
        want[row["cid"]] = tuple(out[c] for c in COLS) + (action,)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_upgrade_is_idempotent(spark, folder, tmp_path):
    data_dir = _dir(folder)
    first = ingest.worklist_upgrade(spark, data_dir, out_dir=str(tmp_path / "a"))
    responses = ingest._responses(spark, data_dir)
    again = ingest.run_upgrade(spark, first.drop("action"), responses, True)
    assert _as_dict(again.collect(), False) == _as_dict(first.collect(), False)


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_load_rules(spark, folder, tmp_path):
    data_dir = _dir(folder)
    got = _as_dict(ingest.worklist_first_load(spark, data_dir, out_dir=str(tmp_path)).collect())
    responses = ref.load(data_dir, "responses")
    narrow, full = ref.latest(responses, "narrow"), ref.latest(responses, "full")
    want = {}
    for row in ref.load(data_dir, "worklist"):
        out, action = ref.first_load(row, narrow.get(row["cid"]), full.get(row["cid"]))
        want[row["cid"]] = tuple(out[c] for c in COLS) + (action,)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_range_upgrade(spark, folder, tmp_path):
    data_dir = _dir(folder)
    full = {r["cid"]: r for r in ingest.worklist_upgrade(spark, data_dir, out_dir=str(tmp_path / "f")).collect()}
    part = ingest.worklist_range_upgrade(spark, data_dir, out_dir=str(tmp_path / "r")).collect()
    positions = sorted(r["list_pos"] for r in ref.load(data_dir, "worklist"))
    begin, end = positions[(len(positions) - 1) // 4], positions[3 * (len(positions) - 1) // 4]
    original = {r["cid"]: r for r in ref.load(data_dir, "worklist")}
    for r in part:
        if begin <= r["list_pos"] <= end:
            assert r.asDict() == full[r["cid"]].asDict()
        else:
            assert r["action"] == "out_of_range"
            assert tuple(r[c] for c in COLS) == tuple(original[r["cid"]][c] for c in COLS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_legacy_decode(spark, folder, tmp_path):
    data_dir = _dir(folder)
    got = {r["cid"]: (r["form"], r["info_json"]) for r in
           ingest.worklist_legacy_decode(spark, data_dir, out_dir=str(tmp_path)).collect()}
    import json
    for row in ref.load(data_dir, "worklist"):
        text = row["toxicity_data_info"]
        if text is None:
            assert row["cid"] not in got
            continue
        form, info = got[row["cid"]]
        want = ref.literal_json(text)
        if ref.is_json(text):
            assert form == "json" and info == text
        elif want is None:
            assert form == "invalid" and info is None
        else:
            assert form == "literal" and json.loads(info) == json.loads(want)


def _desc(body):
    # Sort key putting the greatest body first and a missing body last.
    if body is None:
        return (1, ())
    return (0, tuple(-ord(ch) for ch in body) + (1,))


def test_later_run_changes_the_stored_table(spark, tmp_path):
    """Responses that land after the first run reach the table, and a later run starts from it."""
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    state = "cid long, status_code smallint, toxicity_data_info string, toxicity_data_value array<string>, version string, list_pos long"
    spark.createDataFrame([(c, None, None, None, None, c) for c in (1, 2, 3)], state).write.parquet(f"{data}/worklist.parquet")
    answer = lambda cid, text: (cid, "full", 200, '{"String":"LD50 %s"}' % text, None, datetime.datetime(2024, 3, 1 + cid))
    schema = "cid long, kind string, status_code int, body string, query string, fetched_at timestamp_ntz"
    land = lambda rows: spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{data}/responses.parquet")
    stored = lambda: {r["cid"]: r["toxicity_data_value"] for r in spark.read.parquet(f"{out}/worklist").collect()}
    land([answer(1, "a")])
    ingest.worklist_upgrade(spark, data, out)
    assert stored() == {1: ["LD50 a"], 2: None, 3: None}
    land([answer(2, "b")])
    actions = {r["cid"]: r["action"] for r in ingest.worklist_upgrade(spark, data, out).collect()}
    assert actions == {1: "keep", 2: "replace", 3: "pending"}
    assert stored() == {1: ["LD50 a"], 2: ["LD50 b"], 3: None}


def test_later_range_run_keeps_stored_successes(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    state = "cid long, status_code smallint, toxicity_data_info string, toxicity_data_value array<string>, version string, list_pos long"
    spark.createDataFrame([(c, None, None, None, None, c) for c in (1, 2, 3)], state).write.parquet(f"{data}/worklist.parquet")
    schema = "cid long, kind string, status_code int, body string, query string, fetched_at timestamp_ntz"
    land = lambda status, body, day: spark.createDataFrame(
        [(c, "full", status, body, None, datetime.datetime(2024, 3, day)) for c in (1, 2, 3)], schema).write.mode("overwrite").parquet(f"{data}/responses.parquet")
    land(200, '{"String":"LD50 a"}', 1)
    ingest.worklist_range_upgrade(spark, data, 1, 2, out)
    land(404, "{}", 2)
    second = {r["cid"]: r for r in ingest.worklist_range_upgrade(spark, data, 2, 3, out).collect()}
    stored = {r["cid"]: r for r in spark.read.parquet(f"{out}/worklist").collect()}
    for rows in (second, stored):
        assert [rows[c]["toxicity_data_value"] for c in (1, 2, 3)] == [["LD50 a"], ["LD50 a"], None]
        assert [rows[c]["status_code"] for c in (1, 2)] == [200, 200]


def test_fetch_order_does_not_depend_on_the_time_zone(spark):
    times = [datetime.datetime(2024, 3, 10, 2, 30, 0, 5), datetime.datetime(2024, 3, 10, 3, 10), datetime.datetime(1969, 12, 31, 23, 59, 59, 999999)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):  # clocks there skip from 02:00 to 03:00 on that day
            spark.conf.set("spark.sql.session.timeZone", name)
            got = [r[0] for r in rows.select(worklist_stream.zone_free_micros(F.col("t"))).collect()]
            assert got == [(t - datetime.datetime(1970, 1, 1)) // datetime.timedelta(microseconds=1) for t in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
