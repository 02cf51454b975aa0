"""Response jobs without a SQL statement, against plain-Python walks."""

import json
import os

import pytest

from tests import reference_models as ref
from tests.test_jsonmine import walk
from toxlake.plans import ingest
from toxlake.plans.ingest import _first_section

FOLDERS = ["sf0.01", "odd"]


def _section(text, heading):
    """Reference: pre-order search of Record.Section and nested Section lists."""
    doc = json.loads(text)
    record = doc.get("Record") if isinstance(doc, dict) else None

    def visit(sections):
        for s in sections if isinstance(sections, list) else []:
            if not isinstance(s, dict):
                continue
            if s.get("TOCHeading") == heading:
                return s
            found = visit(s.get("Section"))
            if found is not None:
                return found
        return None
    return visit(record.get("Section")) if isinstance(record, dict) else None


def test_first_section_order():
    doc = {"Record": {"Section": [
        {"TOCHeading": "A", "Section": [{"TOCHeading": "T", "Information": [1, 2], "Section": [
            {"TOCHeading": "T", "Information": [1]}]}]},
        {"TOCHeading": "T", "Information": [1, 2, 3]}]}}
    text, n = _first_section(json.dumps(doc), "T")
    assert n == 2 and json.loads(text)["Information"] == [1, 2]
    assert _first_section(json.dumps(doc), "missing") == (None, None)
    assert _first_section(json.dumps({"Record": {"Section": [{"TOCHeading": "T"}]}}), "T")[1] == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_section_by_heading(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = ingest.json_section_by_heading(spark, data_dir).collect()
    bodies = [r for r in ref.load(data_dir, "responses") if r["kind"] == "full" and ref.is_json(r["body"])]
    want = sorted((r["cid"] or -1, str(r["fetched_at"]),
                   json.dumps(_section(r["body"], ingest.DEFAULT_HEADING), sort_keys=True)) for r in bodies)
    got = sorted((r["cid"] or -1, str(r["fetched_at"]),
                  json.dumps(json.loads(r["section_json"]) if r["section_json"] else None, sort_keys=True))
                 for r in rows)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_metric_mention_counts(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["pattern"]: (r["n_compounds"], r["n_strings"])
           for r in ingest.metric_mention_counts(spark, data_dir).collect()}
    good = [r for r in ref.load(data_dir, "responses")
            if r["kind"] == "full" and ref.ok2xx(r["status_code"]) and ref.is_json(r["body"])]
    latest = ref.latest(good, "full")
    want = {}
    for p in ["ld50", "ldlo", "lc50", "td50", "bcf"]:
        texts = [(cid, t) for cid, r in latest.items() for t in walk(r["body"]) if p in t.lower()]
        want[p] = (len({cid for cid, _ in texts}), len(texts))
    assert got == want


def test_measure_sources_union_counts(spark, data_dir):
    from toxlake.plans import harmonise
    union = harmonise.measure_sources_union(spark, data_dir)
    n_exports = harmonise.source_harmonise(spark, data_dir).count()
    n_parsed = ingest.measure_text_parse(spark, data_dir).count()
    counts = {r["source"]: r["count"] for r in union.groupBy("source").count().collect()}
    assert counts == {"CompTox": n_exports, "PubChem": n_parsed}
