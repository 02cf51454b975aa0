"""Plain-Python statements of the work-list rules, row by row, for tests."""

from __future__ import annotations

import ast
import json

import pyarrow.parquet as pq

from tests.test_jsonmine import walk

FIXED = ["Record", "Section", 0, "Section", 0, "Section", 0, "Information", 0, "Value",
         "StringWithMarkup", 0, "String"]


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def is_json(text):
    if text is None:
        return False
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def ok2xx(status):
    return status is not None and 200 <= status <= 299


def latest(responses, kind):
    best = {}
    for r in responses:
        if r["cid"] is None or r["kind"] != kind:
            continue
        key = (r["fetched_at"], ok2xx(r["status_code"]), r["body"] is not None, r["body"] or "",
               r["status_code"] is not None, r["status_code"] or 0, r["query"] is not None, r["query"] or "")
        if r["cid"] not in best or key > best[r["cid"]][0]:
            best[r["cid"]] = (key, r)
    return {c: v[1] for c, v in best.items()}


def literal_json(text):
    if text is None:
        return None
    if is_json(text):
        return text
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    try:
        return json.dumps(value, allow_nan=False)
    except (ValueError, TypeError):
        return None


def upgrade(row, resp, refetch_old=True):
    out = dict(row)
    status, version = row["status_code"], row["version"]
    is200 = status == 200
    if refetch_old:
        if is200 and version == "0.1.2":
            return out, "keep"
        if is200 and version == "0.1.1":
            return _reparse(out)
        if is200 and version != "0.1.0":
            return out, "unknown_version"
    else:
        if is200 and version == "0.1.1":
            return _reparse(out)
        if is200:
            return out, "keep"
    if resp is None:
        return out, "pending"
    rs, body = resp["status_code"], resp["body"]
    if ok2xx(rs) and is_json(body):
        out.update(status_code=rs, toxicity_data_info=body, toxicity_data_value=walk(body), version="0.1.2")
        return out, "replace"
    if rs is None or (ok2xx(rs) and not is_json(body)):
        out.update(status_code=0, toxicity_data_info=None, toxicity_data_value=None)
        return out, "error"
    return out, "http_failure"


def _reparse(out):
    decoded = literal_json(out["toxicity_data_info"])
    if decoded is None:
        return out, "reject"
    out.update(toxicity_data_value=walk(decoded), version="0.1.2")
    return out, "reparse"


def fixed_value(body):
    if not is_json(body):
        return None
    node = json.loads(body)
    for step in FIXED:
        try:
            node = node[step]
        except (KeyError, IndexError, TypeError):
            return None
    return node if isinstance(node, str) else None


def first_load(row, narrow, full):
    out = dict(row)
    if row["status_code"] == 200:
        return out, "keep"
    if narrow is not None and (narrow["status_code"] is None or ok2xx(narrow["status_code"])):
        value = fixed_value(narrow["body"]) if ok2xx(narrow["status_code"]) else None
        if value is not None:
            out.update(status_code=narrow["status_code"], toxicity_data_info=narrow["body"],
                       toxicity_data_value=[value], version="0.1.0")
            return out, "narrow"
        out.update(status_code=0, toxicity_data_info=None, toxicity_data_value=None)
        return out, "error"
    if full is not None:
        if ok2xx(full["status_code"]) and is_json(full["body"]):
            out.update(status_code=full["status_code"], toxicity_data_info=full["body"], version="0.1.1")
            return out, "full"
        if full["status_code"] is None or ok2xx(full["status_code"]):
            out.update(status_code=0, toxicity_data_info=None, toxicity_data_value=None)
            return out, "error"
    if narrow is None and full is None:
        return out, "pending"
    return out, "http_failure"
