"""Index checks against brute force written with Python's json module, row by row."""

import json
import os

import pyarrow.parquet as pq
import pytest

from compare import data_dir
from docweave.plans import documents, index
from docweave.schemas import DOCUMENT_FIELDS

TEXT = ("id", "title", "description")
LISTS = ("genres", "actors_names", "writers_names", "directors_names")
PEOPLE = ("actors", "writers", "directors")


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _parse(body):
    try:
        return json.loads(body, object_pairs_hook=_no_duplicates)
    except (ValueError, TypeError):
        return None


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _reason(body):
    if body is None:
        return "null_body"
    v = _parse(body)
    if not isinstance(v, dict):
        return "not_json"
    if set(v) - set(DOCUMENT_FIELDS):
        return "unknown_field"
    for f in PEOPLE:
        x = v.get(f)
        objs = [x] if isinstance(x, dict) else [e for e in x if isinstance(e, dict)] \
            if isinstance(x, list) else []
        if any(set(o) - {"id", "full_name"} for o in objs):
            return "unknown_field"

    def person_ok(o):
        return isinstance(o, dict) and all(o.get(k) is None or isinstance(o[k], str)
                                           for k in ("id", "full_name"))
    for f in TEXT:
        if f in v and not (v[f] is None or isinstance(v[f], str)):
            return "bad_type"
    if "rating" in v and not (v["rating"] is None or _is_number(v["rating"])):
        return "bad_type"
    for f in LISTS:
        x = v.get(f)
        if f in v and not (x is None or isinstance(x, str) or (
                isinstance(x, list) and all(e is None or isinstance(e, str) for e in x))):
            return "bad_type"
    for f in PEOPLE:
        x = v.get(f)
        if f in v and not (x is None or person_ok(x) or (
                isinstance(x, list) and all(person_ok(e) for e in x))):
            return "bad_type"
    return None


def _equal(a, b):
    """JSON equality: numbers by value, booleans apart from numbers, key order ignored."""
    if _is_number(a) and _is_number(b):
        return float(a) == float(b)
    if type(a) is not type(b):
        return False
    if isinstance(a, dict):
        return a.keys() == b.keys() and all(_equal(a[k], b[k]) for k in a)
    if isinstance(a, list):
        return len(a) == len(b) and all(_equal(x, y) for x, y in zip(a, b))
    return a == b


SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
def test_strict_validate_matches_brute_force(spark, scale):
    base = data_dir(scale)
    rows = pq.read_table(os.path.join(base, "index_docs.parquet")).to_pylist()
    want = sorted((r["doc_id"], str(r["indexed_at"]), _reason(r["body"])) for r in rows)
    got = sorted((r["doc_id"], str(r["indexed_at"]), r["reason"])
                 for r in index.strict_validate(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_drift_matches_brute_force(spark, scale):
    base = data_dir(scale)
    stored = {}
    for r in pq.read_table(os.path.join(base, "index_docs.parquet")).to_pylist():
        key = (r["indexed_at"] is not None, r["indexed_at"] or 0,
               r["body"] is not None, r["body"] or "")
        if r["doc_id"] not in stored or key > stored[r["doc_id"]][0]:
            stored[r["doc_id"]] = (key, r["body"])
    fresh = {r["id"]: json.loads(r["json"])
             for r in documents.document_json(spark, base).collect()}
    want_status, want_fields = {}, set()
    for i in set(stored) | set(fresh):
        if i not in stored:
            want_status[i] = "missing"
        elif i not in fresh:
            want_status[i] = "orphan"
        else:
            v = _parse(stored[i][1]) if stored[i][1] is not None else None
            want_status[i] = "current" if _equal(v, fresh[i]) else "stale"
            if want_status[i] == "stale" and isinstance(v, dict):
                want_fields |= {(i, f) for f in DOCUMENT_FIELDS
                                if f not in v or not _equal(v[f], fresh[i][f])}
    got_status = {r["id"]: r["status"] for r in index.index_drift(spark, base).collect()}
    assert got_status == want_status
    got_fields = {(r["id"], r["field"]) for r in index.index_field_drift(spark, base).collect()}
    assert got_fields == want_fields


def _snapshot(base):
    stored = {}
    for r in pq.read_table(os.path.join(base, "index_docs.parquet")).to_pylist():
        key = (r["indexed_at"] is not None, r["indexed_at"] or 0,
               r["body"] is not None, r["body"] or "")
        if r["doc_id"] not in stored or key > stored[r["doc_id"]][0]:
            stored[r["doc_id"]] = (key, r["indexed_at"], r["body"])
    return {k: (v[1], v[2]) for k, v in stored.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_document_json_round_trip(spark, scale):
    base = data_dir(scale)
    docs = {r["id"]: r.asDict(recursive=True)
            for r in documents.backfill_documents(spark, base).collect()}
    rows = documents.document_json(spark, base).collect()
    assert len(rows) == len(docs)
    for r in rows:
        parsed = json.loads(r["json"])
        assert list(parsed) == list(DOCUMENT_FIELDS) and parsed == docs[r["id"]]


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_and_repair_match_brute_force(spark, scale):
    from docweave.plans import sync
    base = data_dir(scale)
    snap = _snapshot(base)
    rebuilt = {r["id"]: r.asDict(recursive=True) for r in sync.sync_all(spark, base).collect()}
    got = {r["id"]: r for r in sync.index_upsert(spark, base).collect()}
    assert set(got) == set(snap) | set(rebuilt)
    for i, r in got.items():
        if i in rebuilt:
            assert r["origin"] == "rebuilt" and r["indexed_at"] is None
            assert json.loads(r["body"]) == rebuilt[i]
        else:
            assert (r["origin"], r["indexed_at"], r["body"]) == ("kept",) + snap[i]
    drift = {r["id"]: r["status"] for r in index.index_drift(spark, base).collect()}
    payloads = {r["id"]: r["payload"] for r in documents.bulk_payloads(spark, base).collect()}
    actions = {r["id"]: (r["action"], r["payload"])
               for r in index.repair_actions(spark, base).collect()}
    want = {}
    for i, s in drift.items():
        if s in ("missing", "stale"):
            want[i] = ("index", payloads[i])
        elif s == "orphan":
            want[i] = ("delete", json.dumps({"delete": {"_index": "movies", "_id": i}}))
    assert set(actions) == set(want)
    for i, (action, payload) in actions.items():
        assert action == want[i][0]
        assert [json.loads(x) for x in payload.split("\n")] == \
            [json.loads(x) for x in want[i][1].split("\n")]
