"""Bulk payloads and loading, reply parsing, and index reconciliation on made-up bodies."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from docweave.operators import bulk, index
from docweave.plans import documents
from docweave.schemas import BULK_REPLIES, DOCUMENT_FIELDS, INDEX_DOCS


def test_payloads_parse_back_to_documents(spark):
    base = data_dir("sf0.001")
    docs = {r["id"]: r.asDict(recursive=True)
            for r in documents.backfill_documents(spark, base).collect()}
    for r in documents.bulk_payloads(spark, base, index_name="films").collect():
        action, source = r["payload"].split("\n")
        assert json.loads(action) == {"index": {"_index": "films", "_id": r["id"]}}
        doc = json.loads(source)
        assert list(doc) == list(DOCUMENT_FIELDS)
        assert doc == docs[r["id"]]


def test_bodies_hold_every_film_once(spark):
    base = data_dir("sf0.001")
    bodies = documents.bulk_bodies(spark, base, chunk_size=7).collect()
    ids = Counter()
    for b in bodies:
        assert 1 <= b["n_docs"] <= 7 and b["body"].endswith("\n")
        lines = b["body"][:-1].split("\n")
        assert len(lines) == 2 * b["n_docs"]
        ids.update(json.loads(a)["index"]["_id"] for a in lines[0::2])
    assert len({b["body_no"] for b in bodies}) == len(bodies)
    assert set(ids.values()) == {1} and len(ids) == 200


class FlakyTransport:
    """A fake bulk endpoint (no server) that fails the first attempts of every body."""

    def __init__(self, failures):
        self.failures = failures
        self.seen = {}

    def __call__(self, body: bytes) -> str:
        self.seen.setdefault(body, 0)
        self.seen[body] += 1
        if self.seen[body] <= self.failures:
            raise TimeoutError("made-up timeout")
        n = body.count(b"\n") // 2
        return bulk.reply_body([{"index": {"_id": str(i), "status": 201}} for i in range(n)])


def test_post_with_retries_resends_the_same_body():
    t = FlakyTransport(failures=2)
    reply, attempts = bulk.post_with_retries(t, b"a\nb\n", sleep=lambda s: None)
    assert attempts == 3 and list(t.seen.values()) == [3]
    assert json.loads(reply)["items"][0]["index"]["status"] == 201
    with pytest.raises(TimeoutError):
        bulk.post_with_retries(FlakyTransport(failures=9), b"x\n", max_attempts=3,
                               sleep=lambda s: None)


def test_bulk_load_with_fake_transport(spark):
    from pyspark import cloudpickle
    import sys
    # The fake transport is defined in this test module, so ship it to the workers by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    bodies = documents.bulk_bodies(spark, data_dir("sf0.001"), chunk_size=50)
    replies = bulk.bulk_load(bodies, lambda: FlakyTransport(failures=1), max_attempts=3).collect()
    assert len(replies) == bodies.count()
    assert {r["attempts"] for r in replies} == {2}


def _replies(spark):
    # Made-up reply bodies: success, partial failure, HTML page, cut-off JSON, NULL.
    ok = {"index": {"_index": "m", "_id": "a", "status": 201, "result": "created"}}
    bad = {"index": {"_index": "m", "_id": "b", "status": 429,
                     "error": {"type": "es_rejected_execution_exception", "reason": "busy"}}}
    rows = [
        (1, 7, None, json.dumps({"took": 5, "errors": False, "items": [ok]})),
        (2, 7, None, json.dumps({"took": 9, "errors": True, "items": [ok, bad, bad]})),
        (3, 8, None, "<html><body>502 Bad Gateway</body></html>"),
        (4, 8, None, json.dumps({"took": 1, "errors": True, "items": [bad]})[:30]),
        (5, 8, None, None),
    ]
    import datetime as dt
    rows = [(a, b, dt.datetime(2026, 1, a), d) for a, b, _, d in rows]
    return spark.createDataFrame(rows, BULK_REPLIES)


def test_rejects_and_quarantine(spark):
    replies = _replies(spark)
    rejects = [(r["reply_id"], r["item_no"], r["doc_id"], r["status"], r["error_type"])
               for r in bulk.bulk_rejects(replies).orderBy("reply_id", "item_no").collect()]
    assert rejects == [(2, 1, "b", 429, "es_rejected_execution_exception"),
                       (2, 2, "b", 429, "es_rejected_execution_exception")]
    assert sorted(r["reply_id"] for r in bulk.unreadable_replies(replies).collect()) == [3, 4, 5]
    stats = {r["run_id"]: r.asDict() for r in bulk.bulk_run_stats(replies).collect()}
    assert stats[7] == {"run_id": 7, "replies": 2, "unreadable": 0, "flagged": 1, "items": 4,
                        "failed": 2, "documents": 2, "took_ms": 14}
    assert stats[8]["unreadable"] == 3 and stats[8]["items"] == 0


def _index_docs(spark, bodies):
    import datetime as dt
    return spark.createDataFrame([(i, dt.datetime(2026, 1, 1), b) for i, b in bodies], INDEX_DOCS)


# A made-up document used by the drift, validation and upsert tests.
FRESH = {"id": "x", "title": "T", "description": None, "rating": 7.0, "genres": ["drama"],
         "actors_names": None, "writers_names": None, "directors_names": None,
         "actors": [{"id": "p", "full_name": "ann"}], "writers": None, "directors": None}


def test_drift_uses_json_equality(spark):
    docs = spark.createDataFrame([FRESH], documents.backfill_documents(
        spark, data_dir("sf0.001")).schema)
    reordered = json.dumps(dict(reversed(list(FRESH.items()))), ensure_ascii=True)
    int_rating = json.dumps({**FRESH, "rating": 7})
    missing_key = json.dumps({k: v for k, v in FRESH.items() if k != "writers"})
    for body, status in [(reordered, "current"), (int_rating, "current"),
                         (missing_key, "stale"), ("{bad", "stale"), (None, "stale")]:
        drift = index.index_drift(_index_docs(spark, [("x", body)]), docs)
        assert [r["status"] for r in drift.collect()] == [status], body
    drift = index.index_drift(_index_docs(spark, [("x", missing_key), ("gone", "{}")]), docs)
    assert {r["id"]: r["status"] for r in drift.collect()} == {"x": "stale", "gone": "orphan"}
    assert [r["field"] for r in index.field_drift(drift).collect()] == ["writers"]


def test_strict_validate_rules(spark):
    cases = [
        ("ok", json.dumps(FRESH), None),
        ("null", None, "null_body"),
        ("text", "not json", "not_json"),
        ("list", "[1, 2]", "not_json"),
        ("extra", json.dumps({**FRESH, "year": 1999}), "unknown_field"),
        ("nested", json.dumps({**FRESH, "actors": [{"id": "p", "full_name": "a", "age": 3}]}),
         "unknown_field"),
        ("rating_text", json.dumps({**FRESH, "rating": "7"}), "bad_type"),
        ("rating_bool", json.dumps({**FRESH, "rating": True}), "bad_type"),
        ("genre_string", json.dumps({**FRESH, "genres": "drama"}), None),
        ("genre_mixed", json.dumps({**FRESH, "genres": ["a", None]}), None),
        ("genre_numbers", json.dumps({**FRESH, "genres": ["a", 1]}), "bad_type"),
        ("actors_string", json.dumps({**FRESH, "actors": "ann"}), "bad_type"),
        ("actor_object", json.dumps({**FRESH, "actors": {"id": "p", "full_name": None}}), None),
        ("missing", json.dumps({"id": "x"}), None),
    ]
    got = {r["doc_id"]: (r["valid"], r["reason"])
           for r in index.strict_validate(_index_docs(spark, [(c, b) for c, b, _ in cases]))
           .collect()}
    for case, _, reason in cases:
        assert got[case] == (reason is None, reason), case


def test_snapshot_and_upsert(spark):
    import datetime as dt
    # Made-up stored versions: ties on time, NULL times and NULL bodies.
    rows = [("a", dt.datetime(2026, 1, 1), "old"), ("a", dt.datetime(2026, 1, 2), "new"),
            ("a", None, "zzz"), ("b", dt.datetime(2026, 1, 2), "x"),
            ("b", dt.datetime(2026, 1, 2), "y"), ("c", None, None), ("c", None, "k")]
    snap = index.index_snapshot(spark.createDataFrame(rows, INDEX_DOCS))
    assert {r["doc_id"]: r["body"] for r in snap.collect()} == {"a": "new", "b": "y", "c": "k"}
    docs = spark.createDataFrame([{**FRESH, "id": "b"}], documents.backfill_documents(
        spark, data_dir("sf0.001")).schema)
    merged = {r["id"]: (r["origin"], r["body"]) for r in index.index_upsert(snap, docs).collect()}
    assert merged["a"] == ("kept", "new") and merged["c"] == ("kept", "k")
    assert merged["b"][0] == "rebuilt" and json.loads(merged["b"][1])["title"] == "T"


def test_payload_size_stats(spark):
    base = data_dir("sf0.001")
    sizes = sorted(len(r["payload"].encode("utf-8"))
                   for r in documents.bulk_payloads(spark, base).collect())
    stats = documents.payload_size_stats(spark, base).first()
    assert stats["documents"] == len(sizes) and stats["total_bytes"] == sum(sizes)
    assert stats["max_bytes"] == sizes[-1]
    assert sizes[0] <= stats["p50_bytes"] <= stats["p90_bytes"] <= stats["p99_bytes"] <= sizes[-1]


class RejectingTransport:
    """A fake bulk endpoint (no server): answers every body, failing every third item."""

    def __call__(self, body: bytes) -> str:
        lines = body.decode("utf-8").rstrip("\n").split("\n")
        items = []
        for n, action in enumerate(lines[0::2]):
            doc_id = json.loads(action)["index"]["_id"]
            if n % 3 == 2:
                items.append({"index": {"_id": doc_id, "status": 429, "error": {
                    "type": "es_rejected_execution_exception", "reason": "made-up"}}})
            else:
                items.append({"index": {"_id": doc_id, "status": 201}})
        return bulk.reply_body(items)


def test_sync_to_index_keeps_rejects_and_moves_offsets(spark, scratch):
    import os
    import sys
    from pyspark import cloudpickle
    from docweave.plans import sync
    # The fake transport is defined in this test module, so ship it to the workers by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    base = data_dir("sf0.001")
    root = os.path.join(scratch, "index-target")
    report = sync.run_sync_to_index(spark, base, root, lambda: RejectingTransport(),
                                    chunk_size=10, max_attempts=1)
    t = report.target
    rejects = spark.read.parquet(t.versions.path("bulk_rejects", report.version, report.attempt))
    sent = sync.sync_all(spark, base).count()
    assert sent > 0
    assert rejects.count() > 0 and rejects.count() <= sent // 3 + 10
    assert {r["status"] for r in rejects.collect()} == {429}
    assert t.own_state().where(F.col("run_id") == report.run_id).count() == 3
