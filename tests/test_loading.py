"""Loads into an index that is busy or refuses documents, and targets on another file system."""

import json
import os
from collections import Counter

from compare import data_dir, spark_rows
from docweave.operators import bulk
from docweave.operators.rehearsal import rehearsal_endpoint
from docweave.plans import documents, loading, sync
from docweave.schemas import REFUSED_DOCUMENT
from fixtures import EDGE, ts, write_catalog

# Made-up deliveries with damaged ratings and a title beyond the size of an exact term.
DAMAGED = [("n1", "A", None, float("nan"), ts(9)), ("n2", "B", None, -1e39, ts(9)), ("n3", "ж" * 17_000, None, 5.0, ts(9)),
           ("n4", "Fine\u2028title", None, 3e38, ts(9))]


def _damaged(spark, folder):
    return write_catalog(spark, folder, EDGE | {"filmwork": EDGE["filmwork"] + DAMAGED})


def test_every_document_is_accepted_or_refused(spark, scratch):
    base = _damaged(spark, os.path.join(scratch, "in"))
    replies = loading.bulk_load(spark, base).selectExpr(
        "body_no as reply_id", "1L as run_id", "localtimestamp() as sent_at", "reply as body")
    results = [x["index"] for r in replies.collect() for x in json.loads(r["body"])["items"]]
    assert Counter(r["_id"] for r in results) == Counter(r[0] for r in EDGE["filmwork"] + DAMAGED)
    rejects = {r["doc_id"]: r["error_type"] for r in bulk.bulk_rejects(replies).collect()}
    assert rejects == {"n1": "mapper_parsing_exception", "n2": "mapper_parsing_exception", "n3": "illegal_argument_exception"}


def test_only_busy_documents_are_sent_again(spark):
    bodies = documents.bulk_bodies(spark, data_dir("sf0.001"), chunk_size=50)
    body = max((r["body"] for r in bodies.collect()), key=len)
    ids = [json.loads(x.split("\n")[0])["index"]["_id"] for x in bulk.body_items(body)]
    sent, endpoint = [], rehearsal_endpoint(queue=6)

    def post(part):
        sent.append(part.decode())
        if len(sent) == 2:
            raise TimeoutError("made-up timeout")
        return endpoint(part)

    reply, attempts = bulk.load_body(post, body, max_attempts=4, sleep=lambda s: None)
    assert attempts == 4 and sent[1] == sent[2] == "".join(bulk.body_items(body)[6:])
    results = [x["index"] for x in json.loads(reply)["items"]]
    assert [r["_id"] for r in results] == ids
    assert [r["status"] for r in results] == [201] * min(18, len(ids)) + [429] * (len(ids) - 18)
    assert bulk.load_body(lambda b: "<html>", body) == ("<html>", 1)


def test_bodies_keep_to_a_byte_limit(spark):
    payloads = documents.bulk_payloads(spark, data_dir("sf0.001"))
    for limit in (3000, 20_000, 10**9):
        bodies = bulk.bulk_bodies(payloads, 40, limit, buckets=3).collect()
        assert all(len(b["body"].encode()) <= limit or b["n_docs"] == 1 for b in bodies)
        assert len({b["body_no"] for b in bodies}) == len(bodies) and max(b["n_docs"] for b in bodies) <= 40
        found = Counter(x for b in bodies for x in bulk.body_items(b["body"]))
        assert found == Counter(r["payload"] + "\n" for r in payloads.collect())


def test_no_run_writes_refused_documents(spark, scratch):
    base = _damaged(spark, os.path.join(scratch, "in"))
    reasons = {"n1": "bad_rating", "n2": "bad_rating", "n3": "too_long"}
    for name in ("caught-up", "indexed"):
        folder = os.path.join(scratch, name)
        if name == "indexed":
            report = sync.run_sync_to_index(spark, base, folder, rehearsal_endpoint)
            replies = spark.read.parquet(report.target.versions.path("replies", report.version, report.attempt))
            written = {x["index"]["_id"] for r in replies.collect() for x in json.loads(r["reply"])["items"]}
        else:
            sync.run_paged_catch_up(spark, base, folder, batch_size=2)
            written = {r["id"] for r in sync.open_target(spark, base, folder).current().collect()}
        refused = sync.open_target(spark, base, folder).rejects(REFUSED_DOCUMENT)
        assert {r["id"]: r["reason"] for r in refused.collect()} == reasons
        assert written == {r["id"] for r in sync.sync_all(spark, base).collect()} - set(reasons)


def test_target_on_a_default_file_system_that_is_not_local(spark, scratch):
    base = "file://" + write_catalog(spark, os.path.join(scratch, "in"), EDGE)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.shared.link./data", f"file://{scratch}/store")
    os.makedirs(f"{scratch}/store")
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "viewfs://shared/")
    try:
        sync.run_backfill(spark, base, "/data/films")
        sync.run_sync(spark, base, "/data/films")
        target = sync.open_target(spark, base, "/data/films")
        assert spark_rows(target.current()) == spark_rows(documents.backfill_documents(spark, base))
        assert target.own_state().select("run_id").distinct().count() == 2 and target.versions.max_version() is not None
    finally:
        conf.set("fs.defaultFS", before)
    assert os.path.isdir(f"{scratch}/store/films/_commits")


def test_workers_get_large_bodies_in_small_batches(spark, scratch, monkeypatch):
    def sizes(bodies, *_):
        return bodies.mapInPandas(lambda batches: (batch.groupby(lambda _: 0).size().to_frame("n") for batch in batches), "n long")

    monkeypatch.setattr(bulk, "bulk_load", sizes)
    monkeypatch.setattr(loading, "BATCH_BYTES", 1)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    found = loading.bulk_load(spark, _damaged(spark, os.path.join(scratch, "in")), chunk_size=1).collect()
    assert len(found) == len(EDGE["filmwork"] + DAMAGED) and {r.n for r in found} == {1}
    assert spark.conf.get(setting) == before
