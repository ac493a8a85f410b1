"""Jobs that write their results to new folders."""

import json
import os

from compare import data_dir
from docweave.plans import documents, exports, index, replies, sync


def test_payload_text_files(spark, scratch):
    base = data_dir("sf0.001")
    path = exports.run_bulk_payloads(spark, base, scratch)
    lines = spark.read.text(path).collect()
    actions = [json.loads(r["value"]) for r in lines if r["value"].startswith('{"index"')]
    assert len(actions) == 200 and len(lines) == 400


def test_drift_lists_and_quarantine(spark, scratch):
    base = data_dir("sf0.001")
    paths = exports.run_index_drift(spark, base, scratch)
    drift = {r["id"]: r["status"] for r in index.index_drift(spark, base).collect()}
    resend = {r["id"] for r in spark.read.parquet(paths["resend"]).collect()}
    delete = {r["id"] for r in spark.read.parquet(paths["delete"]).collect()}
    assert resend == {i for i, s in drift.items() if s in ("missing", "stale")}
    assert delete == {i for i, s in drift.items() if s == "orphan"}
    out = exports.run_bulk_rejects(spark, base, os.path.join(scratch, "r"))
    assert spark.read.parquet(out["rejects"]).count() == replies.bulk_rejects(spark, base).count()
    assert set(spark.read.parquet(out["quarantine"]).columns) == {"reply_id", "run_id"}


def test_validation_split_and_snapshots(spark, scratch):
    base = data_dir("sf0.001")
    out = exports.run_strict_validate(spark, base, scratch)
    valid = spark.read.parquet(out["valid"]).count()
    rejected = spark.read.parquet(out["rejected"]).count()
    assert valid + rejected == spark.read.parquet(os.path.join(base, "index_docs.parquet")).count()
    snap = exports.run_index_snapshot(spark, base, scratch)
    assert spark.read.parquet(snap).count() == index.index_snapshot(spark, base).count()
    merged = exports.run_index_upsert(spark, base, scratch)
    assert spark.read.parquet(merged).count() == sync.index_upsert(spark, base).count()


def test_resend_upserts_without_moving_offsets(spark, scratch):
    base = data_dir("sf0.001")
    target = os.path.join(scratch, "target")
    sync.run_backfill(spark, base, target)
    before = sync.open_target(spark, base, target).own_state().count()
    report = exports.run_resend_failed(spark, base, target)
    assert report.documents().count() == replies.resend_failed(spark, base).count()
    t = sync.open_target(spark, base, target)
    assert t.own_state().count() == before
    assert t.current().count() == documents.backfill_documents(spark, base).count()


def test_catalog_takes_other_readers(spark):
    from docweave.operators import documents as ops
    from docweave.sources import Catalog
    base = data_dir("sf0.001")
    plain = Catalog(spark, base)
    # Tables served by reader functions (as a JDBC source would be) build the same documents.
    other = Catalog(spark, readers={n: (lambda n=n: plain.table(n))
                                    for n in ("filmwork", "person", "genre", "career",
                                              "persons_filmworks", "genres_filmworks")})
    a = ops.documents_from(plain)
    b = ops.documents_from(other)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_command_line_runs_a_job(spark, scratch):
    from docweave.__main__ import main
    base = data_dir("sf0.001")
    target = os.path.join(scratch, "cli-target")
    assert main(["backfill", "--base", base, "--target", target])["run_id"] > 0
    assert "run_id" in main(["sync", "--base", base, "--target", target, "--sources", "genre"])
    out = main(["export", "bulk-rejects", "--base", base, "--out", os.path.join(scratch, "x")])
    assert set(out["written"]) == {"rejects", "quarantine"}
