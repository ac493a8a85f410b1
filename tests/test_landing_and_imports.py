"""Partial landings, read ranges, refused documents and the people's documents."""

import os

from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from docweave.plans import documents, index, sync
from docweave.schemas import PERSON_DOCUMENT, REFUSED_DOCUMENT, TABLES
from docweave.sources import Catalog
from fixtures import EDGE, write_catalog


def test_import_keeps_refused_documents_apart(spark, scratch):
    # Made-up deliveries: one film at the size limit, one over it, damaged ratings.
    limit = documents.documents.MAX_TERM_BYTES
    new = [("f1", "ж" * (limit // 2), None, 5.0, None), ("f2", "ж" * (limit // 2) + "a", None, 5.0, None),
           ("n1", "A", None, float("nan"), None), ("n2", "B", None, -1e39, None), ("n3", "C", None, 3e38, None)]
    base = write_catalog(spark, os.path.join(scratch, "in"), EDGE | {"film_imports": new})
    report = sync.run_import(spark, base, os.path.join(scratch, "target"))
    reasons = {"f2": "too_long", "n1": "bad_rating", "n2": "bad_rating"}
    stored = report.target.rejects(REFUSED_DOCUMENT).drop("version")
    assert {r["id"]: r["reason"] for r in stored.collect()} == reasons
    assert spark_rows(stored) == spark_rows(sync.document_rejects(spark, base))
    kept = {r["id"] for r in report.target.current().select("id").collect()}
    assert kept == {"f1", "f3", "f4", "f5", "n3"}
    assert report.target.own_state().count() == 3


def test_person_documents_mirror_film_documents(spark, scratch):
    base = data_dir("sf0.001")
    target = sync.run_person_documents(spark, base, os.path.join(scratch, "people"))
    people = target.current()
    assert people.schema.fieldNames() == PERSON_DOCUMENT.fieldNames()
    assert people.count() == Catalog(spark, base).table("person").count()
    films = documents.backfill_documents(spark, base)
    for ours, theirs in (("acted_in", "actors"), ("wrote", "writers"), ("directed", "directors")):
        a = people.select("id", F.explode(f"{ours}.id").alias("film"))
        b = films.select(F.explode(f"{theirs}.id").alias("id"), F.col("id").alias("film"))
        assert spark_rows(a) == spark_rows(b)


def test_write_audit_statuses(spark):
    # Made-up replies: a later failure does not undo a confirmed write.
    day = "timestamp_ntz'2021-01-0{}'".format
    ok = '{{"items": [{{"index": {{"_id": "{}", "status": 200}}}}]}}'.format
    bad = '{"items": [{"index": {"_id": "a", "status": 429, "error": {"type": "busy"}}}]}'
    replies = spark.createDataFrame([(1, 1, ok("a")), (2, 2, bad), (3, 1, ok("b")), (4, 1, ok("c")), (5, 1, None)],
                                    "reply_id long, run_id long, body string")
    replies = replies.withColumn("sent_at", F.expr(f"if(run_id = 1, {day(2)}, {day(4)})"))
    held = spark.sql(f"select * from values ('a', {day(2)}, ''), ('b', {day(1)}, ''), ('b', null, '') "
                     "t(doc_id, indexed_at, body)")
    got = index.index.write_audit(replies.select(*TABLES["bulk_replies"].fieldNames()), held)
    assert {r["doc_id"]: r["status"] for r in got.collect()} == {"a": "held", "b": "older", "c": "missing"}
