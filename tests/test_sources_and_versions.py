"""Catalogues from other sources, landed copies, many versions, and JSON with trailing text."""

import os

import pytest
from pyspark.sql import Row

from compare import canon, data_dir
from docweave.functions.text import porter_stem
from docweave.operators.index import strict_validate
from docweave.operators.bulk import bulk_rejects
from docweave.plans import documents, index, sync
from docweave.schemas import BULK_REPLIES, CATALOG_TABLES, TABLES
from docweave.session import work_dir
from docweave.sources import Catalog
from docweave.sources.catalog import key_predicates, land_sources, range_predicates


def _rows(df):
    return sorted(str([canon(r[c]) for c in df.columns]) for r in df.collect())


def test_jobs_run_from_a_copy_landed_through_readers(spark, scratch):
    folder = data_dir("sf0.001")
    original = Catalog(spark, folder)
    readers = {name: (lambda name=name: original.table(name)) for name in CATALOG_TABLES}
    landed = os.path.join(scratch, "landed")
    land_sources(Catalog(spark, readers=readers), landed).collect()
    copy = Catalog(spark, landed, paths={"sync_state": original.path("sync_state")})
    assert _rows(documents.backfill_documents(spark, landed)) == _rows(documents.backfill_documents(spark, folder))
    report = sync.run_sync(spark, copy, os.path.join(scratch, "target"))
    assert _rows(report.documents()) == _rows(sync.sync_all(spark, folder))


def test_range_conditions_cover_every_key_once(spark):
    keys = [None, "", "a", "b", "b'c", "m", "z"]
    df = spark.createDataFrame([(k,) for k in keys], "id string")
    for bounds in ([], ["b"], ["a", "b'c", "m"]):
        conditions = range_predicates("id", bounds)
        assert len(conditions) == len(bounds) + 1
        # Spark reads a quote doubled inside a text as two texts, so it is escaped for it here.
        found = [r.id for c in conditions for r in df.where(c.replace("b''c", "b\\'c")).collect()]
        assert sorted(map(str, found)) == sorted(map(str, keys))


def test_key_conditions_hold_each_key_once():
    assert key_predicates("id", ["b", "a", "b", "c'"], 2) == ["id IN ('a', 'b')", "id IN ('c''')"]
    assert key_predicates("id", []) == ["1 = 0"]


# Bodies made up for the test: what follows the JSON value makes them unreadable.
TRAILING = ['{"id":"x"} <html>', '{"id":"x"}{}', '{"id":"x"},1', '{"id":"x"}]']


def test_text_after_the_json_is_not_json(spark):
    stored = spark.createDataFrame([Row(doc_id=str(i), indexed_at=None, body=b) for i, b in
                                    enumerate([*TRAILING, '{"id":"x"} \n'])], TABLES["index_docs"])
    reasons = {r.doc_id: r.reason for r in strict_validate(stored).collect()}
    assert reasons == {**{str(i): "not_json" for i in range(len(TRAILING))}, str(len(TRAILING)): None}


def test_replies_with_trailing_text_are_unreadable(spark):
    import datetime as dt
    body = '{"items":[{"index":{"_id":"f","status":429,"error":{"type":"t","reason":"r"}}}]}'
    rows = [(1, 1, dt.datetime(2020, 1, 1), body), (2, 1, dt.datetime(2020, 1, 1), body + "<html>")]
    assert bulk_rejects(spark.createDataFrame(rows, BULK_REPLIES)).count() == 1


def test_repair_reads_each_table_once(spark):
    plan = index.repair_actions(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == len(CATALOG_TABLES) + 1


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master, applicationId = "spark://host:7077", "app"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(Session())


@pytest.mark.parametrize("word, stem", [
    ("caresses", "caress"), ("ponies", "poni"), ("agreed", "agre"), ("hopping", "hop"), ("filing", "file"),
    ("happy", "happi"), ("relational", "relat"), ("conformabli", "conform"), ("apologi", "apologi"),
    ("vietnamization", "vietnam"), ("electrical", "electr"), ("adoption", "adopt"), ("controlling", "control")])
def test_published_stemming_examples(word, stem):
    assert porter_stem(word) == stem
