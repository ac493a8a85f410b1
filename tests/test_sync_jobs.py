"""Sync jobs: incremental runs converge to a full rebuild, and stops are harmless."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import canon, data_dir
from docweave.operators.changes import Changes
from docweave.plans import documents, sync
from docweave.schemas import CATALOG_TABLES, TABLES
from docweave.sources import Catalog, next_run_id, offsets_map

LATER = dt.datetime(2027, 6, 1)


def _copy(spark, src, dst, edits=None):
    """Copy the catalogue tables, applying ``edits[name](df)`` where given."""
    os.makedirs(dst, exist_ok=True)
    for name in (*CATALOG_TABLES, "sync_state"):
        df = Catalog(spark, src).table(name)
        if edits and name in edits:
            df = edits[name](df)
        df.coalesce(1).write.parquet(os.path.join(dst, f"{name}.parquet"))
    return dst


def _edits():
    """Made-up edits: retitled films, renamed people and genres, one new film with links."""
    def films(df):
        hit = F.col("id").substr(1, 1).isin("0", "1")
        changed = df.select("id", F.when(hit, F.concat(F.lit("Re "), "title")).otherwise(
            F.col("title")).alias("title"), "description", "rating",
            F.when(hit, F.lit(LATER).cast("timestamp_ntz")).otherwise(F.col("updated_at"))
            .alias("updated_at"))
        new = df.sparkSession.createDataFrame(
            [("new-film", "Brand New", "Fresh", 6.5, LATER)], TABLES["filmwork"])
        return changed.unionByName(new)

    def people(df):
        hit = F.col("id").substr(1, 1) == "a"
        return df.select("id", F.when(hit, F.upper("full_name")).otherwise(F.col("full_name"))
                         .alias("full_name"),
                         F.when(hit, F.lit(LATER).cast("timestamp_ntz"))
                         .otherwise(F.col("updated_at")).alias("updated_at"))

    def genres(df):
        hit = F.col("name") == "Drama"
        return df.select("id", F.when(hit, F.lit("Drama!")).otherwise(F.col("name")).alias("name"),
                         F.when(hit, F.lit(LATER).cast("timestamp_ntz"))
                         .otherwise(F.col("updated_at")).alias("updated_at"))

    def credits(df):
        first = df.limit(3).select(F.lit("new-film").alias("filmwork_id"), "person_id", "role_id")
        return df.unionByName(first)

    return {"filmwork": films, "person": people, "genre": genres, "persons_filmworks": credits}


def _rows(df):
    return Counter(tuple(canon(r[c]) for c in df.columns) for r in df.collect())


@pytest.fixture(scope="module")
def catalogs(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("catalogs"))
    v1 = _copy(spark, data_dir("sf0.001"), os.path.join(root, "v1"))
    v2 = _copy(spark, v1, os.path.join(root, "v2"), _edits())
    return v1, v2


def test_incremental_equals_full_rebuild(spark, catalogs, scratch):
    v1, v2 = catalogs
    target = os.path.join(scratch, "target")
    sync.run_backfill(spark, v1, target)
    assert _rows(sync.open_target(spark, v1, target).current()) == \
        _rows(documents.backfill_documents(spark, v1))
    report = sync.run_sync(spark, v2, target)
    assert report.documents().count() > 0
    current = sync.open_target(spark, v2, target).current()
    assert _rows(current) == _rows(documents.backfill_documents(spark, v2))
    # A replay from the new state changes nothing, and compaction keeps the table.
    sync.run_sync(spark, v2, target, compact_every=1)
    assert _rows(sync.open_target(spark, v2, target).current()) == _rows(current)


def test_stop_before_state_commit_is_harmless(spark, catalogs, scratch):
    v1, v2 = catalogs
    target_root = os.path.join(scratch, "target")
    sync.run_backfill(spark, v1, target_root)
    target = sync.open_target(spark, v2, target_root)
    state = target.state()
    run_id = next_run_id(state)
    ch = Changes(Catalog(spark, v2), offsets_map(state)).materialize()
    # Documents of an interrupted attempt: written but never committed.
    target.versions.write("docs", run_id, target.versions.new_attempt(),
                          sync.sync_documents(ch).limit(5))
    # A second attempt committed its documents but stopped before saving offsets.
    sync.write_run(target, run_id, sync.sync_documents(ch))
    sync.run_sync(spark, v2, target_root)
    assert _rows(sync.open_target(spark, v2, target_root).current()) == \
        _rows(documents.backfill_documents(spark, v2))


def test_empty_change_set_still_commits(spark, catalogs, scratch):
    v1, _ = catalogs
    target_root = os.path.join(scratch, "target")
    sync.run_backfill(spark, v1, target_root)
    before = sync.open_target(spark, v1, target_root).state().count()
    report = sync.run_sync(spark, v1, target_root, sources=("genre",))
    after = sync.open_target(spark, v1, target_root).state()
    assert after.count() == before + 1
    assert after.where(F.col("run_id") == report.run_id).first()["source"] == "genre"


def test_paged_catch_up_converges(spark, catalogs, scratch):
    v1, v2 = catalogs
    target_root = os.path.join(scratch, "target")
    sync.run_backfill(spark, v1, target_root)
    reports = sync.run_paged_catch_up(spark, v2, target_root, batch_size=40)
    assert len(reports) >= 3
    assert _rows(sync.open_target(spark, v2, target_root).current()) == \
        _rows(documents.backfill_documents(spark, v2))
    # Offsets of every committed batch only move forward per source.
    marks = {}
    for r in sync.open_target(spark, v2, target_root).own_state().orderBy("run_id").collect():
        assert r["watermark"] >= marks.get(r["source"], r["watermark"])
        marks[r["source"]] = r["watermark"]


def test_compaction_keeps_the_current_table(spark, catalogs, scratch):
    v1, v2 = catalogs
    target_root = os.path.join(scratch, "target")
    sync.run_backfill(spark, v1, target_root)
    sync.run_sync(spark, v2, target_root)
    target = sync.open_target(spark, v2, target_root)
    before = _rows(target.current())
    version, attempt = target.compact()
    assert _rows(target.current()) == before
    # Each part that the run changed is read from the compacted version alone.
    changed = set(target.versions.written_parts(version, attempt, "docs-*"))
    assert changed and all(target.versions.snapshot_parts()[part] == (version, attempt) for part in changed)
    assert target.versions.read("docs", TABLES["filmwork"], since_snapshot=True).count() == 0


def _documents(spark, ids, title):
    return spark.createDataFrame([(i, title) for i in ids], "id string, title string")


def test_paged_catch_up_resumes_from_committed_batches(spark, catalogs, scratch):
    v1, v2 = catalogs
    target_root = os.path.join(scratch, "target")
    sync.run_backfill(spark, v1, target_root)
    # A first job that stopped after the film source; the next job resumes the rest.
    first = sync.run_paged_catch_up(spark, v2, target_root, batch_size=25,
                                    sources=("filmwork",), batches_per_job=1)
    rest = sync.run_paged_catch_up(spark, v2, target_root, batch_size=25, batches_per_job=3)
    assert first and rest
    assert _rows(sync.open_target(spark, v2, target_root).current()) == \
        _rows(documents.backfill_documents(spark, v2))
    # The resumed job started from the film offset the first job committed.
    film_batches_again = [r for r in rest if r.target.own_state()
                          .where((F.col("run_id") == r.run_id) & (F.col("source") == "filmwork"))
                          .count() > 0]
    assert len(film_batches_again) <= 1
