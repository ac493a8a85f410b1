"""Merged genres, and the people index kept up to date."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from docweave.plans import documents, genres, quality, sync
from docweave.sources import Catalog
from fixtures import EDGE, ts, write_catalog


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_merged_genres(spark, scratch, size):
    base = data_dir(size)
    given = Catalog(spark, base)
    links = Counter(r["genre_id"] for r in given.table("genres_filmworks").collect())
    names = defaultdict(list)
    for r in given.table("genre").collect():
        if r["name"] is not None:
            names[r["name"].strip().lower()].append(r["id"])
    kept = {i: min(ids, key=lambda g: (-links[g], g)) for ids in names.values() for i in ids}
    target = genres.run_merge_genres(spark, base, os.path.join(scratch, "out"), os.path.join(scratch, "target"))
    merges = spark.read.parquet(os.path.join(scratch, "out", "genre_merges.parquet"))
    assert {(r["id"], r["kept_id"]) for r in merges.collect()} == {(a, b) for a, b in kept.items() if a != b}

    new = Catalog(spark, os.path.join(scratch, "out"))
    moved = Counter()
    for r in given.table("genres_filmworks").collect():
        moved[r["filmwork_id"], kept.get(r["genre_id"], r["genre_id"])] += 1
    assert Counter(map(tuple, new.table("genres_filmworks").collect())) == moved
    after = given.replacing(genre=new.table("genre"), genres_filmworks=new.table("genres_filmworks"))
    whole = spark_rows(documents.backfill_documents(spark, after))
    assert spark_rows(genres.merge_genres(spark, base)) == whole - spark_rows(documents.backfill_documents(spark, base))
    assert spark_rows(target.current()) == spark_rows(genres.merge_genres(spark, base))
    assert quality.genre_name_variants(spark, after).count() == 0 and genres.merge_genres(spark, after).count() == 0


def test_people_index_follows_changes(spark, scratch):
    # Made-up changes: a retitled film, a renamed person and a new one.
    first = write_catalog(spark, os.path.join(scratch, "v1"), EDGE)
    films = [("f1", "Retitled", None, 8.5, ts(9)), *EDGE["filmwork"][1:]]
    people = [*EDGE["person"][:4], ("p5", "New Name", ts(9)), ("p6", "New Person", ts(9))]
    second = write_catalog(spark, os.path.join(scratch, "v2"), EDGE | {"filmwork": films, "person": people})
    root = os.path.join(scratch, "people")
    sync.run_person_documents(spark, first, root)
    sync.run_sync_person_documents(spark, first, root)
    target = sync.run_sync_person_documents(spark, second, root)
    assert spark_rows(target.current()) == spark_rows(documents.person_documents(spark, second))
    assert {r["source"] for r in target.own_state().collect()} == {"filmwork", "person"}
    ids = {r["id"] for r in sync.sync_person_documents(spark, second).collect()}
    assert ids == {"p1", "p2", "p3", "p5", "p6"}
    base = data_dir("sf0.01")
    found = sync.sync_person_documents(spark, base)
    whole = documents.person_documents(spark, base)
    assert spark_rows(found) == spark_rows(whole.join(found.select("id"), "id", "left_semi"))
    assert found.groupBy("id").count().where(F.col("count") > 1).count() == 0
