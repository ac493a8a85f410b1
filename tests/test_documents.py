"""Document build on a hand-made catalogue covering the special cases."""

import datetime as dt

import pytest

from fixtures import EDGE, write_catalog
from docweave.operators.documents import role_sets
from docweave.plans import changes, documents, quality, sync
from docweave.sources import Catalog


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_catalog(spark, str(tmp_path_factory.mktemp("edge")), EDGE)


def _docs(df):
    return {r["id"]: r.asDict(recursive=True) for r in df.collect()}


def _people(arr):
    return None if arr is None else [(p["id"], p["full_name"]) for p in arr]


def test_documents_follow_the_rules(spark, edge):
    d = _docs(documents.backfill_documents(spark, edge))
    assert set(d) == {"f1", "f2", "f3", "f4", "f5"}
    f1 = d["f1"]
    assert f1["rating"] == 8.5
    assert f1["genres"] == ["drama", "sci-fi"]
    assert _people(f1["actors"]) == [("p1", "ann lee"), ("p3", "ann lee")]
    assert f1["actors_names"] == ["ann lee", "ann lee"]
    assert _people(f1["writers"]) == [("p2", "иван петров")]
    assert f1["writers_names"] == ["иван петров"]
    assert _people(f1["directors"]) == [("p2", "иван петров")]
    f2 = d["f2"]
    assert f2["rating"] is None and f2["description"] is None and f2["title"] == "Ёжик"
    assert f2["genres"] == ["drama", "drama"]
    assert f2["actors"] is None and f2["actors_names"] is None and f2["writers"] is None
    assert _people(f2["directors"]) == [("p1", "ann lee")]
    f3 = d["f3"]
    assert f3["genres"] is None and f3["rating"] is None
    assert _people(f3["actors"]) == [("p1", "ann lee")]
    f4 = d["f4"]
    assert f4["genres"] == ["drama"] and f4["actors"] is None and f4["writers"] is None
    f5 = d["f5"]
    assert f5["rating"] == 7.1 and f5["genres"] == ["sci-fi"]
    assert _people(f5["actors"]) == [("p4", None)]
    assert f5["actors_names"] is None and f5["writers"] is None


def test_legacy_names_repeat_actors(spark, edge):
    d = _docs(documents.legacy_backfill_documents(spark, edge))
    for f in ("actors_names", "writers_names", "directors_names"):
        assert d["f1"][f] == ["ann lee", "ann lee"]
        assert d["f2"][f] is None
    assert _people(d["f1"]["writers"]) == [("p2", "иван петров")]


def test_incremental_run_reaches_expected_films(spark, edge):
    aff = {r["id"]: (r["by_film"], r["by_person"], r["by_genre"])
           for r in changes.affected_films(spark, edge).collect()}
    assert aff == {"f1": (False, True, True), "f2": (True, False, False),
                   "f5": (False, False, True)}
    marks = {r["source"]: r["watermark"] for r in changes.next_watermarks(spark, edge).collect()}
    assert marks == {"filmwork": dt.datetime(2021, 1, 3), "person": dt.datetime(2021, 1, 6),
                     "genre": dt.datetime(2021, 1, 4)}
    assert sorted(r["id"] for r in sync.sync_all(spark, edge).collect()) == ["f1", "f2", "f5"]
    assert {r["filmwork_id"] for r in changes.films_by_genre(spark, edge).collect()} == \
        {"f1", "f5", "f9"}


def test_film_roles_keep_every_role(spark, edge):
    rows = {(r["filmwork_id"], r["role"]): [p["id"] for p in r["people"]]
            for r in documents.film_roles(spark, edge).collect()}
    assert rows[("f4", "producer")] == ["p1"]
    assert rows[("f4", "Actor")] == ["p3"]
    assert rows[("f1", "actor")] == ["p1", "p3"]
    assert ("f5", "writer") not in rows


def test_quality_report_counts(spark, edge):
    report = {r["check"]: r["count"] for r in quality.document_quality_report(spark, edge).collect()}
    assert report["films"] == 5 and report["no_genre"] == 1 and report["rating_zero"] == 1
    assert report["rating_null"] == 2 and report["nameless_people"] == 1
    assert report["repeated_genre"] == 1 and report["untracked_films"] == 1
    assert report["dangling_credits"] == 1 and report["dangling_genre_links"] == 1


def test_credits_are_shuffled_as_rows(spark, edge):
    c = Catalog(spark, edge)
    sets = role_sets(c.table("persons_filmworks"), c.table("person"), c.table("career"))
    plan = sets._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffle = next(i for i, line in enumerate(plan) if "hashpartitioning(filmwork_id" in line)
    assert not any("collect_set" in line for line in plan[shuffle:])
