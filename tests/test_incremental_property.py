"""Property: upserting an incremental run's documents into a full rebuild gives a full rebuild."""

import copy
import datetime as dt
import os
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import canon
from fixtures import EDGE, write_catalog
from docweave.plans import documents, sync

LATER = dt.datetime(2021, 1, 10)
SAVED = dt.datetime(2021, 1, 8)
FILMS = [r[0] for r in EDGE["filmwork"]]
PEOPLE = [r[0] for r in EDGE["person"]]
GENRES = [r[0] for r in EDGE["genre"]]
ROLES = [r[0] for r in EDGE["career"]]


def _catalog(base_tables, films, people, genres, links):
    """A copy of the tables with made-up edits; every edited row is stamped LATER."""
    t = copy.deepcopy(base_tables)
    t["filmwork"] = [(i, f"{ti} (re)" if i in films else ti, d, r,
                      LATER if i in films or any(f == i for f, _, _ in links) else u)
                     for i, ti, d, r, u in t["filmwork"]]
    t["person"] = [(i, (n or "") + " Jr" if i in people else n, LATER if i in people else u)
                   for i, n, u in t["person"]]
    t["genre"] = [(i, n.upper() if i in genres else n, LATER if i in genres else u)
                  for i, n, u in t["genre"]]
    t["persons_filmworks"] = t["persons_filmworks"] + list(links)
    return t


def _rows(df):
    return Counter(tuple(canon(r[c]) for c in df.columns) for r in df.collect())


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(films=st.sets(st.sampled_from(FILMS)), people=st.sets(st.sampled_from(PEOPLE)),
       genres=st.sets(st.sampled_from(GENRES)),
       links=st.lists(st.tuples(st.sampled_from(FILMS), st.sampled_from(PEOPLE),
                                st.sampled_from(ROLES)), max_size=3))
def test_upserted_increment_equals_rebuild(spark, films, people, genres, links):
    folder = tempfile.mkdtemp(prefix="docweave-prop-")
    before = dict(EDGE, sync_state=[(1, s, SAVED, SAVED) for s in ("filmwork", "person",
                                                                      "genre")])
    v1 = write_catalog(spark, os.path.join(folder, "v1"), before)
    v2 = write_catalog(spark, os.path.join(folder, "v2"),
                       _catalog(before, films, people, genres, links))
    stored = documents.backfill_documents(spark, v1)
    rebuilt = sync.sync_all(spark, v2)
    merged = stored.join(rebuilt.select("id"), "id", "left_anti").unionByName(rebuilt)
    assert _rows(merged) == _rows(documents.backfill_documents(spark, v2))
