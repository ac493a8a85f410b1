"""Small hand-made catalogues written as Parquet folders for tests.

All names, ids and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from docweave.schemas import TABLES


def ts(day: int | None) -> dt.datetime | None:
    return None if day is None else dt.datetime(2021, 1, day)


EDGE = {
    "filmwork": [
        ("f1", "Star Road", "A long trip", 8.5, ts(1)),
        ("f2", "Ёжик", None, 0.0, ts(3)),
        ("f3", "No Genre", "Unsorted", None, ts(2)),
        ("f4", "Crew Only", "No cast", 5.0, ts(1)),
        ("f5", "Nameless", "Bad links", 7.1, None),
    ],
    "person": [
        ("p1", "Ann LEE", ts(1)), ("p2", "Иван Петров", ts(5)), ("p3", "Ann LEE", ts(1)),
        ("p4", None, ts(1)), ("p5", "Bo Chan", ts(6)),
    ],
    "genre": [("g1", "Drama", ts(1)), ("g2", "DRAMA", ts(1)), ("g3", "Sci-Fi", ts(4)),
              ("g4", "Drama", ts(1))],
    "career": [("c1", "actor"), ("c2", "writer"), ("c3", "director"), ("c4", "producer"),
               ("c5", "Actor")],
    "persons_filmworks": [
        ("f1", "p1", "c1"), ("f1", "p1", "c1"), ("f1", "p3", "c1"), ("f1", "p2", "c2"),
        ("f1", "p2", "c3"), ("f2", "p1", "c3"), ("f3", "p1", "c1"), ("f4", "p1", "c4"),
        ("f4", "p3", "c5"), ("f5", "p4", "c1"), ("f5", "p9", "c2"),
    ],
    "genres_filmworks": [("f1", "g1"), ("f1", "g3"), ("f1", "g4"), ("f2", "g1"), ("f2", "g2"),
                         ("f4", "g1"), ("f5", "g3"), ("f9", "g3")],
    "sync_state": [(1, s, ts(3), ts(3)) for s in ("filmwork", "person", "genre")],
    "bulk_replies": [],
    "index_docs": [],
}


def write_catalog(spark, folder: str, tables: dict) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its declared schema."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
