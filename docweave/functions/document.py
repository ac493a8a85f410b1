"""Column expressions that shape merged rows into search documents.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and run on executors next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docweave.schemas import DOCUMENT_FIELDS


def person_pair(id_col: str = "person_id", name_col: str = "full_name") -> Column:
    """A person as ``{id, full_name}``, the id as text."""
    return F.struct(F.col(id_col).cast("string").alias("id"), F.col(name_col).alias("full_name"))


def normalize_rating(col: str | Column = "rating") -> Column:
    """The rating as a double; NULL and 0 both mean unrated and become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c.cast("double"), F.lit(0.0))


def empty_to_null(arr: Column) -> Column:
    """A missing or empty array becomes NULL."""
    return F.when(F.size(arr) > 0, arr)


def lower_values(arr: Column) -> Column:
    """Lower-case every element (Unicode default case mapping)."""
    return F.transform(arr, lambda x: F.lower(x))


def person_objects(arr: Column) -> Column:
    """People with the name lower-cased and the id untouched; NULL names stay NULL."""
    return F.transform(arr, lambda p: F.struct(p["id"].alias("id"),
                                               F.lower(p["full_name"]).alias("full_name")))


def person_names(arr: Column) -> Column:
    """The non-NULL names of a people array, in array order; namesakes repeat."""
    return F.filter(F.transform(arr, lambda p: p["full_name"]), lambda n: n.isNotNull())


def document_struct(prefix: str | None = None) -> Column:
    """All eleven document fields as one struct, in document order."""
    return F.struct(*[F.col(f"{prefix}.{f}" if prefix else f).alias(f) for f in DOCUMENT_FIELDS])


def document_json(prefix: str | None = None) -> Column:
    """The document as compact UTF-8 JSON with NULL fields written out as null."""
    return F.to_json(document_struct(prefix), {"ignoreNullFields": "false"})


def bulk_action(index_name: str, id_col: str | Column = "id", action: str = "index") -> Column:
    """The action line of a bulk request: ``{"index": {"_index": ..., "_id": ...}}``."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.to_json(F.struct(F.struct(F.lit(index_name).alias("_index"),
                                       c.alias("_id")).alias(action)))
