"""Declared schemas of the catalogue, its sync state, bulk replies and documents.

Sources are always read with these schemas; nothing is inferred.
"""

from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

FILMWORK = StructType([
    StructField("id", StringType()),
    StructField("title", StringType()),
    StructField("description", StringType()),
    StructField("rating", DoubleType()),
    StructField("updated_at", TimestampNTZType()),
])

PERSON = StructType([
    StructField("id", StringType()),
    StructField("full_name", StringType()),
    StructField("updated_at", TimestampNTZType()),
])

GENRE = StructType([
    StructField("id", StringType()),
    StructField("name", StringType()),
    StructField("updated_at", TimestampNTZType()),
])

CAREER = StructType([
    StructField("id", StringType()),
    StructField("name", StringType()),
])

PERSONS_FILMWORKS = StructType([
    StructField("filmwork_id", StringType()),
    StructField("person_id", StringType()),
    StructField("role_id", StringType()),
])

GENRES_FILMWORKS = StructType([
    StructField("filmwork_id", StringType()),
    StructField("genre_id", StringType()),
])

SYNC_STATE = StructType([
    StructField("run_id", LongType()),
    StructField("source", StringType()),
    StructField("watermark", TimestampNTZType()),
    StructField("committed_at", TimestampNTZType()),
])

BULK_REPLIES = StructType([
    StructField("reply_id", LongType()),
    StructField("run_id", LongType()),
    StructField("sent_at", TimestampNTZType()),
    StructField("body", StringType()),
])

INDEX_DOCS = StructType([
    StructField("doc_id", StringType()),
    StructField("indexed_at", TimestampNTZType()),
    StructField("body", StringType()),
])

TABLES = {
    "film_imports": FILMWORK,
    "filmwork": FILMWORK,
    "person": PERSON,
    "genre": GENRE,
    "career": CAREER,
    "persons_filmworks": PERSONS_FILMWORKS,
    "genres_filmworks": GENRES_FILMWORKS,
    "sync_state": SYNC_STATE,
    "bulk_replies": BULK_REPLIES,
    "index_docs": INDEX_DOCS,
}

# The six relational tables a document is built from.
CATALOG_TABLES = ("filmwork", "person", "genre", "career", "persons_filmworks", "genres_filmworks")

PERSON_OBJECT = StructType([
    StructField("id", StringType()),
    StructField("full_name", StringType()),
])

# Field order of the search document.
DOCUMENT = StructType([
    StructField("id", StringType(), False),
    StructField("title", StringType()),
    StructField("description", StringType()),
    StructField("rating", DoubleType()),
    StructField("genres", ArrayType(StringType())),
    StructField("actors_names", ArrayType(StringType())),
    StructField("writers_names", ArrayType(StringType())),
    StructField("directors_names", ArrayType(StringType())),
    StructField("actors", ArrayType(PERSON_OBJECT)),
    StructField("writers", ArrayType(PERSON_OBJECT)),
    StructField("directors", ArrayType(PERSON_OBJECT)),
])

DOCUMENT_FIELDS = tuple(f.name for f in DOCUMENT.fields)

# A document that a run refused to write, and why.
REFUSED_DOCUMENT = StructType([DOCUMENT["id"], StructField("reason", StringType()), *DOCUMENT.fields[1:]])

FILM_OBJECT = StructType([
    StructField("id", StringType()),
    StructField("title", StringType()),
])

# The search document of a person.
PERSON_DOCUMENT = StructType([
    StructField("id", StringType(), False),
    StructField("full_name", StringType()),
    StructField("acted_in", ArrayType(FILM_OBJECT)),
    StructField("wrote", ArrayType(FILM_OBJECT)),
    StructField("directed", ArrayType(FILM_OBJECT)),
])

# A failed item of a bulk reply.
BULK_REJECT = StructType([
    StructField("reply_id", LongType()),
    StructField("run_id", LongType()),
    StructField("item_no", IntegerType()),
    StructField("doc_id", StringType()),
    StructField("status", IntegerType()),
    StructField("error_type", StringType()),
    StructField("reason", StringType()),
])

__all__ = [
    "FILMWORK", "PERSON", "GENRE", "CAREER", "PERSONS_FILMWORKS", "GENRES_FILMWORKS",
    "SYNC_STATE", "BULK_REPLIES", "INDEX_DOCS", "TABLES", "CATALOG_TABLES", "PERSON_OBJECT",
    "DOCUMENT", "DOCUMENT_FIELDS", "REFUSED_DOCUMENT", "FILM_OBJECT", "PERSON_DOCUMENT",
    "BULK_REJECT",
]
