"""Document jobs over a catalogue folder: full rebuilds and their serialised forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import bulk, documents
from docweave.sources import Catalog


def backfill_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every film as one nested search document (a full rebuild)."""
    return documents.documents_from(Catalog.of(spark, base))


def legacy_backfill_documents(spark: SparkSession, base: str) -> DataFrame:
    """Full rebuild with writers' and directors' name lists filled from the actors."""
    return documents.documents_from(Catalog.of(spark, base), legacy_names=True)


def person_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every person as one search document listing their films by role."""
    c = Catalog.of(spark, base)
    return documents.person_documents(c.table("person"), c.table("filmwork"), c.table("career"),
                                      c.table("persons_filmworks"))


def genre_sets(spark: SparkSession, base: str) -> DataFrame:
    """Per film, the distinct genre names as stored (before lower-casing); NULL when none."""
    c = Catalog.of(spark, base)
    sets = documents.genre_sets(c.table("genres_filmworks"), c.table("genre"))
    return (c.table("filmwork").select("id")
            .join(sets.withColumnRenamed("filmwork_id", "id"), "id", "left")
            .select("id", "genres"))


def film_roles(spark: SparkSession, base: str) -> DataFrame:
    """Distinct people per film and career name, for every role."""
    c = Catalog.of(spark, base)
    return documents.film_roles(c.table("persons_filmworks"), c.table("person"),
                                c.table("career"), c.table("filmwork"))


def genre_facets(spark: SparkSession, base: str) -> DataFrame:
    """How many documents carry each lower-cased genre value."""
    docs = backfill_documents(spark, base)
    return (docs.select("id", F.explode(F.array_distinct("genres")).alias("genre"))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("films")))


def document_json(spark: SparkSession, base: str) -> DataFrame:
    """Every document serialised to JSON, NULL fields written out."""
    return bulk.document_json_rows(backfill_documents(spark, base))


def bulk_payloads(spark: SparkSession, base: str, index_name: str = "movies") -> DataFrame:
    """Every document as a bulk action line plus source line."""
    return bulk.bulk_payloads(backfill_documents(spark, base), index_name)


def bulk_bodies(spark: SparkSession, base: str, chunk_size: int = 100,
                index_name: str = "movies") -> DataFrame:
    """Bulk request bodies of at most ``chunk_size`` documents, each film in one body."""
    return bulk.bulk_bodies(bulk.bulk_payloads(backfill_documents(spark, base), index_name),
                            chunk_size)


def payload_size_stats(spark: SparkSession, base: str, index_name: str = "movies") -> DataFrame:
    """Byte sizes of every document's bulk payload, for sizing request bodies."""
    return bulk.payload_size_stats(bulk.bulk_payloads(backfill_documents(spark, base), index_name))
