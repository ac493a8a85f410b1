"""Audit jobs over a catalogue folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.operators import documents, quality
from docweave.sources import Catalog


def dangling_links(spark: SparkSession, base: str) -> DataFrame:
    """Bridge rows that point at missing films, people, genres or roles."""
    c = Catalog.of(spark, base)
    return quality.dangling_links(c.table("filmwork"), c.table("person"), c.table("genre"),
                                  c.table("career"), c.table("persons_filmworks"),
                                  c.table("genres_filmworks"))


def duplicate_links(spark: SparkSession, base: str) -> DataFrame:
    """Bridge rows stored more than once."""
    c = Catalog.of(spark, base)
    return quality.duplicate_links(c.table("persons_filmworks"), c.table("genres_filmworks"))


def genre_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Genres whose names differ only in case or surrounding spaces."""
    c = Catalog.of(spark, base)
    return quality.genre_name_variants(c.table("genre"), c.table("genres_filmworks"))


def namesakes(spark: SparkSession, base: str) -> DataFrame:
    """People whose names match after normalising case and white space."""
    c = Catalog.of(spark, base)
    return quality.namesakes(c.table("person"), c.table("persons_filmworks"))


def credits_by_role(spark: SparkSession, base: str) -> DataFrame:
    """Credit volume per role, and whether each role reaches documents."""
    c = Catalog.of(spark, base)
    return quality.credits_by_role(c.table("career"), c.table("persons_filmworks"))


def duplicate_titles(spark: SparkSession, base: str) -> DataFrame:
    """Films sharing one exact title."""
    return quality.duplicate_titles(Catalog.of(spark, base).table("filmwork"))


def state_audit(spark: SparkSession, base: str) -> DataFrame:
    """Interrupted writes, double commits, regressions and skipped sources in the sync state."""
    return quality.state_audit(Catalog.of(spark, base).table("sync_state"))


def document_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts of the cases the sync handles specially."""
    c = Catalog.of(spark, base)
    return quality.document_quality_report(
        documents.documents_from(c), c.table("filmwork"), c.table("person"), c.table("genre"),
        c.table("persons_filmworks"), c.table("genres_filmworks"))


def link_skew(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The heaviest keys of each bridge column and their share of its links."""
    c = Catalog.of(spark, base)
    return quality.link_skew(c.table("persons_filmworks"), c.table("genres_filmworks"), k)
