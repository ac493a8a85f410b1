"""Jobs reconciling the exported index (``index_docs``) with the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.operators import documents, index
from docweave.sources import Catalog


def index_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The current stored version of every indexed id."""
    return index.index_snapshot(Catalog.of(spark, base).table("index_docs"))


def orphan_documents(spark: SparkSession, base: str) -> DataFrame:
    """Stored documents whose film no longer exists: the delete list."""
    c = Catalog.of(spark, base)
    return index.orphan_documents(c.table("index_docs"), c.table("filmwork"))


def _drift(spark: SparkSession, base: str):
    c = Catalog.of(spark, base)
    docs = documents.documents_from(c)
    return index.index_drift(c.table("index_docs"), docs), docs


def index_drift(spark: SparkSession, base: str) -> DataFrame:
    """Which ids are missing, stale, orphaned or current in the stored index."""
    return _drift(spark, base)[0].select("id", "status")


def index_field_drift(spark: SparkSession, base: str) -> DataFrame:
    """The fields that differ in stale stored documents."""
    return index.field_drift(_drift(spark, base)[0])


def repair_actions(spark: SparkSession, base: str, index_name: str = "movies") -> DataFrame:
    """Bulk actions that bring the stored index in line with a full rebuild."""
    return index.repair_actions(_drift(spark, base)[0], index_name)


def strict_validate(spark: SparkSession, base: str) -> DataFrame:
    """Stored documents checked against the strict document mapping."""
    return index.strict_validate(Catalog.of(spark, base).table("index_docs"))


def index_lag(spark: SparkSession, base: str) -> DataFrame:
    """Stored documents older than their film's last change."""
    c = Catalog.of(spark, base)
    return index.index_lag(c.table("index_docs"), c.table("filmwork"))


def write_audit(spark: SparkSession, base: str) -> DataFrame:
    """Confirmed writes that the stored index lacks or holds only in an older version."""
    c = Catalog.of(spark, base)
    return index.write_audit(c.table("bulk_replies"), c.table("index_docs"))
