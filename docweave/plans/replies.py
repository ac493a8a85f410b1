"""Jobs over stored bulk replies: rejects, per-run statistics, and the resend queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.operators import bulk, documents
from docweave.sources import Catalog


def bulk_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every failed item of readable bulk replies."""
    return bulk.bulk_rejects(Catalog.of(spark, base).table("bulk_replies"))


def bulk_run_stats(spark: SparkSession, base: str) -> DataFrame:
    """How each sync run's bulk requests fared."""
    return bulk.bulk_run_stats(Catalog.of(spark, base).table("bulk_replies"))


def retry_queue(spark: SparkSession, base: str) -> DataFrame:
    """Existing films whose latest bulk attempt failed."""
    c = Catalog.of(spark, base)
    return bulk.retry_queue(c.table("bulk_replies"), c.table("filmwork"))


def resend_failed(spark: SparkSession, base: str) -> DataFrame:
    """Current documents of the films in the retry queue."""
    c = Catalog.of(spark, base)
    queue = bulk.retry_queue(c.table("bulk_replies"), c.table("filmwork"))
    return documents.documents_from(c, film_ids=queue.selectExpr("doc_id as id"))
