"""Loading every document into a search index through its bulk endpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docweave.operators import bulk, documents
from docweave.operators.rehearsal import rehearsal_endpoint
from docweave.session import work_dir
from docweave.sources import Catalog

# Request bodies are large, so Python workers get them in batches of this many bytes, or one by one.
BATCH_BYTES = 4 * 1024 * 1024


def bulk_load(spark: SparkSession, base: str, transport: Callable[[], Callable[[bytes], str]] | None = None,
              chunk_size: int = 100, max_bytes: int = 10_000_000, max_attempts: int = 5) -> DataFrame:
    """Post every film's document once and keep the replies: ``(body_no, attempts, reply)``.

    ``transport`` builds the function that posts a body, on each executor: for a live index
    ``lambda: http_transport(url)``. Without it the load is only rehearsed: an endpoint inside
    the tasks applies the index's rules, and has room for 60 documents a request. The replies
    are stored at once, so that nothing is posted again when they are read.
    """
    work_dir(spark)
    payloads = bulk.bulk_payloads(documents.documents_from(Catalog.of(spark, base)))
    bodies = bulk.bulk_bodies(payloads, chunk_size, max_bytes)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        return bulk.bulk_load(bodies, transport or (lambda: rehearsal_endpoint(queue=60)), max_attempts).checkpoint(eager=True)
    finally:
        spark.conf.set(setting, previous)
