"""Jobs that write their results: payload files, rejects and quarantine, drift lists, snapshots.

Every job writes new folders under ``out_dir`` (failing if one exists) and never
modifies the tables it reads, so a snapshot is never overwritten while being read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from docweave.operators import bulk, documents, index
from docweave.plans import sync
from docweave.plans.replies import resend_failed
from docweave.session import work_dir
from docweave.sources import Catalog


def _out(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def run_bulk_payloads(spark: SparkSession, base: str, out_dir: str,
                      index_name: str = "movies") -> str:
    """Write every document's bulk payload as newline-delimited text files."""
    path = _out(out_dir, "bulk_payloads")
    payloads = bulk.bulk_payloads(documents.documents_from(Catalog.of(spark, base)), index_name)
    bulk.write_payload_text(payloads, path)
    return path


def run_repair_actions(spark: SparkSession, base: str, out_dir: str,
                       index_name: str = "movies") -> str:
    """Write the actions that repair the stored index as newline-delimited text files."""
    c = Catalog.of(spark, base)
    docs = documents.documents_from(c)
    actions = index.repair_actions(index.index_drift(c.table("index_docs"), docs), index_name)
    path = _out(out_dir, "repair_actions")
    bulk.write_payload_text(actions, path)
    return path


def run_index_drift(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Write ids to resend (missing or stale) and ids to delete (orphans) as two tables.

    The drift is checkpointed once so both tables come from the same comparison.
    """
    work_dir(spark)
    c = Catalog.of(spark, base)
    drift = (index.index_drift(c.table("index_docs"), documents.documents_from(c))
             .select("id", "status").checkpoint(eager=True))
    paths = {"resend": _out(out_dir, "resend_ids"), "delete": _out(out_dir, "delete_ids")}
    drift.where(F.col("status").isin("missing", "stale")).write.parquet(paths["resend"])
    drift.where(F.col("status") == "orphan").select("id").write.parquet(paths["delete"])
    return paths


def run_bulk_rejects(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Write failed reply items to a rejects table and unreadable replies to a quarantine."""
    replies = Catalog.of(spark, base).table("bulk_replies")
    paths = {"rejects": _out(out_dir, "bulk_rejects"),
             "quarantine": _out(out_dir, "bulk_quarantine")}
    bulk.bulk_rejects(replies).write.parquet(paths["rejects"])
    bulk.unreadable_replies(replies).write.parquet(paths["quarantine"])
    return paths


def run_strict_validate(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Write stored documents that pass the strict mapping and those that fail, apart."""
    work_dir(spark)
    docs = Catalog.of(spark, base).table("index_docs")
    # Validate once (checkpointed), then split the verdicts into the two tables.
    verdicts = index.strict_validate(docs).checkpoint(eager=True)
    paths = {"valid": _out(out_dir, "valid_documents"),
             "rejected": _out(out_dir, "rejected_documents")}
    verdicts.where("valid").write.parquet(paths["valid"])
    verdicts.where(~F.col("valid")).write.parquet(paths["rejected"])
    return paths


def run_index_snapshot(spark: SparkSession, base: str, out_dir: str) -> str:
    """Write the compacted stored index (one version per id) as a new table."""
    path = _out(out_dir, "index_snapshot")
    index.index_snapshot(Catalog.of(spark, base).table("index_docs")).write.parquet(path)
    return path


def run_index_upsert(spark: SparkSession, base: str, out_dir: str) -> str:
    """Write the stored index with an incremental run's documents upserted, as a new snapshot."""
    path = _out(out_dir, "index_upserted")
    sync.index_upsert(spark, base).write.parquet(path)
    return path


def run_resend_failed(spark: SparkSession, base: str, target_root: str) -> sync.RunReport:
    """Upsert the current documents of films whose last bulk attempt failed into the target.

    A resend does not move any offset, so no state row is written.
    """
    target = sync.open_target(spark, base, target_root)
    run_id = target.next_version()
    version, attempt = sync.write_run(target, run_id, resend_failed(spark, base))
    return sync.RunReport(run_id, version, attempt, target)

