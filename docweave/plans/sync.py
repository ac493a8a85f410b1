"""Incremental and full sync of film documents into a keyed target.

The registered query forms (``sync_all``, ``sync_films`` ...) return the documents a
run would write, as a pure DataFrame. The ``run_*`` functions are the jobs: they
take the source list and the target folder, write the documents, keep rejected
rows apart, and only then append the new watermarks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from docweave.operators import bulk, documents, index
from docweave.operators.changes import Changes
from docweave.plans.documents import person_documents
from docweave.schemas import DOCUMENT, DOCUMENT_FIELDS, PERSON_DOCUMENT, REFUSED_DOCUMENT
from docweave.session import work_dir
from docweave.sinks.target import DocumentTarget, with_part
from docweave.sources import Catalog, DEFAULT_WATERMARK, SOURCES, next_run_id, offsets_map
from docweave.sources.state import ts_literal


def _changes(spark: SparkSession, base: str, sources) -> Changes:
    c = Catalog.of(spark, base)
    return Changes(c, offsets_map(c.table("sync_state")), sources)


def sync_documents(changes: Changes) -> DataFrame:
    """Whole documents of every existing film the change set reaches, once each.

    The affected ids are checkpointed once (a small one-column copy in the shared
    checkpoint folder) and restrict the film table and both bridges from that copy,
    so the change set is evaluated once and every restriction sees the same ids.
    """
    work_dir(changes.catalog.spark)
    ids = changes.affected_ids().checkpoint(eager=True)
    return documents.documents_from(changes.catalog, film_ids=ids)


def sync_all(spark: SparkSession, base: str) -> DataFrame:
    """Documents an incremental run over all three sources rebuilds."""
    return sync_documents(_changes(spark, base, SOURCES))


def sync_films(spark: SparkSession, base: str) -> DataFrame:
    """Documents of films whose own row changed."""
    return sync_documents(_changes(spark, base, ("filmwork",)))


def sync_persons(spark: SparkSession, base: str) -> DataFrame:
    """Documents of films linked to changed people."""
    return sync_documents(_changes(spark, base, ("person",)))


def sync_genres(spark: SparkSession, base: str) -> DataFrame:
    """Documents of films linked to changed genres."""
    return sync_documents(_changes(spark, base, ("genre",)))


def index_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The exported index with an incremental run's documents upserted by id."""
    c = Catalog.of(spark, base)
    snapshot = index.index_snapshot(c.table("index_docs"))
    return index.index_upsert(snapshot, sync_documents(_changes(spark, base, SOURCES)))


def _with_imports(spark: SparkSession, base: str) -> Catalog:
    """The catalogue after taking in ``film_imports``.

    A delivered film replaces the stored one with its id as a whole, or is added.
    """
    c = Catalog.of(spark, base)
    new = c.table("film_imports")
    old = c.table("filmwork").join(new.select("id"), "id", "left_anti")
    return c.replacing(filmwork=old.unionByName(new))


def document_rejects(spark: SparkSession, base: str,
                     max_bytes: int = documents.MAX_TERM_BYTES) -> DataFrame:
    """The documents that an import run refuses to write, and why."""
    docs = documents.documents_from(_with_imports(spark, base))
    return (docs.withColumn("reason", documents.refusal(max_bytes)).where("reason is not null")
            .select(*REFUSED_DOCUMENT.fieldNames()))


# ---------------------------------------------------------------------------
# Jobs with side effects.

@dataclass
class RunReport:
    run_id: int
    version: int
    attempt: str
    target: DocumentTarget

    def documents(self) -> DataFrame:
        """The documents this run wrote."""
        return self.target.version_documents(self.version, self.attempt)


def open_target(spark: SparkSession, base: str, target_root: str) -> DocumentTarget:
    """The target at ``target_root``, seeded with the catalogue's saved sync state."""
    return DocumentTarget(spark, target_root, seed_state=Catalog.of(spark, base).table("sync_state"))


def judged(docs: DataFrame) -> DataFrame:
    """The documents with the ``reason`` why a run refuses them, NULL for those it writes."""
    return docs.withColumn("reason", documents.refusal())


def write_run(target: DocumentTarget, run_id: int, docs: DataFrame, kind: str = "delta"
              ) -> tuple[int, str]:
    """Write valid documents and rejects, and commit them; returns ``(version, attempt)``."""
    return target.write_run(run_id, judged(docs), kind=kind)


def run_sync(spark: SparkSession, base: str, target_root: str, sources=SOURCES,
             target: DocumentTarget | None = None, compact_every: int | None = None
             ) -> RunReport:
    """One incremental run over ``sources`` into the target at ``target_root``.

    Steps: resume offsets from the target's state; materialise the change set once;
    rebuild the affected documents; write them (and rejects) and commit; then append
    one watermark row per source. An empty change set writes an empty version and
    still commits the unchanged watermarks. With ``compact_every``, the target is
    compacted into a new snapshot once that many versions follow the last one.
    """
    work_dir(spark)
    target = target or open_target(spark, base, target_root)
    state = target.state()
    run_id = next_run_id(state)
    changes = Changes(Catalog.of(spark, base), offsets_map(state), sources).materialize()
    version, attempt = write_run(target, run_id, sync_documents(changes))
    target.append_state(changes.next_watermarks(run_id))
    target.compact_if_due(compact_every)
    return RunReport(run_id, version, attempt, target)


def run_backfill(spark: SparkSession, base: str, target_root: str) -> RunReport:
    """Full rebuild into the target as a snapshot, then one watermark per source.

    Each watermark is the source's greatest non-NULL ``updated_at`` (1700-01-01 for a
    source without one). Rows changed while the rebuild runs are stamped later, so the
    next incremental run still sees them at or after the saved watermark.
    """
    work_dir(spark)
    target = open_target(spark, base, target_root)
    run_id = next_run_id(target.state())
    catalog = Catalog.of(spark, base)
    marks = [catalog.table(s).agg(F.max("updated_at").alias("m"))
             .select(F.lit(run_id).cast(LongType()).alias("run_id"), F.lit(s).alias("source"),
                     F.coalesce("m", ts_literal(DEFAULT_WATERMARK)).alias("watermark"))
             for s in SOURCES]
    watermarks = marks[0].unionByName(marks[1]).unionByName(marks[2]).checkpoint(eager=True)
    version, attempt = write_run(target, run_id, documents.documents_from(catalog),
                                 kind="snapshot")
    target.append_state(watermarks)
    return RunReport(run_id, version, attempt, target)


def run_import(spark: SparkSession, base: str, target_root: str) -> RunReport:
    """Take in ``film_imports`` and rebuild the target; refused documents go to its rejects."""
    return run_backfill(spark, _with_imports(spark, base), target_root)


def run_person_documents(spark: SparkSession, base: str, target_root: str) -> DocumentTarget:
    """Upsert every person's document into a target of their own."""
    target = DocumentTarget(spark, target_root, schema=PERSON_DOCUMENT)
    target.write_run(target.next_version(1), person_documents(spark, base))
    return target


def _people(changes: Changes) -> DataFrame:
    """Documents of the existing people who changed, or who are credited on a changed film."""
    c = changes.catalog
    work_dir(c.spark)
    credited = c.having("persons_filmworks", "filmwork_id", changes.rows("filmwork").select("id")).select("person_id")
    ids = changes.rows("person").select("id").union(credited).distinct().checkpoint(eager=True)
    return documents.person_documents(c.having("person", "id", ids), c.table("filmwork"), c.table("career"),
                                      c.having("persons_filmworks", "person_id", ids))


def sync_person_documents(spark: SparkSession, base: str) -> DataFrame:
    """Whole documents of the people that an incremental run of the people index rebuilds."""
    return _people(_changes(spark, base, ("filmwork", "person")))


def run_sync_person_documents(spark: SparkSession, base: str, target_root: str) -> DocumentTarget:
    """Upsert the documents of changed people, then commit this index's own offsets.

    They lie with its target, apart from those of the film index.
    """
    c = Catalog.of(spark, base)
    target = DocumentTarget(spark, target_root, seed_state=c.table("sync_state"), schema=PERSON_DOCUMENT)
    state = target.state()
    run_id = next_run_id(state)
    work_dir(spark)
    changes = Changes(c, offsets_map(state), ("filmwork", "person")).materialize()
    target.write_run(run_id, _people(changes))
    target.append_state(changes.next_watermarks(run_id))
    return target


def run_paged_catch_up(spark: SparkSession, base: str, target_root: str, batch_size: int = 100,
                       sources=SOURCES, batches_per_job: int | None = None,
                       compact_every: int | None = 1000) -> list[RunReport]:
    """Catch up a long backlog in committed batches of at most ``batch_size`` changes.

    Changes are numbered once per source in ``(updated_at, id)`` order (a
    checkpointed copy). Every batch becomes its own document version and its own
    offset row, the batch's last stamp. All batches of a source are built and written
    by one Spark job (one version folder per batch), so the catalogue is read once per
    source however long the backlog is; then their versions are committed and their
    offsets appended. ``batches_per_job`` commits after that many batches instead, at
    the price of one more read of the catalogue each time.
    A stopped job resumes from the last committed group: its written but uncommitted
    versions are never read, rows tied on the last stamp are sent again, which is
    harmless, and ties never stall a run because it walks the numbered batches
    rather than re-reading the offset. ``compact_every`` is as in :func:`run_sync`.
    """
    work_dir(spark)
    target = open_target(spark, base, target_root)
    catalog = Catalog.of(spark, base)
    changes = Changes(catalog, offsets_map(target.state()), sources)
    batches = changes.batches(batch_size).checkpoint(eager=True)
    counts = {r["source"]: r["n"] for r in
              batches.groupBy("source").agg(F.max("batch_no").alias("n")).collect()}
    reports = []
    for source in sources:
        total = counts.get(source) or 0
        step = batches_per_job or max(1, total)
        for first in range(1, total + 1, step):
            last = min(first + step - 1, total)
            group = batches.where((F.col("source") == source)
                                  & F.col("batch_no").between(first, last))
            one = Changes(catalog, changes.offsets, (source,),
                          group.select("source", "id", "updated_at"))
            run0 = next_run_id(target.state())
            v0 = target.next_version(run0)
            films = one.batch_films(group).select("batch_no", F.col("filmwork_id").alias("id"))
            ids = films.select("id").distinct()
            docs = documents.documents_from(catalog, film_ids=ids)
            per_batch = films.join(judged(docs), "id").select(
                (F.col("batch_no") - first + v0).cast(LongType()).alias("version"),
                *DOCUMENT_FIELDS, "reason")
            attempt = target.versions.new_attempt()
            target.versions.write_versions(attempt, with_part(per_batch))
            n = last - first + 1
            target.versions.commit_many([v0 + i for i in range(n)], attempt)
            marks = (group.groupBy("batch_no").agg(F.max("updated_at").alias("latest"))
                     .select((F.col("batch_no") - first + run0).cast(LongType()).alias("run_id"),
                             F.lit(source).alias("source"),
                             F.greatest("latest", ts_literal(changes.offsets[source]))
                             .alias("watermark")))
            target.append_state(marks)
            target.compact_if_due(compact_every)
            reports += [RunReport(run0 + i, v0 + i, attempt, target) for i in range(n)]
    return reports


def run_sync_to_index(spark: SparkSession, base: str, target_root: str, transport_factory,
                      sources=SOURCES, index_name: str = "movies", chunk_size: int = 100,
                      max_attempts: int = 5) -> RunReport:
    """One incremental run whose sink is a search index reached through a bulk endpoint.

    The affected documents are stored once, refused ones apart; the others become bulk bodies of
    at most ``chunk_size`` documents. Posting happens while the replies are written: exactly
    one action, so every body is sent once per successful task. Rejected items are
    then read from the stored replies into a rejects table, the run is committed,
    and only after that do the offsets move. ``transport_factory`` builds, on each
    executor, a callable that posts one body and returns the reply text.
    """
    work_dir(spark)
    target = open_target(spark, base, target_root)
    state = target.state()
    run_id = next_run_id(state)
    changes = Changes(Catalog.of(spark, base), offsets_map(state), sources).materialize()
    version = target.next_version(run_id)
    attempt = target.versions.new_attempt()
    target.versions.write_parts(version, attempt, with_part(judged(sync_documents(changes)), "sent"))
    sent = target.versions.read_written("sent", version, attempt, DOCUMENT)
    bodies = bulk.bulk_bodies(bulk.bulk_payloads(sent, index_name), chunk_size)
    target.versions.write("replies", version, attempt,
                          bulk.bulk_load(bodies, transport_factory, max_attempts))
    stored = spark.read.schema(bulk.REPLY_SCHEMA).parquet(
        target.versions.path("replies", version, attempt))
    replies = stored.select(F.col("body_no").alias("reply_id"),
                            F.lit(run_id).cast(LongType()).alias("run_id"),
                            F.localtimestamp().alias("sent_at"), F.col("reply").alias("body"))
    target.versions.write("bulk_rejects", version, attempt, bulk.bulk_rejects(replies))
    target.versions.write("bulk_quarantine", version, attempt, bulk.unreadable_replies(replies))
    target.versions.commit(version, attempt, kind="bulk")
    target.append_state(changes.next_watermarks(run_id))
    return RunReport(run_id, version, attempt, target)
