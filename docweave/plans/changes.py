"""Change-detection jobs over a catalogue folder, resuming from its saved sync state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators.changes import Changes, late_rows
from docweave.sources import Catalog, next_run_id, offsets_map, resume_offsets as _resume


def changes_for(spark: SparkSession, base: str, sources=("filmwork", "person", "genre"),
                watermarks: dict[str, dt.datetime] | None = None) -> Changes:
    """The pending change set of a catalogue: saved offsets unless ``watermarks`` override them."""
    c = Catalog.of(spark, base)
    offsets = offsets_map(c.table("sync_state"))
    offsets.update(watermarks or {})
    return Changes(c, offsets, sources)


def resume_offsets(spark: SparkSession, base: str) -> DataFrame:
    """The offset each polled source resumes from."""
    return _resume(Catalog.of(spark, base).table("sync_state"))


def changed_films(spark: SparkSession, base: str, watermark: dt.datetime | None = None
                  ) -> DataFrame:
    """Change feed of ``filmwork``."""
    return changes_for(spark, base, watermarks={"filmwork": watermark} if watermark else None
                       ).rows("filmwork")


def changed_persons(spark: SparkSession, base: str, watermark: dt.datetime | None = None
                    ) -> DataFrame:
    """Change feed of ``person``."""
    return changes_for(spark, base, watermarks={"person": watermark} if watermark else None
                       ).rows("person")


def changed_genres(spark: SparkSession, base: str, watermark: dt.datetime | None = None
                   ) -> DataFrame:
    """Change feed of ``genre``."""
    return changes_for(spark, base, watermarks={"genre": watermark} if watermark else None
                       ).rows("genre")


def films_by_person(spark: SparkSession, base: str) -> DataFrame:
    """Films crediting a changed person, in any role, existing or not."""
    return changes_for(spark, base).reached("person")


def films_by_genre(spark: SparkSession, base: str) -> DataFrame:
    """Films tagged with a changed genre, existing or not."""
    return changes_for(spark, base).reached("genre")


def affected_films(spark: SparkSession, base: str) -> DataFrame:
    """Dry run: existing films an incremental run rebuilds, and through which sources."""
    return changes_for(spark, base).affected()


def approx_affected_films(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of affected films per source and in total."""
    return changes_for(spark, base).approx_affected(rsd)


def high_watermarks(spark: SparkSession, base: str) -> DataFrame:
    """Changes and latest change time per polled source since its offset."""
    return changes_for(spark, base).high_watermarks()


def next_watermarks(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """The state rows the next incremental run commits after its write succeeds."""
    ch = changes_for(spark, base)
    rid = run_id if run_id is not None else next_run_id(ch.catalog.table("sync_state"))
    return ch.next_watermarks(rid)


def change_batches(spark: SparkSession, base: str, batch_size: int = 100) -> DataFrame:
    """Every pending change numbered into ordered batches."""
    return changes_for(spark, base).batches(batch_size)


def paged_catch_up(spark: SparkSession, base: str, batch_size: int = 100) -> DataFrame:
    """Per source and batch: changes, films affected, batch watermark."""
    return changes_for(spark, base).paged_summary(batch_size)


def sync_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Per source: pending changes and rows the sync can never see."""
    return changes_for(spark, base).backlog()


def sync_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per source: changes found, films reached and written, watermark to commit."""
    return changes_for(spark, base).run_summary()


def change_fan_out(spark: SparkSession, base: str) -> DataFrame:
    """How many films each changed person or genre forces to be rebuilt."""
    return changes_for(spark, base).fan_out()


def late_changes(spark: SparkSession, base: str) -> DataFrame:
    """Rows stamped earlier than rows that arrived before them, per polled table."""
    c = Catalog.of(spark, base)
    parts = [late_rows(c.table(s)).select(F.lit(s).alias("source"), "id", "updated_at", "lag_us")
             for s in ("filmwork", "person")]
    return parts[0].unionByName(parts[1])
