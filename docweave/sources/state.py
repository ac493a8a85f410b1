"""Saved sync offsets: where each polled source resumes.

The state table is an append-only log ``(run_id, source, watermark, committed_at)``.
A source resumes from the watermark of its last saved row: the greatest
``(run_id, committed_at)``, ties going to the greater watermark. Rows with a NULL
watermark are interrupted writes and are skipped; a later run that saved an earlier
watermark still wins, because it is the last value saved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

# The sources polled for changes, in the order a run processes them.
SOURCES = ("filmwork", "person", "genre")

# The offset of a source that has never been synced.
DEFAULT_WATERMARK = dt.datetime(1700, 1, 1)


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, built from text so no time zone is applied."""
    return F.lit(value.isoformat(sep=" ")).cast(TimestampNTZType())


def sources_frame(spark: SparkSession, sources=SOURCES) -> DataFrame:
    return spark.createDataFrame([(s,) for s in sources],
                                 StructType([StructField("source", StringType())]))


def resume_offsets(sync_state: DataFrame, sources=SOURCES) -> DataFrame:
    """One row per source: ``(source, watermark, run_id)`` it resumes from.

    Sources without a saved row get 1700-01-01 and a NULL run_id.
    """
    spark = sync_state.sparkSession
    last = _last_saved(sync_state, sources)
    return (sources_frame(spark, sources).join(last, "source", "left")
            .select("source",
                    F.coalesce("watermark", ts_literal(DEFAULT_WATERMARK)).alias("watermark"),
                    F.col("run_id").cast(LongType()).alias("run_id")))


def _last_saved(sync_state: DataFrame, sources) -> DataFrame:
    return (sync_state.where(F.col("watermark").isNotNull() & F.col("source").isin(*sources))
            .groupBy("source")
            .agg(F.max(F.struct("run_id", "committed_at", "watermark")).alias("last"))
            .select("source", F.col("last.watermark").alias("watermark"),
                    F.col("last.run_id").alias("run_id")))


def offsets_map(sync_state: DataFrame, sources=SOURCES) -> dict[str, dt.datetime]:
    """The resume offsets as Python values (at most one aggregated row per source)."""
    saved = {r["source"]: r["watermark"] for r in _last_saved(sync_state, sources).collect()}
    return {s: saved.get(s, DEFAULT_WATERMARK) for s in sources}


def next_run_id(sync_state: DataFrame) -> int:
    """One more than the greatest saved run_id, or 1 for an empty log."""
    top = sync_state.agg(F.max("run_id")).first()[0]
    return 1 if top is None else int(top) + 1

