"""Change detection: which source rows changed since their offset, and which films they reach.

A row is changed when ``updated_at >= offset``; the offset is a literal, so the
comparison is pushed into the Parquet (or JDBC) scan. People and genres reach films
through their bridge with a semi-join; adaptive execution turns it into a broadcast
when the changed side turns out small, and splits skewed bridge partitions otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from docweave.session import work_dir
from docweave.sources.state import SOURCES, ts_literal

# How each polled source reaches films: bridge table and its key column.
BRIDGES = {"person": ("persons_filmworks", "person_id"), "genre": ("genres_filmworks", "genre_id")}


class Changes:
    """The change set of one run: offsets per source and the catalogue they apply to."""

    def __init__(self, catalog, offsets: Mapping[str, dt.datetime], sources=SOURCES,
                 materialized: DataFrame | None = None):
        self.catalog = catalog
        self.offsets = dict(offsets)
        self.sources = tuple(sources)
        self.materialized = materialized

    def rows(self, source: str) -> DataFrame:
        """Changed ``(id, updated_at)`` of ``source``.

        After :meth:`materialize` they come from one stored copy, so the affected
        films and the committed watermark are derived from the same rows even if the
        source changes while the run is in progress.
        """
        if self.materialized is not None:
            return (self.materialized.where(F.col("source") == source)
                    .select("id", "updated_at"))
        return self.catalog.changed(source, self.offsets[source])

    def all_rows(self) -> DataFrame:
        return _union([self.rows(s).select(F.lit(s).alias("source"), "id", "updated_at")
                       for s in self.sources])

    def materialize(self) -> "Changes":
        """A copy of this change set whose rows are checkpointed (lineage cut, stored once)."""
        stored = self.all_rows().checkpoint(eager=True)
        return Changes(self.catalog, self.offsets, self.sources, stored)

    def reached(self, source: str, distinct: bool = True) -> DataFrame:
        """Film ids reached from ``source``, existing or not, as ``filmwork_id``."""
        if source == "filmwork":
            return self.rows("filmwork").select(F.col("id").alias("filmwork_id"))
        bridge, key = BRIDGES[source]
        films = self.catalog.having(bridge, key, self.rows(source).select("id")).select("filmwork_id")
        return films.distinct() if distinct else films

    def affected(self) -> DataFrame:
        """``(id, by_film, by_person, by_genre)`` for existing films reached by any source."""
        flags = {"filmwork": "by_film", "person": "by_person", "genre": "by_genre"}
        # The grouping below de-duplicates (partially, on the map side), so the
        # reached ids are not made distinct per source first.
        parts = [self.reached(s, distinct=False).select(
                    F.col("filmwork_id").alias("id"),
                    *[F.lit(s == other).alias(flags[other]) for other in SOURCES])
                 for s in self.sources]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        agg = union.groupBy("id").agg(*[F.bool_or(flags[s]).alias(flags[s]) for s in SOURCES])
        return agg.join(self.catalog.having("filmwork", "id", agg.select("id")).select("id"), "id", "left_semi")

    def approx_affected(self, rsd: float = 0.02) -> DataFrame:
        """``(source, films)``: HyperLogLog estimates of existing films reached, per source and all.

        Reached ids are sketched directly after the existence semi-join: the sketches
        merge across partitions, so no exact distinct over film ids is shuffled. The
        default ``rsd`` of 2% keeps each sketch at 4,096 registers (about 1.6% standard
        error, and near-exact linear counting for small counts), inside a 5% bound.
        """
        existing = self.catalog.table("filmwork").select(F.col("id").alias("filmwork_id"))
        reached = _union([self.reached(s, distinct=False).select(F.lit(s).alias("source"),
                                                                  "filmwork_id")
                          for s in self.sources]).join(existing, "filmwork_id", "left_semi")
        names = list(self.sources) + ["all"]
        est = reached.agg(
            *[F.approx_count_distinct(F.when(F.col("source") == s, F.col("filmwork_id")), rsd)
              .alias(s) for s in self.sources],
            F.approx_count_distinct("filmwork_id", rsd).alias("all"))
        return est.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("source"), F.col(f"`{n}`").cast("double").alias("films"))
            for n in names])).alias("r")).select("r.*")

    def reached_ids(self) -> DataFrame:
        """Ids of films reached by any source, existing or not, once each."""
        return _union([self.reached(s, distinct=False) for s in self.sources]).distinct()

    def affected_ids(self) -> DataFrame:
        return self.affected().select("id")

    def high_watermarks(self) -> DataFrame:
        """Per source: number of changed rows and their greatest ``updated_at``."""
        parts = [self.rows(s).agg(F.count(F.lit(1)).alias("changes"),
                                  F.max("updated_at").alias("latest"))
                 .select(F.lit(s).alias("source"), "changes", "latest") for s in self.sources]
        return _union(parts)

    def next_watermarks(self, run_id: int) -> DataFrame:
        """The state rows a run commits: the offset, or the latest change if later."""
        return self.high_watermarks().select(
            F.lit(run_id).cast(LongType()).alias("run_id"), "source",
            F.greatest(F.col("latest"), *[F.when(F.col("source") == s, ts_literal(o))
                                          for s, o in self.offsets.items()]).alias("watermark"))

    def backlog(self) -> DataFrame:
        """Per source: offset, pending changes, their range, undetectable rows, total rows."""
        parts = []
        for s in self.sources:
            off = ts_literal(self.offsets[s])
            ts = F.col("updated_at")
            pending = ts >= off
            parts.append(self.catalog.table(s).agg(
                F.count_if(pending).alias("pending"),
                F.min(F.when(pending, ts)).alias("oldest"),
                F.max(F.when(pending, ts)).alias("newest"),
                F.count_if(ts.isNull()).alias("undetectable"),
                F.count(F.lit(1)).alias("total"))
                .select(F.lit(s).alias("source"), off.alias("offset"), "pending", "oldest",
                        "newest", "undetectable", "total"))
        return _union(parts)

    def batches(self, batch_size: int = 100) -> DataFrame:
        """``(source, id, updated_at, seq, batch_no)``: changes numbered in ``(updated_at, id)`` order."""
        rows = _union([self.rows(s).select(F.lit(s).alias("source"), "id", "updated_at")
                       for s in self.sources])
        seq = ordered_sequence(rows, "source", ["updated_at", "id"])
        return seq.select("source", "id", "updated_at", "seq",
                          (F.floor((F.col("seq") - 1) / batch_size) + 1).cast(LongType())
                          .alias("batch_no"))

    def batch_films(self, batches: DataFrame) -> DataFrame:
        """``(source, batch_no, filmwork_id)``: existing films each batch affects."""
        parts = []
        for s in self.sources:
            b = batches.where(F.col("source") == s)
            if s == "filmwork":
                films = b.select("source", "batch_no", F.col("id").alias("filmwork_id"))
            else:
                bridge, key = BRIDGES[s]
                links = self.catalog.table(bridge).select(key, "filmwork_id")
                films = (b.select("source", "batch_no", F.col("id").alias(key))
                         .join(links, key).select("source", "batch_no", "filmwork_id"))
            parts.append(films)
        existing = self.catalog.table("filmwork").select(F.col("id").alias("filmwork_id"))
        return _union(parts).join(existing, "filmwork_id", "left_semi")

    def paged_summary(self, batch_size: int = 100) -> DataFrame:
        """Per source and batch: size, distinct existing films affected, batch watermark."""
        batches = self.batches(batch_size)
        summary = batches.groupBy("source", "batch_no").agg(
            F.count(F.lit(1)).alias("n_changes"), F.max("updated_at").alias("watermark"))
        films = (self.batch_films(batches).groupBy("source", "batch_no")
                 .agg(F.count_distinct("filmwork_id").alias("films")))
        return (summary.join(films, ["source", "batch_no"], "left")
                .select("source", "batch_no", "n_changes",
                        F.coalesce("films", F.lit(0)).cast(LongType()).alias("films"),
                        "watermark"))

    def run_summary(self) -> DataFrame:
        """Per source: offset, changed rows, films reached, films written, new watermark."""
        existing = self.catalog.table("filmwork").select(F.col("id").alias("filmwork_id"))
        wm = self.next_watermarks(0).select("source", "watermark")
        hw = self.high_watermarks().select("source", "changes")
        parts = []
        for s in self.sources:
            r = self.reached(s).distinct()
            flagged = r.join(existing.withColumn("exists", F.lit(True)), "filmwork_id", "left")
            parts.append(flagged.agg(F.count(F.lit(1)).alias("reached"),
                                     F.count_if(F.col("exists").isNotNull()).alias("written"))
                         .select(F.lit(s).alias("source"), "reached", "written"))
        counts = _union(parts)
        offs = self.catalog.spark.createDataFrame(
            [(s, self.offsets[s].isoformat(sep=" ")) for s in self.sources],
            "source string, offset string").select(
            "source", F.col("offset").cast("timestamp_ntz").alias("offset"))
        return (offs.join(hw, "source").join(counts, "source").join(wm, "source")
                .select("source", "offset", F.col("changes").alias("changed"), "reached",
                        "written", F.col("watermark").alias("new_watermark")))

    def fan_out(self) -> DataFrame:
        """Per changed person and genre: bridge rows and distinct existing films reached."""
        existing = self.catalog.table("filmwork").select(F.col("id").alias("filmwork_id"),
                                                         F.lit(True).alias("exists"))
        parts = []
        for s in ("person", "genre"):
            if s not in self.sources:
                continue
            bridge, key = BRIDGES[s]
            changed = self.rows(s).select(F.col("id").alias(key))
            # Pre-aggregate repeated links before joining, so a hot key ships one row
            # per film instead of one per link.
            pairs = (self.catalog.table(bridge).join(changed, key, "left_semi")
                     .groupBy(key, "filmwork_id").agg(F.count(F.lit(1)).alias("n")))
            per_key = (pairs.join(existing, "filmwork_id", "left").groupBy(key)
                       .agg(F.sum("n").alias("links"), F.count_if(F.col("exists")).alias("films")))
            parts.append(changed.join(per_key, key, "left").select(
                F.lit(s).alias("source"), F.col(key).alias("id"),
                F.coalesce("links", F.lit(0)).cast(LongType()).alias("links"),
                F.coalesce("films", F.lit(0)).cast(LongType()).alias("films")))
        return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ordered_sequence(df: DataFrame, group_col: str, order_cols: list[str],
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``seq``: the 1-based place of each row within ``group_col`` in ``order_cols`` order.

    No single task sees a whole group. Rows are range-partitioned on
    ``(group, order...)`` (Spark samples the bounds, so a hot value of the first
    order column is split across partitions by the later ones), sorted inside each
    partition and numbered locally. The per-partition counts, at most
    ``partitions x groups`` rows, give each partition its starting offset, and that
    small table is broadcast back.

    The partitioned rows are checkpointed with their partition and local index
    before both passes read them: range bounds come from sampling, so two separate
    evaluations could cut the rows differently.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pos = F.monotonically_increasing_id()
    ranged = (df.repartitionByRange(n, group_col, *order_cols)
              .sortWithinPartitions(group_col, *order_cols)
              .withColumn("_pos", pos)
              .withColumn("_part", F.shiftright("_pos", 33))
              .withColumn("_local", F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1)))
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part", group_col).agg(F.count(F.lit(1)).alias("_n"),
                                                    F.min("_local").alias("_first"))
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.select("_part", group_col, "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (ranged.join(F.broadcast(starts), ["_part", group_col])
            .withColumn("seq", (F.col("_before") + F.col("_local") - F.col("_first") + 1)
                        .cast(LongType()))
            .drop("_pos", "_part", "_local", "_first", "_before"))


def late_rows(table: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """``(id, updated_at, lag_us)`` of rows stamped earlier than a row that arrived before them.

    Arrival order is storage order: file path, then row index inside the file. The
    running maximum is computed in two passes so no task scans the whole table:
    rows are cut into chunks of ``chunk_rows``; each chunk's maximum feeds a prefix
    maximum over the (small) chunk table, and inside a chunk a window adds the
    rows before. NULL stamps are never late and set no maximum.
    """
    try:
        rows = table.select("id", "updated_at",
                            F.col("_metadata.file_path").alias("_file"),
                            F.col("_metadata.row_index").alias("_row"))
    except AnalysisException as err:
        raise ValueError("arrival order needs a Parquet file source with its file row "
                         "index; this table comes from another reader") from err
    rows = rows.withColumn("_chunk", F.floor(F.col("_row") / chunk_rows))
    chunk_max = rows.groupBy("_file", "_chunk").agg(F.max("updated_at").alias("_cmax"))
    prior = Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prior = chunk_max.select("_file", "_chunk", F.max("_cmax").over(prior).alias("_pmax"))
    within = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (rows.withColumn("_wmax", F.max("updated_at").over(within))
              .join(F.broadcast(chunk_prior), ["_file", "_chunk"]))
    prev = F.greatest("_wmax", "_pmax")
    return (ranked.where(F.col("updated_at") < prev)
            .select("id", "updated_at",
                    F.expr("timestampdiff(MICROSECOND, updated_at, greatest(_wmax, _pmax))")
                    .cast(LongType()).alias("lag_us")))
