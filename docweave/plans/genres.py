"""Merging genres that differ only in how their name is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.functions.document import lower_values
from docweave.operators.documents import documents_from, genre_sets
from docweave.operators.partitioning import small_dimension
from docweave.operators.quality import strip_space
from docweave.plans.sync import open_target, write_run
from docweave.session import work_dir
from docweave.sinks.target import DocumentTarget
from docweave.sources import Catalog, next_run_id


def genre_merges(genre: DataFrame, genres_filmworks: DataFrame) -> DataFrame:
    """``(id, kept_id)``: each genre that gives way to another of the same name, and that one.

    Names are the same if they differ only in case and edge white space; NULL is no name. The
    genre with the most links stays, repeats counted, and of these the first id.
    """
    links = genres_filmworks.groupBy(F.col("genre_id").alias("id")).agg(F.count("*").alias("links"))
    same = Window.partitionBy("norm_name").orderBy(F.desc("links"), "id")
    named = (genre.where("name is not null").select("id", F.lower(strip_space(F.col("name"))).alias("norm_name"))
             .join(links, "id", "left").na.fill(0, ["links"]))
    return named.select("id", F.first("id").over(same).alias("kept_id")).where("id <> kept_id")


def merged_catalog(catalog: Catalog, merges: DataFrame) -> Catalog:
    """The catalogue without the merged genres, their links pointing to those that stayed."""
    genre = catalog.table("genre").join(merges, "id", "left_anti")
    moved = small_dimension(merges.select(F.col("id").alias("genre_id"), "kept_id"))
    links = catalog.table("genres_filmworks").join(moved, "genre_id", "left").select(
        "filmwork_id", F.coalesce("kept_id", "genre_id").alias("genre_id"))
    return catalog.replacing(genre=genre, genres_filmworks=links)


def _changed_documents(before: Catalog, after: Catalog, merges: DataFrame) -> DataFrame:
    """The new documents of films whose list of genres reads differently after the merge."""
    work_dir(before.spark)
    films = before.having("genres_filmworks", "genre_id", merges.select("id")).select(F.col("filmwork_id").alias("id")).distinct()

    def listed(catalog: Catalog, name: str) -> DataFrame:
        sets = genre_sets(catalog.table("genres_filmworks"), catalog.table("genre"), films)
        return sets.select(F.col("filmwork_id").alias("id"), lower_values(F.col("genres")).alias(name))

    changed = listed(before, "old").join(listed(after, "new"), "id", "full").where("not old <=> new").select("id")
    return documents_from(after, film_ids=changed.checkpoint(eager=True))


def merge_genres(spark: SparkSession, base: str) -> DataFrame:
    """The documents that merging equally named genres changes, as they are afterwards."""
    c = Catalog.of(spark, base)
    merges = genre_merges(c.table("genre"), c.table("genres_filmworks"))
    return _changed_documents(c, merged_catalog(c, merges), merges)


def run_merge_genres(spark: SparkSession, base: str, out_dir: str, target_root: str) -> DocumentTarget:
    """Write the merged tables and who was merged into whom, then upsert the changed documents.

    Incremental runs would miss these films, since neither they nor the genres that stay are
    stamped anew. ``out_dir`` gets ``genre.parquet``, ``genres_filmworks.parquet`` and
    ``genre_merges.parquet``; the documents are built from what was written there.
    """
    c = Catalog.of(spark, base)
    out = out_dir.rstrip("/")
    genre_merges(c.table("genre"), c.table("genres_filmworks")).write.parquet(f"{out}/genre_merges.parquet")
    merges = spark.read.schema("id string, kept_id string").parquet(f"{out}/genre_merges.parquet")
    merged, stored = merged_catalog(c, merges), Catalog(spark, out)
    for name in ("genre", "genres_filmworks"):
        merged.table(name).write.parquet(stored.path(name))
    after = c.replacing(**{name: stored.table(name) for name in ("genre", "genres_filmworks")})
    target = open_target(spark, c, target_root)
    write_run(target, next_run_id(target.state()), _changed_documents(c, after, merges))
    return target
