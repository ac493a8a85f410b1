"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written as Parquet
and read back as the next stage's ``docs``. All but the last return the columns of the
``documents`` table. ``run`` does the same in one call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import decontamination, line_dedup, queries, simhash, toxicity
from docweave.llm.scratch import free_name, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model learnt from the labelled ones."""
    model = queries.toxicity_model(spark, sf_dir)
    score = free_name(docs, "toxicity")
    return toxicity.score(docs, model, column=score).where(F.col(score) < queries.TOXIC).drop(score)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without later copies of passages; ``n_chars`` follows the text."""
    dropped = free_name(docs, "lines_dropped")
    kept = line_dedup.drop_repeated_lines(docs, column=dropped)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(F.col(dropped) > 0, length).otherwise(F.col("n_chars")))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the least ``doc_id``, nulls last.

    Of repeated rows, the first one stored counts.
    """
    row, key = free_name(docs, "row"), free_name(docs, "key")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    named = numbered.select("text", F.struct(F.isnull("doc_id").alias("last"), "doc_id", F.col(row).alias("row")).alias(key))
    groups = simhash.near_duplicates(named, words=3, radius=2, key=key)
    later = groups.where(F.col(key) != F.col("component_id")).select(F.col(key)["row"].alias(row))
    return numbered.join(later, row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = free_name(docs, "leaks")
    return decontamination.find_items(docs, items, column=leaks).where(F.size(leaks) == 0).drop(leaks)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, in pieces with their place in a training sequence."""
    return queries.training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
        if name != STAGES[-1][0]:
            docs = stored(docs, name)
    return docs
