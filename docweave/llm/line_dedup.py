"""Passages that documents repeat line by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docweave.llm.scratch import free_name


def repeated_lines(docs: DataFrame, *, min_chars: int = 200, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Lines that belong to a later copy of a passage of at least ``min_chars`` characters.

    One row per document that has any: ``key``, ``text_hash`` and ``lines``, their places from
    0. The first copy, in order of key (nulls first) and place, stays; where copies overlap in one document,
    what they share counts as later.

    The least line hash in each window of ``min_chars`` is the window's fingerprint (winnowing).
    Any shared passage holds a whole window, so its fingerprint stands in every copy; only windows
    around fingerprints found at several places go further. These are the shortest runs of whole
    lines that start or end with a given line and have ``min_chars``: equal ones extend a match to
    both sides line by line, whatever stands around it. Each run is compared with the first of its
    name only, so the work grows with the number of lines, not of pairs. Blank lines are skipped.
    Documents that agree in key and text count as one.
    """
    lines = (docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_hash"),
                         F.posexplode(F.split(text, "\n")).alias("place", "line"))
             .where(F.trim("line") != "")
             .select("doc", "text_hash", "place", F.length("line").cast("long").alias("length"),
                     F.xxhash64("line").alias("h"))
             .repartition("doc", "text_hash"))
    own = Window.partitionBy("doc", "text_hash")
    lines = (lines.withColumn("copy", F.row_number().over(
        Window.partitionBy("doc", "text_hash", "place").orderBy("h"))).where("copy = 1")
        .withColumn("end", F.sum("length").over(own.orderBy("place")))
        .withColumn("start", F.col("end") - F.col("length")))

    def run(span: WindowSpec) -> Column:
        return F.struct(F.sum("length").over(span).alias("size"),
                        F.xxhash64(F.collect_list("h").over(span)).alias("name"),
                        F.collect_list("place").over(span).alias("lines"),
                        F.min(F.struct("h", "place")).over(span).alias("print"))

    runs = (lines.select("doc", "text_hash",
                         run(own.orderBy("start").rangeBetween(0, min_chars - 1)).alias("starts"),
                         run(own.orderBy("end").rangeBetween(1 - min_chars, 0)).alias("ends"))
            .select("doc", "text_hash", F.inline(F.array("starts", "ends"))).where(F.col("size") >= min_chars))
    at = F.struct("doc", "text_hash", "print.place")
    shared = (runs.groupBy(F.col("print.h").alias("h")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
              .where("not first <=> last").select("h"))
    runs = runs.join(shared, F.col("print.h") == F.col("h"), "left_semi")
    place = F.struct("doc", "text_hash", F.array_min("lines").alias("line"))
    firsts = (runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where("not first <=> last").select("name", "first"))
    return (runs.join(firsts, "name").where(~place.eqNullSafe(F.col("first")))
            .select("doc", "text_hash", F.explode("lines").alias("line"))
            .groupBy(F.col("doc").alias(key), "text_hash").agg(F.collect_set("line").alias("lines")))


def drop_repeated_lines(docs: DataFrame, *, min_chars: int = 200, key: str = "doc_id",
                        text: str = "text", column: str = "lines_dropped") -> DataFrame:
    """Delete later copies of passages from the documents' texts, and keep all else as it is.

    Every document stays, if need be with an empty text; null texts stay null. Adds the number of
    lines deleted as ``column``, in place of a column of that name. See ``repeated_lines``.
    """
    found = repeated_lines(docs, min_chars=min_chars, key=key, text=text)
    own, hashed, lines = (free_name(docs, name) for name in ("key_of_lines", "hash_of_lines", "later_lines"))
    found = found.select(F.col(key).alias(own), F.col("text_hash").alias(hashed), F.col("lines").alias(lines))
    joined = docs.join(found, F.col(key).eqNullSafe(F.col(own)) & (F.xxhash64(text) == F.col(hashed)), "left")
    # A one-element array holds the split text, so that it is split once, not once a line.
    parts = F.array(F.struct(F.split(text, "\n").alias("all"), F.col(lines).alias("drop")))
    kept = F.transform(parts, lambda p: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(p["all"]) - 1), p["drop"]),
        lambda i: p["all"][i]), "\n"))[0]
    return joined.select(
        *(F.when(F.col(lines).isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else F.col(f"`{c}`")
          for c in docs.columns if c != column),
        F.coalesce(F.size(lines), F.lit(0)).alias(column))
