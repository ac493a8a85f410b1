"""How the words of each source differ from those of its language and of other sources."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.scratch import stored
from docweave.session import ship_library

# Every byte that is neither an ASCII letter nor part of another character parts terms.
_SPLIT = bytes(b if b > 127 or chr(b) in string.ascii_letters else 32 for b in range(256))
_KEPT_TERMS = 500_000  # distinct terms that a task counts before it hands them on
SCALE = 1_000_000_000  # shares of a term are whole numbers of billionths


def term_counts(docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term by ``lang`` and ``source``.

    Terms are runs of ASCII letters and of any other characters beyond ASCII; only A-Z are
    lower-cased. Nulls count as empty.
    """
    ship_library(docs.sparkSession)

    def rows(held: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (own_lang, own_source), (seen, texts) in held.items():
            size = len(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(own_lang, size), pa.repeat(own_source, size), pa.array(seen, pa.binary()).cast(pa.string()),
                 pa.array(seen.values(), pa.int64()), pa.array(map(texts.__getitem__, seen), pa.int64())],
                names=["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = {}
        for batch in batches:
            size = 0
            for i in range(0, batch.num_rows, 500):
                for value, *group in zip(*(c.to_pylist() for c in batch.slice(i, 500).columns), strict=True):
                    terms = value.lower().translate(_SPLIT).split()
                    seen, texts = held.setdefault(tuple(group), (Counter(), Counter()))
                    seen.update(terms)
                    texts.update(set(terms))
                size = sum(len(seen) for seen, _ in held.values())
                if size > _KEPT_TERMS:
                    yield from rows(held)
                    held.clear()
        yield from rows(held)

    whole = docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary"), *_groups(lang, source))
    # All rows of a term go to one task, so that sums over its sources need no other shuffle.
    return (whole.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _groups(lang: str, source: str) -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))]


def _share(n: Column, total: Column) -> Column:
    """One more than the smoothed share of a term in billionths, rounded down, without overflow."""
    return F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), total) + 1


def source_divergence(docs: DataFrame, *, least_docs: int = 10, top: int = 10, text: str = "text",
                      lang: str = "lang", source: str = "source") -> DataFrame:
    """Audit which sources of a language write alike, and the terms most typical of each.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``,
    items are the other sources of the language, the most different first. In part ``term``, they
    are the ``top`` terms that the source uses more than the language as a whole. The value is the
    triangular discrimination ``(p - q)**2 / (p + q)`` of the smoothed shares of terms, in
    billionths, rounded down per term; pairs sum it over all terms. Ties go to the item first in
    UTF-8. A language's terms are those of at least ``least_docs`` of its documents.

    Sources without any term take part, too. Texts are only counted, and counts are summed
    before they are shuffled. Work on pairs grows with the square of the number of sources of
    a language, as the result does.
    """
    ship_library(docs.sparkSession)
    groups = docs.select(*_groups(lang, source)).distinct()
    by_term = term_counts(docs, text=text, lang=lang, source=source).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by"))
    terms = stored(by_term.where(F.col("docs") >= least_docs).drop("docs"), "terms")
    sizes = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n").alias("n"))
    totals = terms.select("lang", F.explode("by").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    # Per language: its own smoothed total and those of its sources, in order of name.
    totals = groups.join(totals, ["lang", "source"], "left").join(
        sizes.select("lang", "v", F.col("n").alias("all")), "lang", "left").na.fill(0, ["v", "n", "all"])
    langs = stored(totals.groupBy("lang").agg(
        F.first(F.col("all") + 2 * F.col("v")).alias("all"),
        F.array_sort(F.collect_list(F.struct("source", (F.col("n") + 2 * F.col("v")).alias("total")))).alias("sources")),
        "languages")
    counted = terms.join(langs, "lang")
    return _pairs(counted, langs).union(_typical(counted, top))


def _pairs(counted: DataFrame, langs: DataFrame) -> DataFrame:
    shares = F.transform("sources", lambda s: _share(F.coalesce(F.element_at("by", s["source"]), F.lit(0)), s["total"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the terms of each language into a table of its sources by its sources."""
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            for i, name in enumerate(names.dictionary.to_pylist()):
                own = batch.column(1).filter(pa.compute.equal(names.indices, i))
                p = own.flatten().to_numpy().reshape(len(own), -1)
                total = held.setdefault(name, np.zeros((p.shape[1], p.shape[1]), np.int64))
                for at in range(0, len(p), 1024):
                    part = p[at:at + 1024]
                    for j in range(p.shape[1]):
                        q = part[:, j, None]
                        total[j] += ((part - q) ** 2 // (part + q)).sum(0)
        for name, total in held.items():
            for j, row in enumerate(total):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([j], pa.int32()), pa.array([row.tolist()])], names=["lang", "own", "sums"])

    sums = (counted.select("lang", shares.alias("shares")).mapInArrow(compare, "lang string, own int, sums array<long>")
            .select("lang", "own", F.posexplode("sums").alias("other", "value"))
            .groupBy("lang", "own", "other").agg(F.sum("value").alias("value")))
    names = langs.select("lang", F.posexplode("sources").alias("own", "s")).select("lang", "own", F.col("s.source").alias("source"))
    # One row per result: every source beside the others of its language.
    pairs = (langs.select("lang", F.posexplode("sources").alias("own", "s"), "sources")
             .select("lang", "own", F.col("s.source").alias("source"), F.posexplode("sources").alias("other", "o"))
             .where("own <> other").select("lang", "own", "other", "source", F.col("o.source").alias("item")))
    found = pairs.join(sums, ["lang", "own", "other"], "left")
    return _ranked(found.select("lang", "source", F.lit("pair").alias("part"), "item",
                                F.coalesce("value", F.lit(0)).alias("value")))


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order))


def skyband(rows: DataFrame, k: int) -> DataFrame:
    """Drop rows that at least ``k`` rows of their source and partition dominate.

    A term dominates another that comes later in UTF-8, is no more frequent in the source and
    no rarer in the language: it then ranks before it, whatever the totals are. Rows that
    are dropped are always dominated by ``k`` that stay, so the remainders of partitions can be
    put together and reduced again.
    """
    ship_library(rows.sparkSession)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, own, all_ = None, np.array([], np.int64), np.array([], np.int64)
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            lang, source = (c.dictionary_encode().indices.to_numpy() for c in batch.columns[:2])
            n, n_lang = (batch.column(name).to_numpy() for name in ("n", "n_lang"))
            cuts = np.flatnonzero((np.diff(lang) != 0) | (np.diff(source) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keep)], strict=True):
                if a == b:
                    continue
                name = (batch.column(0)[a].as_py(), batch.column(1)[a].as_py())
                if name != group:
                    group, own, all_ = name, np.array([], np.int64), np.array([], np.int64)
                for i in range(a, b, 512):
                    x, y = n[i:min(i + 512, b)], n_lang[i:min(i + 512, b)]
                    above = ((own[:, None] >= x) & (all_[:, None] <= y)).sum(0)
                    above += np.triu((x[:, None] >= x) & (y[:, None] <= y), 1).sum(0)
                    stay = above < k
                    keep[i:i + len(x)] = stay
                    own, all_ = np.concatenate([own, x[stay]]), np.concatenate([all_, y[stay]])
            yield batch.filter(pa.array(keep))

    return rows.sortWithinPartitions("lang", "source", "term").mapInArrow(reduce, schema)


def _typical(counted: DataFrame, top: int) -> DataFrame:
    totals = F.map_from_entries("sources")
    rows = counted.select("lang", "term", "all", F.col("n").alias("n_lang"), totals.alias("totals"), F.explode("by").alias("source", "n"))
    rows = rows.select("lang", "source", "term", "n", "n_lang", "all", F.element_at("totals", F.col("source")).alias("total"))
    merged = skyband(skyband(rows, top).repartition("lang", "source"), top)
    shares = merged.select("lang", "source", "term", _share(F.col("n"), F.col("total")).alias("p"),
                           _share(F.col("n_lang"), F.col("all")).alias("q")).where("p > q")
    value = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q"))
    return _ranked(shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                 value.alias("value"))).where(F.col("rank") <= top)
