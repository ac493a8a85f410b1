"""Fixed phrases of each language, found in a weighted de Bruijn graph of its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.scratch import stored
from docweave.session import ship_library

BREAKS = b".,;:!?\n\x0b\x0c\r"  # characters that end a piece of text
END = b"."  # stands after the last word of a piece; no word holds it
_PLAIN = bytes.maketrans(BREAKS + b"\t", END * len(BREAKS) + b" ")
CHUNK_BYTES = 2_000_000  # text whose edges are counted at a time: too short for 2**21 distinct words
PART_BYTES = 8_000_000  # text a part of the graph stands for
_EDGE = pa.schema([("w1", pa.string()), ("w2", pa.string()), ("w3", pa.string()), ("n", pa.int64()), ("place", pa.int64())])


def runs(text: bytes, chunk: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The text's words in turn, with ends of pieces; each run but the first starts with the last two before."""
    plain, before, start = text.lower().translate(_PLAIN).replace(END, b" . "), [], 0
    while start < len(plain):
        stop = plain.find(b" ", start + chunk)
        stop = len(plain) if stop < 0 else stop
        words = before + plain[start:stop].split()
        yield words if stop < len(plain) else [*words, END, END]
        before, start = words[-2:], stop


def edges(words: list[bytes], place: int, parts: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Count each word with the two after it, an edge between two pairs of words, by part of the graph.

    Edges from one pair are in one part. ``place`` is the number of the first word; the least
    place of each edge is kept with its count.
    """
    coded = pa.array(words, pa.binary()).dictionary_encode()
    names, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    end = pc.index(names, pa.scalar(END, pa.binary())).as_py()
    a, b, c = code[:-2], code[1:-1], code[2:]
    c = np.where(b == end, end, c)
    starts = np.flatnonzero(a != end)
    size = len(names)
    key, first, count = np.unique(((a * size + b) * size + c)[starts], return_index=True, return_counts=True)
    a, b, c = key // size**2, key // size % size, key % size
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, names.to_pylist()), np.uint64, size)
    part = ((hashed[a] * np.uint64(0x9E3779B97F4A7C15) ^ hashed[b]) * np.uint64(0xD6E8FEB86659FD93)
            >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
    names = names.cast(pa.string())
    rows = pa.RecordBatch.from_arrays(
        [*(names.take(pa.array(x[order])) for x in (a, b, c)), pa.array(count[order].astype(np.int64)),
         pa.array(starts[first[order]] + place)], schema=_EDGE)
    for i in np.flatnonzero(np.diff(cuts)):
        yield int(i), rows.slice(cuts[i], cuts[i + 1] - cuts[i])


def _packed(rows: pa.RecordBatch) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, _EDGE, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(rows)
    return out.getvalue().to_pybytes()


def phrase_graph(docs: DataFrame, *, least: int = 10, chunk: int = CHUNK_BYTES, text: str = "text", lang: str = "lang") -> DataFrame:
    """Count the words, pairs and triples of words of each language.

    Rows with ``w3`` are triples and those with only ``w2`` pairs; both occur ``least`` times or
    more. Triples also have the ``flow`` of their first pair, its own count, and the ``place``
    where they are first found. The others are words; their counts are yet to be summed.

    Texts are lower-cased (A-Z only), cut into pieces at punctuation and line ends, and into
    words at spaces and tabs. Only triples are counted in them, each piece going on with two end
    marks. A triple is an edge from its first pair to its last; what leaves a pair, ends of
    pieces included, adds up to its count, and what leaves a word's pairs to that of the word.
    Null texts count as empty, and null languages as ``und``.

    Counts are summed per ``chunk`` bytes of text and compressed before they are shuffled, since there are
    about as many triples as words. The parts of the graph, and so a task's memory, stay alike
    in size however large the corpus is.
    """
    ship_library(docs.sparkSession)
    whole = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    size = whole.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(size // PART_BYTES + 1, docs.sparkSession.sparkContext.defaultParallelism)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for rows in (b.slice(i, 2500) for b in batches for i in range(0, b.num_rows, 2500)):
            for own in rows.column(0).unique():
                texts = rows.column(1).filter(pc.equal(rows.column(0), own))
                for words in runs(b"\n".join(texts.to_pylist()) + b"\n", chunk):
                    found = [(i, _packed(x)) for i, x in edges(words, place, parts)]
                    place += len(words) - 2
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([i for i, _ in found], pa.int64()), pa.repeat(own, len(found)),
                         pa.array([x for _, x in found], pa.binary())], names=["part", "lang", "edges"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for batch in batches:
            for part, own, packed in zip(*(batch.column(i) for i in range(3)), strict=True):
                name = (part.as_py(), own.as_py())
                if name != at and held:
                    yield from _flows(at[1], held, least)
                    held = []
                at = name
                held.append(pa.ipc.open_stream(packed.as_buffer()).read_all())
        if held:
            yield from _flows(at[1], held, least)

    dealt = (whole.mapInArrow(count, "part long, lang string, edges binary")
             .repartition(int(parts), "part").sortWithinPartitions("part", "lang"))
    return stored(dealt.mapInArrow(
        merge, "lang string, w1 string, w2 string, w3 string, n long, flow long, place long"), "phrase-graph")


def _flows(lang: str, held: list[pa.Table], least: int) -> Iterator[pa.RecordBatch]:
    """Sum the edges of a part, and with them the pairs and words that they leave."""
    triples = pa.concat_tables(held).group_by(["w1", "w2", "w3"], use_threads=False).aggregate(
        [("n", "sum"), ("place", "min")]).rename_columns({"n_sum": "n", "place_min": "place"})
    pairs = triples.group_by(["w1", "w2"], use_threads=False).aggregate([("n", "sum")]).rename_columns({"n_sum": "flow"})
    words = pairs.group_by(["w1"], use_threads=False).aggregate([("flow", "sum")]).rename_columns({"flow_sum": "n"})
    end = END.decode()
    pairs = pairs.filter((pc.field("flow") >= least) & (pc.field("w2") != end))
    triples = triples.filter((pc.field("n") >= least) & (pc.field("w3") != end)).join(pairs, ["w1", "w2"], use_threads=False)
    for table in (triples, pairs.rename_columns({"flow": "n"}), words):
        columns = [table.column(c) if c in table.column_names else pa.nulls(len(table), t) for c, t in
                   [("w1", pa.string()), ("w2", pa.string()), ("w3", pa.string()), *((c, pa.int64()) for c in ("n", "flow", "place"))]]
        table = pa.table([pa.repeat(pa.scalar(lang, pa.string()), len(table)), *columns],
                         names=["lang", "w1", "w2", "w3", "n", "flow", "place"])
        yield from table.to_batches(max_chunksize=100_000)


def fixed_runs(graph: DataFrame) -> DataFrame:
    """Compact the graph: join triples that always follow each other into runs of ``words``.

    A pair with only one edge in and one out, and no end of a piece, lies inside a run, and all
    its counts are ``n``; ``opens`` and ``closes`` are the counts of a run's first and last pair.
    Every triple is in one run. As the triples of a run only occur together, their first places
    follow each other, too: runs are islands of neighbouring places, found without walking the
    graph. They are cut where the millions of places are full, so that no task gets all.
    """
    pairs = graph.where("w2 is not null and w3 is null").select(
        "lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("reached"))
    triples = graph.where("w3 is not null").join(pairs, ["lang", "w2", "w3"]).withColumn("block", F.shiftright("place", 20))
    order = Window.partitionBy("block").orderBy("place")
    follows = ((F.lag("place").over(order) == F.col("place") - 1) & (F.lag("n").over(order) == F.lag("reached").over(order))
               & (F.lag("reached").over(order) == F.col("n")) & (F.col("n") == F.col("flow")))
    opened = triples.withColumn("opened", F.coalesce(~follows, F.lit(True)).cast("long"))
    step = F.struct("place", "w1", "w2", "w3", "flow", "reached")
    found = opened.withColumn("run", F.sum("opened").over(order)).groupBy("block", "run").agg(
        F.first("lang").alias("lang"), F.first("n").alias("n"), F.array_sort(F.collect_list(step)).alias("steps"))
    first = F.col("steps")[0]
    return found.select("lang", F.concat(F.array(first["w1"], first["w2"]), F.col("steps.w3")).alias("words"), "n",
                        first["flow"].alias("opens"), F.element_at("steps", -1)["reached"].alias("closes"))


def collocations(docs: DataFrame, *, least: int = 10, absorbed: int = 50, top: int | None = 2000,
                 chunk: int = CHUNK_BYTES, text: str = "text", lang: str = "lang") -> DataFrame:
    """The phrases of two or three words whose words are most often found together.

    Columns: ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l`` and ``r`` (the
    counts of its two parts), ``n`` (words of the language) and ``score``, millionths of
    ``a * a / (l * r)`` rounded down. Of the ways to cut a phrase of three words, the one with the
    lowest score counts. Phrases of fewer than ``least`` occurrences are left out, and so are pairs that stand
    in a frequent triple in ``absorbed`` percent of cases or more. Each language has its ``top`` phrases,
    by score, count and then UTF-8; None keeps all. See ``phrase_graph`` for words and nulls.
    """
    graph = phrase_graph(docs, least=least, chunk=chunk, text=text, lang=lang)
    words = stored(graph.where("w2 is null").groupBy("lang", F.col("w1").alias("word")).agg(F.sum("n").alias("n")), "words")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = words.where(F.col("n") >= least)
    last = F.size("words") - 3
    triples = fixed_runs(graph).withColumn("i", F.explode(F.sequence(F.lit(0), last))).select(
        "lang", *(F.col("words")[F.col("i") + j].alias(f"w{j + 1}") for j in range(3)), F.col("n").alias("a"),
        F.when(F.col("i") == 0, F.col("opens")).otherwise(F.col("n")).alias("head"),
        F.when(F.col("i") == last, F.col("closes")).otherwise(F.col("n")).alias("tail"))
    triples = stored(triples, "triples")
    within = triples.select("lang", "w1", "w2", "a").union(triples.select("lang", "w2", "w3", "a")).groupBy(
        "lang", "w1", "w2").agg(F.max("a").alias("longer"))
    pairs = (graph.where("w2 is not null and w3 is null").join(within, ["lang", "w1", "w2"], "left")
             .where(F.coalesce(100 * F.col("longer") < absorbed * F.col("n"), F.lit(True)))
             .select("lang", "w1", "w2", F.lit(None).cast("string").alias("w3"), F.col("n").alias("a"),
                     F.lit(None).cast("long").alias("head"), F.lit(None).cast("long").alias("tail")))
    found = triples.unionByName(pairs).withColumn("end", F.coalesce("w3", "w2"))
    found = (found.join(words.select("lang", F.col("word").alias("w1"), F.col("n").alias("first")), ["lang", "w1"])
             .join(words.select("lang", F.col("word").alias("end"), F.col("n").alias("last")), ["lang", "end"]))

    def cut(left: Column, right: Column) -> Column:
        a = F.col("a").cast("decimal(18,0)")
        score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left.cast("decimal(18,0)") * right)
        return F.struct(score.alias("score"), left.alias("l"), right.alias("r"))

    early = cut(F.col("first"), F.coalesce("tail", "last"))
    late = cut(F.coalesce("head", "first"), F.col("last"))
    found = found.withColumn("cut", F.when(late["score"] < early["score"], late).otherwise(early))
    phrase = F.concat_ws(" ", "w1", "w2", "w3")
    found = found.select("lang", phrase.alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = found.withColumn("rank", F.row_number().over(order))
    if top is not None:
        found = found.where(F.col("rank") <= top)
    return found.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
