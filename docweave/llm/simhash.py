"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.components import connected_components
from docweave.llm.scratch import stored
from docweave.session import ship_library

PARTS = 4  # 16-bit parts of a fingerprint, whose bit counts name its tile
BLOCK = 4096  # fingerprints of a tile compared with others at a time


def fingerprint(text: bytes, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A bit is 1 if it is set in more than half of the shingles' hashes (XXH64, seed 42).
    Words are split at ASCII white space, and only A-Z are lower-cased. A text of fewer
    words is one shingle; one without words gives zero.
    """
    found = text.lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    shingles = zip(*(found[i:] for i in range(words)), strict=False) if len(found) > words else [found]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 2**16):
        ones += np.unpackbits(hashes[i:i + 2**16].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, *, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``fingerprint`` as a signed 64-bit integer.

    Null texts count as empty.
    """
    ship_library(docs.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                names=[key, "fingerprint"])

    return (docs.select(key, F.col(text).cast("binary"))
            .mapInArrow(each, f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint long"))


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all those within ``radius`` bits.

    Tiles hold the fingerprints with the same bit counts in each of their parts. Two tiles are
    compared only if these counts differ by no more than the radius in total, since otherwise
    no two of their fingerprints can be close; the comparison itself is exact. Large tiles are
    cut into blocks. Where many fingerprints are close to each other, the pairs returned are
    enough to connect them, not all there are.
    """
    spark = prints.sparkSession
    ship_library(spark)
    steps = [s for s in product(range(-radius, radius + 1), repeat=PARTS)
             if sum(map(abs, s)) <= radius and s >= (0,) * PARTS]
    base = 17 ** np.arange(PARTS)

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each fingerprint in its own tile, and as a visitor in half of the tiles near it."""
        for batch in batches:
            own = batch.column(0).to_numpy()
            bits = np.bitwise_count(own.view(np.uint16).reshape(-1, PARTS)).astype(np.int64)
            for step in steps:
                near = bits + step
                ok = ((near >= 0) & (near <= 16)).all(1)
                yield pa.RecordBatch.from_pydict({
                    "tile": near[ok] @ base, "visits": np.full(ok.sum(), any(step)), "f": own[ok]})

    dealt = prints.select("fingerprint").distinct().mapInArrow(tiles, "tile long, visits boolean, f long")
    # At most 17 ** PARTS tiles, so their sizes can be broadcast.
    blocks = (dealt.where("not visits").groupBy("tile").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    dealt = dealt.join(F.broadcast(blocks), "tile")
    own = F.pmod(F.xxhash64("f"), "blocks")
    rows = (dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .where(F.col("visits") | (F.col("block") <= own))
            .select("tile", "block", (F.col("visits") | (F.col("block") < own)).alias("visits"), "f"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, home = None, np.array([], np.int64)
        for batch in batches:
            tile, block, visits, f = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cuts = np.flatnonzero((np.diff(tile) != 0) | (np.diff(block) != 0)) + 1
            found = []
            for a, b in zip([0, *cuts], [*cuts, len(f)], strict=True):
                if a == b:
                    continue
                if (tile[a], block[a]) != at:
                    at, home = (tile[a], block[a]), np.array([], np.int64)
                guests = int(np.searchsorted(visits[a:b], True)) + a
                if guests > a:
                    found += [_close(home, f[a:guests], radius), _close(f[a:guests], f[a:guests], radius)]
                    home = np.concatenate([home, f[a:guests]])
                found += [_close(home, f[i:min(i + BLOCK, b)], radius) for i in range(guests, b, BLOCK)]
            pairs = np.concatenate([np.empty((0, 2), np.int64), *found])
            yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (rows.repartition("tile", "block").sortWithinPartitions("tile", "block", "visits")
            .mapInArrow(compare, "a long, b long"))


def _close(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Pairs that connect every value of ``a`` and ``b`` with those at most ``radius`` bits away."""
    if not len(a) or not len(b):
        return np.empty((0, 2), np.int64)
    near = np.zeros((len(a), len(b)), bool)
    for i in range(0, len(a), 512):
        near[i:i + 512] = np.bitwise_count(a[i:i + 512, None] ^ b[None, :]) <= radius
    i, j = np.nonzero(near)
    if len(i) > 4 * (len(a) + len(b)):
        # Label each component of this block by the first row of ``a`` in it.
        row = np.arange(len(a))
        while True:
            column = np.full(len(b), len(a))
            np.minimum.at(column, j, row[i])
            now = row.copy()
            np.minimum.at(now, i, column[j])
            if (now == row).all():
                break
            row = now
        reached = column < len(a)
        return np.concatenate([np.column_stack([a, a[row]]),
                               np.column_stack([b[reached], a[column[reached]]])])
    pairs = np.column_stack([a[i], b[j]])
    return pairs[pairs[:, 0] != pairs[:, 1]]


def near_duplicates(docs: DataFrame, *, words: int = 3, radius: int = 2, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    One row per document: its key, ``fingerprint`` and ``component_id``, the least key
    reachable. Equal fingerprints are compared once, however many documents share them.
    Documents without words have fingerprint zero and are grouped like any other. Null keys
    are kept and never name a group unless all its keys are null.
    """
    prints = stored(fingerprints(docs, words=words, key=key, text=text), "fingerprints")
    members = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    groups = connected_components(links(members, radius))
    named = (members.join(groups, members.fingerprint == groups.node, "left")
             .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")
