"""Benchmark items inside training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.session import ship_library

HASHES = 64
_ODD = np.random.default_rng(11).integers(1, 2**31, HASHES, dtype=np.uint32) * 2 + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where those of each text end.

    Words are split at white space, lower-cased and rid of anything but letters and digits.
    """
    spaced = pc.replace_substring_regex(pc.fill_null(texts, ""), r"\s", " ")
    lists = pc.split_pattern(spaced, " ")
    found = lists.flatten().dictionary_encode()
    plain = pc.replace_substring_regex(pc.utf8_lower(found.dictionary), r"[^\pL\pN]+", "")
    names = np.fromiter(map(xxhash.xxh64_intdigest, plain.to_pylist()), np.uint64, len(plain))
    empty = pc.equal(plain, "").to_numpy(zero_copy_only=False)
    code = found.indices.to_numpy()
    kept = ~empty[code]
    ends = np.concatenate([[0], np.cumsum(kept)])[
        lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()]
    return names[code[kept]], ends


def shingles(hashed: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of every run of ``words`` words of a text, and where those of each text end."""
    n = max(0, len(hashed) - words + 1)
    out = np.zeros(n, np.uint64)
    for i in range(words):
        out = (out ^ hashed[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    inside = owner[:n] == owner[words - 1:] if n else np.zeros(0, bool)
    return out[inside], np.cumsum(np.bincount(owner[:n][inside], minlength=len(ends)))


class ItemIndex:
    """MinHash values of items, partitioned by their number of shingles.

    An item of fewer words than a shingle is one shingle of its own length, and found as such.
    """

    def __init__(self, keys: list, texts: list[str | None], words: int):
        hashed, sizes = word_hashes(pa.array(texts, pa.string()))
        #: Per number of words: the shingles of short items in order, and the items' keys.
        self.short: dict[int, tuple[np.ndarray, list]] = {}
        counts = np.diff(sizes, prepend=0)
        for n in sorted({*counts.tolist()} & {*range(1, words)}):
            own = np.flatnonzero(counts == n)
            whole = shingles(hashed, sizes, n)[0]
            whole = whole[np.cumsum(np.maximum(counts - n + 1, 0))[own] - 1]
            order = np.argsort(whole, kind="stable")
            self.short[n] = whole[order], [keys[i] for i in own[order]]
        found, ends = shingles(hashed, sizes, words)
        sets = [np.unique(x) for x in np.split(found, ends[:-1])] if len(texts) else []
        self.items = [(k, s) for k, s in zip(keys, sets, strict=True) if len(s)]
        #: Per size class (a power of two, no smaller than its items): minima and their items.
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        sizes = np.array([1 << (len(s) - 1).bit_length() for _, s in self.items], np.int64)
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            self.classes[int(size)] = []
            for odd in _ODD:
                least = np.array([_mix(self.items[i][1], odd).min() for i in own], np.uint32)
                order = np.argsort(least, kind="stable")
                seen = np.zeros(2**16, bool)
                seen[least & 0xFFFF] = True
                self.classes[int(size)].append((least[order], own[order], seen))

    def candidates(self, found: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """Texts and items that share a minimum in some window.

        The windows of a size class are twice its size and overlap by half, so an item's
        passage lies wholly in one of them and makes up at least a quarter of it.
        """
        pairs: set[tuple[int, int]] = set()
        counts = np.diff(ends, prepend=0)
        owner = np.repeat(np.arange(len(ends)), counts)
        place = np.arange(len(found)) - np.repeat(ends - counts, counts)
        for size, tables in self.classes.items():
            starts = np.flatnonzero(place % size == 0)
            of = owner[starts]
            joined = np.append(of[1:] == of[:-1], False)
            for odd, (least, items, seen) in zip(_ODD, tables, strict=True):
                block = np.minimum.reduceat(_mix(found, odd), starts)
                window = np.where(joined, np.minimum(block, np.roll(block, -1)), block)
                for w in np.flatnonzero(seen[window & 0xFFFF]):
                    a, b = np.searchsorted(least, [window[w], window[w]], "left")[0], \
                        np.searchsorted(least, window[w], "right")
                    pairs.update((int(of[w]), int(i)) for i in items[a:b])
        return pairs

    def search(self, texts: pa.Array, words: int, containment: float) -> list[list[dict]]:
        """Per text, the items of which it holds the given share of shingles or more."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        hashed, sizes = word_hashes(texts)
        for n, (whole, keys) in self.short.items():
            found, ends = shingles(hashed, sizes, n)
            first = np.searchsorted(whole, found)
            last = np.searchsorted(whole, found, "right")
            hits = np.flatnonzero(first < last)
            owner = np.searchsorted(ends, hits, "right")
            for text, a, b in sorted({*zip(owner.tolist(), first[hits].tolist(), last[hits].tolist(), strict=True)}):
                out[text] += [{"item": key, "containment": 1.0} for key in keys[a:b]]
        found, ends = shingles(hashed, sizes, words)
        if not len(found) or not self.items:
            return out
        held: dict[int, np.ndarray] = {}
        for text, item in sorted(self.candidates(found, ends)):
            if text not in held:
                held[text] = np.unique(found[ends[text - 1] if text else 0:ends[text]])
            key, own = self.items[item]
            share = float(np.isin(own, held[text], assume_unique=True).mean())
            if share >= containment:
                out[text].append({"item": key, "containment": share})
        return out


def _mix(x: np.ndarray, odd: np.uint32) -> np.ndarray:
    return (x >> np.uint64(32)).astype(np.uint32) * odd


def find_items(docs: DataFrame, items: DataFrame, *, words: int = 5, containment: float = 0.8,
               max_items: int = 100_000, text: str = "text", item_key: str = "item_id",
               item_text: str = "text", column: str = "items") -> DataFrame:
    """Add the items each whole document contains, as an array of ``item`` and ``containment``.

    An item is contained if the document holds at least ``containment`` of its distinct
    shingles of ``words`` words. A shorter item is contained if its words stand there in a row; one
    without words is never found. Candidates for the others come from MinHash values of the items and of overlapping windows of like size, so that the
    length of a document does not matter, and are then counted exactly.

    The items' index is sent to every task, ``max_items`` at a time; more items mean more passes
    over each batch of documents, not a larger index in memory. Other columns are kept, and one
    already named ``column`` is replaced. Null texts count as empty.
    """
    spark = docs.sparkSession
    ship_library(spark)
    own = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).distinct()
    parts = max(1, -(-own.count() // max_items))
    kind = own.schema["item"].dataType.simpleString()
    docs = docs.drop(column).withColumn(
        column, F.expr(f"cast(array() as array<struct<item: {kind}, containment: double>>)"))
    names = docs.columns
    at = names.index(text)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    for part in range(parts):
        rows = own.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        index = ItemIndex([r["item"] for r in rows], [r["text"] for r in rows], words)

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, batch.num_rows, 1000):
                    rows = batch.slice(i, 1000)
                    before = rows.columns[-1]
                    found = index.search(rows.column(at), words, containment)
                    both = [a + b for a, b in zip(before.to_pylist(), found, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns[:-1], pa.array(both, before.type)], names=names)

        docs = docs.mapInArrow(search, schema)
    return docs
