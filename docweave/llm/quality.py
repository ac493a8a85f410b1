"""Text quality by how well a text compresses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.session import ship_library

#: Limits by length: up to so many bytes, the least and greatest size after compression, as a
#: share of the bytes. Prose lies between 0.65 (short) and 0.35 (long) in Latin script, a fifth
#: lower in scripts of two bytes a letter; text in base 64 comes to 0.76, random bytes to 1.
BANDS = [(512, 0.40, 0.90), (1024, 0.36, 0.78), (2048, 0.33, 0.72), (4096, 0.30, 0.70),
         (16_384, 0.27, 0.66), (2**63 - 1, 0.24, 0.64)]
_WHITE = b" \t\n\r\x0b\x0c"
_INNER = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ratio double, n_chunks long, n_repetitive long, n_incompressible long, verdict string")


def repeated_words(words: list[bytes], span: int = 3) -> int:
    """Words that stand in a run of ``span`` words found twice or more, the first one included."""
    if len(words) <= span:
        return 0
    number: dict[bytes, int] = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    runs = codes[:len(words) - span + 1]
    for i in range(1, span):
        if i > 1:  # numbered anew, so that the product below fits 64 bits
            runs = np.unique(runs, return_inverse=True)[1]
        runs = runs * len(number) + codes[i:len(codes) - span + 1 + i]
    _, which, count = np.unique(runs, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    for i in range(span):
        covered[i:len(runs) + i] |= count[which] > 1
    return int(covered.sum())


def band(size: int, bands: list[tuple[int, float, float]]) -> tuple[float, float]:
    """The limits for a text of so many bytes."""
    return next((low, high) for most, low, high in bands if size <= most)


class Judge:
    """Counts words and repeats of a text, and compresses it as a whole and in chunks."""

    def __init__(self, bands: list[tuple[int, float, float]], chunk: int, share: float, least: int):
        self.bands, self.chunk, self.share, self.least = bands, chunk, share, least
        self.compressor = zstandard.ZstdCompressor(level=3)

    def ratio(self, part: bytes | memoryview) -> float:
        return len(self.compressor.compress(part)) / len(part)

    def __call__(self, text: bytes) -> tuple:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        counts = (len(words), len(text.translate(None, _WHITE + _INNER)),
                  len(text) - len(text.translate(None, b"#*$%&|<>")), len(lines) - len(set(lines)),
                  repeated_words(words))
        if len(text) < self.least:
            return (*counts, None, 0, 0, 0, "short")
        whole, view = self.ratio(text), memoryview(text)
        parts = [self.ratio(view[i:i + self.chunk]) for i in range(0, len(text) - self.chunk + 1, self.chunk)]
        low, high = band(self.chunk, self.bands)
        repetitive, incompressible = sum(r < low for r in parts), sum(r > high for r in parts)
        low, high = band(len(text), self.bands)
        verdict = "good"
        if whole < low or repetitive > self.share * len(parts):
            verdict = "repetitive"
        elif whole > high or incompressible > self.share * len(parts):
            verdict = "incompressible"
        return (*counts, whole, len(parts), repetitive, incompressible, verdict)


def compression_quality(docs: DataFrame, *, bands: list[tuple[int, float, float]] = BANDS, chunk: int = 2048,
                        share: float = 0.3, least: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every whole text by its size after compression with zstandard.

    One row per document: ``key``; the numbers of words, of characters in them, of symbols,
    of lines equal to an earlier one, and of words in repeated runs of three; ``ratio``, the
    compressed size as a share of the bytes; the number of whole chunks of ``chunk`` bytes, and
    how many of them are repetitive or incompressible; and ``verdict``.

    A text is ``repetitive`` or ``incompressible`` if its ratio lies below or above the limits
    that ``bands`` sets for its length, or if more than ``share`` of its chunks lie outside
    those of a chunk, so that a long text can't hide a bad part behind good ones. Else it is
    ``good``, or ``short`` if it has fewer than ``least`` bytes, which are too few to tell. Null texts
    count as empty. Words are split at ASCII white space.
    """
    ship_library(docs.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(bands, chunk, share, least)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                rows = batch.slice(i, 500)
                found = zip(*(judge(t or b"") for t in rows.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *(pa.array(c, f.type) for c, f in zip(found, own, strict=True))],
                    names=["key", *(f.name for f in own)])

    kinds = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
    own = [pa.field(name, kinds[kind]) for name, kind in (f.split() for f in SCHEMA.split(", "))]
    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(each, f"key {kind}, {SCHEMA}").withColumnRenamed("key", key))
