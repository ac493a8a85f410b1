"""Packing of token sequences into training windows of one length."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.encoding import encoder
from docweave.llm.scratch import stored
from docweave.session import ship_library


def token_pieces(docs: DataFrame, tokenizer: str, *, window: int = 4096, end_id: int | None = None,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and cut the ids into pieces of at most ``window``.

    Only documents longer than a window are cut, into whole windows and a rest. Columns:
    ``key`` as named, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit). ``end_id`` is appended to each
    document. Null texts count as empty; a document without any id gives no piece.
    """
    ship_library(docs.sparkSession)
    end = np.array([] if end_id is None else [end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows: list[list] = [[], [], [], [], []]
                for i, x in enumerate(encode.encode(part.column(1))):
                    ids = x.tobytes() + end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        piece = ids[4 * start:4 * (start + window)]
                        for column, value in zip(rows, (i, start, len(piece) // 4, total, piece), strict=True):
                            column.append(value)
                keys = part.column(0).take(pa.array(rows[0], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [keys, *(pa.array(c, pa.int64()) for c in rows[1:4]), pa.array(rows[4], pa.binary())],
                    names=[key, "start", "length", "doc_tokens", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, start long, length long, doc_tokens long, ids binary")


def pack_pieces(pieces: DataFrame, *, window: int = 4096, grain: int = 16, depth: int = 3) -> DataFrame:
    """Assign every piece to a sequence of at most ``window`` tokens with little padding.

    Lengths (column ``length``, 1 to ``window``) are counted in steps of ``grain``. All
    combinations of up to ``depth`` steps that fill the window exactly are enumerated, and
    non-negative least squares finds how often to repeat each so that together they use up the
    histogram. Rounded down, they take most pieces; the rest are packed greedily, largest
    first. Only the histogram, whose size is fixed, is gathered; pieces of equal size are then
    dealt to the planned places by running numbers, a partition at a time.

    Adds ``sequence_id`` and ``offset``, the tokens before the piece in its sequence; columns
    that already have these names are replaced. Other columns are kept; their names must not
    start with an underscore.
    """
    pieces = pieces.drop("sequence_id", "offset")
    ship_library(pieces.sparkSession)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    names = pieces.columns
    # The partition is stored with each piece, so that numbers within it never change.
    numbered = stored(pieces.select("*", F.spark_partition_id().cast("long").alias("_part"),
                                    F.ceil(F.col("length") / grain).alias("_size")), "pieces")
    within = Window.partitionBy("_part", "_size").orderBy(*names)
    counts = numbered.groupBy("_part", "_size").count()
    histogram = np.zeros(-(-window // grain) + 1, np.int64)
    for size, n in counts.groupBy("_size").agg(F.sum("count")).collect():
        histogram[size] = n
    places = _places(plan_sequences(histogram, depth))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, first, per, base = places
        for batch in batches:
            own = batch.column(batch.num_columns - 2).to_numpy()
            rank = batch.column(batch.num_columns - 1).to_numpy()
            i = np.searchsorted(size * 2**48 + first, own * 2**48 + rank, "right") - 1
            sequence = base[i] + (rank - first[i]) // per[i]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(sequence)],
                                             names=[*names, "sequence_id"])

    before = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_size",
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    placed = (numbered.withColumn("_rank", F.row_number().over(within) - 1).join(offsets, ["_part", "_size"])
              .select(*(F.col(f"`{c}`") for c in names), "_size",
                      (F.col("_before") + F.col("_rank")).alias("_rank"))
              .mapInArrow(place, ", ".join([*fields, "sequence_id long"])))
    inside = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), *names)
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))


def plan_sequences(histogram: np.ndarray, depth: int = 3) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of sizes and how often each is repeated; together they use every piece once.

    ``histogram[s]`` is the number of pieces of size ``s``; the last size fills a sequence.
    """
    left, full = histogram.copy(), len(histogram) - 1
    combinations = list(_filling(full, full, depth))
    uses = np.zeros((full, len(combinations)))
    for k, sizes in enumerate(combinations):
        for s in sizes:
            uses[s - 1, k] += 1
    plan = []
    scale = max(1, left.sum())
    repeats = np.floor(_nnls(uses, left[1:] / scale) * scale + 1e-6).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] <= 0:
            break
        plan.append(_take(left, combinations[k], int(repeats[k])))
    while left.any():
        sizes, room = [], full
        now = left.copy()
        while (fits := np.flatnonzero(now[:room + 1])).size:
            sizes.append(int(fits[-1]))
            now[sizes[-1]] -= 1
            room -= sizes[-1]
        plan.append(_take(left, tuple(sizes), int(left.max())))
    return [(sizes, n) for sizes, n in plan if n]


def _filling(room: int, largest: int, depth: int) -> Iterator[tuple[int, ...]]:
    """Non-increasing sizes, at most ``depth``, that add up to ``room``."""
    if room <= largest:
        yield (room,)
    if depth > 1:
        for s in range(min(largest, room - 1), (room - 1) // depth, -1):
            for rest in _filling(room - s, s, depth - 1):
                yield (s, *rest)


def _take(left: np.ndarray, sizes: tuple[int, ...], most: int) -> tuple[tuple[int, ...], int]:
    """Use a combination as often as the pieces left allow, at most ``most`` times."""
    need = Counter(sizes)
    n = min(most, *(int(left[s]) // k for s, k in need.items()))
    for s, k in need.items():
        left[s] -= n * k
    return sizes, n


def _nnls(a: np.ndarray, b: np.ndarray, steps: int = 1000) -> np.ndarray:
    """Solve ``min |a x - b|`` for ``x >= 0`` by an active set."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(steps):
        slope = a.T @ (b - a @ x)
        slope[used] = 0
        if slope.max() <= 1e-9:
            break
        used[slope.argmax()] = True
        while True:
            columns = np.flatnonzero(used)
            best = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if best.min() > 0:
                x[columns] = best
                break
            falling = best <= 0
            own = x[columns]
            share = (own[falling] / np.maximum(own[falling] - best[falling], 1e-300)).min()
            x[columns] = own + share * (best - own)
            used[columns[x[columns] <= 1e-12]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """Where pieces go, as ranges of the running numbers within a size, ordered by size.

    Per range: the size, its first number, the pieces a sequence takes of it, and the first
    of its sequences.
    """
    rows, seen, base = [], Counter(), 0
    for sizes, n in plan:
        for s, per in Counter(sizes).items():
            rows.append((s, seen[s], per, base))
            seen[s] += per * n
        base += n
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)
