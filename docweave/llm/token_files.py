"""Token ids of a corpus as flat binary files that training jobs memory-map.

Layout of a folder, all numbers little-endian:

- ``<name>.ids``: the token ids of consecutive documents, unsigned 16-bit if the vocabulary
  fits, else unsigned 32-bit;
- ``<name>.docs``: two 64-bit integers a document, its key and the number of ids up to its
  end in this file;
- ``index.json``: the id width and, per file in corpus order, its number of documents and the
  number of ids in all files before it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.encoding import encoder
from docweave.session import ship_library

# Key written for a document whose key is null.
NULL_KEY = -(2**63)


def _uri(spark: SparkSession, folder: str) -> str:
    """The URI of ``folder``, on the file system that Spark takes for paths without a scheme."""
    if ":/" in folder:
        return folder
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, *, end_id: int | None = None,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write the ids in ascending order of ``key`` into a new ``folder``.

    Each partition of the sorted corpus becomes one pair of files; the places of the files in
    the corpus are the running sums of their sizes. A repeated task writes a file of another
    name, and only the files of successful tasks enter the index. Null texts count as empty
    and still end with ``end_id``; null keys come first; documents with equal keys are ordered
    by text.
    """
    ship_library(docs.sparkSession)
    folder = _uri(docs.sparkSession, folder)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, name = encoder(tokenizer), f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
        width = encode.id_type
        end = np.array([] if end_id is None else [end_id], width).tobytes()
        files, at = fs.FileSystem.from_uri(folder)
        n_docs = n_ids = 0
        with files.open_output_stream(f"{at}/{name}.ids") as ids, \
                files.open_output_stream(f"{at}/{name}.docs") as ends:
            for batch in batches:
                sizes = []
                for x in encode.encode(batch.column(1)):
                    ids.write(x.astype(width).tobytes() + end)
                    sizes.append(len(x) + (end_id is not None))
                keys = batch.column(0).fill_null(NULL_KEY).to_numpy(zero_copy_only=False)
                total = n_ids + np.cumsum(sizes, dtype=np.int64)
                ends.write(np.column_stack([keys, total]).astype("<i8").tobytes())
                n_docs += len(sizes)
                n_ids = int(total[-1]) if sizes else n_ids
        yield pa.RecordBatch.from_pydict(
            {"name": [name], "docs": [n_docs], "ids": [n_ids], "width": [np.dtype(width).itemsize]})

    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    written = ordered.mapInArrow(write, "name string, docs long, ids long, width long").collect()
    written = sorted(r for r in written if r["docs"])
    before = accumulate((r["ids"] for r in written), initial=0)
    index = {"width": written[0]["width"] if written else 2,
             "files": [{"name": r["name"], "docs": r["docs"], "before": n}
                       for r, n in zip(written, before, strict=False)]}
    with store.open_output_stream(f"{root}/index.json") as out:
        out.write(json.dumps(index).encode())


def read_token_files(spark: SparkSession, folder: str, *, chunk_bytes: int = 16_000_000) -> DataFrame:
    """Read a folder back: one row per document, in tasks of one file each.

    Columns: ``key``; ``start``, the number of ids in all documents before it; ``n_tokens``;
    and ``ids``, as little-endian unsigned 32-bit integers. Local and mounted files are
    memory-mapped.
    """
    ship_library(spark)
    folder = _uri(spark, folder)
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/index.json") as f:
        index = json.loads(f.read())
    width = np.dtype(f"<u{index['width']}")
    schema = "key long, start long, n_tokens long, ids binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                source = (pa.memory_map if isinstance(files, fs.LocalFileSystem)
                          else files.open_input_file)
                with source(f"{at}/{file['name']}.docs") as f:
                    docs = np.frombuffer(f.read(), "<i8").reshape(-1, 2)
                with source(f"{at}/{file['name']}.ids") as f:
                    yield from _rows(f, docs, file["before"], width, chunk_bytes)

    if not index["files"]:
        return spark.createDataFrame([], schema)
    files = spark.createDataFrame(index["files"], "name string, docs long, before long")
    return files.repartition(len(index["files"]), "name").mapInArrow(read, schema)


def _rows(f, docs: np.ndarray, before: int, width: np.dtype, chunk: int) -> Iterator[pa.RecordBatch]:
    """The documents of an open id file, about ``chunk`` bytes at a time."""
    keys, ends = docs[:, 0], docs[:, 1]
    starts = np.concatenate([[0], ends[:-1]])
    i = 0
    while i < len(keys):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + chunk // 4, "right")))
        f.seek(int(starts[i]) * width.itemsize)
        raw = f.read(int(ends[j - 1] - starts[i]) * width.itemsize)
        ids = np.frombuffer(raw, width).astype("<u4")
        at = ((np.append(starts[i:j], ends[j - 1]) - starts[i]) * 4).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            pa.array(keys[i:j], mask=keys[i:j] == NULL_KEY), pa.array(starts[i:j] + before),
            pa.array(ends[i:j] - starts[i:j]),
            pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(at), pa.py_buffer(ids)]),
        ], names=["key", "start", "n_tokens", "ids"])
        i = j
