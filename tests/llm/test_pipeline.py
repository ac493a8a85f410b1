"""The stages of the corpus pipeline on small made-up documents, odd rows and extra columns included."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from docweave.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, toxicity string, leaks int, lines_dropped int, row int, key int"
WORDS = [f"{a}{b}{c}" for a in ("ber", "lan", "mor", "tis") for b in "aeiou" for c in ("ck", "nd", "st", "rl", "m")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Each tenth document has a harmless stand-in for an insult, which the labels mark."""
    base = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i, 60) + (" grumblewort snarkfungus" if i % 10 == 0 else "") for i in range(200)}
    passage = "\n".join(prose(1000 + i, 9) for i in range(8))
    item = prose(2000, 30)
    texts |= {201: f"{prose(201, 40)}\n{passage}", 203: f"{passage}\n{prose(203, 40)}", 205: prose(205, 80) + " " + item,
              207: texts[7], 209: None, 211: "", 213: "quartz " + prose(213, 30)}
    rows = [(i, t, "en", "s", len(t or ""), "x", 1, 2, 3, 4) for i, t in texts.items()]
    rows += [rows[3], (None, prose(9, 60), "en", "s", 1, "x", 1, 2, 3, 4), (None, prose(300, 60), "en", "s", 1, "x", 1, 2, 3, 4)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "Quartz"), (3, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_each_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    total = docs.count()

    def run(stage, docs):
        out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
        assert stage == "packing" or out.schema == docs.schema
        return out

    kept = {r.doc_id for r in run("toxicity", docs).collect()}
    assert kept == {r.doc_id for r in docs.collect()} - {*range(0, 200, 10)}
    lines = {r.doc_id: r for r in run("line_dedup", docs).collect()}
    assert lines[203].text == prose(203, 40) and lines[203].n_chars == len(lines[203].text) and "\n" in lines[201].text
    single = run("simhash_near_dedup", docs).collect()
    ids = [r.doc_id for r in single]
    # Gone: the repeated row, the copy of document 7, that of 9 without a key, and one of two empty texts.
    assert len(single) == total - 4 and ids.count(3) == 1 and 207 not in ids and 211 not in ids and ids.count(None) == 1
    clean = {r.doc_id for r in run("benchmark_decontamination", docs).collect()}
    assert {r.doc_id for r in docs.collect()} - clean == {205, 213}
    assert run("packing", docs.limit(0)).count() == 0


def test_packed_sequences_hold_the_ids_of_the_kept_documents(spark, folder):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(queries.tokenizer_path())
    pieces = corpus_pipeline.run(spark, folder).collect()
    found = {}
    for r in sorted(pieces, key=lambda r: r.start):
        found[r.doc_id] = [*found.get(r.doc_id, []), *np.frombuffer(r.ids, "<u4").tolist()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    texts[203] = prose(203, 40)
    # A document without a key comes first, so 9 loses the text they share; so does 207 to 7. Of the empty texts 9 stays.
    texts[9] = ""
    gone = {*range(0, 200, 10), 205, 207, 209, 211, 213}
    assert {*found} == {*texts} - gone
    for key, ids in found.items():
        if key is not None:
            assert ids == [*own.encode(texts[key] or "", add_special_tokens=False).ids, 2]
    assert os.path.basename(queries.tokenizer_path()) == queries.TOKENIZER
