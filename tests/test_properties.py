"""Property tests: ordered numbering under ties and partitioning, tokenizer invariants."""

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docweave.functions.text import MAX_TOKEN_LENGTH, word_tokens
from docweave.operators.analysis import tokenize
from docweave.operators.changes import ordered_sequence

BASE = dt.datetime(2026, 1, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["filmwork", "person", "genre"]),
              st.integers(min_value=0, max_value=5)),
    min_size=1, max_size=300)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, partitions=st.integers(min_value=1, max_value=9))
def test_numbering_follows_order_whatever_the_partitions(spark, rows, partitions):
    data = [(src, f"id{i:04d}", BASE + dt.timedelta(hours=h)) for i, (src, h) in enumerate(rows)]
    df = spark.createDataFrame(data, "source string, id string, updated_at timestamp_ntz")
    got = {(r["source"], r["id"]): r["seq"]
           for r in ordered_sequence(df, "source", ["updated_at", "id"], partitions).collect()}
    for src in {r[0] for r in data}:
        ordered = sorted((r for r in data if r[0] == src), key=lambda r: (r[2], r[1]))
        assert [got[(src, r[1])] for r in ordered] == list(range(1, len(ordered) + 1))


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet="abc'.-", min_size=1, max_size=2000))
def test_long_segments_are_cut_at_the_limit(text):
    assert all(len(t) <= MAX_TOKEN_LENGTH for t in word_tokens(text))


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=400))
def test_tokens_are_lower_case_words(text):
    for tok in word_tokens(text):
        # Lower-casing may lengthen a character (İ), so the 255 limit is checked on input.
        assert tok and tok == tok.lower()
        assert not any(c.isspace() for c in tok)


TRICKY = "aZé ßЖж1 0.,;:'’-_\\tΣσΑİ́👍日"


@pytest.mark.parametrize("alphabet", [TRICKY, "aZёΣΑİ10.,:;' ", "x1.' ", "ab \n"])
def test_spark_splits_words_by_the_unicode_rules(spark, alphabet):
    chance = random.Random(7)
    texts = ["".join(chance.choices(alphabet, k=chance.randint(0, 60))) for _ in range(4000)]
    texts += ["x" * 255 + " y", "x" * 256 + " y", "a.b" * 20_000, "1,2 " * 20_000, "a\n", "\n", "x" * 600]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, title string").withColumn("description", F.lit(None).cast("string"))
    found = [[] for _ in texts]
    for row in tokenize(rows).orderBy("id", "position").collect():
        assert row["position"] == len(found[row["id"]])
        found[row["id"]].append(row["token"])
    assert found == [word_tokens(text) for text in texts]
