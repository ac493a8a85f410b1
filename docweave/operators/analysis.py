"""Text analysis of documents, run as corpus-wide Spark jobs.

Texts are split into words by Spark's own functions; only texts with characters that need the
full Unicode rules go through Python. Words are stemmed where they are, and a Python worker
remembers the terms of the words it met. Joining a stemmed vocabulary back was slower, as it
shuffles a row per word of the corpus.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from docweave.functions.text import ENGLISH_STOP_WORDS, RUSSIAN_STOP_WORDS, ru_en_term, word_tokens
from docweave.operators.partitioning import spread
from docweave.session import ship_library

ANALYSED_FIELDS = ("title", "description", "actors_names", "writers_names", "directors_names")
NAME_FIELDS = ("actors_names", "writers_names", "directors_names")


# Latin letters with diacritics, Greek and Cyrillic letters. Together with ASCII but for the
# underscore, they need only four of the Unicode word-boundary rules: letters join across
# . : ' and digits across . , ; ' when the same kind of character follows.
_LETTERS = "À-ÖØ-öø-ɏΈ-ΊΌΎ-ΡΣ-ώЀ-ҁҊ-ӿ"
# No run of such characters exceeds 255, beyond which a word would have to be divided.
PLAIN_TEXT = rf"\A(?:[!-\^`-~{_LETTERS}]{{1,255}}+(?=[\t-\r ]|\z)|[\t-\r ]++)*+\z"
PLAIN_WORD = (r"[\p{L}0-9]++(?:(?:(?<=\p{L})[.:'](?=\p{L})|(?<=[0-9])[.,;'](?=[0-9]))[\p{L}0-9]++)*+")


@F.pandas_udf(ArrayType(StringType()))
def _unicode_words(texts: pd.Series) -> pd.Series:
    return texts.map(word_tokens)


def terms_in(words: pa.Array) -> pa.Array:
    """The term of each word of each list; only distinct words become Python texts."""
    coded = words.flatten().dictionary_encode()
    terms = pa.array([ru_en_term(w) for w in coded.dictionary.to_pylist()], pa.string())
    ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(words), 0)).cast(pa.int32())
    return pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), ends]), terms.take(coded.indices),
                                    mask=words.is_null())


@F.arrow_udf(ArrayType(StringType()))
def _terms_of(words: pa.Array) -> pa.Array:
    return terms_in(words)


def words_of(text: Column) -> Column:
    """The lower-cased words of a text in order (Unicode word boundaries); none for NULL."""
    plain = text.rlike(PLAIN_TEXT)
    words = F.regexp_extract_all(text, F.lit(PLAIN_WORD), F.lit(0))
    return F.when(plain, F.transform(words, F.lower)).otherwise(_unicode_words(F.when(~plain, text)))


def ru_en_of(text: Column) -> Column:
    """The ``ru_en`` terms of a text by word position; NULL where the chain drops a word."""
    return _terms_of(words_of(text))


def _text_rows(filmwork: DataFrame, fields=("title", "description")) -> DataFrame:
    """``(id, field, text)`` for the non-NULL, non-empty text fields of each film."""
    ship_library(filmwork.sparkSession)
    stacked = spread(filmwork).select("id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields]))
        .alias("v")).select("id", "v.field", "v.text")
    return stacked.where(F.col("text").isNotNull() & (F.col("text") != ""))


def tokenize(filmwork: DataFrame) -> DataFrame:
    """``(id, field, position, token)`` of film titles and descriptions."""
    return _text_rows(filmwork).select(
        "id", "field", F.posexplode(words_of(F.col("text"))).alias("position", "token"))


def stop_words() -> list[str]:
    return sorted(ENGLISH_STOP_WORDS | RUSSIAN_STOP_WORDS)


def remove_stopwords(tokens: DataFrame) -> DataFrame:
    """Drop English and Russian stop words; positions keep their original values."""
    return tokens.where(~F.col("token").isin(*stop_words()))


def stem_terms(filmwork: DataFrame) -> DataFrame:
    """``(id, field, position, term)``: the full ``ru_en`` chain over titles and descriptions."""
    return (_text_rows(filmwork)
            .select("id", "field", F.posexplode(ru_en_of(F.col("text"))).alias("position", "term"))
            .where(F.col("term").isNotNull()))


def _values(field: str, col: Column) -> Column:
    """The values of an array field as ``{field, value_no, text}`` structs."""
    return F.transform(F.coalesce(col, F.array()), lambda x, i: F.struct(
        F.lit(field).alias("field"), i.alias("value_no"), x.alias("text")))


def field_terms(docs: DataFrame) -> DataFrame:
    """``(id, field, value_no, position, term)``: every document field by its treatment.

    title, description and the name lists: ``ru_en`` terms; title.raw and genres:
    whole values at position 0; id: plain tokens. People objects are handled by
    :func:`nested_people`. All fields are unpacked in one pass over the documents.
    """
    ship_library(docs.sparkSession)
    values = F.concat(
        _values("title", F.array("title")), _values("description", F.array("description")),
        *[_values(f, F.col(f)) for f in NAME_FIELDS],
        _values("title.raw", F.array("title")), _values("genres", F.col("genres")),
        _values("id", F.array("id")))
    whole, analysed = F.col("field").isin("title.raw", "genres"), F.col("field").isin(*ANALYSED_FIELDS)
    rows = (docs.select("id", F.explode(values).alias("v")).select("id", "v.*")
            .where(F.col("text").isNotNull()))
    split = rows.withColumn("words", words_of(F.when(~whole, F.col("text"))))
    terms = (F.when(whole, F.array("text")).when(analysed, _terms_of(F.when(analysed, F.col("words"))))
             .otherwise(F.col("words")))
    return (split.select("id", "field", "value_no", F.posexplode(terms).alias("position", "term"))
            .where(F.col("term").isNotNull()))


def nested_people(docs: DataFrame) -> DataFrame:
    """One row per person object: role, index, id, name and the name's ``ru_en`` terms."""
    ship_library(docs.sparkSession)

    def tagged(role: str) -> Column:
        return F.transform(F.coalesce(role, F.array()), lambda p, i: F.struct(
            F.lit(role).alias("role"), i.alias("value_no"), p["id"].alias("person_id"),
            p["full_name"].alias("full_name")))

    people = docs.select("id", F.explode(F.concat(*[tagged(r) for r in
                                                   ("actors", "writers", "directors")]))
                         .alias("p")).select("id", "p.*")
    terms = F.filter(ru_en_of(F.col("full_name")), lambda t: t.isNotNull())
    return people.select("id", "role", "value_no", "person_id", "full_name",
                         F.when(F.col("full_name").isNotNull(), terms).alias("name_terms"))


def term_frequencies(terms: DataFrame, fields=ANALYSED_FIELDS) -> DataFrame:
    """``(field, term, id, freq)``: how often each document holds each term of the analysed fields.

    The inverted index with a row per document, for terms whose list is too long for one row.
    """
    return (terms.where(F.col("field").isin(*fields))
            .groupBy("field", "term", "id").agg(F.count(F.lit(1)).cast(IntegerType()).alias("freq")))


def term_postings(frequencies: DataFrame) -> DataFrame:
    """``(field, term, doc_freq, total_freq, postings)`` from the rows of :func:`term_frequencies`.

    The postings list of a term holds one ``{id, freq}`` per document, sorted by id, never cut,
    so a frequent term's row grows with the corpus.
    """
    return (frequencies.groupBy("field", "term")
            .agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("freq").alias("total_freq"),
                 F.array_sort(F.collect_list(F.struct("id", "freq"))).alias("postings")))


def field_term_stats(terms: DataFrame) -> DataFrame:
    """Per field: documents, terms, distinct terms and mean terms per document."""
    return (terms.groupBy("field")
            .agg(F.count_distinct("id").alias("docs"), F.count(F.lit(1)).alias("terms"),
                 F.count_distinct("term").alias("distinct_terms"))
            .select("field", F.col("docs").cast(LongType()), F.col("terms").cast(LongType()),
                    F.col("distinct_terms").cast(LongType()),
                    (F.col("terms") / F.col("docs")).alias("avg_terms")))


def top_terms(frequencies: DataFrame, k: int = 20, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` terms of each field with the highest document frequency.

    Ranking is done in two stages so no single task ranks a whole vocabulary:
    first within ``salt_buckets`` hash buckets of each field, then over the at most
    ``k x salt_buckets`` survivors. Ties go to the lower term in binary order.
    """
    order = [F.col("doc_freq").desc(), F.col("term").asc()]
    bucket = F.pmod(F.xxhash64("term"), F.lit(salt_buckets))
    counted = frequencies.groupBy("field", "term").agg(F.count(F.lit(1)).alias("doc_freq"))
    local = (counted.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("field", "_b")
                                                   .orderBy(*order)))
             .where(F.col("_r") <= k))
    return (local.withColumn("rank", F.row_number().over(Window.partitionBy("field")
                                                         .orderBy(*order)))
            .where(F.col("rank") <= k)
            .select("field", F.col("rank").cast(IntegerType()), "term", "doc_freq"))


def approx_vocabulary_size(terms: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct terms per field (relative standard error ``rsd``)."""
    return (terms.groupBy("field")
            .agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms")))
