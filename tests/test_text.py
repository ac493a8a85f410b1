"""Tokenizer, stop lists, stemmers and the analysis jobs."""

import pyarrow as pa
import pytest
from docweave.functions.text import (
    ENGLISH_STOP_WORDS, RUSSIAN_STOP_WORDS, porter_stem, ru_en_terms, russian_stem, word_tokens,
)
from docweave.operators import analysis


def test_tokenizer_keeps_numbers_and_possessives_whole():
    assert word_tokens("3.14 and emperor's e-mail") == ["3.14", "and", "emperor's", "e", "mail"]
    assert word_tokens("Ёжик, в ТУМАНЕ!") == ["ёжик", "в", "тумане"]
    assert word_tokens("İstanbul") == ["i̇stanbul"]
    assert word_tokens("  ... ") == [] and word_tokens(None) == [] and word_tokens("") == []
    assert word_tokens("hi 👍🏽!") == ["hi", "👍🏽"]


def test_tokenizer_splits_long_segments():
    toks = word_tokens("x" * 600)
    assert [len(t) for t in toks] == [255, 255, 90]


def test_stop_lists():
    assert len(ENGLISH_STOP_WORDS) == 33 and "the" in ENGLISH_STOP_WORDS
    assert {"и", "в", "не", "между", "всегда"} <= RUSSIAN_STOP_WORDS


@pytest.mark.parametrize("word,stem", [
    ("caresses", "caress"), ("ponies", "poni"), ("cats", "cat"), ("agreed", "agre"),
    ("plastered", "plaster"), ("motoring", "motor"), ("hopping", "hop"), ("filing", "file"),
    ("happy", "happi"), ("relational", "relat"), ("conditional", "condit"),
    ("generalizations", "gener"), ("oscillators", "oscil"), ("adoption", "adopt"),
    ("controll", "control"), ("is", "is"), ("emperor's", "emperor'"),
])
def test_porter(word, stem):
    assert porter_stem(word) == stem


@pytest.mark.parametrize("word,stem", [
    ("вавиловка", "вавиловк"), ("важнейшие", "важн"), ("вбежавший", "вбежа"),
    ("вдохновенный", "вдохновен"), ("ванной", "ван"), ("вечерами", "вечер"),
    ("ёлка", "елк"), ("противоположностью", "противоположн"), ("ударившись", "удар"),
    ("word", "word"),
])
def test_russian(word, stem):
    assert russian_stem(word) == stem


def test_chain_order_and_positions():
    # English stop word dropped first; Porter before the possessive filter; Russian stop
    # words dropped; Russian stemming last. Positions are list indexes.
    assert ru_en_terms("The emperor's new clothes и в лесу") == \
        [None, "emperor'", "new", "cloth", None, None, "лес"]


def test_only_distinct_words_of_a_batch_are_stemmed(monkeypatch):
    asked = []
    monkeypatch.setattr(analysis, "ru_en_term", lambda word: asked.append(word) or ru_en_terms(word)[0])
    words = pa.array([["left", "out"], ["running", "the", "dogs"], None, [], ["dogs"] * 3], pa.list_(pa.string()))
    assert analysis.terms_in(words.slice(1)).to_pylist() == [["run", None, "dog"], None, [], ["dog"] * 3]
    assert sorted(asked) == ["dogs", "running", "the"]
