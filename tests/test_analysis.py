"""Tokenizer, stop words, stemmers and the whole ru_en chain."""

import pytest

from marquee.functions import porter, russian
from marquee.operators import analysis as A


@pytest.mark.parametrize("word,stem", [
    ("caresses", "caress"), ("ponies", "poni"), ("ties", "ti"), ("cats", "cat"), ("feed", "feed"),
    ("agreed", "agre"), ("plastered", "plaster"), ("motoring", "motor"), ("sing", "sing"),
    ("conflated", "conflat"), ("troubled", "troubl"), ("sized", "size"), ("hopping", "hop"),
    ("falling", "fall"), ("filing", "file"), ("happy", "happi"), ("sky", "sky"),
    ("relational", "relat"), ("conditional", "condit"), ("vietnamization", "vietnam"),
    ("hopefulness", "hope"), ("sensibiliti", "sensibl"), ("triplicate", "triplic"),
    ("electrical", "electr"), ("revival", "reviv"), ("adjustment", "adjust"), ("adoption", "adopt"),
    ("bowdlerize", "bowdler"), ("controll", "control"), ("roll", "roll"), ("running", "run"),
    ("dogs", "dog"), ("luke's", "luke'"), ("generalization", "gener"), ("ab", "ab"),
    ("книги", "книги"),
])
def test_porter_published_examples(word, stem):
    assert porter.stem(word) == stem


@pytest.mark.parametrize("word,stem", [
    ("книги", "книг"), ("фильмы", "фильм"), ("вазы", "ваз"), ("вальса", "вальс"), ("валялся", "валя"),
    ("важнейшими", "важн"), ("вдохновение", "вдохновен"), ("весёлость", "весел"),
    ("возможности", "возможн"), ("бегавшая", "бега"), ("summer", "summer"), ("дно", "дно"),
])
def test_russian_snowball_examples(word, stem):
    assert russian.stem(word) == stem


def _terms(spark, text):
    q = spark.createDataFrame([(1, text)], "query_id bigint, query_text string")
    return [r.term for r in A.analyze_queries(q).orderBy("pos").collect()]


@pytest.mark.parametrize("text,terms", [
    ("The Running Dogs", ["run", "dog"]),
    ("caresses ponies", ["caress", "poni"]),
    ("from which", ["from", "which"]),
    ("N/A", ["n"]),
    ("N//A", ["n"]),
    ("Luke's", ["luke'"]),
    ("Книги и фильмы", ["книг", "фильм"]),
    ("", []),
    (None, []),
    ("the a of", []),
])
def test_ru_en_chain(spark, text, terms):
    assert _terms(spark, text) == terms


def test_tokenizer_rules(spark):
    df = spark.createDataFrame([("d1", "N/A x-ray captain's café 3.5 Über Ёлка a.b. ’s")], "id string, value string")
    df = df.selectExpr("id", "'title' as field", "cast(null as int) as elem", "value")
    toks = [r.term for r in A.tokenize_values(df, ["id"]).orderBy("pos").collect()]
    assert toks == ["N", "A", "x", "ray", "captain's", "café", "3.5", "Über", "Ёлка", "a.b", "s"]


def test_lowercase_keeps_accents(spark):
    df = spark.createDataFrame([("Über",), ("Ёлка",)], "term string")
    assert [r.term for r in A.lowercase(df).collect()] == ["über", "ёлка"]


def test_positions_keep_gaps_after_stop_words(spark):
    q = spark.createDataFrame([(1, "the dog and the cat")], "query_id bigint, query_text string")
    rows = [(r.pos, r.term) for r in A.analyze_queries(q).orderBy("pos").collect()]
    assert rows == [(1, "dog"), (4, "cat")]
