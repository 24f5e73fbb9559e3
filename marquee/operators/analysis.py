"""The ru_en analyzer as table-to-table stages over token rows.

Token rows are (key..., field, elem, pos, term): ``elem`` is the array index of
the value (null for scalar fields) and ``pos`` the 0-based token position in the
value before any removal.  Tokenizing, lower-casing, stop words and the
possessive filter are JVM expressions.  The two stemmers run in Arrow batches:
each batch stems only its distinct terms, and a per-worker cache remembers stems
across batches, so Python work follows the vocabulary, not the token count, and
no shuffle is needed.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, pandas_udf

from marquee import schema as S
from marquee.functions import porter, russian
from marquee.session import ship_package
from marquee.functions.text import (ENGLISH_STOP_WORDS, POSSESSIVE_PATTERN, RUSSIAN_STOP_WORDS,
                                    TOKEN_PATTERN)

TOKEN_COLUMNS = ("field", "elem", "pos", "term")


def tokenize_column(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))


def tokenize_values(values: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., field, elem, value) -> (keys..., field, elem, pos, term)."""
    return (values.where(F.col("value").isNotNull() & (F.col("value") != ""))
            .select(*keys, "field", "elem",
                    F.posexplode(tokenize_column(F.col("value"))).alias("pos", "term")))


def _value(field: str, elem, value) -> Column:
    return F.struct(F.lit(field).alias("field"), elem.cast("int").alias("elem"), value.alias("value"))


def document_text_values(docs: DataFrame) -> DataFrame:
    """Every text value of the documents as (id, field, elem, value), from one
    scan: the values of all fields are gathered into one array per document
    and exploded once."""
    null = F.lit(None)
    parts = [F.array(_value("title", null, F.col("title")), _value("description", null, F.col("description")))]
    def names(f):
        return lambda v, i: _value(f, i, v)

    def member_names(f):
        return lambda m, i: _value(f + ".name", i, m["name"])

    for f in S.NAME_FIELDS:
        parts.append(F.transform(F.coalesce(F.col(f), F.array()), names(f)))
    for f in S.MEMBER_FIELDS:
        parts.append(F.transform(F.coalesce(F.col(f), F.array()), member_names(f)))
    return docs.select("id", F.explode(F.concat(*parts)).alias("v")).select("id", "v.field", "v.elem", "v.value")


def tokenize_documents(docs: DataFrame) -> DataFrame:
    return tokenize_values(document_text_values(docs), ["id"]).withColumn("pos", F.col("pos").cast("int"))


def lowercase(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("term", F.lower("term"))


def drop_english_stop_words(tokens: DataFrame) -> DataFrame:
    return tokens.where(~F.col("term").isin(*ENGLISH_STOP_WORDS))


@lru_cache(maxsize=1 << 18)
def _porter(term: str) -> str:
    return porter.stem(term)


@lru_cache(maxsize=1 << 18)
def _russian(term: str) -> str:
    return russian.stem(term)


def _map_unique(terms: pd.Series, fn) -> pd.Series:
    uniq = terms.dropna().unique()
    return terms.map({t: fn(t) for t in uniq})


@pandas_udf(T.StringType())
def porter_stem(terms: pd.Series) -> pd.Series:
    """Porter (1980) stems of a batch of lower-case terms."""
    return _map_unique(terms, _porter)


@pandas_udf(T.StringType())
def russian_stem(terms: pd.Series) -> pd.Series:
    """Snowball Russian stems of a batch of lower-case terms."""
    return _map_unique(terms, _russian)


_POSSESSIVE = re.compile(POSSESSIVE_PATTERN)
_RU_STOP = frozenset(RUSSIAN_STOP_WORDS)


@lru_cache(maxsize=1 << 18)
def _tail(term: str) -> str | None:
    """Porter, possessive, Russian stop words and Russian stem of one term
    (None when it is a Russian stop word)."""
    t = _POSSESSIVE.sub("", porter.stem(term))
    if t in _RU_STOP:
        return None
    return russian.stem(t)


@pandas_udf(T.StringType())
def _analyze_tail_udf(terms: pd.Series) -> pd.Series:
    return _map_unique(terms, _tail)


# Marked non-deterministic so the optimizer neither duplicates it into the
# following filter nor evaluates it twice.
analyze_tail = _analyze_tail_udf.asNondeterministic()


def stem_english(tokens: DataFrame) -> DataFrame:
    ship_package(tokens.sparkSession)
    return tokens.withColumn("term", porter_stem("term"))


def strip_possessives(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("term", F.regexp_replace("term", POSSESSIVE_PATTERN, ""))


def drop_russian_stop_words(tokens: DataFrame) -> DataFrame:
    return tokens.where(~F.col("term").isin(*RUSSIAN_STOP_WORDS))


def stem_russian(tokens: DataFrame) -> DataFrame:
    ship_package(tokens.sparkSession)
    return tokens.withColumn("term", russian_stem("term"))


# The ru_en chain after tokenizing, in the declared order.
CHAIN = (lowercase, drop_english_stop_words, stem_english, strip_possessives,
         drop_russian_stop_words, stem_russian)


def analyze(tokens: DataFrame, upto=None, chain=CHAIN) -> DataFrame:
    """Run a chain of steps over token rows; ``upto`` stops after that step.  The
    declared chain runs its Python steps as one fused pass over each batch."""
    if tuple(chain) == CHAIN and (upto is None or upto is stem_russian):
        ship_package(tokens.sparkSession)
        out = drop_english_stop_words(lowercase(tokens))
        return out.withColumn("term", analyze_tail("term")).where(F.col("term").isNotNull())
    out = tokens
    for stage in chain:
        out = stage(out)
        if stage is upto:
            break
    return out


def analyze_documents(docs: DataFrame, chain=CHAIN) -> DataFrame:
    return analyze(tokenize_documents(docs), chain=chain)


def analyze_queries(queries: DataFrame, chain=CHAIN) -> DataFrame:
    """(query_id, pos, term): the final terms of each request's text."""
    values = queries.select("query_id", F.lit("query").alias("field"), F.lit(None).cast("int").alias("elem"),
                            F.col("query_text").alias("value"))
    toks = tokenize_values(values, ["query_id"]).withColumn("pos", F.col("pos").cast("int"))
    return analyze(toks, chain=chain).select("query_id", "pos", "term")


TERM_COUNT = T.StructType([T.StructField("term", T.StringType()), T.StructField("tf", T.IntegerType()),
                           T.StructField("dl", T.IntegerType())])


@arrow_udf(T.ArrayType(TERM_COUNT))
def _tail_counts(tokens: pa.Array) -> pa.Array:
    """The final terms of each row's tokens, how often each occurs, and how many there are."""
    words = pc.list_flatten(tokens).dictionary_encode()
    stems = [_tail(w) for w in words.dictionary.to_pylist()]
    places = {t: i for i, t in enumerate(dict.fromkeys(t for t in stems if t is not None))}
    place = np.array([places.get(t, -1) for t in stems], np.int64)[words.indices.to_numpy()]
    rows = pc.list_parent_indices(tokens).to_numpy()[place >= 0]
    found, tf = np.unique(rows * len(places) + place[place >= 0], return_counts=True)
    row, term = np.divmod(found, max(len(places), 1))
    dl = np.bincount(rows, minlength=len(tokens))[row]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(tokens)))])
    terms = pa.array(list(places), pa.string()).take(pa.array(term))
    counts = pa.StructArray.from_arrays([terms, pa.array(tf, pa.int32()), pa.array(dl, pa.int32())], ["term", "tf", "dl"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), counts)


def count_terms(spark: SparkSession, texts: Column) -> Column:
    """An array of texts to the counts of its terms, (term, tf, dl), analyzed with the declared
    chain.  ``dl`` is the sum of all tf."""
    ship_package(spark)
    tokens = F.flatten(F.transform(F.array_compact(texts), lambda t: F.transform(tokenize_column(t), F.lower)))
    return _tail_counts(F.filter(tokens, lambda t: ~t.isin(*ENGLISH_STOP_WORDS)))
