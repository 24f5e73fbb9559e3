"""Fuzzy term expansion, as a search engine's ``fuzziness: auto`` does it.

Allowed edits depend on the request term's length: 0 for 1-2 characters, 1 for
3-5, 2 above.  Candidate pairs come from an equi-join on keys that close strings
share; the exact distance is then computed on these pairs only, in Arrow batches.

Words of up to ``SHORT_TERM`` characters meet on deletion variants: when two
strings are within k edits (swaps included), deleting at most k characters from
each yields a common string.  Only vocabulary variants long enough to meet some
request are generated, so short, very common variants do not form hot join keys.

Longer words meet on segments.  An edit touches at most two of five segments (a
swap may lie across a border), so two edits leave one whole, at most two places
from where it was.  A word has five keys then, however long it is.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from marquee.functions.edits import osa_distance
from marquee.session import ship_package

MAX_EXPANSIONS = 50
SHORT_TERM = 20
SEGMENTS = 5
FUZZY_FIELDS = ("title", "description", "actors_names", "writers_names")

_DEL1 = "transform(sequence(1, char_length({t})), i -> concat(substr({t}, 1, i - 1), substr({t}, i + 1)))"
_DEL2 = ("flatten(transform(sequence(1, char_length({t})), i -> transform(filter(sequence(1, char_length({t})), "
         "j -> j > i), j -> concat(substr({t}, 1, i - 1), substr({t}, i + 1, j - i - 1), substr({t}, j + 1)))))")


def allowed_edits(term) -> "F.Column":
    n = F.char_length(term)
    return F.when(n <= 2, F.lit(0)).when(n <= 5, F.lit(1)).otherwise(F.lit(2))


def _variants(df: DataFrame, term: str, max_d, min_len1: int = 0, min_len2: int = 0) -> DataFrame:
    """Rows of ``df`` with (variant, d): the term itself (d = 0) and its
    deletion variants up to ``max_d`` deletions (a column or int).  Terms too long to
    be within two edits of a short one have none."""
    t = f"`{term}`"
    zero = F.array(F.struct(F.col(term).alias("v"), F.lit(0).alias("d")))
    one = F.transform(F.expr(_DEL1.format(t=t)), lambda v: F.struct(v.alias("v"), F.lit(1).alias("d")))
    two = F.transform(F.expr(_DEL2.format(t=t)), lambda v: F.struct(v.alias("v"), F.lit(2).alias("d")))
    md = F.lit(max_d) if isinstance(max_d, int) else max_d
    allv = F.concat(zero,
                    F.when(md >= 1, one).otherwise(F.array().cast("array<struct<v:string,d:int>>")),
                    F.when(md >= 2, two).otherwise(F.array().cast("array<struct<v:string,d:int>>")))
    keep = F.filter(F.array_distinct(allv), lambda s: (s["d"] == 0)
                    | ((s["d"] == 1) & (F.char_length(s["v"]) >= min_len1))
                    | ((s["d"] == 2) & (F.char_length(s["v"]) >= min_len2)))
    return df.where(F.char_length(term) <= SHORT_TERM + 2).select("*", F.explode(keep).alias("__var")).select(
        "*", F.col("__var")["v"].alias("variant"), F.col("__var")["d"].alias("d")).drop("__var")


def _segment_key(length: str, i: str, start: str) -> str:
    """SQL of the key of segment ``i`` of a term of ``length``, read from ``t`` at ``start``."""
    size = f"CAST(({i} + 1) * {length} DIV {SEGMENTS} - {i} * {length} DIV {SEGMENTS} AS INT)"
    return f"concat('#', hex(xxhash64({length}, {i}, substr(t, CAST({start} AS INT) + 1, {size}))))"


def _term_segments(terms: DataFrame) -> DataFrame:
    """(variant, term, dt): the segments of the long ones among ``terms``."""
    keys = f"transform(sequence(0, {SEGMENTS - 1}), i -> {_segment_key('char_length(t)', 'i', f'i * char_length(t) DIV {SEGMENTS}')})"
    return (terms.where(F.char_length("term") > SHORT_TERM).withColumn("t", F.col("term"))
            .select(F.explode(F.expr(keys)).alias("variant"), "term", F.lit(0).alias("dt")))


def _request_segments(requests: DataFrame) -> DataFrame:
    """(qterm, k, variant, dq): wherever a long term's segment may lie in a request term."""
    places = (requests.where(F.char_length("qterm") > SHORT_TERM - 2).withColumn("t", F.col("qterm"))
              .withColumn("n", F.explode(F.expr("sequence(char_length(t) - 2, char_length(t) + 2)")))
              .where(F.col("n") > SHORT_TERM)
              .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))))
              .withColumn("start", F.explode(F.expr(f"transform(sequence(-2, 2), s -> i * n DIV {SEGMENTS} + s)")))
              .where("start >= 0"))
    return places.select("qterm", "k", F.expr(_segment_key("n", "i", "start")).alias("variant"), F.lit(0).alias("dq"))


@pandas_udf(T.IntegerType())
def osa(a: pd.Series, b: pd.Series) -> pd.Series:
    """The distance up to two edits; 3 beyond."""
    return pd.Series([osa_distance(x, y, limit=2) for x, y in zip(a, b)], dtype="int32")


def deletion_dictionary(terms: DataFrame) -> DataFrame:
    """(variant, term, dt): every distinct term with its keys: deletion variants (up to
    two deletions, pruned to those long enough to meet some request term) or segments.
    Built once per index over distinct terms, whatever field they occur in."""
    distinct = terms.select("term").distinct()
    short = _variants(distinct.where(F.char_length("term") <= SHORT_TERM), "term", 2, min_len1=2, min_len2=4)
    return short.select("variant", "term", F.col("d").alias("dt")).union(_term_segments(distinct))


def expand(qterms: DataFrame, vocab: DataFrame, variants: DataFrame | None = None,
           max_expansions: int | None = MAX_EXPANSIONS) -> DataFrame:
    """(query_id, pos, field, term, edits, weight, df) for every vocabulary term
    within the allowed edits of a request term (itself included), at most
    ``max_expansions`` per (query_id, pos, field): highest weight
    1 - edits / min(lengths) first, then binary term order (None: all of them).

    ``qterms``: (query_id, pos, term); ``vocab``: (field, term, df);
    ``variants``: a deletion dictionary of (at least) the vocabulary's terms,
    built here when not given."""
    ship_package(qterms.sparkSession)
    dictionary = variants if variants is not None else deletion_dictionary(vocab)
    q = qterms.select("query_id", "pos", F.col("term").alias("qterm")).withColumn("k", allowed_edits(F.col("qterm")))
    # Request terms that could meet the vocabulary at all (by length).
    lens = vocab.select(F.char_length("term").alias("l")).distinct()
    near = lens.select(F.explode(F.sequence(F.col("l") - 2, F.col("l") + 2)).alias("ql")).distinct()
    q = q.join(near, F.char_length("qterm") == F.col("ql"), "left_semi")
    # Distinct request terms meet the dictionary once; requests join back later.
    uq = q.select("qterm", "k").distinct()
    qv = (_variants(uq, "qterm", F.col("k")).select("qterm", "k", "variant", F.col("d").alias("dq"))
          .union(_request_segments(uq)))
    pairs = (qv.join(dictionary, "variant")
             .where((F.col("dq") <= F.col("k")) & (F.col("dt") <= F.col("k"))
                    & (F.abs(F.char_length("qterm") - F.char_length("term")) <= F.col("k")))
             .select("qterm", "k", "term").distinct())
    scored = pairs.withColumn("edits", F.when(F.col("qterm") == F.col("term"), F.lit(0))
                              .otherwise(osa(F.col("qterm"), F.col("term"))))
    close = scored.where(F.col("edits") <= F.col("k")).select("qterm", "term", "edits")
    cand = q.select("query_id", "pos", "qterm").join(close, "qterm").join(vocab.select("field", "term", "df"), "term")
    weight = F.lit(1.0) - F.col("edits") / F.least(F.char_length("qterm"), F.char_length("term"))
    found = cand.withColumn("weight", weight)
    if max_expansions is not None:
        w = Window.partitionBy("query_id", "pos", "field").orderBy(F.desc("weight"), F.asc("term"))
        found = found.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= max_expansions)
    return (found
            .select("query_id", "pos", "field", "term", F.col("edits").cast("int").alias("edits"), "weight", "df"))
