"""The inverted index as DataFrames.

postings(field, term, id, elem, tf, dl): one row per term of a field of a
document (for nested fields: of one member element, which scores as its own
document).  term_stats(field, term, df) and field_stats(field, n_docs, avg_dl)
are the statistics BM25 needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import schema as S
from marquee.operators import analysis as A

POSTING_COLUMNS = ("field", "term", "id", "elem", "tf", "dl")


def _entry(field: str, elem, texts: Column, keyword) -> Column:
    return F.struct(F.lit(field).alias("field"), elem.cast("int").alias("elem"),
                    texts.cast("array<string>").alias("texts"), keyword.cast("string").alias("keyword"))


def _entries(docs: DataFrame) -> DataFrame:
    """(id, field, elem, texts, keyword): whatever is one document to the ranking, with all its
    texts.  Root array fields count as one; nested ones are one per element.  Of keyword fields it
    is each distinct value, whole."""
    null, none = F.lit(None), F.array()
    parts = [F.array(*[_entry(f, null, F.array(f), null) for f in ("title", "description")],
                     *[_entry(f, null, F.coalesce(F.col(f), none), null) for f in S.NAME_FIELDS],
                     _entry("id", null, none, F.col("id")), _entry("title.raw", null, none, F.col("title"))),
             F.transform(F.array_distinct(F.coalesce(F.col("genres"), none)), lambda g: _entry("genres", null, none, g))]

    def names(f):
        return lambda m, i: _entry(f + ".name", i, F.array(m["name"]), null)

    def ids(f):
        return lambda m, i: _entry(f + ".id", i, none, m["id"])

    for f in S.MEMBER_FIELDS:
        parts += [F.transform(F.coalesce(F.col(f), none), kind(f)) for kind in (names, ids)]
    return docs.select("id", F.explode(F.concat(*parts)).alias("e")).select("id", "e.*")


def build_postings(docs: DataFrame) -> DataFrame:
    """The postings of ``docs``, which hold each id once.  Terms are counted where their text is
    read, so nothing is shuffled."""
    counts = _entries(docs).withColumn("terms", A.count_terms(docs.sparkSession, F.col("texts")))
    one = F.lit(1).cast("int")
    whole = F.array(F.struct(F.col("keyword").alias("term"), one.alias("tf"), one.alias("dl")))
    return (counts.select("field", "id", "elem", F.explode(F.when(F.col("keyword").isNull(), F.col("terms")).otherwise(whole)).alias("t"))
            .select("field", "t.term", "id", "elem", "t.tf", "t.dl"))


def term_stats(postings: DataFrame) -> DataFrame:
    """df per (field, term): postings are unique per document (or element)."""
    return postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))


def field_totals(postings: DataFrame) -> DataFrame:
    """Per field: documents (elements) with a posting, and the sum of their lengths.

    The tf of a document's terms add up to its length.  So documents are counted by their length,
    and no id is shuffled.  Only genres are whole values of which a document has several."""
    several = F.col("field") == "genres"
    lengths = postings.where(~several).groupBy("field", "dl").agg(F.sum("tf").alias("length"))
    counted = lengths.select("field", F.expr("length div dl").alias("n_docs"), "length")
    genres = postings.where(several).select("field", "id").distinct().select("field", F.lit(1).cast("bigint").alias("n_docs"))
    return (counted.unionByName(genres.withColumn("length", F.col("n_docs"))).groupBy("field")
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("length").alias("length")))


def field_stats(postings: DataFrame) -> DataFrame:
    """Per field: documents (elements) with a posting, and their mean length."""
    return field_totals(postings).select("field", "n_docs", (F.col("length") / F.col("n_docs")).alias("avg_dl"))
