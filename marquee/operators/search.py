"""Ranked search over the postings tables, for a whole table of requests.

Request terms are joined to the term and field statistics first (a small,
per-request table).  The postings that they name are dealt out by document, and every
task gets all request terms.  So whatever requests and documents have in common, which can
be far more than both, is added up where it is found and never moved.

Scores are BM25 with k1 = 1.2 and b = 0.75:

    idf   = ln(1 + (N - df + 0.5) / (df + 0.5))
    score = idf * (k1 + 1) * tf / (tf + k1 * (1 - b + b * dl / avg_dl))

with N = documents having the field.  Keyword fields use tf = dl = 1.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators import fuzzy as FZ

K1 = 1.2
B = 0.75
MULTI_FIELDS = ("title", "description", "genres", "actors_names", "writers_names")
QUERY_STRING_TEXT_FIELDS = ("title", "description", "directors_names", "actors_names", "writers_names")
QUERY_STRING_KEYWORD_FIELDS = ("id", "genres", "title.raw")
PAGE_SIZE = 10
# Documents that one task scores at a time: their hits for all requests should fit in memory.
DOCUMENTS_A_TASK = 2000
# One in so many documents tells which scores can't be on a first page.
PREVIEW = 64


@dataclass(frozen=True)
class SearchIndex:
    postings: DataFrame
    term_stats: DataFrame
    field_stats: DataFrame
    # Stores a table that follows from the others, under a name, when it is first asked for.
    keep: Callable[[str, Callable[[], DataFrame]], DataFrame] = lambda name, build: build()

    @cached_property
    def parts(self) -> int:
        """Parts to deal the documents into for scoring."""
        documents = self.field_stats.agg(F.max("n_docs")).first()[0] or 0
        return max(int(self.postings.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-documents // DOCUMENTS_A_TASK))

    def found(self, terms: DataFrame) -> DataFrame:
        """``terms`` (field, term, more columns) with each of their postings, those of one
        document in one partition."""
        named = F.broadcast(terms.select("field", "term").distinct())
        postings = self.postings.join(named, ["field", "term"], "left_semi").repartition(self.parts, "id")
        return postings.join(F.broadcast(terms), ["field", "term"])

    @cached_property
    def variants(self) -> DataFrame:
        """The dictionary for fuzzy search."""
        terms = self.term_stats.where(F.col("field").isin(*FZ.FUZZY_FIELDS, "genres"))
        return self.keep("variants", lambda: FZ.deletion_dictionary(terms).repartition("variant").sortWithinPartitions("variant"))

    @cached_property
    def impacts(self) -> DataFrame:
        """What each term can add to a document's score at most."""
        return self.keep("impacts", lambda: term_impacts(self.postings, self.field_stats))


def bm25(idf: Column, tf: Column, dl: Column, avg_dl: Column) -> Column:
    return idf * F.lit(K1 + 1) * tf / (tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * dl / avg_dl))


def idf(n_docs: Column, df: Column) -> Column:
    return F.log(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))


def weighted_terms(idx: SearchIndex, qterms: DataFrame, fields) -> DataFrame:
    """(query_id, pos, field, term, idf, avg_dl) for the request terms found in
    ``fields``; one row per request term occurrence and field."""
    f = idx.field_stats.where(F.col("field").isin(*fields))
    t = idx.term_stats.where(F.col("field").isin(*fields))
    w = qterms.join(t, "term").join(f, "field")
    return w.select("query_id", "pos", "field", "term",
                    idf(F.col("n_docs"), F.col("df")).alias("idf"), "avg_dl")


def scores(idx: SearchIndex, weighted: DataFrame) -> DataFrame:
    """(query_id, pos, field, term, id, elem, score): BM25 of each of the ``weighted`` terms in
    each document (element) containing it."""
    return idx.found(weighted).select("query_id", "pos", "field", "term", "id", "elem",
                                      bm25(F.col("idf"), F.col("tf"), F.col("dl"), F.col("avg_dl")).alias("score"))


def term_scores(idx: SearchIndex, qterms: DataFrame, fields) -> DataFrame:
    """The ``scores`` of each request term occurrence in ``fields``."""
    return scores(idx, weighted_terms(idx, qterms, fields))


def match(idx: SearchIndex, qterms: DataFrame, field: str) -> DataFrame:
    """Any request term may match; scores add.  (query_id, id, score)."""
    s = term_scores(idx, qterms, [field])
    return s.groupBy("query_id", "id").agg(F.sum("score").alias("score"))


def match_all_terms(idx: SearchIndex, qterms: DataFrame, field: str) -> DataFrame:
    """Every distinct request term must occur in the field; scores add."""
    need = qterms.groupBy("query_id").agg(F.countDistinct("term").alias("__need"))
    s = term_scores(idx, qterms, [field])
    agg = s.groupBy("query_id", "id").agg(F.sum("score").alias("score"),
                                          F.countDistinct("term").alias("__have"))
    return agg.join(F.broadcast(need), "query_id").where(F.col("__have") == F.col("__need")).select("query_id", "id", "score")


def nested_match(idx: SearchIndex, qterms: DataFrame, field: str, all_terms: bool = False) -> DataFrame:
    """Each element of a nested field is its own document; a parent scores by
    the mean score of its matching elements."""
    s = term_scores(idx, qterms, [field])
    per_elem = s.groupBy("query_id", "id", "elem").agg(F.sum("score").alias("score"),
                                                       F.countDistinct("term").alias("__have"))
    if all_terms:
        need = qterms.groupBy("query_id").agg(F.countDistinct("term").alias("__need"))
        per_elem = per_elem.join(F.broadcast(need), "query_id").where(F.col("__have") == F.col("__need"))
    return per_elem.groupBy("query_id", "id").agg(F.avg("score").alias("score"))


def keyword_requests(queries: DataFrame) -> DataFrame:
    """The whole request text as one keyword term (untrimmed)."""
    return (queries.where(F.col("query_text").isNotNull())
            .select("query_id", F.lit(0).cast("int").alias("pos"), F.col("query_text").alias("term")))


def multi_field(idx: SearchIndex, qterms: DataFrame, queries: DataFrame,
                fields=MULTI_FIELDS) -> DataFrame:
    """Best-field search: per field the summed BM25 of the request terms it
    holds; the document's score is its best field.  ``genres`` is keyword and
    matches the whole request text exactly."""
    return best_field(scores(idx, _best_field_terms(idx, qterms, queries, fields)), fields)


def _best_field_terms(idx: SearchIndex, qterms: DataFrame, queries: DataFrame, fields=MULTI_FIELDS) -> DataFrame:
    terms = weighted_terms(idx, qterms, [f for f in fields if f != "genres"])
    return terms.unionByName(weighted_terms(idx, keyword_requests(queries), ["genres"])) if "genres" in fields else terms


def best_field(scores: DataFrame, fields) -> DataFrame:
    """(query_id, id, score): per field the sum of its scores, then the best
    field.  Conditional sums per field take one aggregation."""
    sums = [F.sum(F.when(F.col("field") == f, F.col("score"))).alias(f"__{i}") for i, f in enumerate(fields)]
    agg = scores.groupBy("query_id", "id").agg(*sums)
    return agg.select("query_id", "id", F.greatest(*[F.col(f"__{i}") for i in range(len(fields))]).alias("score"))


def once_per_term(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each distinct one of ``terms`` (query_id, pos, term) at its first place only, and
    (query_id, pos, asked): for every occurrence that first place and the request it is in.
    Requests are many and their words few, so each word is looked up once for all of them."""
    first = terms.groupBy("term").agg(F.min(F.struct("query_id", "pos")).alias("first"))
    uses = terms.select(F.col("query_id").alias("asked"), "term").join(first, "term").select("first.*", "asked")
    return first.select("first.*", "term"), uses


def query_string(idx: SearchIndex, qterms: DataFrame, queries: DataFrame) -> DataFrame:
    """All-field free text: analyzed terms over the root text fields, and raw
    whitespace-separated words over id, genres and the whole title.  Each term
    takes its best field; terms add."""
    words = (queries.where(F.col("query_text").isNotNull())
             .select("query_id", F.posexplode(F.split(F.col("query_text"), r"\s+")).alias("pos", "term"))
             .where(F.col("term") != "")
             .select("query_id", (F.col("pos") + F.lit(1_000_000)).cast("int").alias("pos"), "term"))
    (terms, term_uses), (words, word_uses) = once_per_term(qterms), once_per_term(words)
    s = scores(idx, weighted_terms(idx, terms, QUERY_STRING_TEXT_FIELDS)
               .unionByName(weighted_terms(idx, words, QUERY_STRING_KEYWORD_FIELDS)))
    per_term = s.groupBy("query_id", "pos", "id").agg(F.max("score").alias("score"))
    return (per_term.join(F.broadcast(term_uses.unionByName(word_uses)), ["query_id", "pos"])
            .groupBy(F.col("asked").alias("query_id"), "id").agg(F.sum("score").alias("score")))


def ranked(hits: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Top ``k`` hits per request by score (rounded to 4 places) desc, then id.
    The row_number filter is planned as a per-group limit before the shuffle."""
    w = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 4)), F.asc("id"))
    return (hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score"))


def term_impacts(postings: DataFrame, field_stats: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """(field, term, best, kth) over the fields of a best-field search: the greatest score
    of a posting at idf 1, and a score that at least ``k`` postings reach (null if there are
    fewer).  Scores are counted by steps of 1/64, so a frequent term is never sorted."""
    score = bm25(F.lit(1.0), F.col("tf"), F.col("dl"), F.col("avg_dl"))
    steps = (postings.where(F.col("field").isin(*MULTI_FIELDS)).join(F.broadcast(field_stats), "field")
             .select("field", "term", score.alias("score"), F.floor(score * 64).alias("step"))
             .groupBy("field", "term", "step").agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("best")))
    reached = F.sum("n").over(Window.partitionBy("field", "term").orderBy(F.desc("step")))
    return (steps.withColumn("reached", reached).groupBy("field", "term")
            .agg(F.max("best").alias("best"), (F.max(F.when(F.col("reached") >= k, F.col("step"))) / 64).alias("kth")))


def page_scores(idx: SearchIndex, qterms: DataFrame, queries: DataFrame) -> DataFrame:
    """Like ``term_scores`` over the fields of a best-field search, without what can't matter
    for a request's first page.

    If ten documents reach a score by one term alone, no document below it is on the page.  So
    a posting is left out if its field stays below even with the best scores of the request's
    other terms.  A term that is left out at its best is never looked up.  The margin covers scores
    that are equal once rounded."""
    terms = _best_field_terms(idx, qterms, queries).join(idx.impacts, ["field", "term"])
    most = F.col("idf") * F.col("best")
    page = F.max(F.col("idf") * F.col("kth")).over(Window.partitionBy("query_id"))
    others = F.sum(most).over(Window.partitionBy("query_id", "field")) - most
    needed = F.coalesce(page - others - F.lit(0.0002), F.lit(0.0))
    useful = terms.withColumn("needed", needed).where(most >= F.col("needed"))
    found = idx.found(useful.select("query_id", "field", "term", "idf", "avg_dl", "needed"))
    score = bm25(F.col("idf"), F.col("tf"), F.col("dl"), F.col("avg_dl"))
    return found.select("query_id", "field", "id", "needed", score.alias("score")).where("score >= needed")


def best_page(hits: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """What ``ranked`` makes of many hits.

    A page of a small share of the documents is made first.  Its last hit is no better than
    that of the whole page, so hits below it are dropped where they are found."""
    preview = ranked(hits.where(F.pmod(F.xxhash64("id"), F.lit(PREVIEW)) == 0), k).where(F.col("rank") == k)
    last = F.broadcast(preview.select("query_id", F.round("score", 4).alias("last")))
    return ranked(hits.join(last, "query_id", "left").where("last IS NULL OR round(score, 4) >= last").drop("last"), k)


def first_page(idx: SearchIndex, qterms: DataFrame, queries: DataFrame) -> DataFrame:
    """The first page of a best-field search: what ``ranked`` makes of all hits."""
    return best_page(best_field(page_scores(idx, qterms, queries), MULTI_FIELDS))


def in_fewer_tasks(hits: DataFrame) -> DataFrame:
    """``hits`` as they are, to be counted.  Documents are scored in small parts, one after another
    in each task, so the counts that tasks hand on do not grow with the number of documents."""
    context = hits.sparkSession.sparkContext
    return hits.coalesce(max(int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions")), context.defaultParallelism))


def hit_counts(hits: DataFrame, queries: DataFrame) -> DataFrame:
    n = in_fewer_tasks(hits).groupBy("query_id").agg(F.count(F.lit(1)).alias("hits"))
    return (queries.select("query_id").join(n, "query_id", "left")
            .select("query_id", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


def facet_per_request(hits: DataFrame, index: DataFrame, size: int = 10) -> DataFrame:
    """For each request, documents per genre over all its hits; the ``size``
    largest buckets, ties by genre."""
    g = index.select("id", F.explode(F.array_distinct(F.array_compact("genres"))).alias("genre"))
    # A merge join gives its memory back after each part of the documents.
    found = hits.select("query_id", "id").join(g.hint("merge"), "id").select("query_id", "genre")
    counts = in_fewer_tasks(found).groupBy("query_id", "genre").agg(F.count(F.lit(1)).alias("documents"))
    w = Window.partitionBy("query_id").orderBy(F.desc("documents"), F.asc("genre"))
    return (counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= size)
            .select("query_id", "genre", "documents"))


def fuzzy_multi_field(idx: SearchIndex, expansions: DataFrame, uses: DataFrame) -> DataFrame:
    """Typo-tolerant best-field search.  A request term matches a document field
    holding any of its expansions; each expansion scores its weight times its
    BM25, with the largest df among the term's expansions (blended frequencies);
    a term takes its best expansion, terms add within a field, and the best
    field gives the document's score.  ``uses`` (query_id, pos, asked) tells which requests
    have the term that is expanded at a place."""
    blended = expansions.withColumn("df", F.max("df").over(Window.partitionBy("query_id", "pos", "field")))
    f = idx.field_stats
    w = blended.join(f, "field").select("query_id", "pos", "field", "term", "weight",
                                        idf(F.col("n_docs"), F.col("df")).alias("idf"), "avg_dl")
    s = idx.found(w).select("query_id", "pos", "field", "id",
                            (F.col("weight") * bm25(F.col("idf"), F.col("tf"), F.col("dl"), F.col("avg_dl"))).alias("score"))
    sums = [f"__{i}" for i in range(len(MULTI_FIELDS))]
    per_term = s.groupBy("query_id", "pos", "id").agg(
        *[F.max(F.when(F.col("field") == f, F.col("score"))).alias(c) for f, c in zip(MULTI_FIELDS, sums)])
    hits = (per_term.join(F.broadcast(uses), ["query_id", "pos"])
            .groupBy(F.col("asked").alias("query_id"), "id").agg(*[F.sum(c).alias(c) for c in sums]))
    return hits.select("query_id", "id", F.greatest(*sums).alias("score"))
