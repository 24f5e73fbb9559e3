"""Analysis, indexing and search jobs over a stored collection and a table of
search requests.

The postings and statistics of a collection are materialized once per input
(named by its fingerprint) under the work folder: postings are written
partitioned by field and sorted by term, so a search reads only the fields it
needs and row groups whose term range holds a request term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import analysis as A
from marquee.operators import chain_comparison as CC
from marquee.operators import completions as CO
from marquee.operators import fuzzy as FZ
from marquee.operators import postings as PO
from marquee.operators import search as Q
from marquee.operators import suggestions as SU
from marquee.session import materialize, new_run_id, run_folder, work_root
from marquee.sources import files
from marquee.sources.tables import read_index, read_search_queries, table_path

# Bump when the layout or content of the materialized index changes.
INDEX_VERSION = 8


def write_postings(docs: DataFrame, path: str) -> None:
    """Documents are dealt out once, before their text is split: what follows needs no other
    shuffle, and the postings of a field or a frequent term spread over all files."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = PO.build_postings(docs.repartition(parts, "id"))
    postings.sortWithinPartitions("field", "term").write.partitionBy("field").parquet(f"{path}/postings", compression="zstd")


def load_search_index(spark: SparkSession, path: str) -> Q.SearchIndex:
    postings = spark.read.parquet(f"{path}/postings").select(*PO.POSTING_COLUMNS)
    if not files.committed(spark, f"{path}/field_stats"):  # written last
        PO.term_stats(postings).write.mode("overwrite").parquet(f"{path}/term_stats")
        PO.field_stats(postings).write.mode("overwrite").parquet(f"{path}/field_stats")

    def keep(name, build):
        if not files.committed(spark, f"{path}/{name}"):
            build().write.mode("overwrite").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    return Q.SearchIndex(postings, spark.read.parquet(f"{path}/term_stats"), spark.read.parquet(f"{path}/field_stats"), keep)


def index_for_docs(spark: SparkSession, docs: DataFrame, path: str) -> Q.SearchIndex:
    """Build (if not yet committed) and open the search index of ``docs`` under ``path``.
    Each build has a folder of its own there, so one that was cut short is passed over."""
    built = [n for n in files.list_names(spark, path) if files.committed(spark, f"{path}/{n}/postings")]
    name = built[0] if built else new_run_id()
    if not built:
        write_postings(docs, f"{path}/{name}")
    return load_search_index(spark, f"{path}/{name}")


def collection_index(spark: SparkSession, root: str, name: str = "movies_index") -> Q.SearchIndex:
    """The search index of a stored collection, materialized once per input."""
    src = table_path(root, name)
    path = f"{work_root(spark)}/search_index/v{INDEX_VERSION}-{name}-{files.fingerprint(spark, src)}"
    return index_for_docs(spark, read_index(spark, root, name), path)


def _tokens(spark, root, upto):
    toks = A.tokenize_documents(read_index(spark, root))
    return toks if upto is None else A.analyze(toks, upto=upto)


def tokenize_text_fields(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(spark, root, None)


def lowercase_tokens(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(spark, root, A.lowercase)


def drop_english_stopwords(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(spark, root, A.drop_english_stop_words)


def stem_english(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(spark, root, A.stem_english)


def strip_possessives(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(spark, root, A.strip_possessives)


def drop_russian_stopwords(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(spark, root, A.drop_russian_stop_words)


def stem_russian(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(spark, root, A.stem_russian)


def analyze_query_text(spark: SparkSession, root: str) -> DataFrame:
    return A.analyze_queries(read_search_queries(spark, root))


def build_postings(spark: SparkSession, root: str) -> DataFrame:
    return collection_index(spark, root).postings


def term_statistics(spark: SparkSession, root: str) -> DataFrame:
    return collection_index(spark, root).term_stats


def field_statistics(spark: SparkSession, root: str) -> DataFrame:
    return collection_index(spark, root).field_stats


def once_per_text(queries: DataFrame, answer) -> DataFrame:
    """``answer(requests)``, asked only once for requests of equal text: popular ones come
    thousands of times.  Every request gets the rows of its text, in place: which requests share
    a text is sent to every task, for the answers can be far larger."""
    texts = queries.where("query_text IS NOT NULL").groupBy("query_text").agg(F.min("query_id").alias("query_id"))
    answers = answer(texts)
    same = queries.join(texts.withColumnRenamed("query_id", "asked"), "query_text").select("query_id", "asked")
    return (answers.withColumnRenamed("query_id", "asked").join(F.broadcast(same), "asked").select(*answers.columns))


def _answers(spark, root, answer) -> DataFrame:
    """``answer(index, request terms, requests)`` for the stored requests."""
    idx = collection_index(spark, root)
    return once_per_text(read_search_queries(spark, root), lambda q: answer(idx, A.analyze_queries(q), q))


def match_title(spark: SparkSession, root: str) -> DataFrame:
    return _answers(spark, root, lambda idx, terms, _: Q.match(idx, terms, "title"))


def match_all_terms_title(spark: SparkSession, root: str) -> DataFrame:
    return _answers(spark, root, lambda idx, terms, _: Q.match_all_terms(idx, terms, "title"))


def nested_actor_search(spark: SparkSession, root: str) -> DataFrame:
    return _answers(spark, root, lambda idx, terms, _: Q.nested_match(idx, terms, "actors.name"))


def nested_actor_all_terms(spark: SparkSession, root: str) -> DataFrame:
    return _answers(spark, root, lambda idx, terms, _: Q.nested_match(idx, terms, "actors.name", all_terms=True))


def multi_field_hits(spark: SparkSession, root: str) -> DataFrame:
    return _answers(spark, root, Q.multi_field)


def multi_field_search(spark: SparkSession, root: str) -> DataFrame:
    return multi_field_hits(spark, root)


def bm25_term_scores(spark: SparkSession, root: str) -> DataFrame:
    s = _answers(spark, root, lambda idx, terms, _: Q.term_scores(idx, terms, ["description"]))
    return s.select("query_id", "pos", "id", "score")


def query_string_search(spark: SparkSession, root: str) -> DataFrame:
    return _answers(spark, root, Q.query_string)


def first_page_hits(spark: SparkSession, root: str) -> DataFrame:
    return _answers(spark, root, Q.first_page)


def search_results_with_source(spark: SparkSession, root: str) -> DataFrame:
    page = first_page_hits(spark, root)
    docs = read_index(spark, root)
    return page.join(docs, "id").select("query_id", "rank", "score", *docs.columns)


def count_hits(spark: SparkSession, root: str) -> DataFrame:
    queries = read_search_queries(spark, root)
    counts = _answers(spark, root, lambda idx, terms, q: Q.hit_counts(Q.multi_field(idx, terms, q), q))
    return queries.select("query_id").join(counts, "query_id", "left").select("query_id", F.coalesce("hits", F.lit(0)).alias("hits"))


def approx_hit_counts(spark: SparkSession, root: str, cap: int = 10_000) -> DataFrame:
    """Totals as a search engine reports them: exact below ``cap``, else a lower
    bound of ``cap``."""
    h = count_hits(spark, root)
    return h.select("query_id",
                    F.least(F.col("hits"), F.lit(cap)).cast("bigint").alias("hits"),
                    F.when(F.col("hits") < cap, F.lit("eq")).otherwise(F.lit("gte")).alias("relation"))


def zero_hit_queries(spark: SparkSession, root: str) -> DataFrame:
    queries = read_search_queries(spark, root)
    hits = _answers(spark, root, lambda idx, terms, q: Q.in_fewer_tasks(Q.multi_field(idx, terms, q).select("query_id")).distinct())
    return queries.join(hits, "query_id", "left_anti").select("query_id", "query_text")


def build_search_completions(spark: SparkSession, root: str) -> DataFrame:
    """What to offer for whatever a user has typed so far: the most popular past requests that
    found films."""
    texts = CO.popular_texts(read_search_queries(spark, root), count_hits(spark, root))
    return CO.complete(materialize(texts, run_folder(spark, "build_search_completions")))


def did_you_mean(spark: SparkSession, root: str) -> DataFrame:
    """For each request without hits, the closest rewording that the collection's own words
    allow, and how many documents it finds (null and 0 where no word is close)."""
    idx, missed = collection_index(spark, root), zero_hit_queries(spark, root)
    worded = materialize(SU.reword(idx, read_index(spark, root), missed), run_folder(spark, "did_you_mean"))
    hits = SU.suggestion_hits(idx, worded)
    return missed.join(worded, "query_text", "left").join(hits, "suggestion", "left").select(
        "query_id", "query_text", "suggestion", F.coalesce("hits", F.lit(0)).alias("hits"))


def genre_facet_per_query(spark: SparkSession, root: str) -> DataFrame:
    docs = read_index(spark, root)
    return _answers(spark, root, lambda idx, terms, q: Q.facet_per_request(Q.multi_field(idx, terms, q), docs))


def _expand_text(idx: Q.SearchIndex, terms: DataFrame) -> DataFrame:
    return FZ.expand(terms, idx.term_stats.where(F.col("field").isin(*FZ.FUZZY_FIELDS)), idx.variants)


def fuzzy_term_expansion(spark: SparkSession, root: str) -> DataFrame:
    text = _expand_text(collection_index(spark, root), A.analyze_queries(read_search_queries(spark, root)))
    return text.select("query_id", "pos", "field", "term", "edits")


def fuzzy_hits(idx: Q.SearchIndex, queries: DataFrame) -> DataFrame:
    """(query_id, id, score) of every document that a request finds despite typos."""
    terms, uses = Q.once_per_term(A.analyze_queries(queries))
    # A whole text is no term: it has a place before all terms, and every close genre matches.
    texts, text_uses = Q.once_per_term(Q.keyword_requests(queries).withColumn("pos", F.lit(-1)))
    genres = FZ.expand(texts, idx.term_stats.where(F.col("field") == "genres"), idx.variants, max_expansions=None)
    return Q.fuzzy_multi_field(idx, _expand_text(idx, terms).unionByName(genres), uses.unionByName(text_uses))


def fuzzy_multi_field_search(spark: SparkSession, root: str) -> DataFrame:
    idx = collection_index(spark, root)
    return once_per_text(read_search_queries(spark, root), lambda q: fuzzy_hits(idx, q))


# ``captain's`` and ``captain`` become one term if the possessive goes before the stemmer looks.
POSSESSIVES_FIRST = (A.lowercase, A.drop_english_stop_words, A.strip_possessives, A.stem_english,
                     A.drop_russian_stop_words, A.stem_russian)


def compare_analyzer_chains(spark: SparkSession, root: str, chain=POSSESSIVES_FIRST) -> DataFrame:
    """Which hits each request gains and loses if documents and requests are analyzed with
    ``chain`` in place of the declared one."""
    return CC.compare_chains(read_index(spark, root), read_search_queries(spark, root), A.CHAIN, chain)
