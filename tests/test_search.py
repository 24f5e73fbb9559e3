"""Ranked search against brute-force Python versions over the same postings,
and fuzzy expansion against all-pairs edit distances."""

import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from marquee.operators import analysis as A
from marquee.operators import search as Q
from marquee.plans import search as PS


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def idx(spark, root):
    return PS.collection_index(spark, root)


@pytest.fixture(scope="module")
def qterms(spark, root):
    return [tuple(r) for r in PS.analyze_query_text(spark, root).collect()]


@pytest.fixture(scope="module")
def tables(idx):
    postings = defaultdict(list)
    for r in idx.postings.collect():
        postings[(r.field, r.term)].append((r.id, r.elem, r.tf, r.dl))
    df = {(r.field, r.term): r.df for r in idx.term_stats.collect()}
    fs = {r.field: (r.n_docs, r.avg_dl) for r in idx.field_stats.collect()}
    return postings, df, fs


def bm25(tf, dl, df, n, avg):
    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
    return idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avg))


def brute_term_scores(tables, qterms, field):
    postings, df, fs = tables
    out = []
    for qid, pos, term in qterms:
        for doc, elem, tf, dl in postings.get((field, term), []):
            out.append((qid, pos, doc, elem, bm25(tf, dl, df[(field, term)], *fs[field])))
    return out


def as_map(df):
    return {(r.query_id, r.id): round(r.score, 9) for r in df.collect()}


def test_postings_statistics_agree(tables):
    postings, df, fs = tables
    for (field, term), rows in postings.items():
        assert df[(field, term)] == len(rows)
    for field, (n, avg) in fs.items():
        docs = {(d, e): dl for (f, _t), rows in postings.items() if f == field for d, e, _tf, dl in rows}
        assert n == len(docs)
        assert math.isclose(avg, sum(docs.values()) / len(docs))


def test_match_title(spark, idx, qterms, tables):
    want = defaultdict(float)
    for qid, _pos, doc, _e, s in brute_term_scores(tables, qterms, "title"):
        want[(qid, doc)] += s
    qt = spark.createDataFrame(qterms, "query_id bigint, pos int, term string")
    assert as_map(Q.match(idx, qt, "title")) == {k: round(v, 9) for k, v in want.items()}


def test_nested_actor_mean_of_elements(spark, idx, qterms, tables):
    per_elem = defaultdict(float)
    for qid, _pos, doc, elem, s in brute_term_scores(tables, qterms, "actors.name"):
        per_elem[(qid, doc, elem)] += s
    per_doc = defaultdict(list)
    for (qid, doc, _e), s in per_elem.items():
        per_doc[(qid, doc)].append(s)
    want = {k: round(sum(v) / len(v), 9) for k, v in per_doc.items()}
    qt = spark.createDataFrame(qterms, "query_id bigint, pos int, term string")
    assert as_map(Q.nested_match(idx, qt, "actors.name")) == want


def test_multi_field_best_field(spark, root, idx, qterms, tables):
    queries = PS.read_search_queries(spark, root)
    texts = {r.query_id: r.query_text for r in queries.collect()}
    per_field = defaultdict(float)
    for field in ("title", "description", "actors_names", "writers_names"):
        for qid, _pos, doc, _e, s in brute_term_scores(tables, qterms, field):
            per_field[(qid, doc, field)] += s
    genre_terms = [(q, 0, t) for q, t in texts.items() if t is not None]
    for qid, _pos, doc, _e, s in brute_term_scores(tables, genre_terms, "genres"):
        per_field[(qid, doc, "genres")] += s
    want = {}
    for (qid, doc, _f), s in per_field.items():
        want[(qid, doc)] = max(want.get((qid, doc), 0.0), s)
    want = {k: round(v, 9) for k, v in want.items()}
    qt = spark.createDataFrame(qterms, "query_id bigint, pos int, term string")
    got = as_map(Q.multi_field(idx, qt, queries))
    assert got == want
    page = PS.first_page_hits(spark, root).collect()
    for qid in {q for q, _ in want}:
        ranked = sorted(((-round(s, 4), d) for (q, d), s in want.items() if q == qid))[:10]
        assert [(r.rank, r.id) for r in sorted((p for p in page if p.query_id == qid), key=lambda p: p.rank)] == \
               [(i + 1, d) for i, (_s, d) in enumerate(ranked)]


def test_first_page_leaves_out_what_cannot_reach_it(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    index, queries = PS.collection_index(spark, root), PS.read_search_queries(spark, root)
    terms = A.analyze_queries(queries)
    whole = Q.ranked(Q.multi_field(index, terms, queries))
    page = Q.first_page(index, terms, queries)
    assert sorted((r.query_id, r["rank"], r.id, round(r.score, 6)) for r in page.collect()) == \
        sorted((r.query_id, r["rank"], r.id, round(r.score, 6)) for r in whole.collect())
    one_word = terms.groupBy("query_id").count().where("count = 1")
    scored = Q.term_scores(index, terms.join(one_word, "query_id", "left_semi"), Q.MULTI_FIELDS).count()
    kept = Q.page_scores(index, terms, queries).join(one_word, "query_id", "left_semi").count()
    assert 0 < kept < scored / 2


def test_query_string_finds_placeholder_token(spark, idx):
    q = spark.createDataFrame([(1, "N//A")], "query_id bigint, query_text string")
    hits = Q.query_string(idx, A.analyze_queries(q), q)
    with_n = (idx.postings.where((F.col("term") == "n") & F.col("field").isin(*Q.QUERY_STRING_TEXT_FIELDS))
              .select("id").distinct())
    assert {r.id for r in hits.collect()} == {r.id for r in with_n.collect()}


def test_hit_counts_and_zero_hits(spark, root):
    counts = {r.query_id: r.hits for r in PS.count_hits(spark, root).collect()}
    hits = PS.multi_field_hits(spark, root).groupBy("query_id").count().collect()
    assert all(counts[r.query_id] == r["count"] for r in hits)
    zero = {r.query_id for r in PS.zero_hit_queries(spark, root).collect()}
    assert zero == {q for q, n in counts.items() if n == 0}
    approx = PS.approx_hit_counts(spark, root).collect()
    assert all(r.hits == min(counts[r.query_id], 10_000) and r.relation == ("eq" if counts[r.query_id] < 10_000 else "gte")
               for r in approx)
