"""Search moves neither the hits of requests nor the terms of documents between tasks: only
postings and results."""

import re

import pytest

from marquee import schema as S
from marquee.operators import fuzzy as FZ
from marquee.operators import search as Q
from marquee.operators.postings import build_postings
from marquee.plans import search as PS

QUERIES = (
    "count_hits",
    "approx_hit_counts",
    "bm25_term_scores",
    "build_search_completions",
    "compare_analyzer_chains",
    "did_you_mean",
    "genre_facet_per_query",
    "match_all_terms_title",
    "multi_field_search",
    "nested_actor_all_terms",
    "nested_actor_search",
    "first_page_hits",
    "search_results_with_source",
    "zero_hit_queries",
    "fuzzy_multi_field_search",
    "query_string_search",
    "match_title",
)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Three documents and four requests, made up for the test."""
    folder = str(tmp_path_factory.mktemp("search"))
    people = [("p1", "Greg Camp")]
    docs = [(f"f{i}", 7.0, ["Drama"], title, "A camp by the lake", [], people, [], [], ["Greg Camp"], [])
            for i, title in enumerate(("Summer Camp", "Lake House", "Winter"))]
    spark.createDataFrame(docs, S.DOCUMENT).write.parquet(f"{folder}/movies_index.parquet")
    asked = [(1, "camp lake", None), (2, "camp lake", None), (3, "Drama", None), (4, "wintre", None)]
    spark.createDataFrame(asked, S.SEARCH_QUERIES).write.parquet(f"{folder}/search_queries.parquet")
    return folder


@pytest.mark.parametrize("name", QUERIES)
def test_hits_stay_where_they_are_found(spark, root, monkeypatch, name):
    plans = []

    def kept(df, folder):
        plans.append(df)
        return write(df, folder)

    write = PS.materialize
    monkeypatch.setattr(PS, "materialize", kept)
    plans.append(getattr(PS, name)(spark, root))
    plan = "\n".join(df._jdf.queryExecution().executedPlan().toString() for df in plans)
    assert "Exchange hashpartitioning(id#" in plan
    assert not re.search(r"Exchange hashpartitioning\((query_id|asked)#\w+, (pos#\w+, )?(field#\w+, )?id#", plan)


@pytest.mark.parametrize("name", ["count_hits", "genre_facet_per_query", "zero_hit_queries"])
def test_counts_handed_on_do_not_grow_with_the_documents(spark, root, name):
    plan = getattr(PS, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
    counted, scored = plan.index("Coalesce "), plan.index("Exchange hashpartitioning(id#")
    assert "HashAggregate(keys=[query_id#" in plan[:counted] and counted < scored


def test_parts_of_documents_share_tasks(spark):
    hits = spark.range(100).withColumnRenamed("id", "query_id").repartition(40)
    together = Q.in_fewer_tasks(hits)
    assert together.rdd.getNumPartitions() == 8 and together.count() == 100


@pytest.mark.parametrize(("search", "module", "step"), [("fuzzy_multi_field_search", FZ, "expand"),
                                                        ("query_string_search", Q, "weighted_terms")])
def test_a_word_of_many_requests_is_looked_up_once(spark, root, scratch, monkeypatch, search, module, step):
    """The requests are made up for the test."""
    asked = [(1, "camp lake", None), (2, "lake camp", None), (3, "camp camp", None)]
    spark.createDataFrame(asked, S.SEARCH_QUERIES).write.parquet(f"{scratch}/search_queries.parquet")
    spark.read.parquet(f"{root}/movies_index.parquet").write.parquet(f"{scratch}/movies_index.parquet")
    looked_up, original = [], getattr(module, step)

    def kept(*args, **options):
        terms = next(a for a in args if hasattr(a, "columns"))
        looked_up.extend(r["term"] for r in terms.collect())
        return original(*args, **options)

    monkeypatch.setattr(module, step, kept)
    scores = {(r["query_id"], r["id"]): r["score"] for r in getattr(PS, search)(spark, scratch).collect()}
    assert looked_up.count("camp") <= 2 and looked_up.count("lake") <= 2  # as a term, and as a raw word
    assert scores[1, "f0"] == pytest.approx(scores[2, "f0"])
    assert {q for q, _ in scores} == {1, 2, 3}


def test_terms_are_counted_where_their_text_is(spark, root):
    plan = build_postings(spark.read.parquet(f"{root}/movies_index.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
