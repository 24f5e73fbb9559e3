"""Reports and searches over a small collection, against rows written by hand.  All rows
are made up."""

import tempfile

import pytest
from pyspark.sql import functions as F

from marquee import schema as S
from marquee.plans import reports as PR
from marquee.plans import search as PS
from tests.catalogue import ts, write_catalogue

LAKE, CAMP, TWIN = ("p1", "Ann Lake"), ("p2", "Bo Camp"), ("p3", "Bo Camp")
INDEX = [
    ("f1", 8.6, ["Comedy", "Drama"], "Old Camp", "Camping by the lake", [LAKE], [CAMP, TWIN], [LAKE], ["Ann Lake"], ["Bo Camp", "Bo Camp"], ["Ann Lake"]),
    ("f2", 0.0, [], "Untitled", "", [], [], [], [], [], []),
    ("f5", 7.0, [None], "Undated", "", [], [CAMP], [], [], ["Bo Camp"], []),
    ("f9", 0.0, ["Drama", "Drama"], "Gone", "N/A", [], [], [], [], [], []),
]
UPDATES = [
    ("f1", "Camp", None, 1.0, "movie", ts(1), ts(2), ts(3)),
    ("f1", "New Camp", None, 1.0, "movie", ts(1), ts(4), ts(5)),
    ("f2", "Late", None, 1.0, "movie", ts(1), ts(1), ts(5)),
    ("f3", "Undated", None, 1.0, "movie", ts(1), None, ts(5)),
]
REQUESTS = [(1, "old camp"), (2, "LAKE"), (3, "Oldd cmap"), (4, "lkae"), (5, "the"), (6, None), (7, "zzzzzzzz"), (8, " lkae "), (9, "Drama")]


@pytest.fixture(scope="module")
def root(spark):
    folder = write_catalogue(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), INDEX)
    spark.createDataFrame(UPDATES, S.FILM_WORK_UPDATES).write.parquet(f"{folder}/film_work_updates.parquet")
    spark.createDataFrame(REQUESTS, "query_id long, query_text string").withColumn("issued_at", F.lit(ts(1))).write.parquet(
        f"{folder}/search_queries.parquet")
    return folder


EXPECTED = {
    "match_all_documents": [("f1", 1.0), ("f2", 1.0), ("f5", 1.0), ("f9", 1.0)],
    "sort_by_title": [(1, "f9", "Gone"), (2, "f1", "Old Camp"), (3, "f5", "Undated"), (4, "f2", "Untitled")],
    "genre_facet": [("Comedy", 1), ("Drama", 2)],
    "actor_facet": [("p2", "Bo Camp", 2), ("p3", "Bo Camp", 1)],
    "films_without_directors": [("f2", "Untitled"), ("f5", "Undated"), ("f9", "Gone")],
    "search_by_genre_term": [("Comedy", "f1"), ("Drama", "f1"), ("Drama", "f9")],
    "find_placeholder_text": [("f9", "description", "N/A")],
    "stale_index_documents": [("f5", "undated"), ("f9", "deleted")],
    "document_diff": [("f1", "changed", ["title"]), ("f2", "unchanged", []), ("f3", "new", []), ("f4", "new", []),
                      ("f5", "stale", []), ("f9", "stale", [])],
    "person_filmography": [("p1", "director", "Ann Lake", ["f1"], 1), ("p1", "writer", "Ann Lake", ["f1"], 1),
                           ("p2", "actor", "Bo Camp", ["f1", "f4"], 2), ("p3", "actor", "Bo Camp", ["f1"], 1),
                           ("p5", "actor", "Ann Stone", ["f4"], 1)],
    "dangling_links_report": [("genre_film_work", "f3", "g9", "ref", 1), ("person_film_work", "f3", "p9", "ref", 1)],
    "duplicate_links_report": [("person_film_work", "f1", "p2", "actor", 2)],
    "unknown_roles_report": [("Actor", 1, 1, False), ("actor", 7, 3, True), ("director", 1, 1, True), (None, 1, 1, False),
                             ("producer", 1, 1, False), ("writer", 1, 1, True)],
    "duplicate_person_names": [("Bo Camp", 2, ["p2", "p3"])],
    "multi_role_people": [("f1", "p1", ["director", "writer"])],
    "late_change_detection": [("f2", ts(1), ts(5), 86400)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, root, name):
    got = [tuple(r) for r in getattr(PR, name)(spark, root).collect()]
    assert sorted(got, key=str) == sorted(EXPECTED[name], key=str)


def test_newest_versions_and_lookups(spark, root):
    newest = PR.latest_film_versions(spark, root).select("id", "title", "versions").collect()
    assert sorted(map(tuple, newest)) == [("f1", "New Camp", 2), ("f2", "Late", 1)]
    assert sorted(map(tuple, PR.lookup_documents_by_id(spark, root).select("id", "title").collect())) == [
        ("f1", "Old Camp"), ("f2", "Untitled")]


def test_searches(spark, root):
    assert {(r.query_id, r.id) for r in PS.match_all_terms_title(spark, root).collect()} == {(1, "f1")}
    page = PS.search_results_with_source(spark, root).select("query_id", "id", "title", "actors_names").collect()
    old = ("f1", "Old Camp", ["Bo Camp", "Bo Camp"])
    assert sorted(map(tuple, page)) == [(1, *old), (1, "f5", "Undated", ["Bo Camp"]), (2, *old), (9, *old), (9, "f9", "Gone", [])]
    facet = {tuple(r) for r in PS.genre_facet_per_query(spark, root).collect()}
    assert facet == {(1, "Comedy", 1), (1, "Drama", 1), (2, "Comedy", 1), (2, "Drama", 1), (9, "Comedy", 1), (9, "Drama", 2)}


def test_rewording_of_requests_without_hits(spark, root):
    got = {r.query_id: (r.suggestion, r.hits) for r in PS.did_you_mean(spark, root).collect()}
    assert got == {3: ("Old Camp", 2), 4: ("Lake", 1), 5: (None, 0), 6: (None, 0), 7: (None, 0), 8: ("Lake", 1)}
