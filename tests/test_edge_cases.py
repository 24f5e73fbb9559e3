"""Documents, cursors, facets, audits and search over the hand-written catalogue."""

import pytest
from pyspark.sql import functions as F
from marquee.operators import analysis as A
from marquee.operators import bulk as BK
from marquee.operators import documents as D
from marquee.operators import fuzzy as FZ
from marquee.operators import search as Q
from marquee.plans import documents as PD
from marquee.plans.search import index_for_docs
from marquee.sources.tables import read_catalog
from tests.catalogue import write_catalogue


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_catalogue(spark, str(tmp_path_factory.mktemp("catalogue")))


@pytest.fixture(scope="module")
def docs(spark, root):
    return {r.id: r for r in PD.build_movie_documents(spark, root).collect()}


def members(lst):
    return [(m.id, m.name) for m in lst]


def test_documents(docs):
    assert sorted(docs) == ["f1", "f2", "f3", "f4"]
    f1, f2, f3, f4 = docs["f1"], docs["f2"], docs["f3"], docs["f4"]
    assert (f1.imdb_rating, f1.title, f1.genres) == (8.6, "Summer Camp", ["Comedy", "Drama"])
    assert members(f1.directors) == [("p1", "Ann Lake")]
    assert members(f1.actors) == [("p2", "Bo Camp"), ("p3", "Bo Camp")]
    assert members(f1.writers) == [("p1", "Ann Lake")]
    assert f1.actors_names == ["Bo Camp", "Bo Camp"]
    assert (f2.imdb_rating, f2.title, f2.description, f2.genres) == (0.0, "Untitled", "", [])
    assert f2.directors == f2.actors == f2.writers == []
    assert (f3.imdb_rating, f3.title, f3.description, f3.genres) == (0.0, "Untitled", "N/A", ["Drama"])
    assert f3.directors == f3.actors == f3.writers == []
    assert (f4.imdb_rating, f4.title, f4.genres) == (5.0, " ", ["Comedy"])
    assert members(f4.actors) == [("p2", "Bo Camp"), ("p5", "Ann Stone")]


def test_person_rejects(spark, root):
    got = {(r.id, r.reason, r.ref) for r in PD.quarantine_bad_rows(spark, root).collect()}
    assert got == {("f3", "null_name", "p4"), ("f3", "dangling_person", "p9"), ("f3", "unknown_role", "p1"),
                   ("f3", "unknown_role", "p2"), ("f3", "null_role", "p3")}


def _index(spark, root, tmp):
    return index_for_docs(spark, PD.build_movie_documents(spark, root), tmp)


def _q(spark, text):
    return spark.createDataFrame([(1, text)], "query_id bigint, query_text string")


def test_nested_actor_match(spark, root, scratch):
    idx = _index(spark, root, scratch)
    qt = A.analyze_queries(_q(spark, "Ann Camp"))
    assert {r.id for r in Q.nested_match(idx, qt, "actors.name").collect()} == {"f1", "f4"}
    assert Q.nested_match(idx, qt, "actors.name", all_terms=True).count() == 0


def _fuzzy_ids(spark, idx, text):
    qt = A.analyze_queries(_q(spark, text))
    vocab = idx.term_stats.where(F.col("field").isin("title", "description"))
    x = FZ.expand(qt, vocab)
    p = idx.postings.where(F.col("field").isin("title", "description"))
    return {r.id for r in x.join(p, ["field", "term"]).select("id").distinct().collect()}


def test_fuzzy_title_and_description(spark, root, scratch):
    idx = _index(spark, root, scratch)
    assert _fuzzy_ids(spark, idx, "camp") == {"f1", "f4"}
    assert _fuzzy_ids(spark, idx, "cmap") == {"f1"}


def test_strict_schema_rejects(spark):
    # Made-up bulk lines: an extra root field, an extra member field, a text rating.
    lines = [
        ("f", 1, '{"index": {"_index": "movies", "_id": "a"}}'),
        ("f", 2, '{"id": "a", "title": "x", "rank": 1}'),
        ("f", 3, '{"index": {"_index": "movies", "_id": "b"}}'),
        ("f", 4, '{"id": "b", "actors": [{"id": "p", "name": "n", "age": 3}]}'),
        ("f", 5, '{"index": {"_index": "movies", "_id": "c"}}'),
        ("f", 6, '{"id": "c", "imdb_rating": "high"}'),
        ("f", 7, '{"index": {"_index": "movies", "_id": "d"}}'),
        ("f", 8, '{"id": "d", "imdb_rating": "7.5", "genres": "Drama"}'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {(r.line_no, r.reason) for r in BK.invalid_documents(df).collect()}
    assert got == {(2, "unknown_field"), (4, "unknown_field"), (6, "bad_type")}
    valid, _ = BK.pair_documents(df)
    row = BK.latest_documents(valid).collect()[0]
    assert (row.id, row.imdb_rating, row.genres) == ("d", 7.5, ["Drama"])


def test_undated_film_only_via_resync(spark, root):
    cat = read_catalog(spark, root)
    films = cat.film_work.where(F.col("id") == "f5")
    staged = D.stage_films(cat, films)
    assert [r.id for r in D.documents_from_stage(staged).collect()] == ["f5"]
