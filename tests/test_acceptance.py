"""The acceptance run and the comparison of analyzer chains.  All rows are made up."""

from marquee import schema as S
from marquee.operators import analysis as A
from marquee.plans import search
from marquee.sources.tables import table_path
from tests.catalogue import write_catalogue


def document(film, title, genres=(), actors=(), description=""):
    row = {"id": film, "imdb_rating": 5.0, "genres": list(genres), "title": title, "description": description,
           "actors": [(a, a) for a in actors], "actors_names": list(actors)}
    return tuple(row.get(f, []) for f in S.DOCUMENT_FIELDS)


def test_comparison_of_chains(spark, scratch):
    docs = [document("1", "The Captain"), document("2", "Captain's log"), document("3", "N", ["captain's"]), document("4", "Nothing")]
    root = write_catalogue(spark, scratch, docs)
    texts = ["captain's", "captain", "nothing", None, "", "captain's", "the"]
    spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], S.SEARCH_QUERIES).write.parquet(table_path(root, "search_queries"))

    def rows(df):
        return {r.query_id: (r.hits_declared, r.hits_given, r.gained, r.lost) for r in df.collect()}

    none = (0, 0, 0, 0)
    assert rows(search.compare_analyzer_chains(spark, root)) == {
        0: (2, 3, 1, 0), 1: (1, 2, 1, 0), 2: (1, 1, 0, 0), 3: none, 4: none, 5: (2, 3, 1, 0), 6: none}
    counts = {r.query_id: r.hits for r in search.count_hits(spark, root).collect()}
    assert rows(search.compare_analyzer_chains(spark, root, A.CHAIN)) == {i: (n, n, 0, 0) for i, n in counts.items()}
