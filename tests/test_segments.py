"""A search index that grows by segments against one built anew.  All rows are made up."""

from marquee import schema as S
from marquee.operators import bulk as BK
from marquee.plans.search import index_for_docs
from marquee.plans.segments import SegmentedIndex
from tests.test_acceptance import document


def rows(df):
    return sorted(tuple(r) for r in df.select(*sorted(df.columns)).fillna(-1, "elem" if "elem" in df.columns else None).collect())


def test_upserts_equal_a_fresh_build(spark, scratch):
    docs = {f"f{i}": document(f"f{i}", f"Film number {i}", ["Drama"], [f"Ann {i % 3}"], "a long night " * (i % 4)) for i in range(12)}
    table = lambda some: spark.createDataFrame(list(some), S.DOCUMENT)
    index = SegmentedIndex(index_for_docs(spark, table(docs.values()), f"{scratch}/base"), f"{scratch}/segments")
    steps = [(["f1", "f2", "new"], []), (["f2"], ["f3", "missing"]), (["f3", "f4"], []), ([], ["f1"])]
    for k, (changed, deleted) in enumerate(steps):
        fresh = {i: document(i, f"Version {k} of {i}", ["Farce"], ["Bo", f"Cy {k}"]) for i in changed}
        docs = {i: d for i, d in docs.items() if i not in deleted} | fresh
        index.upsert(table(fresh.values()), spark.createDataFrame([(i,) for i in deleted], "id string"))
    got, want = index.index(), index_for_docs(spark, table(docs.values()), f"{scratch}/fresh")
    assert rows(got.postings) == rows(want.postings)
    assert rows(got.term_stats) == rows(want.term_stats)
    assert rows(got.field_stats) == rows(want.field_stats)
    assert [(s["first"], s["last"]) for s in index.segments()] == [(1, 3), (4, 4)]


def test_numeric_text_as_a_rating(spark):
    texts = {"7.5": True, "-1e1": True, ".5": True, "1.5d": False, "1f": False, "NaN": False, "": False, "0x1": False}
    lines = [row for i, t in enumerate(texts) for row in (
        ("a", 2 * i + 1, f'{{"index": {{"_index": "movies", "_id": "{i}"}}}}'), ("a", 2 * i + 2, f'{{"id": "{i}", "imdb_rating": "{t}"}}'))]
    valid, _ = BK.pair_documents(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    assert {r.id for r in valid.collect()} == {str(i) for i, ok in enumerate(texts.values()) if ok}
