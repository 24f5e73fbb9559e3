"""Cases that once gave wrong results.  All rows are made up."""

import os

from pyspark.sql import functions as F

from marquee.functions.columns import cursor_literal
from marquee.operators import bulk as BK
from marquee.operators import fuzzy as FZ
from marquee.operators.ordering import global_row_number
from marquee.plans import search as PS
from marquee.plans.documents import build_movie_documents
from marquee.sources.tables import read_index
from tests.catalogue import write_catalogue


def test_every_close_genre_matches_but_terms_are_capped(spark):
    names = [f"gen{chr(97 + i // 9)}{chr(97 + i % 9)}" for i in range(80)]
    vocab = spark.createDataFrame([("genres", n, 1) for n in names], "field string, term string, df long")
    asked = spark.createDataFrame([(1, 0, "genxyz")], "query_id long, pos int, term string")
    near = sum(FZ.osa_distance("genxyz", n) <= 2 for n in names)
    assert FZ.expand(asked, vocab, max_expansions=None).count() == near
    asked = spark.createDataFrame([(1, 0, "gen_??")], "query_id long, pos int, term string")
    wide = spark.createDataFrame([("genres", f"gen_{chr(97 + i // 9)}{chr(97 + i % 9)}", 1) for i in range(80)], vocab.schema)
    assert FZ.expand(asked, wide, max_expansions=None).count() == 80
    assert FZ.expand(asked, wide).count() == FZ.MAX_EXPANSIONS


def test_lines_that_are_not_one_json_object(spark):
    bad = ["{'id':'a'}", '{"id":"a"} trailing', '{"id":"a"}{"id":"b"}', '{"id":"a"}] x', '{"id":"a"}} x', '{"id":"a"}, "w": 1', "   ", "\t", "[]", "null", '{"id"']
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate([*bad, ""])], "file_name string, line_no long, line string")
    got = {r.line_no: r.reason for r in BK.invalid_documents(lines).collect()}
    assert got == {i: "bad_json" for i in range(len(bad))}


def test_positions_are_distinct_with_more_columns(spark):
    rows = spark.range(300_000).select((F.col("id") * 7919 % 300_007).alias("k"), F.rand(1).alias("more"))
    out = global_row_number(rows, ["k"])
    assert out.agg(F.count_distinct("pos"), F.min("pos"), F.max("pos")).first() == (300_000, 1, 300_000)


def test_cursor_text_without_zone_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = [spark.range(1).select(F.unix_seconds(cursor_literal(t))).first()[0] for t in ("2024-01-01T00:00:00", "2024-01-01T03:00:00+03:00")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seconds == [1704067200, 1704067200]


def test_search_after_an_interrupted_build(spark, scratch):
    root = write_catalogue(spark, f"{scratch}/tables")
    docs, path = build_movie_documents(spark, root), f"{scratch}/index"
    os.makedirs(f"{path}/cut-short/postings/_temporary")
    assert PS.index_for_docs(spark, docs, path).postings.where("term = 'camp'").count() > 0
    PS.index_for_docs(spark, docs, path)
    assert len(os.listdir(path)) == 2  # the second call found the first one's index
