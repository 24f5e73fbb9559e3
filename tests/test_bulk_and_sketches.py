"""Bulk file export round trip, bulk ingest pairing, and sketch guarantees."""

import glob
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from marquee.operators import bulk as BK
from marquee.operators import sketches as SK
from marquee.plans import documents as PD
from marquee.plans import reports as PR
from marquee.plans import search as PS


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_export_round_trip(spark, root, scratch):
    docs = PD.build_movie_documents(spark, root)
    out = f"{scratch}/bulk"
    BK.write_bulk_files(BK.bulk_records(docs), out, max_docs=100)
    total = 0
    for path in glob.glob(f"{out}/part-*"):
        text = open(path, encoding="utf-8").read()
        if not text:
            continue
        assert text.endswith("\n")
        lines = text.split("\n")[:-1]
        assert len(lines) % 2 == 0 and len(lines) // 2 <= 100
        for action, source in zip(lines[0::2], lines[1::2]):
            a, d = json.loads(action), json.loads(source)
            assert a == {"index": {"_index": "movies", "_id": d["id"]}}
            assert set(d) == set(BK.S.DOCUMENT_FIELDS)
            total += 1
    assert total == docs.count()
    back = {r.id: json.loads(r.source) for r in BK.read_bulk_files(spark.read.text(out)).collect()}
    for r in docs.limit(50).collect():
        d = back[r.id]
        assert d["genres"] == r.genres and d["title"] == r.title
        assert [m["id"] for m in d["actors"]] == [m.id for m in r.actors]


def test_exported_pairs_are_read_without_a_shuffle(spark, scratch):
    """The documents are made up for the test."""
    rows = [(f"f{i}", f'{{"index":{{"_index":"movies","_id":"f{i}"}}}}', f'{{"id":"f{i}","title":"two\\nlines"}}') for i in range(250)]
    BK.write_bulk_files(spark.createDataFrame(rows, "id string, action string, source string"), f"{scratch}/bulk")
    pairs = BK.read_file_pairs(spark.read.text(f"{scratch}/bulk", wholetext=True))
    assert sorted(tuple(r) for r in pairs.collect()) == sorted(rows)
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_ingest_pairs_and_later_files_win(spark):
    # Made-up bulk lines over two files.
    lines = [
        ("a", 1, '{"index": {"_index": "movies", "_id": "x"}}'),
        ("a", 2, '{"id": "x", "title": "old"}'),
        ("a", 3, ""),
        ("a", 4, '{"index": {"_index": "movies", "_id": "y"}}'),
        ("b", 1, '{"index": {"_index": "movies", "_id": "x"}}'),
        ("b", 2, '{"id": "x", "title": "new", "genres": ["Drama"]}'),
        ("b", 3, '{"index": {"_index": "films", "_id": "z"}}'),
        ("b", 4, '{"id": "z"}'),
        ("b", 5, '{"index": {"_index": "movies", "_id": "w"}}'),
        ("b", 6, '{"id": "v"}'),
        ("b", 7, '{"id": "q", "title": "orphan"}'),
        ("b", 8, '{"id": "q", "title": '),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    valid, rejects = BK.pair_documents(df)
    got = {(r.file_name, r.line_no, r.reason) for r in rejects.collect()}
    assert got == {("a", 4, "no_document"), ("b", 4, "wrong_index"), ("b", 6, "id_mismatch"),
                   ("b", 7, "no_action"), ("b", 8, "bad_json")}
    docs = {r.id: r for r in BK.latest_documents(valid).collect()}
    assert set(docs) == {"x"} and docs["x"].title == "new" and docs["x"].actors is None


def test_heavy_hitters_bounds(spark, root):
    docs = PR.read_index(spark, root)
    n = docs.count()
    exact = {r.actor_id: r.c for r in docs.select("id", F.explode(F.array_distinct(F.col("actors")["id"])).alias("actor_id"))
             .groupBy("actor_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.actor_id: r.est for r in PR.approx_top_actors(spark, root).collect()}
    eps = 0.001 * n
    assert all(a in got for a, c in exact.items() if c >= 2 * eps)
    assert all(exact[a] >= eps for a in got)
    assert all(abs(got[a] - exact[a]) <= eps for a in got)


def test_heavy_hitters_on_skewed_partitions(spark):
    # One key in a third of all documents, spread unevenly over partitions.
    rows = [(["hot", f"k{i % 50}"] if i % 3 == 0 else [f"k{i % 50}", f"r{i}"],) for i in range(3000)]
    df = spark.createDataFrame(rows, "keys array<string>").repartition(7)
    got = {r.key: r.est for r in SK.heavy_hitters(df, "keys", eps=0.01).collect()}
    assert abs(got["hot"] - 1000) <= 30
    assert not any(k.startswith("r") for k in got)


def test_vocabulary_estimate(spark, root):
    exact = {r.field: r.n for r in PS.term_statistics(spark, root).groupBy("field").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.field: r.terms for r in PR.approx_vocabulary_size(spark, root).collect()}
    assert set(got) == set(exact)
    for f, n in exact.items():
        assert abs(got[f] - n) <= 0.02 * n
        if n < 1000:
            assert got[f] == n


def test_distinct_actors_per_genre(spark, root):
    docs = PR.read_index(spark, root)
    pairs = docs.select(F.explode(F.array_distinct(F.array_compact("genres"))).alias("genre"),
                        F.col("actors")["id"].alias("a")).select("genre", F.explode("a").alias("actor"))
    exact = {r.genre: r.n for r in pairs.groupBy("genre").agg(F.countDistinct("actor").alias("n")).collect()}
    got = {r.genre: r.actors for r in PR.approx_distinct_actors_per_genre(spark, root).collect()}
    assert all(abs(got[g] - n) <= 0.03 * n for g, n in exact.items())


def test_document_json_round_trip(spark, root):
    from marquee.plans import bulk as PB
    docs = {r.id: r.asDict(recursive=True) for r in PD.build_movie_documents(spark, root).collect()}
    rows = PB.document_to_json(spark, root).collect()
    assert len(rows) == len(docs)
    for r in rows:
        parsed = json.loads(r.json)
        assert list(parsed) == list(BK.S.DOCUMENT_FIELDS)
        assert parsed == docs[r.id]


def test_pairs_across_blocks_of_a_long_file(spark):
    """Made-up lines with blanks, orphans and bad rows, in blocks of any size."""
    action, document = '{"index": {"_index": "movies", "_id": "a"}}', '{"id": "a", "title": "x"}'
    rng = random.Random(1)
    rows = [(f, n, rng.choice([action, action, document, document, "", "", "{"])) for f in "fg" for n in range(1, 120)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")

    def outcome(block_lines):
        valid, rejects = BK.pair_documents(lines, block_lines=block_lines)
        return (sorted((r.file_name, r.line_no) for r in valid.collect()),
                sorted((r.file_name, r.line_no, r.reason) for r in rejects.collect()))

    whole = outcome(1000)
    assert len(whole[0]) > 10 and outcome(2) == whole and outcome(7) == whole
