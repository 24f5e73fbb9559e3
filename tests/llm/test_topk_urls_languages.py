"""Nearest vectors, URL verdicts and languages against plain Python and held-out rows."""

import math
import random

from pyspark.sql import functions as F

from marquee.llm.languages import identify, learn
from marquee.llm.topk import quantized, top_k
from marquee.llm.urls import judge_urls


def test_top_k_equals_sorting_all_scores(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.1, 0.7]) for _ in range(3)]) for i in range(300)]
    rows += [(i, [0.9, 0.9, 0.9]) for i in range(300, 420)]
    odd = [(500, None), (501, [1.0, None, 0.0]), (502, [1.0, math.nan, 0.0]), (503, [math.inf, 0.0, 0.0]), (600, [1.0]), (601, [2.0]), (None, [1.0] * 3)]
    vectors = quantized(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows + odd[4:6]}
    for block in (4096, 3):
        got = {}
        for r in top_k(vectors.where("vec_id % 50 = 0"), vectors, 10, block).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
        for q in [i for i in whole if i % 50 == 0]:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            assert got[q] == [(k + 1, i, -s) for k, (s, i) in enumerate(scores[:10])]
    assert top_k(vectors.limit(0), vectors).count() == 0


def test_huge_components_stay_exact(spark):
    v = spark.createDataFrame([(0, [3_000_000_001, 1]), (1, [1_000_000_007, 5]), (2, [1_000_000_007, 4])], "vec_id long, vector array<long>")
    assert [r.score for r in top_k(v.where("vec_id = 0"), v).orderBy("rank").collect()] == [3_000_000_001 * 1_000_000_007 + 5, 3_000_000_001 * 1_000_000_007 + 4]


def test_url_rules_and_templates(spark):
    urls = ["http://A.Example.NET/en/1", "https://x.net/", "http://example.net", "http://m.example.com/de/5?x=/fr/", "http://a.org/fr/1#q",
            "ftp:nothing", None, "http://q.io/p/1", *(f"http://shop.example.com/de/{i}" for i in range(40))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(7)] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("x.net", "/", "net/"), ("example.net", "", None), ("m.example.com", "/de/5", "example.com/de/"),
        ("a.org", "/fr/1", "org/fr/"), ("", "", None), ("", "", None)]
    assert [got[i].verdict for i in (0, 1, 3, 4)] == ["allow", "block", "block", "allow"]
    assert {r.verdict for r in got.values()} <= {"allow", "block"} and len(got) == len(urls)
    assert judge_urls(pages.limit(0)).count() == 0


def test_impure_branches_of_a_host_are_blocked(spark):
    rules = (("block", "a.io", "/x/bad/"), ("allow", "a.io", "/x/good/"))
    urls = [f"http://a.io/x/bad/{i}" for i in range(60)] + [f"http://a.io/x/good/{i}" for i in range(60)] + ["http://a.io/x/good", "http://a.io/x/bad"]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert (got[120], got[121]) == ("allow", "block")


def test_branches_without_labels_are_allowed(spark):
    blocked = [f"http://shop.example.com/de/{i}" for i in range(40)]
    clean = ["http://shop.example.com/en/1", "http://shop.example.com/fr/a/2", "http://shop.example.com/es/3", "http://shop.example.com/", "http://other.io/en/1"]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(clean + blocked)), "page_id long, url string")).collect()}
    assert [(got[i].verdict, got[i].purity) for i in range(5)] == [("allow", None)] * 5
    assert all(got[i].verdict == "block" for i in range(5, 45))


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    out = identify(docs.where("doc_id % 3 = 0"), learn(docs.where("doc_id % 3 > 0")))
    right, n = out.agg(F.sum((F.col("languages")[0]["lang"] == F.col("row.lang")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * n


def test_mixed_and_odd_texts(spark):
    en, fr = "the house and the garden with this thing ", "une maison dans les jardins avec quelque chose "
    train = spark.createDataFrame([(en * 9, "en"), (fr * 9, "fr"), (None, "de"), ("x", None)], "text string, lang string")
    texts = [en * 4 + fr * 4, en, None, "", "12 ...", "— —", fr * 3000]
    model = learn(train)
    rows = identify(spark.createDataFrame(list(enumerate(texts)), "languages long, text string"), model).collect()
    got = {r.row.languages: {x.lang: x.share for x in r.languages} for r in rows}
    assert set(got[0]) == {"en", "fr"} and 0.3 < got[0]["en"] < 0.7
    assert set(got[1]) == {"en"} and set(got[6]) == {"fr"} and not any(got[i] for i in (2, 3, 4, 5))
    assert not identify(train.limit(1), learn(train.limit(0))).first().languages
