"""Repeated passages against a brute-force count of all strings."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marquee.llm.queries import repeated_passages
from marquee.llm.repeats import cut_and_count, remove_repeats, suffix_ranks


def brute(rows, length, first_stays):
    texts = [(i, (t or "").encode()) for i, t in sorted(rows)]
    places = Counter(t[a:a + length] for _, t in texts for a in range(len(t) - length + 1))
    seen, out = set(), {}
    for i, t in texts:
        gone = set()
        for a in range(len(t) - length + 1):
            s = t[a:a + length]
            if places[s] > 1 and (not first_stays or s in seen):
                gone.update(range(a, a + length))
            seen.add(s)
        out[i] = bytes(c for k, c in enumerate(t) if k not in gone), len(gone)
    return out


def test_equals_brute_force(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdé ") for _ in range(rng.randrange(1, 9)))
    some = lambda n: " ".join(word() for _ in range(n))
    shared, near = some(30), some(60)
    texts = [None, "", "short", "a" * 300, "ab" * 100 + "c" + "ab" * 90, shared, shared, some(20) + shared + some(20), shared[3:] + some(9) + shared[:-5],
             near, near[:150] + "X" + near[150:], near[:90] + "YZ" + near[95:], "\0" * 130, *(some(rng.randrange(60)) + shared[k:k + 60] + some(5) for k in range(12))]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumn("start", F.lit("clash"))
    for length in (40, 55):
        for first_stays in (True, False):
            got = {r.row.doc_id: (bytes(r.kept), sum(x.end - x.start for x in r.removed)) for r in remove_repeats(docs, length, first_stays).collect()}
            assert got == brute(rows, length, first_stays)


def test_buckets_around_a_common_notice_are_split(spark, tmp_path):
    rng = random.Random(6)
    some = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    notice, near = some(34), some(39)
    rows = list(enumerate([some(60) + (notice, near)[i % 2] + some(60) for i in range(80)] + ["z" * 300, "z" * 200 + "y"]))
    rows += [(90, rows[3][1][20:130]), (91, rows[4][1]), (92, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    texts = docs.withColumn("doc_key", F.xxhash64("doc_id", "text"))
    _, counted = cut_and_count(texts, 40, str(tmp_path), 1000)
    assert counted.where("size > 1000 AND (kinds > 1 OR own_repeat)").isEmpty()
    for first_stays in (True, False):
        got = {r.row.doc_id: (bytes(r.kept), sum(x.end - x.start for x in r.removed)) for r in remove_repeats(docs, 40, first_stays, 1000).collect()}
        assert got == brute(rows, 40, first_stays)


def test_suffix_ranks():
    data = np.frombuffer(b"banana bandana banana", np.uint8)
    ranks = suffix_ranks(data, 5)
    order = sorted({bytes(data[i:i + 5]) for i in range(len(data))})
    assert [order[r - 1] for r in ranks] == [bytes(data[i:i + 5]) for i in range(len(data))]


def test_odd_tables(spark, documents):
    assert remove_repeats(documents([])).count() == 0
    twice = "0123456789" * 2 + "x"
    rows = remove_repeats(documents([(1, twice), (1, twice), (None, "y" + twice)]), 20, first_stays=False).collect()
    assert sorted(bytes(r.kept) for r in rows) == [b"", b"", b"y"]


def test_the_remaining_text_is_returned(spark, scratch):
    """The texts are made up for the test."""
    notice = "".join(f"{i:04}" for i in range(100))
    rows = [(1, "before " + notice + " after"), (2, notice), (3, "alone"), (4, None), (5, "é" + notice[:399])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    left = {r["doc_id"]: (r["n_removed"], r["text"]) for r in repeated_passages(spark, scratch).collect()}
    assert left == {1: (400, "before  after"), 2: (400, ""), 3: (0, "alone"), 4: (0, ""), 5: (0, rows[4][1])}
