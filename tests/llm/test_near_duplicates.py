"""Near duplicates against a brute-force join of all pairs."""

import random

from pyspark.sql import functions as F

from marquee.llm import near_duplicates as nd


def sets_of(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width, 0) + 1)} if words else set()


def brute(rows, width, percent):
    sets = {i: sets_of(t, width) for i, t in rows}
    linked = {i: {j for j, t in sets.items() if j != i and s and t and 100 * len(s & t) >= percent * len(s | t)} for i, s in sets.items()}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(sets[i]), min(seen), len({frozenset(sets[j]) for j in linked[i]} - {frozenset(sets[i])}))
    return out


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def check(spark, rows, width, percent):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumn("bands", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in nd.near_duplicates(docs, width, percent).collect()}
    assert got == brute(rows, width, percent)


def test_equals_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", " \t", "One", "one", "a b", "A  B\n", "a b c d", "é\xa0x y z q"]
    for size in (30, 200, 600):
        for _ in range(3):
            base = [f"b{rng.randrange(4000)}" for _ in range(size)]
            texts += [edited(rng, base, rng.randrange(0, max(2, size // 25))) for _ in range(12)]
    texts += [" ".join(["the same line of all these texts"] + [f"u{rng.random()}" for _ in range(40)]) for _ in range(40)]
    rng.shuffle(texts)
    check(spark, list(enumerate(texts)), 4, 85)
    check(spark, list(enumerate(texts)), 5, 80)


def test_large_cluster_is_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 16)
    rng = random.Random(9)
    base = [f"b{i}" for i in range(150)]
    check(spark, [(3 * i, edited(rng, base, rng.randrange(7))) for i in range(120)], 4, 85)


def test_empty_table_and_rows_without_id(spark, documents):
    assert nd.near_duplicates(documents([])).count() == 0
    rows = nd.near_duplicates(documents([(None, "a b c"), (4, "a b c"), (2, "a b c")])).collect()
    assert {(r.doc_id, r.component_id) for r in rows} == {(None, None), (4, 2), (2, 2)}
