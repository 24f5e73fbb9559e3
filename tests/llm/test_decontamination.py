"""Benchmark passages against a brute-force search over word lists."""

import random
import re

from marquee.llm.decontamination import contamination, find_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(texts, items, width=13):
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for item, t in items:
            b = words(t)
            for window in {tuple(b[a:a + width]) for a in range(max(len(b) - width, 0) + 1)} if b else ():
                for a in range(len(w) - len(window) + 1):
                    if tuple(w[a:a + len(window)]) == window:
                        hit.update(range(a, a + len(window)))
                        found.add(item)
        yield i, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)


def test_equals_brute_force(spark, documents):
    rng = random.Random(3)
    vocabulary = ["alpha", "Beta", "the", "the", "of", "été", "x9"]
    some = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, some(40)), (2, some(13)), (3, "the BETA"), (4, None), (5, "..."), (6, some(20)), (7, "a a a a")]
    texts = [some(60) + ", " + items[0][1][:150].upper() + "! " + some(30), items[1][1], items[5][1] + some(900), None, "", "...",
             "the-beta", "a a a a a a", *(some(rng.randrange(200)) for _ in range(20))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (8 << 20, 60):
        out = contamination(find_passages(documents(texts), bench, block_bytes=block)).collect()
        got = sorted((r.row.doc_id, r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in out)
        assert got == list(brute(texts, items))


def test_proximity_and_odd_tables(spark, documents):
    bench = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    out = {r.row.doc_id: r for r in find_passages(documents(["one two new three four five", "five one"]), bench, slack=1).collect()}
    assert list(out[0].near_items) == [1] and not out[0]["items"] and not out[1].near_items
    assert [r.spans for r in find_passages(documents(["one"]), bench.limit(0)).collect()] == [[]]
    assert find_passages(documents([]), bench).count() == 0
    clash = spark.createDataFrame([(None, "one two three four five", 5)], "doc_id long, text string, spans int")
    assert find_passages(clash, bench).first().spans[0].end == 5
