"""Page texts, toxicity and secrets on small rows and held-out labels.  All page contents
and credentials here are made up for the tests."""

import hashlib
import time

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import queries
from marquee.llm.pages import best_container, main_texts, read_blocks, text_at
from marquee.llm.secrets import find_secrets, redact
from marquee.llm.toxicity import build_index

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a>b">menu</a></li></ul></nav><div class="cookie-notice">we use cookies</div><!-- <p>no</p> -->
{open}<h1>Head &amp; line</h1><p><b>One  two<br>three<p title="it's">fo<i>ur</i>&nbsp;five</p><form><input><p>mail</p></form>
<ul><li>six<li>seven</ul><div class="ad">buy</div><section id="comments"><p>first!</p></section>{close}
<aside>side</aside><footer>&copy; x</footer>"""
TEXT = "Head & line\nOne two three\nfour five\nsix\nseven"


def test_main_text_without_its_surroundings(spark):
    rows = [(1, "http://a/1", PAGE.format(open="<article>", close="</article>")), (2, "http://b/1", PAGE.format(open='<div class="post-12">', close="</div>")),
            (3, "http://a/2", None), (4, None, ""), (5, None, "plain &lt;text&gt;"), (6, "http://a/3", "<p class=x"), (1, "http://a/1", "<article>again</article>")]
    out = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))).collect()
    got = sorted((r.page_id, r.text) for r in out)
    assert got == [(1, TEXT), (1, "again"), (2, TEXT), (3, ""), (4, ""), (5, "plain <text>"), (6, "<p class=x")]


def test_malformed_pages_take_linear_time():
    n = 1 << 20
    began = time.process_time()
    for part in ("<a", "<a x", '<a b="', "</a", "<!x", "<div>", "<div></p>", "<p>x<div class=c>", "<script></script", "<li>", "&lt", "= <"):
        blocks = read_blocks(part * (n // len(part)))
        text_at(blocks, best_container(blocks))
    assert time.process_time() - began < 60
    assert read_blocks("<p>one</p>two <b") == [("", "one", 0), ("", "two <b", 0)]


def test_host_vote_beats_a_longer_container():
    blocks = read_blocks('<body><div class="text"><p>short</p></div><div class="archive"><p>' + "long " * 50 + "</p></div></body>")
    assert text_at(blocks, ">body>div.text") == "short"
    assert text_at(blocks, ">body>div.none").startswith("long")


def test_split_articles_stay_whole():
    intro, story, rows = "intro " * 60, "story " * 100, "<li>" + "row " * 170
    for inner in (f'<div class="intro">{intro}</div><div class="story">{story}</div>', f"<p>{intro}</p><ul>{rows}</ul>",
                  f"<p>{intro}</p><table><tr><td>{story}</table>", f"<blockquote>{story}</blockquote>"):
        blocks = read_blocks(f'<body><div class="top">Site</div><div class="post">{inner}</div></body>')
        assert best_container(blocks) == ">body>div.post"
        assert text_at(blocks, None) == "\n".join(t for p, t, _ in blocks if "div.post" in p)


def test_block_index_finds_the_exact_nearest():
    rng = np.random.default_rng(2)
    terms = [f"t{i}" for i in range(30)]
    examples = [(i, int(rng.integers(2)), {terms[t]: int(rng.integers(1, 4)) for t in rng.choice(30, rng.integers(1, 6), replace=False)}) for i in range(700)]
    index = build_index(examples, terms, 0.1)
    dense = np.zeros((700, 30))
    for t, (at, w) in enumerate(index.postings):
        dense[at, t] = w
    for text in ("t1 t2 t2 t9", "t5", "t7 t8 t10 t11 t12 t13"):
        t, w = index.vector(text)
        _, cosine = index.nearest(t, w, 10)
        assert np.allclose(cosine, np.sort(dense[:, t] @ w)[::-1][:10])


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in rows}
    assert n[1, 1] >= 0.8 * (n[1, 1] + n.get((1, 0), 0)) and n.get((0, 1), 0) <= 0.02 * n[0, 0]


def test_secrets_are_told_from_numbers_and_ids(spark, documents):
    key = lambda n: hashlib.sha1(str(n).encode()).hexdigest()
    texts = [f'the house token = "{key(i)}" and so' for i in range(60)]
    texts += [f"order {2669109448945250 + i * 7919} of build {key(-1 - i)} came" for i in range(60)]
    texts += [None, "", "no digits here at all", texts[0]]
    docs = documents(texts).withColumn("finding", F.lit("clash"))
    got = {}
    for r in find_secrets(docs).collect():
        got.setdefault(r.doc_id, []).append(r.is_secret)
    assert all(got[i] == [True] for i in range(60)) and not any(any(got[i]) for i in range(60, 120)) and got[123] == [True] and len(got) == 121
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean[0] == clean[123] == 'the house token = "[SECRET]" and so'
    assert all(clean[i] == texts[i] for i in range(60, 123))
    assert find_secrets(docs.limit(0)).count() == 0


def test_assigned_secrets_of_any_form(spark, documents):
    """All credentials are made up for the test."""
    key = hashlib.sha1(b"made up").hexdigest()
    cases = [
        (f"export API_TOKEN={key}\nexport HOME=/root", "export API_TOKEN=[SECRET]\nexport HOME=/root"),
        (f"see http://a.io/v1?api_key={key}&user=bob now", "see http://a.io/v1?api_key=[SECRET]&user=bob now"),
        ('password = "Tr0ub4dor&3" # mine', 'password = "[SECRET]" # mine'),
        ("AWS_S3_SECRET_ACCESS_KEY_1=ab/c+d&e==\n", "AWS_S3_SECRET_ACCESS_KEY_1=[SECRET]\n"),
        ('{"password": "on", "mode": "on"}', '{"password": "[SECRET]", "mode": "on"}'),
        ("Authorization: Bearer abcDEFghi.jkl", "Authorization: Bearer [SECRET]"),
        (f"first {key} stands bare, " + "then much later " * 9 + f'token = "{key}"', "first [SECRET] stands bare, " + "then much later " * 9 + 'token = "[SECRET]"'),
        *((t, t) for t in ("The secret: never give up. Author: Smith", "token = read_token(path)", "password=${DB_PASSWORD}", "max_tokens=4096, token_count: 12",
                           'password = ""', f"build {key} came")),
    ]
    docs = documents([t for t, _ in cases])
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert [clean[i] for i in range(len(cases))] == [c for _, c in cases]
    places = sorted((r.position, r.is_secret, r.finding) for r in find_secrets(docs).where("doc_id = 6").collect())
    assert places == [(7, True, key), (cases[6][0].rindex(key) + 1, True, key)]
