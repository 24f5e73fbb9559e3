"""Quality rules against counts made word by word.  The texts are made up for the tests."""

import random
import re
from collections import Counter

from marquee.llm.quality import judge_documents

WORD = r"[^\x20\x09-\x0D]+"


def figures(text):
    text = text or ""
    words = re.findall(WORD, text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def judged(docs, **limits):
    return [(r.row.text, (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words), r) for r in judge_documents(docs, **limits).collect()]


def test_figures_equal_a_count_by_hand(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a", "a b", "a b c", "a b c a b c", "x x x x x", "a\n a\na\n\n\n", "é\xa0# $5 <b>|&*%\r\nz\x0bz\x0cz", "漢字 " * 60]
    texts += [" ".join(rng.choice("abcdefgh") + rng.choice(["", "\n"]) for _ in range(rng.randrange(200))) for _ in range(40)]
    texts += [" ".join(f"w{i % 3000}" for i in range(9000))]
    docs = spark.createDataFrame([(t, "h", 1) for t in texts + texts[:3]], "text string, source string, kept int").repartition(3)
    rows = judged(docs)
    assert len(rows) == len(texts) + 3
    for text, found, row in rows:
        n, repeated = found[0], found[4]
        assert found == figures(text), text
        assert row.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert row.row.kept == 1


def article(k):
    return "\n".join(f"line {j} of article {k} has its own words " + " ".join(f"u{k}_{j}_{i}" for i in range(12)) for j in range(4))


def test_lines_common_on_a_host_go_and_depleted_documents_with_them(spark):
    notice, menu = "  Read our NOTICE before you go on", "\n".join(" ".join(f"entry{i}_{k}" for k in range(6)) for i in range(12))
    rows = [(f"{article(k)}\n{notice if k % 2 else notice.lower()}", "news") for k in range(30)]
    rows += [(f"{menu}\nonly this line number {k} is new", "shop") for k in range(30)]
    rows += [(article(99), "copies")] * 40 + [(f"{article(k)}\n{notice}", "other") for k in range(100, 105)] + [(menu, None)]
    for text, _, row in judged(spark.createDataFrame(rows, "text string, source string").repartition(4), texts=5):
        host = row.row.source
        assert not row.base_failed and row.kept == (host != "shop")
        if host == "news":
            assert row.clean == text.rsplit("\n", 1)[0]
        elif host == "shop":
            assert row.clean == text.rsplit("\n", 1)[1]
        else:  # copies are one text, and five texts are too few to tell
            assert row.clean == text


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "text string, source string")).count() == 0
