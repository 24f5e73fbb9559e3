"""Quality rules for documents, in DataFrame functions only.

Two kinds of rules decide.  Rules on one document look at its own words: too few of them, or
too many in phrases that repeat.  The rule across documents finds boilerplate: it hashes every
normalised line, counts in how many distinct texts of a host each stands, and removes the
lines above a limit.  A document of which too little is left is rejected.  Exact copies count
as one text, so copies alone don't turn an article into boilerplate."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize, run_folder

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
LEAST_WORDS = 50
REPEATED_PERCENT = 50
# A line is boilerplate in more than this share of a host's texts, and in more than this many.
COMMON_SHARE, COMMON_TEXTS = 0.05, 10
LEAST_LEFT = 0.5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, also where lambdas use it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def lines(text: Column) -> Column:
    return F.split(text, "\n")


def repeated_words(found: Column, width: int = 3) -> Column:
    """How many of the words stand in a run of ``width`` words that comes twice or more.
    Runs are compared by their 64-bit hashes, and sorted only where two are equal."""
    def covered(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
        equal = lambda s, r, k: F.coalesce(F.get(s, k)["run"] == r["run"], F.lit(False))
        places = F.sort_array(let(runs, lambda s: F.filter(s, lambda r, k: equal(s, r, k - 1) | equal(s, r, k + 1)))["at"])
        start = F.struct(F.lit(-width).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(places, start, lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(i - a["last"], F.lit(width))).alias("n")), lambda a: a["n"])

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[w[i + k] for k in range(width)]))
        return F.when(F.size(w) > width, let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)

    return let(found, count)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    return let(F.filter(lines(text), lambda l: l.rlike(r"[^\x20\x09-\x0D]")), lambda l: F.size(l) - F.size(F.array_distinct(l)))


def place_lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank: ``host``, ``text_key``, ``position`` (from 0), ``line`` (a
    hash without regard to case and outer spacing) and ``n_chars``."""
    return docs.select("host", "text_key", F.posexplode(lines(F.col("text"))).alias("position", "of")).select(
        "host", "text_key", "position", F.btrim("of", F.lit(SPACES)).alias("of")).where("of <> ''").select(
        "host", "text_key", "position", F.xxhash64(F.lower("of")).alias("line"), F.length("of").alias("n_chars"))


def common_lines(placed: DataFrame, share: float = COMMON_SHARE, texts: int = COMMON_TEXTS) -> DataFrame:
    """The lines (``host``, ``line``) that stand in over ``texts`` distinct texts of a host and
    in over ``share`` of them all."""
    hosts = placed.select("host", "text_key").distinct().groupBy("host").agg(F.count("*").alias("of"))
    counts = placed.select("host", "line", "text_key").distinct().groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > texts)
    return counts.join(hosts, "host").where(F.col("n") > share * F.col("of")).select("host", "line")


def cut_lines(text: Column, positions: Column) -> Column:
    """``text`` without the lines at ``positions`` (in order)."""
    def rest(all_lines: Column) -> Column:
        ends = F.concat(positions, F.array(F.size(all_lines)))
        return F.array_join(F.flatten(F.transform(ends, lambda end, k: let(
            F.when(k > 0, F.get(positions, k - 1) + 1).otherwise(0), lambda start: F.slice(all_lines, start + 1, end - start)))), "\n")
    return let(lines(text), rest)


def judge_documents(docs: DataFrame, host: str = "source", share: float = COMMON_SHARE, texts: int = COMMON_TEXTS, least_left: float = LEAST_LEFT) -> DataFrame:
    """Every document with the rules' figures and verdict.

    ``docs`` has ``text`` and the column ``host``.  Columns: ``row`` (the input row), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``clean`` (the
    text without boilerplate) and ``kept``: false if ``base_failed``, or if less than ``least_left``
    of the characters is left.

    A null text counts as an empty one, which has no words and fails; its ``clean`` is empty.
    Rows without host share one.  Repeated rows get equal verdicts and count as one text.  Only
    hashes and counts of lines are shuffled; the texts stay where they are unless ``clean`` is
    used."""
    text = F.coalesce("row.text", F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    named = rows.select("row", text.alias("text"), F.coalesce(F.col(f"row.`{host}`").cast("string"), F.lit("")).alias("host"), F.md5(text).alias("text_key"))
    placed = materialize(place_lines(named), run_folder(docs.sparkSession, "common_lines"))
    removed = placed.join(common_lines(placed, share, texts), ["host", "line"]).groupBy("host", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("position", "n_chars"))).alias("removed"))
    body = F.col("text")
    figures = named.select("row", "text", "host", "text_key", let(words(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).alias("n_repeat_words"))).alias("of"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), repeated_lines(body).cast("long").alias("n_dup_lines"), F.length("text").alias("size")).select("*", "of.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    gone = F.coalesce(F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["n_chars"]), F.lit(0))
    cut = F.when(F.col("removed").isNull(), body).otherwise(cut_lines(body, F.col("removed.position")))
    return figures.join(removed, ["host", "text_key"], "left").select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), cut.alias("clean"),
        (~failed & (F.col("size") - gone >= least_left * F.col("size"))).alias("kept"))
