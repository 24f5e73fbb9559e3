"""Language identification as a mixture of languages.

Byte trigram frequencies of labelled texts give each language a likelihood for every word.
Expectation-maximisation then estimates the shares of the languages in a document, and the
set of languages is the one whose likelihood, less a penalty for each language, is best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrow import field, slices, utf8, word_spans
from marquee.llm.hashing import mix
from marquee.session import ship_package

CELLS = 8192
ROUNDS = 12
UNKNOWN = "und"

_WORD = np.zeros(256, bool)
_WORD[65:91] = _WORD[97:123] = _WORD[128:] = True


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of the byte trigram around each letter (with a blank at both ends of a
    word), the words' starts in that, and the rows' offsets in the words."""
    data, offsets = utf8(pc.utf8_lower(column))
    first, last, rows = word_spans(_WORD[data], offsets)
    letters = _WORD[data]
    code = np.where(letters, data, 32).astype(np.uint64)
    ends = np.array([32], np.uint64)
    before, after = np.concatenate([ends, code[:-1]]), np.concatenate([code[1:], ends])
    before[first], after[last - 1] = 32, 32
    cells = mix((before << np.uint64(16)) | (code << np.uint64(8)) | after) % np.uint64(CELLS)
    lengths = last - first
    return cells[letters].astype(np.int64), np.cumsum(lengths) - lengths, rows


def _count(langs: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(langs) * CELLS, np.int64)
        for part in slices(batches, "text"):
            cells, starts, rows = _trigrams(part["text"])
            lang = np.array([langs.index(x) for x in part["lang"].to_pylist()], np.int64)
            sizes = np.diff(np.append(starts, len(cells)))
            of_cell = np.repeat(np.repeat(lang, np.diff(rows)), sizes)
            counts += np.bincount(of_cell * CELLS + cells, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])
    return run


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages and their log likelihoods by trigram cell, from all rows of
    ``labelled`` with a ``text`` and a ``lang``.  What reaches the driver is one count for
    each language and cell."""
    ship_package(labelled.sparkSession)
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    langs = sorted(r[0] for r in rows.select("lang").distinct().collect())
    counts = np.ones(len(langs) * CELLS)
    if langs:
        for cell, n in rows.mapInArrow(_count(langs), "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
            counts[cell] += n
    counts = counts.reshape(len(langs), CELLS)
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)


def mixtures(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages in each row (most first) and which languages those are, from
    the words' log likelihoods; languages outside the chosen set have share 0."""
    n, k = len(rows) - 1, words.shape[1]
    sizes = np.diff(rows)
    full, row = np.flatnonzero(sizes), np.repeat(np.arange(n), sizes)
    likely = np.exp(words - words.max(axis=1, keepdims=True))

    def fit(shares):
        for _ in range(ROUNDS):
            part = likely * shares[row]
            part /= part.sum(axis=1, keepdims=True)
            shares = shares.copy()
            shares[full] = np.add.reduceat(part, rows[full], axis=0) / sizes[full, None]
            shares += 1e-9
        return shares

    shares = fit(np.full((n, k), 1 / k, np.float32))
    order = np.argsort(-shares, axis=1, kind="stable")
    best, chosen = np.full(n, -np.inf), np.zeros((n, k), np.float32)
    for size in range(1, k + 1):
        some = np.zeros((n, k), np.float32)
        np.put_along_axis(some, order[:, :size], np.take_along_axis(shares, order[:, :size], axis=1), axis=1)
        some /= np.maximum(some.sum(axis=1, keepdims=True), 1e-9)
        value = np.zeros(n)
        value[full] = np.add.reduceat(np.log((likely * some[row]).sum(axis=1) + 1e-30), rows[full])
        value -= (size - 1) * np.log(np.maximum(sizes, 2))
        better = value > best
        best[better], chosen[better] = value[better], some[better]
    order = np.argsort(-chosen, axis=1, kind="stable")
    return np.take_along_axis(chosen, order, axis=1), order


def _predict(langs: list[str], likelihoods: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "row.text", 1 << 20):
            text = field(part, "row.text")
            letters = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False).to_pylist()
            found = [[] for _ in letters]
            cells, starts, rows = _trigrams(text)
            if langs and len(cells):
                words = np.add.reduceat(likelihoods[cells], starts, axis=0)
                shares, order = mixtures(words, rows)
                for i in np.flatnonzero(np.diff(rows)):
                    if letters[i]:
                        found[i] = [{"lang": langs[j], "share": min(float(s), 1.0)} for s, j in zip(shares[i], order[i]) if s > 0]
            yield pa.RecordBatch.from_arrays(
                [part["row"], pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                ["row", "languages"])
    return run


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The languages of each ``text``: ``row`` (the input row) and ``languages``, structs of
    ``lang`` and ``share`` of the words, greatest first.

    A text that is null or has no letter has no languages; neither has any text when the
    model has learned none.  Repeated rows are each answered; nothing is shuffled."""
    ship_package(docs.sparkSession)
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    frame = docs.select(row)
    schema = frame.withColumn("languages", F.array().cast("array<struct<lang: string, share: double>>")).schema
    return frame.mapInArrow(_predict(*model), schema)
