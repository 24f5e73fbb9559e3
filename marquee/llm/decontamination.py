"""Benchmark passages in training documents, found by positional postings.

The terms of the benchmark get postings (their word positions) in every part of the
documents.  A window of benchmark words is looked up from its rarest term: that term's
positions, shifted by its place in the window, are the candidate starts, and the postings
of the other terms, rarest first, thin them out until only true occurrences are left."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrow import field, ragged, slices, utf8, word_spans
from marquee.llm.hashing import word_hashes
from marquee.session import ship_package

WINDOW = 13
BLOCK_BYTES = 8 << 20
CANDIDATES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a text column (letters A-Z lowered; digits, letters and all
    characters beyond ASCII), and the offsets of each row's words."""
    data, offsets = utf8(column)
    data = _LOWER[data]
    first, last, rows = word_spans(_WORD[data], offsets)
    return word_hashes(data, first, last), rows


@dataclass
class Windows:
    """The windows of one block of benchmark items."""
    vocabulary: np.ndarray  # sorted term hashes
    words: np.ndarray       # one row per window: term numbers, -1 behind a short item's end
    size: np.ndarray        # words in the window
    items: list[list]       # items with this window
    by_anchor: np.ndarray | None = None  # window numbers, sorted by rarest term
    first_of: np.ndarray | None = None   # where a term's windows start there
    order: np.ndarray | None = None      # each window's places, rarest term first

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Term numbers, -1 for words that the benchmark lacks."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1, np.int32)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1).astype(np.int32)

    def set_counts(self, counts: np.ndarray) -> None:
        """Choose anchors by how often each term occurs in the documents."""
        rarity = np.where(self.words >= 0, np.append(counts, 0)[self.words], np.iinfo(np.int64).max)
        self.order = np.argsort(rarity, axis=1, kind="stable")
        anchors = self.words[np.arange(len(self.words)), self.order[:, 0]] if len(self.words) else np.zeros(0, np.int32)
        self.by_anchor = np.argsort(anchors, kind="stable")
        self.first_of = np.searchsorted(anchors[self.by_anchor], np.arange(len(self.vocabulary) + 1))


def read_windows(items: list[tuple], width: int) -> Windows:
    """The distinct windows of (item id, text) pairs."""
    hashes, rows = terms(pa.array([t for _, t in items], pa.string()))
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    found: dict[tuple, set] = {}
    for k, (item, _) in enumerate(items):
        words = numbers[rows[k]:rows[k + 1]].tolist()
        for a in range(max(len(words) - width, 0) + 1 if words else 0):
            found.setdefault(tuple(words[a:a + width]), set()).add(item)
    table = np.full((len(found), width), -1, np.int32)
    for k, words in enumerate(found):
        table[k, :len(words)] = words
    return Windows(vocabulary, table, (table >= 0).sum(axis=1), [sorted(i) for i in found.values()])


def occurrences(windows: Windows, numbers: np.ndarray, rows: np.ndarray, slack: int = 0) -> Iterator[tuple]:
    """Arrays (row, start word, window) of the places where a window occurs within one row;
    with ``slack``, where each of its terms is at most so many words off its place."""
    known = np.flatnonzero(numbers >= 0)
    many = np.diff(windows.first_of)[numbers[known]]
    known, many = known[many > 0], many[many > 0]
    row_of = np.searchsorted(rows, known, side="right") - 1
    padded = np.concatenate([numbers, np.full(slack + 1, -1, np.int32)])
    part = np.cumsum(many) // CANDIDATES
    for p in np.unique(part):
        at, n, row = known[part == p], many[part == p], row_of[part == p]
        begin = np.repeat(np.cumsum(n) - n, n)
        window = windows.by_anchor[np.repeat(windows.first_of[numbers[at]], n) + np.arange(n.sum()) - begin]
        row = np.repeat(row, n)
        start = np.repeat(at, n) - windows.order[window, 0]
        size = windows.size[window]
        keep = (start >= rows[row]) & (start + size <= rows[row + 1])
        row, start, window = row[keep], start[keep], window[keep]
        for k in range(1, windows.words.shape[1]):
            place = windows.order[window, k]
            want = windows.words[window, place]
            there = want < 0
            for d in range(-slack, slack + 1):
                at_word = start + place + d
                inside = (at_word >= rows[row]) & (at_word < rows[row + 1])
                there |= inside & (padded[np.clip(at_word, 0, len(padded) - 1)] == want)
            row, start, window = row[there], start[there], window[there]
        yield row, start, window


def _count(windows: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(windows.vocabulary) + 1, np.int64)
        for part in slices(batches, "text"):
            counts += np.bincount(windows.number(terms(part["text"])[0]) + 1, minlength=len(counts))
        used = np.flatnonzero(counts[1:])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[1:][used])], ["term", "n"])
    return run


def _match(windows: Windows, slack: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "row.text"):
            hashes, rows = terms(field(part, "row.text"))
            numbers = windows.number(hashes)
            marks = np.zeros(len(hashes) + 1, np.int64)
            before = part["spans"]
            if len(flat := before.flatten()):
                shift = np.repeat(rows[:-1], np.diff(before.offsets.to_numpy()))
                np.add.at(marks, flat.field("start").to_numpy() + shift, 1)
                np.add.at(marks, flat.field("end").to_numpy() + shift, -1)
            items = [set(x) for x in part["items"].to_pylist()]
            near = [set(x) for x in part["near_items"].to_pylist()]
            for row, start, window in occurrences(windows, numbers, rows):
                np.add.at(marks, start, 1)
                np.add.at(marks, start + windows.size[window], -1)
                for r, w in np.unique(np.stack([row, window]), axis=1).T.tolist():
                    items[r].update(windows.items[w])
            if slack:
                for row, _, window in occurrences(windows, numbers, rows, slack):
                    for r, w in np.unique(np.stack([row, window]), axis=1).T.tolist():
                        near[r].update(windows.items[w])
            hit = np.cumsum(marks[:-1]) > 0
            first, last, found = word_spans(hit, rows)
            shift = np.repeat(rows[:-1], np.diff(found))
            spans = pa.StructArray.from_arrays([pa.array(first - shift), pa.array(last - shift)], ["start", "end"])
            lists = [pa.array([sorted(x) for x in ids], pa.list_(pa.int64())) for ids in (items, near)]
            yield pa.RecordBatch.from_arrays(
                [part["row"], pa.array(np.diff(rows)), pa.ListArray.from_arrays(pa.array(found.astype(np.int32)), spans), *lists],
                ["row", "n_words", "spans", "items", "near_items"])
    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = 0,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where windows of ``window`` consecutive benchmark words occur in documents.

    ``docs`` has a ``text``, ``benchmark`` has ``item_id`` (a whole number) and ``text``; an
    item with fewer words is one window.  Each row of ``docs`` gives one row: ``row`` (the
    input row), ``n_words``, ``spans`` (word ranges covered by occurrences, apart from each
    other), ``items`` (ids of the items that occur) and ``near_items`` (with ``slack``, also
    those whose terms stand up to so many words off their places).

    A null or empty text has no words; items without words or id match nothing; repeated
    rows are each answered; an empty benchmark leaves all spans empty.  The documents are
    not shuffled.  The benchmark is sent to the tasks in blocks of about ``block_bytes``
    of text, one pass each, so its size is not limited."""
    ship_package(docs.sparkSession)
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    spans = "array<struct<start: long, end: long>>"
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(spans).alias("spans"), F.array().cast("array<long>").alias("items"),
                        F.array().cast("array<long>").alias("near_items"))
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        windows = read_windows([tuple(r) for r in block.collect()], window)
        counts = np.zeros(len(windows.vocabulary), np.int64)
        for term, n in (docs.select("text").mapInArrow(_count(windows), "term long, n long")
                        .groupBy("term").agg(F.sum("n")).collect()):
            counts[term] = n
        windows.set_counts(counts)
        found = found.mapInArrow(_match(windows, slack), found.schema)
    return found


def contamination(found: DataFrame) -> DataFrame:
    """Adds ``n_hit`` (words inside benchmark passages) and ``contaminated`` (some word is
    hit, and hit words are at least a twentieth of all)."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))
