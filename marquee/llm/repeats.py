"""Removal of long repeated passages with suffix arrays.

Two equal strings of ``length`` bytes hold the same rarest-looking stretch: the least hash
of their shorter substrings.  That hash names the bucket of a string, so equal strings meet
in one bucket wherever they stand, and neighbouring strings of a text mostly share a bucket
and travel as one piece.  Equal pieces are counted without their text.  A bucket with too
much different text, as around a common notice, is split by the least hash of longer
substrings, at last by that of the whole string.  Where the pieces of a bucket still differ, their suffixes are sorted.  In suffix order, a run of suffixes that
agree in ``length`` bytes holds all places of one string; the one with no smaller position
in the run, before or behind it, is the first, and all others have an earlier match.  How
long a match is beyond ``length`` does not matter, so no lengths are computed."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrow import field, slices, utf8
from marquee.llm.hashing import prefix_sums, spans
from marquee.session import materialize, run_folder, ship_package

LENGTH = 400
SORTED_BYTES = 1 << 20
# By how much the substrings that name buckets are shorter than a string, as a share of it; the
# next where a bucket is too large.  Small steps keep pieces long: at 0 each string is one.
GAPS = (0.6, 0.2, 0.065, 0.02, 0.005, 0)

PIECE = "bucket long, piece long, doc_id long, doc_key long, start long, strings long, own_repeat boolean"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = -(-len(values) // width)
    table = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    table[:len(values)] = values
    table = table.reshape(blocks, width)
    down = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:n], np.minimum.accumulate(table, axis=1).ravel()[width - 1:width - 1 + n])


def pieces(data: np.ndarray, offsets: np.ndarray, length: int, gap: float = GAPS[0]) -> tuple[np.ndarray, ...]:
    """The pieces of texts that lie on end: row, start in the row, strings in the piece,
    bucket, a hash of the piece's bytes, and whether it may repeat a string of its own.
    It may if its least hash comes twice, that is, if a string behind the one that begins
    with this hash still belongs to the piece.  The hashed substrings are shorter
    than a string by its share ``gap``; where it is 0, every string is a piece of its own."""
    n = len(data) - length + 1
    if n <= 0:
        return (*(np.zeros(0, np.int64),) * 5, np.zeros(0, bool))
    core = length - int(length * gap)
    sums = prefix_sums(data)
    at = np.arange(len(data) - core + 1)
    hashes = spans(sums, at, at + core)
    least = _sliding_minimum(hashes, length - core + 1)
    row = np.searchsorted(offsets, np.arange(n), side="right") - 1
    inside = np.arange(n) + length <= offsets[row + 1]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1] | (core == length)
    first = np.flatnonzero(new & inside)
    count = np.diff(np.append(np.searchsorted(np.flatnonzero(inside), first), inside.sum()))
    begins = np.concatenate([[0], np.cumsum(hashes[:n] == least)])
    return (row[first], first - offsets[row[first]], count, least[first].view(np.int64),
            spans(sums, first, first + count + length - 1).view(np.int64), begins[first + count - 1] > begins[first])


def _named(part: pa.RecordBatch, row, start, count, bucket, piece, own) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket), pa.array(piece), part["doc_id"].take(pa.array(row)), part["doc_key"].take(pa.array(row)), pa.array(start), pa.array(count), pa.array(own)],
        ["bucket", "piece", "doc_id", "doc_key", "start", "strings", "own_repeat"])


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield _named(part, *pieces(*utf8(part["text"]), length))
    return run


def _cut_again(length: int, gap: float):
    """Cuts the pieces at ``places`` of each text into smaller ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = utf8(part["text"])
            places = [(k, o, p["start"], p["strings"] + length - 1) for k, (o, ps) in enumerate(zip(offsets.tolist(), part["places"].to_pylist())) for p in ps]
            of, start = np.array([p[0] for p in places]), np.array([p[2] for p in places])
            ends = np.cumsum([0, *(p[3] for p in places)])
            row, first, *more = pieces(np.concatenate([data[o + a:o + a + n] for _, o, a, n in places]), ends, length, gap)
            yield _named(part, of[row], start[row] + first, *more)
    return run


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of every suffix by its first ``length`` bytes (by doubling); suffixes that
    agree in them share a rank."""
    rank, known = data.astype(np.int64) + 1, 1
    while known < length:
        step = min(known, length - known)
        behind = np.zeros(len(rank), np.int64)
        behind[:len(rank) - step] = rank[step:]
        rank = np.unique(rank << np.int64(32) | behind, return_inverse=True)[1].astype(np.int64) + 1
        known += step
    return rank


def repeated_strings(texts: list[bytes], length: int, first_stays: bool) -> list[np.ndarray]:
    """For each text, whether each of its strings of ``length`` bytes stands anywhere else
    (with ``first_stays``: anywhere before, in the order given)."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate([np.arange(e - len(t), e - length + 1) for t, e in zip(texts, ends)])
    rank = suffix_ranks(data, length)[starts]
    order = np.argsort(rank, kind="stable")  # suffix order, by position within a run
    run = np.flatnonzero(np.diff(rank[order], prepend=-1))
    sizes = np.diff(np.append(run, len(order)))
    repeated = np.empty(len(order), bool)
    repeated[order] = np.repeat(sizes > 1, sizes)
    if first_stays:
        repeated[order[run]] = False
    return np.split(repeated, np.cumsum([len(t) - length + 1 for t in texts])[:-1])


def _ranges(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]))).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]


def _texts(length: int):
    """The bytes of the wanted pieces of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = utf8(part["text"])
            rows = [(w["bucket"], w["piece"], w["doc_id"], w["doc_key"], w["start"], data[o + w["start"]:o + w["start"] + w["strings"] + length - 1].tobytes())
                    for o, wanted in zip(offsets.tolist(), part["wanted"].to_pylist()) for w in wanted]
            names = ("bucket", "piece", "doc_id", "doc_key", "start", "bytes")
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)
    return run


def _compare(length: int, first_stays: bool):
    def rows(batches):
        for batch in slices(batches, "bytes"):
            yield from zip(batch["bucket"].to_pylist(), batch["piece"].to_pylist(), batch["bytes"].to_pylist())

    def answer(held):
        flags = repeated_strings([b for _, _, b in held], length, first_stays)
        return pa.RecordBatch.from_arrays(
            [pa.array([b for b, _, _ in held], pa.int64()), pa.array([p for _, p, _ in held], pa.int64()),
             pa.array([_ranges(f) for f in flags], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["bucket", "piece", "found"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, members in groupby(rows(batches), key=lambda r: r[0]):
            members = list(members)
            held += members
            size += sum(len(b) for _, _, b in members)
            if size > SORTED_BYTES:
                yield answer(held)
                held, size = [], 0
        if held:
            yield answer(held)
    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "row.text"):
            data, offsets = utf8(field(part, "row.text"))
            removed, kept = [], []
            for o, e, found in zip(offsets.tolist(), offsets[1:].tolist(), part["found"].to_pylist()):
                text, cover = data[o:e], np.zeros(e - o + 1, np.int32)
                for r in found or ():
                    cover[r["start"]] += 1
                    cover[r["end"] + length - 1] -= 1
                covered = np.cumsum(cover[:-1]) > 0
                removed.append(_ranges(covered))
                kept.append(text[~covered].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part["row"], pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["row", "removed", "kept"])
    return run


def count_pieces(cut: DataFrame, length: int) -> DataFrame:
    """The distinct pieces that hold or could hold repeats, with their ``copies``, their first
    place, and the ``kinds`` of pieces in their bucket and the ``size`` of these in bytes."""
    place = F.struct("doc_id", "doc_key", "start", "strings")
    distinct = cut.groupBy("bucket", "piece").agg(F.count("*").alias("copies"), F.min(place).alias("first"), F.max("own_repeat").alias("own_repeat"))
    buckets = distinct.groupBy("bucket").agg(F.count("*").alias("kinds"), F.sum(F.col("first.strings") + (length - 1)).alias("size"))
    return distinct.join(buckets, "bucket").where("kinds > 1 OR copies > 1 OR own_repeat")


def cut_and_count(texts: DataFrame, length: int, folder: str, sorted_bytes: int = SORTED_BYTES) -> tuple[DataFrame, DataFrame]:
    """All pieces of ``texts`` and their counts (see ``count_pieces``), in buckets of which
    none has over ``sorted_bytes`` bytes to sort.  Equal strings share every name, so they
    move to the same smaller bucket."""
    cut = materialize(texts.where(F.octet_length("text") >= length).select("doc_id", "doc_key", "text").mapInArrow(_cut(length), PIECE), folder)
    every, counted = cut, materialize(count_pieces(cut, length), folder)
    done, large = counted, (F.col("size") > sorted_bytes) & ((F.col("kinds") > 1) | F.col("own_repeat"))
    for gap in GAPS[1:]:
        hot = counted.where(large).select("bucket").distinct()
        if hot.isEmpty():
            break
        places = cut.join(hot, "bucket").groupBy("doc_key").agg(F.collect_set(F.struct("start", "strings")).alias("places"))
        cut = materialize(texts.join(places, "doc_key").select("doc_id", "doc_key", "text", "places").mapInArrow(_cut_again(length, gap), PIECE), folder)
        counted = materialize(count_pieces(cut, length), folder)
        every, done = every.union(cut), done.where(~large).union(counted)
    return every, done


def remove_repeats(docs: DataFrame, length: int = LENGTH, first_stays: bool = True, sorted_bytes: int = SORTED_BYTES) -> DataFrame:
    """Texts without the bytes of strings of ``length`` bytes that stand elsewhere too, in
    the same or another document; with ``first_stays``, the first place (by ``doc_id``, then
    position) keeps them.

    ``docs`` has ``doc_id`` (a whole number) and ``text``.  Columns: ``row`` (the input row),
    ``removed`` (byte ranges, apart from each other) and ``kept`` (the other bytes; a cut may
    fall within a character).  Strings are judged on the input, so all of a passage goes,
    however its copies overlap.  A null or short text keeps all its bytes.  Rows that
    repeat with id and text are copies of each other; with ``first_stays`` they share one
    fate.

    Bucket names and counts are shuffled for all texts; the texts of pieces only where
    pieces of one bucket differ, each distinct piece once.  No task sorts a bucket of over
    ``sorted_bytes`` bytes."""
    ship_package(docs.sparkSession)
    folder = run_folder(docs.sparkSession, "repeats")
    named = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).withColumn("doc_key", F.xxhash64("row.doc_id", "row.text"))
    texts = named.select("doc_key", F.col("row.doc_id").cast("long").alias("doc_id"), F.col("row.text").alias("text"))
    cut, counted = cut_and_count(texts, length, folder, sorted_bytes)
    wanted = counted.where("kinds > 1 OR own_repeat").select("first.doc_key", F.struct("bucket", "piece", "first.doc_id", "first.doc_key", "first.start", "first.strings").alias("w")).groupBy(
        "doc_key").agg(F.collect_list("w").alias("wanted"))
    bodies = texts.join(wanted, "doc_key").select("text", "wanted").mapInArrow(
        _texts(length), "bucket long, piece long, doc_id long, doc_key long, start long, bytes binary").dropDuplicates(["bucket", "piece"])
    ranges = "array<struct<start: long, end: long>>"
    compared = bodies.repartition("bucket").sortWithinPartitions("bucket", "doc_id", "doc_key", "start").select("bucket", "piece", "bytes").mapInArrow(
        _compare(length, first_stays), f"bucket long, piece long, found {ranges}")

    every = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("strings").alias("end")))
    fate = counted.join(compared, ["bucket", "piece"], "left").select("bucket", "piece", "copies", "first", F.coalesce("found", F.array().cast(ranges)).alias("found"))
    again = F.col("copies") > 1
    if first_stays:
        again = again & (F.struct("doc_id", "doc_key", "start") != F.struct("first.doc_id", "first.doc_key", "first.start"))
    found = F.transform(F.when(again, every).otherwise(F.col("found")), lambda r: F.struct(
        (r["start"] + F.col("start")).alias("start"), (r["end"] + F.col("start")).alias("end")))
    hits = cut.join(fate, ["bucket", "piece"]).select("doc_key", found.alias("found")).where(F.size("found") > 0)
    by_doc = hits.groupBy("doc_key").agg(F.flatten(F.collect_list("found")).alias("found"))
    frame = named.join(by_doc, "doc_key", "left").select("row", "found")
    schema = frame.select("row").withColumns({"removed": F.array().cast(ranges), "kept": F.lit(b"")}).schema
    return frame.mapInArrow(_remove(length), schema)
