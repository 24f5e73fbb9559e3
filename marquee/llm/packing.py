"""Packing by power-of-two decomposition.

A document's token ids are cut into pieces whose lengths are powers of two: as many
pieces of the greatest length as fit, then the binary digits of the rest.  Every piece
is a training sequence of its own, so no sequence crosses documents and none needs
padding; sequences of equal length form a bucket from which batches are drawn."""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrow import slices
from marquee.llm.hashing import word_hashes
from marquee.session import ship_package

END_OF_DOCUMENT = 1
CACHED_WORDS = 600_000
SPACE, LETTER, DIGIT, OTHER, WHOLE = range(5)

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of many texts, tokenizing each distinct word once per worker.

    Made for tokenizers that put a text into NFC and lower case, split it into words by a
    pattern that drops white space, and merge bytes within a word only.  Runs of letters,
    single digits and runs of other characters are then words of their own; a piece
    between white space with an apostrophe, a combining mark or the like in it is
    tokenized as it stands.  Any other tokenizer gets each text whole."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        steps = json.loads(definition)
        normal = [s["type"] for s in (steps.get("normalizer") or {}).get("normalizers", [])]
        split = (steps.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self.by_word = (normal == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in split] == ["Split", "ByteLevel"]
                        and split[0]["behavior"] == "Removed" and split[0]["invert"]
                        and not split[1]["add_prefix_space"] and not split[1]["use_regex"])
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.known: dict[int, bytes] = {}
        if self.by_word:
            self._classify({c for t in self.tokenizer.get_added_tokens_decoder().values() for c in t.content if not c.isalnum()})

    def _classify(self, special: set[str]) -> None:
        """What each character does to its word: SPACE, LETTER, DIGIT, OTHER or WHOLE."""
        self.kind = np.full(0x110000, WHOLE, np.uint8)
        self.lower = np.arange(0x110000, dtype=np.uint32)
        for c in map(chr, range(0x3000)):
            low = c.lower()
            if c.isspace():
                self.kind[ord(c)] = WHOLE if "\x1c" <= c <= "\x1f" else SPACE
            elif c in special or c in "'\u03a3" or len(low) > 1 or not unicodedata.is_normalized("NFC", c) or unicodedata.category(c)[0] == "M":
                continue
            elif c.isalpha():
                self.kind[ord(c)], self.lower[ord(c)] = LETTER, ord(low)
            else:
                self.kind[ord(c)] = DIGIT if unicodedata.category(c)[0] == "N" else OTHER

    def _ids(self, word: str, whole: bool) -> bytes:
        if whole:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        low = word.lower()
        tokens = self.tokenizer.model.tokenize(low if low.isascii() else self.as_bytes(low)[0][0])
        return array("I", [t.id for t in tokens]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if not self.by_word:
            return [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        joined = "\n".join(texts) + "\n"
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kind = self.kind[chars]
        space = kind == SPACE
        starts = np.empty(len(chars), bool)
        starts[0] = True
        np.not_equal(kind[1:], kind[:-1], out=starts[1:])
        starts |= kind == DIGIT
        symbols = self.lower[chars]
        whole = np.zeros(len(chars), bool)
        if (kind == WHOLE).any():  # no cuts inside such a piece
            edge = np.flatnonzero(np.diff(space, prepend=not space[0]))
            holds = np.logical_or.reduceat(kind == WHOLE, edge) if len(edge) else np.zeros(0, bool)
            inside = np.zeros(len(chars), np.int8)
            ends = np.append(edge[1:], len(chars))
            np.add.at(inside, edge[holds] + 1, 1)
            np.add.at(inside, ends[holds][ends[holds] < len(chars)], -1)
            starts &= np.cumsum(inside, dtype=np.int8) == 0
            whole = np.repeat(holds, ends - edge)
            symbols = np.where(whole, chars, symbols)  # special tokens know upper case
        first = np.flatnonzero(starts)
        last = np.append(first[1:], len(chars))
        words = ~space[first]
        first, last = first[words], last[words]
        if not len(first):
            return [b""] * len(texts)
        names = word_hashes(symbols, first, last)
        distinct, where, which = np.unique(names, return_index=True, return_inverse=True)
        ids = list(map(self.known.get, distinct.tolist()))
        if len(self.known) > CACHED_WORDS:
            for key in list(self.known)[CACHED_WORDS // 2:]:
                del self.known[key]
        for k, found in enumerate(ids):
            if found is None:
                a, b = int(first[where[k]]), int(last[where[k]])
                ids[k] = self.known[int(distinct[k])] = self._ids(joined[a:b], bool(whole[a]))
        ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
        cuts = np.searchsorted(first, ends)
        pieces = list(map(ids.__getitem__, which.tolist()))
        return [b"".join(pieces[a:b]) for a, b in zip([0, *cuts.tolist()], cuts.tolist())]


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that sum to ``n``, none above ``longest``, greatest first."""
    whole, rest = divmod(n, longest)
    return [longest] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _pack(definition: str, longest: int, end_id: int):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition not in _encoders:
            _encoders.clear()
            _encoders[definition] = WordEncoder(definition)
        encoder, end = _encoders[definition], np.array([end_id], "<u4").tobytes()
        for part in slices(batches, "text"):
            rows = []
            texts = [t or "" for t in part["text"].to_pylist()]
            for doc, ids in zip(part["doc_id"].to_pylist(), encoder.encode(texts)):
                ids += end
                total, at = len(ids) // 4, 0
                for length in piece_lengths(total, longest):
                    rows.append((doc, at, length, ids[4 * at:4 * (at + length)], total))
                    at += length
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def pack_documents(docs: DataFrame, tokenizer: str, longest: int = 2048,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per training sequence.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the definition (JSON text) of a
    tokenizer that drops white space; ``longest`` is a power of two.  Columns: ``doc_id``,
    ``start`` (the document's ids before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit numbers), ``doc_tokens`` (with the closing ``end_id``), ``sequence_id``
    and ``offset`` (always 0).

    A null or empty text gives one sequence, the closing id.  Repeated rows are packed
    each; a null ``doc_id`` stays null; other columns are ignored; an empty table gives
    no rows.  Nothing is shuffled: each task packs the rows that it reads."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    ship_package(docs.sparkSession)
    pieces = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")).mapInArrow(
        _pack(definition=tokenizer, longest=longest, end_id=end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new folder with one subfolder per length, from which a
    trainer draws batches of equal length."""
    sequences.write.partitionBy("length").parquet(path)
