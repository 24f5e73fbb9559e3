"""Arrow and byte-array helpers for the operators that read whole texts in tasks.

Texts are handled as UTF-8 bytes in NumPy arrays, a few megabytes at a time, so the
memory of a task does not depend on how many rows its batches hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def field(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A column, or a field of a struct column as ``column.field``."""
    column, _, inner = name.partition(".")
    return pc.struct_field(batch[column], inner) if inner else batch[column]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the text ``column`` of each part holds about
    ``limit`` bytes; a longer text makes a part of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(field(batch, column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column on end, and the offsets of its rows (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def word_spans(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of word bytes, and the offsets of each row's words.
    A run never crosses rows."""
    before, after = np.zeros(len(is_word), bool), np.zeros(len(is_word), bool)
    before[1:], after[:-1] = is_word[:-1], is_word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(is_word))]
    before[inner], after[inner - 1] = False, False
    first = np.flatnonzero(is_word & ~before)
    return first, np.flatnonzero(is_word & ~after) + 1, np.searchsorted(first, offsets)


def ragged(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A list column from its rows' values on end and their lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
