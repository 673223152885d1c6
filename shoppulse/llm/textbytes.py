"""Numpy helpers over the UTF-8 bytes of a column of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: True for the bytes that separate words: space and 0x09 to 0x0D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each starts (with a final end).

    Null texts are empty.
    """
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    _, starts, data = filled.buffers()
    at = np.frombuffer(starts, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def strings(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Adjoining pieces of ``data`` as a string column, without copying."""
    return pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(np.ascontiguousarray(starts, np.int64)), pa.py_buffer(data))


def row_sums(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Sums of ``values`` by the row number of each."""
    return np.bincount(rows, weights=values, minlength=n_rows)


def sliced(batches, byte_column: str, most_bytes: int):
    """Record batches cut so that each holds about ``most_bytes`` of text.

    A single longer text makes a batch of its own.  Memory that the last record
    batch took goes back to the machine, which the task shares with others.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(byte_column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def words(data: np.ndarray, starts: np.ndarray, separates: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the row number of each.

    ``separates`` tells for each byte value whether it stands between words;
    only ASCII bytes may.
    """
    inside = ~separates[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    begins[edges] = inside[edges]
    first = np.flatnonzero(begins)
    lengths = np.add.reduceat(inside, first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)
    found = strings(data[inside], np.concatenate([[0], np.cumsum(lengths)]))
    return found, np.searchsorted(starts, first, "right") - 1
