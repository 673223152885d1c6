"""Hashed word shingles of a column of texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from shoppulse.llm.textbytes import IS_SPACE, LOWER, text_bytes, words

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A pseudo-random, invertible mapping of 64-bit values for each ``salt``."""
    values = (values ^ np.uint64(salt * 0x632BE59BD9B4E019 % 2**64)) * _FACTOR
    values ^= values >> np.uint64(32)
    values *= _FACTOR
    return values ^ (values >> np.uint64(29))


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all runs of ``size`` words, text by text, and where
    each text's hashes start (with a final end).

    A-Z count as lower case.  A text with fewer words, but not none, has its
    whole sequence as its only shingle.
    """
    data, starts = text_bytes(column)
    found, rows = words(LOWER[data], starts, IS_SPACE)
    if not len(found):
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    coded = found.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    word = pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy()]
    per_row = np.bincount(rows, minlength=len(column))
    first = np.concatenate([[0], np.cumsum(per_row)])

    def joined(at: np.ndarray, length: int) -> np.ndarray:
        value = np.full(len(at), length, np.uint64)
        for k in range(length):
            value = mixed(value + word[at + k], k)
        return value

    ends = np.concatenate([[0], np.cumsum(np.where(per_row < size, per_row > 0, per_row - size + 1))])
    hashes = np.empty(ends[-1], np.uint64)
    long = np.repeat(per_row >= size, np.diff(ends))
    at = np.arange(len(word))
    hashes[long] = joined(at[at + size <= first[rows + 1]], size)
    for length in range(1, size):
        short = np.flatnonzero(per_row == length)
        hashes[ends[short]] = joined(first[short], length)
    return hashes, ends
