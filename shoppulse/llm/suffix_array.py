"""Suffix arrays by induced sorting, on numpy arrays.

Suffixes are classified as smaller or larger than the next one.  The leftmost
smaller ones of each run are sorted first; all others follow from them in
two linear passes.  A pass goes from one first character to the next and
handles all suffixes of a character at once.
"""

from __future__ import annotations

import numpy as np


def _induce(text: np.ndarray, smaller: np.ndarray, sorted_leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    size = int(text.max()) + 1
    leftmost = _by_character(text, sorted_leftmost, size)
    larger: list[np.ndarray] = []
    waiting: list[list[np.ndarray]] = [[] for _ in range(size)]

    def before(suffixes, kind):
        found = suffixes[suffixes > 0] - 1
        return found[smaller[found] == kind]

    def hand_out(suffixes):
        if len(suffixes):
            for character, part in _by_character(text, suffixes, size).items():
                waiting[character].append(part)

    def bucket(character, kind):
        """The suffixes of a character that earlier ones and each other lead to."""
        parts, wave = [], _joined(waiting[character])
        while len(wave):
            parts.append(wave)
            found = before(wave, kind)
            same = text[found] == character
            hand_out(found[~same])
            wave = found[same]
        return _joined(parts)

    for character in range(size):
        larger.append(bucket(character, False))
        hand_out(before(leftmost.get(character, larger[-1][:0]), False))
    waiting = [[] for _ in range(size)]
    waiting[0].append(np.array([len(text) - 1]))
    order = []
    for character in range(size - 1, -1, -1):  # from the largest suffix down
        order.append(bucket(character, True))
        order.append(larger[character][::-1])
        hand_out(before(order[-1], True))
    return _joined(order)[::-1]


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _by_character(text: np.ndarray, suffixes: np.ndarray, size: int) -> dict[int, np.ndarray]:
    first = text[suffixes]
    ordered = suffixes[np.argsort(first, kind="stable")]
    ends = np.cumsum(np.bincount(first, minlength=size))
    return {int(c): ordered[(ends[c - 1] if c else 0):ends[c]] for c in np.unique(first)}


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order.  ``text`` holds small numbers and ends
    with a 0, which occurs nowhere else."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    change = np.flatnonzero(text[1:] != text[:-1])
    nearest = change[np.searchsorted(change, np.arange(n - 1))]
    smaller = np.append(text[nearest + 1] > text[nearest], True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    first = _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    ordered = first[is_leftmost[first]]
    # Equal pieces, from one leftmost suffix to the next, get equal names.
    length = np.zeros(n, np.int64)
    length[leftmost] = np.append(np.diff(leftmost) + 1, 1)
    a, b = ordered[:-1], ordered[1:]
    differs = length[a] != length[b]
    open_, k = np.flatnonzero(~differs), 0
    while len(open_):
        unequal = text[a[open_] + k] != text[b[open_] + k]
        differs[open_[unequal]] = True
        k += 1
        open_ = open_[~unequal & (length[a[open_]] > k)]
    names = np.zeros(n, np.int64)
    names[ordered] = np.concatenate([[0], np.cumsum(differs)])
    return _induce(text, smaller, leftmost[_sorted_suffixes(names[leftmost])])


def _sorted_suffixes(rank: np.ndarray) -> np.ndarray:
    """Suffixes of the shorter text of names in order, by doubling the length
    that the ranks cover."""
    step = 1
    while rank.max() + 1 < len(rank):
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        step *= 2
    return np.argsort(rank)


def common_prefixes(text: np.ndarray, order: np.ndarray, stop: int) -> np.ndarray:
    """For each suffix, how many characters it shares with the one before it in
    ``order``, up to a character of at most ``stop``.

    The values follow text order: each is at least the one before it less 1,
    and only where it may be more are characters compared.
    """
    n = len(text)
    previous = np.empty(n, np.int64)
    previous[order[1:]], previous[order[0]] = order[:-1], n - 1
    at = np.arange(n)
    left, right = text[at - 1], text[previous - 1]
    open_ = np.flatnonzero((left != right) | (left <= stop) | (at == 0) | (previous == 0))
    reach = np.zeros(n, np.int64)
    while len(open_):
        x, y = open_ + reach[open_], previous[open_] + reach[open_]
        same = (text[np.minimum(x, n - 1)] == text[np.minimum(y, n - 1)]) & (text[np.minimum(x, n - 1)] > stop)
        open_ = open_[same]
        reach[open_] += 1
    return np.maximum(np.maximum.accumulate(np.where(reach > 0, reach + at, 0)) - at, 0)
