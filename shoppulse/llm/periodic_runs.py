"""Periodic runs: stretches of a text that repeat the same few words.

A dictionary of basic factors names every stretch of 1, 2, 4, ... words, such
that equal stretches have equal names.  Where the next occurrence of a factor
begins no further away than the factor is long, that distance is a period;
neighbouring positions with the same distance are one run.  Only factors that
occur again are carried on to the next length, so ordinary text soon drops out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.textbytes import IS_SPACE, sliced, strings, text_bytes, words

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
BATCH_BYTES = 4 << 20


def _named(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the distinct keys, and which keys occur more than once."""
    _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return names, counts[names] > 1


def find_runs(symbols: np.ndarray, least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in a row of numbers.

    A run is as long as its period lasts, at least ``least_words`` long and
    ``least_periods`` (4 or more) times its period.  The runs are sorted by
    start, then period.

    A run of four periods holds a factor whose length L is a power of two
    with L/2 < period <= L, followed by its next occurrence.  That one lies
    exactly a period away: were it nearer, the run would have a smaller
    period.  So each run turns up at one factor length only.
    """
    if least_periods < 4:
        raise ValueError("runs of fewer than four periods need longer factors")
    n = len(symbols)
    found = [np.zeros((3, 0), np.int64)]
    places = np.arange(n)
    names, again = _named(symbols)
    places, names = places[again], names[again]
    length = 1
    while len(places):
        order = np.argsort(names, kind="stable")
        follows = names[order[1:]] == names[order[:-1]]
        distance = np.zeros(len(places), np.int64)
        distance[order[:-1][follows]] = (places[order[1:]] - places[order[:-1]])[follows]
        near = (distance > length // 2) & (distance <= length)
        at, period = places[near], distance[near]
        if len(at):
            # The runs at this length are the progressions of neighbours.
            breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(period) != 0)) + 1
            first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(at)]]) - 1
            size = at[last] - at[first] + length + period[first]
            long = size >= np.maximum(least_words, least_periods * period[first])
            found.append(np.stack([at[first], size, period[first]])[:, long])
        if least_periods * length >= n:
            break
        # Two adjoining factors that both occur again make one of twice the length.
        named = np.full(n + length, -1, np.int64)
        named[places] = names
        other = named[places + length]
        both = other >= 0
        places, keys = places[both], names[both] * (n + 1) + other[both]
        names, again = _named(keys)
        places, names = places[again], names[again]
        length *= 2
    runs = np.concatenate(found, axis=1)
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


def _collapsed(n_words: int, start: np.ndarray, size: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which words stay when every run is cut to its first period."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + size, -1)
    return np.cumsum(edges[:-1]) == 0


def _joined(found: pa.Array, owner: np.ndarray, n_texts: int) -> pa.Array:
    """The words of each text joined by single spaces."""
    data, starts = text_bytes(found)
    last = np.append(owner[1:] != owner[:-1], True) if len(owner) else np.zeros(0, bool)
    sizes = np.diff(starts) + ~last
    ends = np.cumsum(sizes)
    spaced = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint8)
    filled = np.ones(len(spaced), bool)
    filled[(ends - 1)[~last]] = False
    spaced[filled] = data
    per_text = np.bincount(owner, weights=sizes, minlength=n_texts).astype(np.int64)
    return strings(spaced, np.concatenate([[0], np.cumsum(per_text)]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text, and the text without the repetition.

    Returns one row per input row, repeated ones too: ``id``, ``n_words``,
    ``runs`` (an array of ``start``, ``length`` and ``period`` in words,
    sorted by start, then period) and ``collapsed``: the words left when every
    run is cut to its first period, joined by single spaces.  Null and empty
    texts have no words, no runs and an empty ``collapsed``.  A very long text
    is handled whole, in memory of about thirty times its size.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches):
        for batch in sliced(batches, "text", BATCH_BYTES):
            data, starts = text_bytes(batch.column("text"))
            found, owner = words(data, starts, IS_SPACE)
            # A number of its own after each text keeps runs inside it.
            coded = found.dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            symbols = np.empty(len(codes) + batch.num_rows, np.int64)
            symbols[np.arange(len(codes)) + owner] = codes
            counts = np.bincount(owner, minlength=batch.num_rows)
            first = np.concatenate([[0], np.cumsum(counts)])
            symbols[first[1:] + np.arange(batch.num_rows)] = len(coded.dictionary) + np.arange(batch.num_rows)
            start, size, period = find_runs(symbols)
            text = np.searchsorted(first[1:] + np.arange(batch.num_rows), start)
            start = start - text
            kept = _collapsed(len(codes), start, size, period)
            lists = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays(
                [pa.array(c) for c in (start - first[text], size, period)], fields=list(run_type))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(lists, runs),
                 _joined(found.filter(pa.array(kept)), owner[kept], batch.num_rows).cast(pa.string())],
                ["id", "n_words", "runs", "collapsed"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        search, f"id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                "collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one and two digests.

    Columns: ``doc_id``, ``n_runs``; ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of ``length / period``) of the longest run
    (then the first, then the one with the smallest period), null without
    runs; ``runs_sha256`` over a line ``start,length,period`` for each run;
    ``collapsed_sha256`` over the collapsed text.
    """
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    longest = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("order"), run["start"].alias("start"), run["period"].alias("period"))))
    found = periodic_runs(docs).withColumn("longest", longest)
    length = -F.col("longest.order")
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "longest.start",
        length.alias("length"), "longest.period",
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
