"""Removing repeated passages with suffix arrays.

A byte goes when it lies in a passage of ``LENGTH`` bytes that also starts
earlier: in a text with a smaller id, or further up in the same text.

Every passage is filed under the smallest hash of the shorter pieces in it,
so equal passages meet under the same key.  Neighbouring passages mostly have
the same key and travel together as one region.  Only regions whose key occurs
again are shuffled.  Each task leaves out the regions in which no whole passage
has a hash that occurs again, sorts the suffixes of the others and finds the
equal passages from the common prefixes of neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.shingles import mixed
from shoppulse.llm.suffix_array import common_prefixes, suffix_array
from shoppulse.llm.tables import join_side, materialise, read_table, row_key, stored_result
from shoppulse.llm.textbytes import sliced, text_bytes

#: Bytes of a passage.
LENGTH = 100
#: Bytes hashed together for the keys, a power of two.
PIECE = 32
BATCH_BYTES = 4 << 20
#: Region bytes sorted in one suffix array.  A key's regions stay together,
#: however many there are.
SHARD_BYTES = 2 << 20
#: Repeated keys, at most, that are sent to every executor (8 bytes each);
#: beyond this they are joined.
BROADCAST_KEYS = 4_000_000


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position."""
    hashes, width = mixed(data.astype(np.uint64), 1), 1
    while width < length:
        step = min(width, length - width)
        hashes = mixed(hashes[:-step] * np.uint64(3) + hashes[step:], width)
        width += step
    return hashes


def _with_repeats(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which of the regions, one after another in ``data``, have a passage
    whose hash occurs again in any of them."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] = 1
    inside[ends - LENGTH + 1] = -1
    passages = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    hashes = _hashes(data, LENGTH)[passages]
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = passages[np.concatenate([order[1:][same], order[:-1][same]])]
    found = np.zeros(len(lengths), bool)
    found[np.searchsorted(ends, again, "right")] = True
    return found


def _regions(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Key, text number, start and length of all regions, both positions in
    ``data``; and the keys of all pieces that are the smallest of a passage."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none.astype(np.uint64), none, none, none, none.astype(np.uint64)
    hashes = _hashes(data, PIECE)
    pieces = LENGTH - PIECE + 1
    least = _over(np.minimum, hashes, pieces)
    # A passage must not go beyond its text.
    inside = np.zeros(len(data) + 1, np.int64)
    long = np.diff(starts) >= LENGTH
    np.add.at(inside, starts[:-1][long], 1)
    np.add.at(inside, starts[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:len(least)]) > 0
    change = np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(change)
    length = np.diff(np.append(first, len(least))) + LENGTH - 1
    first, length = first[inside[first]], length[inside[first]]
    edge = np.zeros(pieces - 1, np.uint64)
    highest = _over(np.maximum, np.concatenate([edge, np.where(inside, least, 0), edge]), pieces)
    return (least[first], np.searchsorted(starts, first, "right") - 1, first, length,
            hashes[highest == hashes])


def _over(function, values: np.ndarray, width: int) -> np.ndarray:
    """``function`` (minimum or maximum) over each ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = function(values[:-step], values[step:])
        span += step
    return values


def _repeated_keys(texts: DataFrame) -> DataFrame:
    def count(batches):
        for batch in sliced(batches, "text", BATCH_BYTES):
            keys, counts = np.unique(_regions(*text_bytes(batch.column("text")))[-1], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], ["key", "count"])

    return (texts.select("text").mapInArrow(count, "key long, count long")
            .groupBy("key").agg(F.sum("count").alias("count")).where("count > 1").select("key"))


def _ragged(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> pa.Array:
    """Pieces of ``data`` as a binary column."""
    ends = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(ends[-1]) + np.repeat(first - ends[:-1], length)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[at])]
    ).cast(pa.binary())


_SPAN = "row_key long, start int, end int"
_REGION = f"key long, id long, {_SPAN}, region binary"


def _firsts(id_: np.ndarray, row: np.ndarray, start: np.ndarray, region: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The order of the regions, earliest first, and whether an equal one
    precedes each.  The same region of a repeated row is left out."""
    order = np.lexsort((start, row, id_))
    row, start = row[order], start[order]
    _, first, at = np.unique(region.dictionary_encode().indices.to_numpy()[order],
                             return_index=True, return_inverse=True)
    first = first[at]
    again = first != np.arange(len(order))
    use = ~again | (row != row[first]) | (start != start[first])
    return order[use], again[use]


def _repeated_regions(texts: DataFrame) -> DataFrame:
    """Regions whose key occurs again.  Those without ``region`` repeat an
    earlier one of the same batch and are settled."""
    repeated = materialise(_repeated_keys(texts), "passages-keys")
    few = repeated.count() <= BROADCAST_KEYS
    known = texts.sparkSession.sparkContext.broadcast(
        np.sort(repeated.toArrow()["key"].to_numpy()) if few else None)

    def collect(batches):
        for batch in sliced(batches, "text", BATCH_BYTES):
            data, starts = text_bytes(batch.column("text"))
            keys, text, first, length, _ = _regions(data, starts)
            keys = keys.view(np.int64)
            if few and len(known.value):
                at = np.minimum(np.searchsorted(known.value, keys), len(known.value) - 1)
                use = known.value[at] == keys
                keys, text, first, length = keys[use], text[use], first[use], length[use]
            id_ = batch.column("id").to_numpy()[text]
            row = batch.column("row_key").to_numpy()[text]
            start, region = first - starts[text], _ragged(data, first, length)
            order, again = _firsts(id_, row, start, region)
            columns = (keys, id_, row, start.astype(np.int32), (start + length).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c[order]) for c in columns], region.take(pa.array(order, mask=again))],
                ["key", "id", "row_key", "start", "end", "region"])

    regions = texts.select("id", "row_key", "text").mapInArrow(collect, _REGION)
    return regions if few else regions.join(repeated, "key", "left_semi")


def _passages_again(regions: pa.Table) -> pa.RecordBatch:
    """Spans of ``regions`` that are covered by passages which start earlier."""
    id_, row, start, end = (regions[c].to_numpy() for c in ("id", "row_key", "start", "end"))
    region = regions["region"].combine_chunks()
    order, again = _firsts(id_, row, start, region)
    spans = [(row[order[again]], start[order[again]], end[order[again]])]
    order = order[~again]
    if len(order):
        kept = region.take(pa.array(order))
        bytes_, ends = np.frombuffer(kept.buffers()[2], np.uint8), np.frombuffer(kept.buffers()[1], np.int32)
        repeats = _with_repeats(bytes_[ends[0]:ends[len(order)]], np.diff(ends[:len(order) + 1]).astype(np.int64))
        order, kept = order[repeats], kept.filter(pa.array(repeats))
    if len(order):
        data, ends = np.frombuffer(kept.buffers()[2], np.uint8), np.frombuffer(kept.buffers()[1], np.int32)
        lengths = np.diff(ends[:len(order) + 1]).astype(np.int64)
        # Regions end with a 1, the whole text with a 0; bytes start from 2.
        text = np.ones(lengths.sum() + len(order) + 1, np.int16)
        text[-1] = 0
        number = np.repeat(np.arange(len(order)), lengths)
        place = np.arange(len(number)) + number
        text[place] = data[ends[0]:ends[len(order)]].astype(np.int16) + 2
        suffixes = suffix_array(text)
        same = common_prefixes(text, suffixes, 1)[suffixes] >= LENGTH
        # Equal passages are neighbours; texts are in order, so the earliest
        # passage is the one with the smallest position.
        groups = np.flatnonzero(~same)
        earliest = np.repeat(np.minimum.reduceat(suffixes, groups), np.diff(np.append(groups, len(suffixes))))
        later = np.sort(suffixes[suffixes != earliest])
        first = later[np.append(True, np.diff(later) > 1)] if len(later) else later
        last = later[np.append(np.diff(later) > 1, True)] if len(later) else later
        region_starts = np.cumsum(lengths + 1) - lengths - 1
        owner = np.searchsorted(region_starts, first, "right") - 1
        offset = start[order[owner]] - region_starts[owner]
        spans.append((row[order[owner]], first + offset, last + offset + LENGTH))
    row, start, end = map(np.concatenate, zip(*spans))
    return pa.RecordBatch.from_arrays(
        [pa.array(row), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["row_key", "start", "end"])


def _shards(batches):
    """Suffix-sort the regions of a partition, sorted by key, piece by piece."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= SHARD_BYTES:
            table = pa.Table.from_batches(waiting)
            keys = table["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if cut:
                yield _passages_again(table.slice(0, cut))
                waiting, size = table.slice(cut).to_batches(), table.slice(cut).nbytes
    if waiting:
        yield _passages_again(pa.Table.from_batches(waiting))


def _merged(batches):
    """Unite the spans of each row; a partition comes sorted by row and start."""
    left = None
    for batch in batches:
        row, start, end = (c.to_numpy() for c in batch.columns)
        if left is not None:
            row, start, end = (np.append(x, y) for x, y in zip(left, (row, start, end)))
        if not len(row):
            continue
        number = np.cumsum(np.append(False, row[1:] != row[:-1])).astype(np.int64) << 32
        reach = np.maximum.accumulate(number + end)
        begins = np.append(True, (number + start)[1:] > reach[:-1])
        first = np.flatnonzero(begins)
        ends = (reach - number)[np.append(first[1:], len(row)) - 1]
        row, start, end = row[first], start[first], ends.astype(np.int32)
        left = row[-1:], start[-1:], end[-1:]
        yield pa.RecordBatch.from_arrays(
            [pa.array(row[:-1]), pa.array(start[:-1]), pa.array(end[:-1])], ["row_key", "start", "end"])
    if left is not None:
        yield pa.RecordBatch.from_arrays([*map(pa.array, left)], ["row_key", "start", "end"])


@stored_result
def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges of passages that also start earlier.

    Returns ``row_key`` and ``spans``, its ranges (``start``, ``end``
    exclusive) in order, for the texts that have any.  Ids are whole numbers;
    null ids come last.  Different texts with one id are ordered by a hash;
    rows repeated with the same id and text count once.
    """
    texts = docs.select(
        row_key(id_col, text_col).alias("row_key"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"), F.col(text_col).alias("text"))
    regions = materialise(_repeated_regions(texts), "passages-regions")
    sorted_ = regions.where("region is not null").repartition("key").sortWithinPartitions("key")
    again = sorted_.mapInArrow(_shards, _SPAN).union(
        regions.where("region is null").select("row_key", "start", "end"))
    merged = again.repartition("row_key").sortWithinPartitions("row_key", "start").mapInArrow(_merged, _SPAN)
    return merged.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its ``id``, the ``kept`` bytes and the ``spans`` removed
    (null if there are none).  A null text is empty."""
    spans = repeated_spans(docs, id_col, text_col)
    texts = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    joined = texts.join(join_side(spans), "row_key", "left").select("id", "text", "spans")

    def cut(batches):
        for batch in batches:
            bodies = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                body, at, parts = text.encode(), 0, []
                for span in ranges or ():
                    parts.append(body[at:span["start"]])
                    at = span["end"]
                bodies.append(b"".join([*parts, body[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(bodies, pa.binary()), batch.column("spans")], ["id", "kept", "spans"])

    id_type = texts.schema["id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"id {id_type}, kept binary, spans array<struct<start:int,end:int>>")


def document_remainders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are removed.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``, the digest of the remaining bytes.
    """
    removed = F.aggregate(F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")),
                          F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
