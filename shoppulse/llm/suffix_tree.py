"""Scoring texts with a probabilistic suffix tree over words.

The tree predicts each word from the one or two words before it, as far as
those are worth it.  Every sequence of words that occurs ``LEAST_COUNT`` times
in the training texts is considered, however many there are.  A context stays
in the tree when its next words differ clearly from what its shorter suffix
predicts.  A word is scored by the longest context that stayed; what a context
has rarely or never seen is left to its suffix, and at last to the single-word
frequencies.

The tree is a Spark table with one row for each sequence that changes a
prediction.  The values of the sequences that end at a word add up to the
logarithm of its probability, so a text's score is a sum over a join.
Sequences are known by 64-bit hashes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.tables import materialise, read_table, stored_result
from shoppulse.llm.textbytes import IS_SPACE, LOWER, row_sums, sliced, text_bytes, words

#: Occurrences in training texts from which a sequence counts, at any corpus size.
LEAST_COUNT = 2
#: Words in the longest sequence: a context and the word after it.
LONGEST = 3
#: Observations that a context leaves to its suffix besides those of rare words.
SMOOTHING = 1.0
#: The end of a text.  It cannot be a word, as words hold no white space.
END = "\n"
#: Rows of the tree for sequences of at least this share of the training tokens
#: are sent to every executor, the others are joined.  This only saves time.
CACHED_SHARE = 1e-7
#: Bits of the filters that spare looking up most sequences that a table lacks.
#: Fuller filters spare less and lose nothing.
FILTER_BITS = 27
_PIECE_BITS = 19
BATCH_BYTES = 8 << 20
#: Places in texts that a task gathers before it counts their sequences.
_PLACES = 3_000_000


def _tokens(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct tokens, the token at each place and its row; texts end with ``END``."""
    data, starts = text_bytes(column)
    found, rows = words(LOWER[data], starts, IS_SPACE)
    coded = found.dictionary_encode()
    distinct = pa.concat_arrays([coded.dictionary.cast(pa.string()), pa.array([END])])
    ends = np.cumsum(np.bincount(rows, minlength=len(column))) + np.arange(len(column))
    places = np.arange(len(found)) + rows
    token, row = np.full(len(found) + len(column), len(distinct) - 1), np.empty(len(found) + len(column), int)
    token[places], row[places], row[ends] = coded.indices.to_numpy(), rows, np.arange(len(column))
    return distinct, token, row


def word_keys(distinct: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(word) for word in distinct], np.uint64)


def joined_key(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of sequences, from those of all but the last word and all but the first."""
    key = before * np.uint64(0x9E3779B97F4A7C15) + (last ^ last >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F)
    key = (key ^ key >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return key ^ key >> np.uint64(32)


def _longer(key: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """From the keys of the sequences of ``size - 1`` words that end at each
    place those of ``size`` words, and where such a sequence is in one text."""
    longer, whole = np.zeros_like(key), np.zeros(len(key), bool)
    longer[1:] = joined_key(key[:-1], key[1:])
    whole[size - 1:] = row[size - 1:] == row[:len(row) - size + 1]
    return longer, whole


def _within(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in the sorted array ``among``, and whether it does."""
    if not len(among):
        return np.zeros(len(keys), int), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return at, among[at] == keys


def _filter(keys: DataFrame) -> np.ndarray:
    """Bits of which two are set for each ``key``, and for few others."""
    def piece(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << _PIECE_BITS, bool)
        bits[table["slot"].to_numpy() & (1 << _PIECE_BITS) - 1] = True
        return pa.table({"piece": table["piece"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    slots = keys.select(F.explode(F.array(*[
        F.shiftrightunsigned("key", 64 - k * FILTER_BITS).bitwiseAND((1 << FILTER_BITS) - 1).cast("int")
        for k in (1, 2)])).alias("slot"))
    pieces = slots.withColumn("piece", F.shiftright("slot", _PIECE_BITS)).groupBy("piece").applyInArrow(
        piece, "piece int, bits binary")
    bits = np.zeros((1 << FILTER_BITS - _PIECE_BITS, 1 << _PIECE_BITS - 3), np.uint8)
    for r in pieces.collect():  # 2 ** FILTER_BITS bits, however many keys there are
        bits[r.piece] = np.frombuffer(r.bits, np.uint8)
    return bits.ravel()


def _may_have(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = np.arange(len(keys))
    for k in (1, 2):
        slot = keys[places] >> np.uint64(64 - k * FILTER_BITS) & np.uint64((1 << FILTER_BITS) - 1)
        places = places[(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
    found = np.zeros(len(keys), bool)
    found[places] = True
    return found


def _word_counts(texts: DataFrame) -> DataFrame:
    """``key`` and ``count`` of the words in training texts."""
    def count(batches):
        for batch in sliced(batches, "text", BATCH_BYTES):
            distinct, token, _ = _tokens(batch.column("text"))
            counts = np.bincount(token, minlength=len(distinct))
            yield pa.RecordBatch.from_arrays(
                [pa.array(word_keys(distinct.to_pylist()).view(np.int64)), pa.array(counts)], ["key", "count"])

    return (texts.where("trains").select("text").mapInArrow(count, "key long, count long")
            .groupBy("key").agg(F.sum("count").alias("count")).where("count > 0"))


def _sequences(texts: DataFrame, size: int, known: np.ndarray | None, total: int) -> DataFrame:
    """The sequences of ``size`` words that occur ``LEAST_COUNT`` times in training texts.

    Columns: ``key``, ``before`` and ``last``, the keys without the last and
    without the first word, and ``count``.  ``known`` filters the sequences
    that are one word shorter.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)
    part_bits = max(4, (total >> 19).bit_length())

    def dealt(waiting):
        """The distinct sequences in parts by their keys' first bits."""
        before, last = (np.concatenate(x) for x in zip(*waiting))
        keys, at, counts = np.unique(joined_key(before, last), return_index=True, return_counts=True)
        edges = np.searchsorted(keys >> np.uint64(64 - part_bits), np.arange((1 << part_bits) + 1, dtype=np.uint64))
        columns = [before[at], last[at], counts.astype(np.uint32)]
        full = np.flatnonzero(np.diff(edges))
        for some in np.array_split(full, -(-len(full) // 64)) if len(full) else []:
            yield pa.RecordBatch.from_arrays(
                [pa.array(some.astype(np.int32)),
                 *[pa.array([c[edges[i]:edges[i + 1]].tobytes() for i in some], pa.binary()) for c in columns]],
                ["part", "before", "last", "count"])

    def deal(batches):
        waiting, places = [], 0
        for batch in sliced(batches, "text", BATCH_BYTES):
            distinct, token, row = _tokens(batch.column("text"))
            key = word_keys(distinct.to_pylist())[token]
            for shorter in range(2, size):
                key, _ = _longer(key, row, shorter)
            use = row[size - 1:] == row[:len(row) - size + 1]
            before, last = key[size - 2:-1][use], key[size - 1:][use]
            if shared.value is not None:
                use = _may_have(shared.value, before) & _may_have(shared.value, last)
                before, last = before[use], last[use]
            waiting.append((before, last))
            places += len(last)
            if places > _PLACES:
                yield from dealt(waiting)
                waiting, places = [], 0
        if waiting:
            yield from dealt(waiting)

    def add(table: pa.Table) -> pa.Table:
        before, last, count = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (
            ("before", np.uint64), ("last", np.uint64), ("count", np.uint32)))
        keys, at, to = np.unique(joined_key(before, last), return_index=True, return_inverse=True)
        counts = np.bincount(to, count).astype(np.int64)
        often = counts >= LEAST_COUNT
        return pa.table({"key": keys[often].view(np.int64), "before": before[at][often].view(np.int64),
                         "last": last[at][often].view(np.int64), "count": counts[often]})

    return (texts.where("trains").select("text")
            .mapInArrow(deal, "part int, before binary, last binary, count binary")
            .groupBy("part").applyInArrow(add, "key long, before long, last long, count long"))


def _staying(found: DataFrame, shorter: DataFrame, choices: int) -> DataFrame:
    """The contexts (``before``) whose next words differ from what their suffix
    predicts, how often each was ``seen`` and the share ``left`` to its suffix.

    The evidence, in nats, must exceed the cost of naming the context and each
    word listed for it out of ``choices``.
    """
    sums = found.groupBy("before").agg(
        F.sum("count").alias("listed"), F.sum("expected").alias("mass"), F.count("*").alias("size"),
        F.sum(F.col("count") * F.log(F.col("count") / F.col("expected"))).alias("gain"))
    rest = F.col("seen") - F.col("listed")
    evidence = F.col("gain") - F.col("listed") * F.log("seen") + F.when(
        rest > 0, rest * F.log(rest / F.col("seen") / F.greatest(1 - F.col("mass"), F.lit(1e-12)))).otherwise(0.0)
    return (sums.join(shorter.select(F.col("key").alias("before"), F.col("count").alias("seen")), "before")
            .where(evidence > (F.col("size") + 1) * float(np.log(choices + 1)))
            .select("before", "seen", ((rest + SMOOTHING) / (F.col("seen") + SMOOTHING)).alias("left")))


@stored_result
def _tree(texts: DataFrame, counts: DataFrame, total: int, norm: float, choices: int) -> DataFrame:
    shorter = counts.withColumn("p", (F.col("count") + 0.5) / norm)
    none, known = F.lit(0.0), None
    row = lambda size, key, count, base=none, own=none, passed=none: [
        F.col(key).alias("key"), F.lit(size).alias("size"), F.col(count).alias("count"), base.alias("base"),
        own.alias("own"), passed.alias("passed")]
    parts = [shorter.select(*row(1, "key", "count", base=F.log10("p")))]
    for size in range(2, LONGEST + 1):
        found = materialise(
            _sequences(texts, size, known, total).join(
                shorter.select(F.col("key").alias("last"), F.col("p").alias("expected")), "last")
            .select("key", "before", "count", "expected"), "suffix-tree-sequences")
        staying = materialise(_staying(found, shorter, choices), "suffix-tree-contexts")
        p = F.col("count") / (F.col("seen") + SMOOTHING) + F.col("left") * F.col("expected")
        shorter = materialise(
            found.join(staying, "before", "left").select(
                "key", "count", F.coalesce(p, "expected").alias("p"),
                F.log10(p / F.col("expected") / F.col("left")).alias("own")), "suffix-tree-level")
        parts += [staying.select(*row(size - 1, "before", "seen", passed=F.log10("left"))),
                  shorter.where("own is not null").select(*row(size, "key", "count", own=F.col("own")))]
        if size < LONGEST:
            known = _filter(shorter)
    return reduce(DataFrame.union, parts).groupBy("key", "size").agg(
        F.max("count").alias("count"), *[F.sum(c).alias(c) for c in ("base", "own", "passed")])


def grow(texts: DataFrame) -> tuple[DataFrame, int, float]:
    """The suffix tree of the texts with ``trains`` set, the number of their
    tokens and the divisor of single-word frequencies.

    The tree has ``key``, ``size`` (words in the sequence), ``count``,
    ``base`` (log10 frequency of a single word, else 0) and what the sequence
    adds to log10 probabilities: ``own`` to that of the word that it ends with
    and ``passed``, as a context, to that of the next one.
    """
    counts = materialise(_word_counts(texts), "suffix-tree-words")
    total, distinct, choices = counts.agg(
        F.sum("count"), F.count("*"), F.count(F.when(F.col("count") >= LEAST_COUNT, 1))).first()
    total, norm = total or 0, (total or 0) + 0.5 * (distinct + 1)
    return _tree(texts, counts, total, norm, choices), total, norm


@stored_result
def score(docs: DataFrame, trains, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``trains`` holds, and score all rows.

    Returns ``id``, ``trains``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that training texts have), ``train_tokens``, ``base_score`` (log10
    probability by single-word frequencies) and ``score`` (by the suffix
    tree).  A null text is empty and has only its end; where ``trains`` is
    null the row is only scored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(trains, F.lit(False)).alias("trains"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tree, total, norm = grow(texts)
    # What ends at a place is the context of the next place, so both parts count once for each place.
    tree = tree.select("key", "size", "count", "base", (F.col("own") + F.col("passed")).alias("value"))
    often = tree.where(F.col("count") >= CACHED_SHARE * total).select("key", "base", "value").toArrow()
    cached = often["key"].to_numpy().view(np.uint64)
    order = np.argsort(cached)
    shared = texts.sparkSession.sparkContext.broadcast(
        (cached[order], *[often[c].to_numpy()[order] for c in ("base", "value")], _filter(tree.where("size > 1"))))

    def sums(batches):
        """One row for each text, and one for each of its sequences to be joined."""
        cached_, base_, value_, known = shared.value
        for batch in sliced(batches, "text", BATCH_BYTES):
            distinct, token, row = _tokens(batch.column("text"))
            n, own = batch.num_rows, word_keys(distinct.to_pylist())
            at, has = (x[token] for x in _within(own, cached_))
            base = row_sums(base_[at[has]], row[has], n) if len(base_) else np.zeros(n)
            value = base + row_sums(value_[at[has]], row[has], n) if len(base_) else np.zeros(n)
            rare, times = np.unique(row[~has] * len(distinct) + token[~has], return_counts=True)
            rare_row, rare_word = np.divmod(rare, len(distinct))
            open_ = [(rare_row, own[rare_word], times, np.ones(len(rare), bool))]
            key = own[token]
            for size in range(2, LONGEST + 1):
                key, whole = _longer(key, row, size)
                place = np.flatnonzero(whole)
                place = place[_may_have(known, key[place])]
                at, found = _within(key[place], cached_)
                if len(value_):
                    value += row_sums(value_[at[found]], row[place[found]], n)
                place = place[~found]
                open_.append((row[place], key[place], np.ones(len(place), int), np.zeros(len(place), bool)))
            rows, keys, n_each, is_word = (np.concatenate(x) for x in zip(*open_))
            has_n = row_sums(has, row, n).astype(np.int64)
            numbers = batch.column("row")
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([numbers, numbers.take(pa.array(rows))]),
                pa.concat_arrays([batch.column("id"), pa.nulls(len(rows), batch.column("id").type)]),
                pa.concat_arrays([batch.column("trains"), pa.nulls(len(rows), pa.bool_())]),
                pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(keys.view(np.int64))]),
                pa.concat_arrays([pa.nulls(n, pa.bool_()), pa.array(is_word)]),
                pa.array(np.concatenate([np.bincount(row, minlength=n), n_each]).astype(np.int64)),
                pa.concat_arrays([pa.array(has_n), pa.nulls(len(rows), pa.int64())]),
                pa.concat_arrays([pa.array(base), pa.nulls(len(rows), pa.float64())]),
                pa.concat_arrays([pa.array(value), pa.nulls(len(rows), pa.float64())])],
                ["row", "id", "trains", "key", "is_word", "n", "n_known", "base", "score"])

    id_type = texts.schema["id"].dataType.simpleString()
    # Stored, so that the row numbers stay the same whatever is computed again.
    parts = materialise(
        texts.withColumn("row", F.monotonically_increasing_id()).select("row", "id", "trains", "text").mapInArrow(
            sums, f"row long, id {id_type}, trains boolean, key long, is_word boolean, n long, n_known long, "
                  "base double, score double"), "suffix-tree-sums")
    unseen = F.when(F.col("is_word"), float(np.log10(0.5 / norm))).otherwise(0.0)
    base = F.coalesce("base", unseen)
    joined = (
        parts.where("key is not null").select("row", "key", "is_word", "n")
        .join(tree.select("key", "base", "value"), "key", "left").groupBy("row")
        .agg(F.sum(F.when(F.col("is_word") & F.col("base").isNotNull(), F.col("n")).otherwise(0)).alias("more_known"),
             F.sum(F.col("n") * base).alias("more_base"),
             F.sum(F.col("n") * (base + F.coalesce("value", F.lit(0.0)))).alias("more_score")))
    plus = lambda column, more, none: F.col(column) + F.coalesce(more, F.lit(none))
    return parts.where("key is null").join(joined, "row", "left").select(
        "id", "trains", F.col("n").alias("n_tokens"), plus("n_known", "more_known", 0).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        plus("base", "more_base", 0.0).alias("base_score"), plus("score", "more_score", 0.0).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability; a fifth of them is held out.

    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5
    return score(read_table(spark, tables_dir, "documents"), fold != 1).select(
        F.col("id").alias("doc_id"), (~F.col("trains")).alias("held_out"), "n_tokens", "n_known",
        "train_tokens", "base_score", "score")
