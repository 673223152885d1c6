"""Near duplicates: texts whose sets of word shingles are similar enough.

The join finds which texts are connected by pairs with a Jaccard similarity of
at least ``similarity``, without comparing all pairs.  It does not list or
count those pairs: within a group only some are looked at.  Shingles are put in a global
order, rare ones first.  Two similar sets must then share a shingle among
their first few (their prefixes), whatever the order is.  One order yields
the candidates.  For the others every set carries a few hundred bits made from
its prefix; two sets without a common bit under some order are dropped before
any text is fetched, and so are those that differ in too many shingles by
another sketch of the same kind.  Only what is left is compared.

So few bits tell nothing of long texts.  A large set is therefore dealt over
pieces by the hashes of its shingles.  If two sets are similar enough, so are
their parts in one piece at least: were all of them less similar, the sets
would be too.  Each piece is then searched like a set of its own.

Groups of many similar texts do not lead to all their pairs: each text is
first compared with the text nearest to the common core of its group.  What
this connects is one component, and components are joined in the same way
as long as that finds many links.  Then all pairs between different components are
looked at, so no link that could join two of them is lost.
"""

from __future__ import annotations

import operator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.components import components
from shoppulse.llm.shingles import mixed, shingles
from shoppulse.llm.tables import join_side, keep_rows, materialise, read_table, row_key, stored_result
from shoppulse.llm.textbytes import sliced

#: Global orders: the first yields candidates, the others confirm them.
ORDERS = 3
#: Counters of the shingle frequencies behind the orders, a power of two.
#: They take 4 bytes each on every executor.  Fewer counters tell common
#: shingles less well from rare ones, which costs time but loses nothing.
COUNTERS = 1 << 20
_PART = 1 << 12
#: Bits that tell of a set's prefix under each further order.
PREFIX_BITS = 256
#: Bits that tell for as many groups of shingles whether a set has an odd number of each.
PARITY_BITS = 512
#: Sets of more shingles than ``LARGE_SET`` may differ in more of them than
#: those bits can tell, so they have a second sketch of so many bits.  It is
#: compared once for each pair that a piece has led to.
LARGE_SET, LARGE_BITS = 1000, 8192
BATCH_BYTES = 1 << 20


def _commonness(texts: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each counter are: 0 up to twice the mean, then
    one more for each doubling.  All texts are counted."""
    def count(batches):
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in sliced([batch], "text", BATCH_BYTES):
                hashes, _ = shingles(part.column("text"), size)
                counts += np.bincount((hashes & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        yield parts(dict(enumerate(counts.astype(np.uint32).reshape(-1, _PART))))

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.frombuffer(counts, np.uint32)
                # The counters stop at their largest value, which is common enough.
                total = sums.get(part, np.zeros(_PART, np.int64)) + found
                sums[part] = np.minimum(total, 2**32 - 1)
        yield parts(sums)

    def parts(sums):
        return pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()),
             pa.array([c.astype(np.uint32).tobytes() for c in sums.values()], pa.binary())], ["part", "counts"])

    summed = (texts.select("text").mapInArrow(count, "part int, counts binary")
              .repartition("part").mapInArrow(add, "part int, counts binary"))
    counts = np.zeros(COUNTERS, np.int64)
    for r in summed.collect():  # COUNTERS values, however many texts there are
        counts[r.part * _PART:(r.part + 1) * _PART] = np.frombuffer(r.counts, np.uint32)
    doublings = np.log2(np.maximum(counts / max(counts.mean(), 1.0), 1.0))
    return np.minimum(doublings, 63).astype(np.uint8)


def _prefix(own: np.ndarray, common: np.ndarray, order: int, similarity: Fraction) -> np.ndarray:
    """The first shingles of a set: those of which similar sets share one."""
    first = len(own) - _ceil(similarity * len(own)) + 1 if len(own) else 0
    rank = common[own & np.uint64(COUNTERS - 1)].astype(np.uint64) << np.uint64(58)
    return own[np.argsort(rank | (mixed(own, order + 1) >> np.uint64(6)), kind="stable")[:first]]


def _piece_size(similarity: Fraction) -> int | None:
    """Shingles up to which the parities tell similar sets from others.

    Unrelated sets differ in half of the bits.  Similar ones of this size
    differ in a sixth at most.  Equal sets (similarity 1) differ in none.
    """
    return int(PARITY_BITS * (1 + similarity) / (12 * (1 - similarity))) if 0 < similarity < 1 else None


def _pieces(own: np.ndarray, similarity: Fraction) -> list[tuple[int, int, np.ndarray]]:
    """The set in pieces, as (number of pieces, which of them, its shingles).

    That number is a power of two and follows from the size.  The larger of
    two similar sets decides, so a set that may be the smaller one is also
    dealt as the largest set similar to it.
    """
    limit = _piece_size(similarity)
    if limit is None or len(own) <= limit * similarity:
        return [(1, 0, own)]
    least, most = (((int(n) - 1) // limit).bit_length() for n in (len(own), len(own) / similarity))
    dealt = mixed(own, 9)
    return [(1 << power, k, own[dealt % np.uint64(1 << power) == k])
            for power in range(least, most + 1) for k in range(1 << power)]


def _words_of_bits(kind: str, bits: int) -> list[str]:
    return [f"{kind}_{k}" for k in range(bits // 64)]


#: The columns of a set's sketch, 64 bits each: its prefixes, then its parities.
_PREFIXES = [_words_of_bits(f"order{k}", PREFIX_BITS) for k in range(1, ORDERS)]
_PARITIES = _words_of_bits("parity", PARITY_BITS)
SKETCH = [*[name for order in _PREFIXES for name in order], *_PARITIES]


def _parities(own: np.ndarray, bits: int) -> np.ndarray:
    """For each group of shingles whether the set has an odd number of them."""
    return np.bincount((mixed(own, 8) % np.uint64(bits)).astype(np.int64), minlength=bits) % 2 == 1


def _sketch(own: np.ndarray, common: np.ndarray, similarity: Fraction) -> np.ndarray:
    parts = []
    for order in range(1, ORDERS):
        found = np.zeros(PREFIX_BITS, bool)
        found[mixed(_prefix(own, common, order, similarity), 7) % np.uint64(PREFIX_BITS)] = True
        parts.append(found)
    return np.packbits(np.concatenate([*parts, _parities(own, PARITY_BITS)])).view(np.int64)


def _may_be_similar(a: str, b: str, similarity: Fraction) -> Column:
    """Whether sketches leave it open that the sets are similar enough.

    ``a`` and ``b`` end the names of the two sets' columns.  Similar sets share
    a shingle of their prefixes under every order, hence a bit.  And where one
    set has an odd number and the other an even number of a group's shingles,
    one shingle at least is in only one of them.
    """
    side = lambda name: (F.col(name + a), F.col(name + b))
    open_ = reduce(operator.and_, [
        reduce(operator.or_, [x.bitwiseAND(y) != 0 for x, y in map(side, order)]) for order in _PREFIXES])
    different = reduce(operator.add, [F.bit_count(x.bitwiseXOR(y)) for x, y in map(side, _PARITIES)])
    top, bottom = similarity.numerator, similarity.denominator
    return open_ & (different * (bottom + top) <= (F.col("n" + a) + F.col("n" + b)) * (bottom - top))


def _sets(texts: DataFrame, common, size: int, similarity: Fraction) -> DataFrame:
    """The shingle sets of all texts in pieces (see :func:`_pieces`).

    Each piece has the hash (``node``) and size (``total``) of the whole set,
    its own size, its prefix under the first order and its sketch.  Exactly one
    piece of a text has ``piece`` equal to ``node``; it also has the second
    sketch of a large set.
    """
    def describe(batches):
        for batch in sliced(batches, "text", BATCH_BYTES):
            hashes, ends = shingles(batch.column("text"), size)
            at, nodes, totals, names, large, prefixes, sketches, sizes = ([] for _ in range(8))
            for row, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
                own = np.unique(hashes[start:end])
                node = xxhash.xxh3_64_intdigest(own.tobytes())
                for place, (count, k, piece) in enumerate(_pieces(own, similarity)):
                    at.append(row)
                    nodes.append(node)
                    totals.append(len(own))
                    names.append(xxhash.xxh3_64_intdigest(f"{node} {count} {k}") if place else node)
                    large.append(np.packbits(_parities(own, LARGE_BITS)).tobytes()
                                 if len(own) > LARGE_SET and not place else None)
                    sizes.append(len(piece))
                    prefix = _prefix(piece, common.value, 0, similarity)
                    # Only sets in the same number of pieces are compared.
                    prefixes.append(prefix if count == 1 else mixed(prefix, 16 + count))
                    sketches.append(_sketch(piece, common.value, similarity))
            bits = np.array(sketches, np.int64).reshape(-1, len(SKETCH))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key").take(pa.array(at, pa.int64())), _longs(nodes), pa.array(totals, pa.int32()),
                 _longs(names), pa.array(sizes, pa.int32()), _lists(prefixes), pa.array(large, pa.binary()),
                 *[pa.array(np.ascontiguousarray(column)) for column in bits.T]],
                ["row_key", "node", "total", "piece", "n", "prefix", "large", *SKETCH])

    return texts.mapInArrow(
        describe, "row_key long, node long, total int, piece long, n int, prefix array<long>, large binary, "
        + ", ".join(f"{name} long" for name in SKETCH))


def _longs(hashes: list[int]) -> pa.Array:
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


def _ceil(value: Fraction) -> int:
    return -(-value.numerator // value.denominator)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _sketched(rows: DataFrame, sets: DataFrame, side: str) -> DataFrame:
    """Adds the sketch (and size) of ``piece<side>`` to ``rows``."""
    wanted = sets.select(F.col("piece").alias(f"piece{side}"), *[
        F.col(c).alias(c + side) for c in ("n", *SKETCH) if c + side not in rows.columns])
    return rows.join(join_side(wanted, 8 * len(SKETCH) + 16), f"piece{side}")


def _sifted(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """``pairs`` without those of large sets whose second sketches differ too much."""
    large = sets.where(F.col("large").isNotNull()).select("node", "total", "large")

    def sift(batches):
        for batch in batches:
            sized = pc.and_(pc.is_valid(batch.column("large_a")), pc.is_valid(batch.column("large_b")))
            good = np.ones(batch.num_rows, bool)
            known = batch.filter(sized)
            x, y = (np.frombuffer(b"".join(known.column(c).to_pylist()), np.uint64).reshape(-1, LARGE_BITS // 64)
                    for c in ("large_a", "large_b"))
            different = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
            total = sum(known.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("n_a", "n_b"))
            good[sized.to_numpy(zero_copy_only=False)] = different * (
                similarity.denominator + similarity.numerator) <= total * (similarity.denominator - similarity.numerator)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    sided = pairs.join(large.toDF("a", "n_a", "large_a"), "a", "left").join(large.toDF("b", "n_b", "large_b"), "b", "left")
    return sided.select("a", "b", "n_a", "n_b", "large_a", "large_b").mapInArrow(sift, "a long, b long")


@stored_result
def _linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    """The pairs ``a``, ``b`` that really are similar enough."""
    pairs = materialise(_sifted(pairs, sets, similarity), "similar-sifted")
    nodes = materialise(pairs.select("a").union(pairs.select("b")).distinct().toDF("node"), "similar-nodes")
    chosen = sets.where("piece = node").select("row_key", "node").join(join_side(nodes, 16), "node", "left_semi")
    bodies = materialise(
        texts.join(join_side(chosen, 24), "row_key").dropDuplicates(["node"]).select("node", "text"),
        "similar-texts")

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        both = len(np.intersect1d(x, y, assume_unique=True))
        return both * similarity.denominator >= similarity.numerator * (len(x) + len(y) - both)

    def verify(batches):
        for batch in sliced(batches, "text_a", BATCH_BYTES):
            (one, at), (two, to) = (shingles(batch.column(c), size) for c in ("text_a", "text_b"))
            good = [similar(np.unique(one[at[i]:at[i + 1]]), np.unique(two[to[i]:to[i + 1]]))
                    for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    return (pairs.join(bodies.toDF("a", "text_a"), "a").join(bodies.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long"))


@stored_result
def _between(shared: DataFrame, part: DataFrame | None) -> DataFrame:
    """Rows of the shingles that still connect different components."""
    placed = shared.withColumn("part", F.col("node")) if part is None else shared.join(
        join_side(part, 16), "node", "left").select(
        "token", "at", "n", "node", "piece", F.coalesce("component", "node").alias("part"))
    several = placed.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    return placed.join(several.where("low != high").select("token"), "token")


def _enough(similarity: Fraction):
    """Whether the sets of sides a and b can be similar enough: they share at
    most what follows their common shingle."""
    top, bottom = similarity.numerator, similarity.denominator
    return F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b")) * (top + bottom) >= (
        F.col("n_a") + F.col("n_b")) * top


def _sided(rows: DataFrame, side: str) -> DataFrame:
    return rows.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("at", "n", "node", "piece", "part")])


def _nearest_pairs(open_rows: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """One pair for each component: its text nearest to the core of those that
    share a shingle with it, and that core.

    The core is the text with the fewest rare shingles before the shared one.
    """
    best = open_rows.groupBy("token", "part").agg(F.min(F.struct("at", "n", "node", "piece")).alias("best"))
    best = best.select("token", "best.*", "part")
    core = best.groupBy("token").agg(F.min(F.struct("at", "n", "node", "piece", "part")).alias("core")).select(
        "token", "core.*")
    near = _sided(best, "a").join(_sided(core, "b"), "token").where("part_a != part_b").where(
        _enough(similarity)).groupBy("part_a", "node_a", "node_b", "piece_a", "piece_b").count()
    return (
        _sketched(_sketched(near, sets, "_a"), sets, "_b").where(_may_be_similar("_a", "_b", similarity))
        .groupBy("part_a").agg(F.max(F.struct("count", "node_a", "node_b")).alias("pair"))
        .select(F.least("pair.node_a", "pair.node_b").alias("a"),
                F.greatest("pair.node_a", "pair.node_b").alias("b")).distinct())


def _all_pairs(open_rows: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Every pair between components that may be similar enough.

    The sketches are part of the join, so that a shingle in many sets does not
    give all their pairs.
    """
    one, two = (_sketched(_sided(open_rows, side), sets, f"_{side}") for side in "ab")
    return (
        one.join(two, "token").where("part_a != part_b and node_a < node_b")
        .where(_enough(similarity) & _may_be_similar("_a", "_b", similarity))
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())


@stored_result
def near_duplicates(docs: DataFrame, size: int = 5, similarity: float | Fraction = Fraction(8, 10),
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Connect the texts whose sets of ``size``-word shingles have a Jaccard
    similarity of at least ``similarity``.

    Returns one row per input row: ``row_key``, ``id``, ``n_shingles``,
    ``component``, the smallest id that links lead to, its own included (null
    only where all of them are null), and ``kept``, true for the row (or
    repeated rows) with that id.  Null texts and texts without words
    have no shingles and are linked with nothing.
    """
    similarity = Fraction(similarity).limit_denominator(1000)
    texts = docs.select(row_key(id_col, text_col).alias("row_key"), F.col(id_col).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(_commonness(texts, size))
    described = materialise(_sets(texts.select("row_key", "text"), common, size, similarity), "similar-sets")
    # Equal sets are one node from here on.
    distinct = described.where("total > 0").dropDuplicates(["piece"])
    tokens = distinct.select("node", "piece", "n", F.posexplode("prefix").alias("at", "token")).repartition("token")
    several = tokens.groupBy("token").count().where("count > 1").select("token")
    shared = materialise(tokens.join(several, "token"), "similar-tokens")
    sets = materialise(distinct.drop("prefix").join(
        shared.select("node").distinct(), "node", "left_semi"), "similar-sketches")
    links, part, nearest, joined = None, None, True, 0
    while True:
        open_rows = _between(shared, part)
        choose = _nearest_pairs if nearest else _all_pairs
        found = _linked(materialise(choose(open_rows, sets, similarity), "similar-candidates"), sets, texts, size, similarity)
        links = found if links is None else links.union(found)
        part = components(links)
        if not nearest:
            break
        # Later rounds find little; the last one, over all pairs, finds the rest.
        new = found.count()
        joined, nearest = joined + new, new * 10 > joined + new

    rows = texts.select("row_key", "id").join(
        described.where("piece = node").select("row_key", "node", "total").dropDuplicates(["row_key"]), "row_key")
    placed = materialise(
        rows.join(part, "node", "left").select(
            "row_key", "id", F.col("total").cast("long").alias("n_shingles"),
            F.coalesce("component", "node").alias("part")), "similar-rows")
    least = placed.where("n_shingles > 0").groupBy("part").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key")).alias("least"))
    linked = F.col("n_shingles") > 0
    return placed.join(least, "part", "left").select(
        "row_key", "id", "n_shingles",
        F.when(linked, F.col("least.id")).otherwise(F.col("id")).alias("component"),
        (~linked | (F.col("row_key") == F.col("least.row_key"))).alias("kept"))


def without_near_copies(docs: DataFrame, size: int = 5, similarity: float | Fraction = Fraction(8, 10),
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of linked texts, all columns kept."""
    rows = near_duplicates(docs, size, similarity, id_col, text_col).where("n_shingles > 0")
    verdicts = rows.groupBy("row_key").agg(F.max("kept").alias("kept"), F.count("*").alias("repeats"))
    return keep_rows(docs, verdicts.where("not kept or repeats > 1"), id_col, text_col)


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to.

    Documents are linked when their sets of 3-word shingles have a Jaccard
    similarity of at least 0.9.  Columns: ``doc_id``, ``n_shingles`` and
    ``component_id``.
    """
    return near_duplicates(read_table(spark, tables_dir, "documents"), 3, Fraction(9, 10)).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
