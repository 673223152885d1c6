"""The prefix trie of conversations: which ones begin alike, and what sharing saves.

Every conversation is peeled from its full length down to nothing, one turn at
a time.  What is left after each cut is a node; conversations with the same
rest meet there, those that end at that length and those that survive from
deeper down alike.  A key for each rest, computed once per conversation, lets
all cuts of all lengths be grouped in one pass instead of one pass per length,
so that long conversations cost no extra rounds.

Where several conversations meet, the smallest id survives and the others are
merged into it.  A node therefore counts for a subtree exactly once: through
the conversation that survives there.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.tables import WORD, materialise, stored_result

#: Ids that are joined to one text at a time lie in a range of this width.
ID_RANGE = 1 << 16
#: What identifies a node: its depth and a 128-bit key of its turns.
NODE = ["depth", "key_a", "key_b"]


class Trie(NamedTuple):
    """``nodes``, one row per node, and ``ends``, the node (``depth``,
    ``key_a``, ``key_b``) at which each ``conversation`` ends."""
    nodes: DataFrame
    ends: DataFrame


def _rests(turns: DataFrame, conversations: DataFrame | None, id_col: str, order_col: str,
           role_col: str, text_col: str) -> DataFrame:
    """What each conversation has left after every cut, the empty rest included."""
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    known = turns.where(F.col(id_col).isNotNull())
    said = known.select(
        F.col(id_col).alias("conversation"), F.lit(1).alias("is_turn"), F.col(order_col).alias("place"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(text, F.lit(2), role).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"))
    ids = known.select(F.col(id_col).alias("conversation"))
    if conversations is not None:
        ids = ids.union(conversations.select(id_col).where(F.col(id_col).isNotNull()))
    nothing = ids.distinct().select(
        "conversation", F.lit(0).alias("is_turn"), F.lit(None).cast(turns.schema[order_col].dataType).alias("place"),
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("n_words"))

    whole = Window.partitionBy("conversation")
    in_order, so_far = whole.orderBy("is_turn", F.col("place").asc_nulls_first(), "a", "b"), whole.orderBy("depth")
    # The key of a rest is the exclusive or of its turns' hashes, each mixed
    # with the turn's position; the empty rest has the key 0.
    mixed = lambda half: F.when(F.col("is_turn") == 1, F.xxhash64("depth", half)).otherwise(0)
    numbered = said.unionByName(nothing).withColumn("depth", (F.row_number().over(in_order) - 1).cast("long"))
    keyed = numbered.withColumns({"a": mixed("a"), "b": mixed("b")}).withColumns({
        "key_a": F.bit_xor("a").over(so_far), "key_b": F.bit_xor("b").over(so_far),
        "n_turns": F.max("depth").over(whole), "before": F.sum("n_words").over(so_far) - F.col("n_words"),
        "total": F.sum("n_words").over(whole)})
    return keyed.select(
        "conversation", *NODE, "n_turns", "n_words",
        # Words from the last turn of the rest to the end of the conversation.
        (F.col("total") - F.col("before")).alias("words_on"),
        F.col("key_a").bitwiseXOR(F.col("a")).alias("parent_a"), F.col("key_b").bitwiseXOR(F.col("b")).alias("parent_b"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Trie:
    """The trie of all conversations in ``turns``, one row per turn.

    Turns are ordered by ``order_col``, null first; the order of ties is fixed
    but arbitrary.  Repeated rows are turns of their own.  A null role or text
    is empty, and rows with a null id belong to no conversation.  Ids in
    ``conversations`` that have no turns end at the root.  Without any
    conversation there is no node.

    Columns of ``nodes``, besides those in ``NODE``: ``conv_id``, the smallest
    conversation that begins with the node's turns; ``parent_conv_id``, that
    of the parent (root: null); ``n_convs``, the conversations; ``n_children``;
    ``n_leaves``, childless nodes in the subtree, the node itself included;
    ``saved_tokens``, words that the subtree's conversations need not repeat
    if each node's last turn is stored once.
    """
    rests = materialise(_rests(turns, conversations, id_col, order_col, role_col, text_col), "trie-rests")
    met = materialise(rests.groupBy(NODE).agg(
        F.min("conversation").alias("conv_id"), F.count("*").alias("n_convs"),
        F.sum("words_on").alias("all_words"), F.max("n_turns").alias("longest"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b")), "trie-nodes")

    # A conversation survives from its full length down to some depth.
    survivors = met.groupBy(F.col("conv_id").alias("conversation")).agg(
        F.min("depth").alias("merges_at"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("is_leaf"))
    alive = rests.join(survivors, "conversation").withColumn(
        "own_words", F.max(F.when(F.col("depth") >= F.col("merges_at"), F.col("words_on")))
        .over(Window.partitionBy("conversation")))
    next_is_own = (F.col("depth") < F.col("n_turns")) & (F.col("depth") + 1 >= F.col("merges_at"))
    totals = alive.groupBy(NODE).agg(
        F.sum(F.least("own_words", "words_on")).alias("stored_words"), F.sum("is_leaf").alias("n_leaves"),
        F.count_if(next_is_own).alias("n_children"))

    # Of a node with very many children adaptive execution splits the join.
    parents = met.select(
        (F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"),
        F.col("conv_id").alias("parent_conv_id"))
    nodes = met.join(totals, NODE).join(parents, ["depth", "parent_a", "parent_b"], "left").select(
        *NODE, "conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", (F.col("all_words") - F.col("stored_words")).alias("saved_tokens"))
    return Trie(nodes, rests.where("depth = n_turns").select(*NODE, "conversation"))


def ends_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of every node at which conversations end: the SHA-256
    of their integer ids, ascending and joined by commas.

    The ids of a range are joined first.  The texts then pass through the hash
    in order, so that a node with any number of them needs no more memory.
    """
    ranges = ends.groupBy(*NODE, F.floor(F.col("conversation") / ID_RANGE).alias("id_range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conversation")), lambda i: i.cast("string")), ",")
        .alias("ids"))

    def digest(batches):
        node, sha = None, None
        for batch in batches:
            done = []
            for *current, ids in zip(*[batch.column(name).to_pylist() for name in [*NODE, "ids"]]):
                if current == node:
                    sha.update(b",")
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = current, hashlib.sha256()
                sha.update(ids.encode())
            yield table(done)
        if node:
            yield table([(*node, sha.hexdigest())])

    def table(rows):
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays(
            [*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())],
            ["depth", "key_a", "key_b", "ends_sha256"])

    ordered = ranges.repartition(*NODE).sortWithinPartitions(*NODE, "id_range")
    return ordered.mapInArrow(digest, "depth long, key_a long, key_b long, ends_sha256 string")


@stored_result
def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node with its figures and the digest of the ids that end there.

    Columns: ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` and ``ends_sha256``.
    """
    trie = prefix_trie(turns, conversations)
    return trie.nodes.join(ends_digests(trie.ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
