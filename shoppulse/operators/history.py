"""Every version of a user with its period of validity, and reading rows with
the version that was valid at their time.

Both look along a user's rows in order.  A user may have very many of them,
so they are cut into blocks first: what a block needs to know of its
neighbours is one small row for each, and no task sees more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions import jsonvalue as J
from shoppulse.operators.dimensions import USER_COLUMNS

#: Envelope ids that make one block of a user's versions.
VERSIONS_PER_BLOCK = 1 << 20
#: Milliseconds that make one block of a user's rows in :func:`with_version_at`.
BLOCK_MS = 7 * 86_400_000


def along(rows: DataFrame, key: str, block: Column, order: Sequence[str], last_of: Sequence[str],
          next_of: str | None = None) -> DataFrame:
    """``rows`` with each column of ``last_of`` replaced by its last non-null
    value up to the row, in the order of its key; and with ``_next``, the value
    of ``next_of`` in the row that follows, in a struct (null: none follows).

    ``block`` must rise with ``order``.
    """
    blocked = rows.withColumn("_block", block)
    place = F.struct(*order)
    ends = blocked.groupBy(key, "_block").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"_before_{c}") for c in last_of],
        F.min_by(F.struct(next_of or key), place).alias("_first"))
    by_block = Window.partitionBy(key).orderBy("_block")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    around = ends.select(
        key, "_block", *[F.last(f"_before_{c}", ignorenulls=True).over(earlier).alias(f"_before_{c}") for c in last_of],
        F.lead("_first").over(by_block).alias("_next_block"))
    inside = Window.partitionBy(key, "_block").orderBy(*order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = {c: F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col(f"_before_{c}")) for c in last_of}
    return blocked.join(around, [key, "_block"]).select(
        *[carried.get(c, F.col(c)).alias(c) for c in rows.columns],
        F.coalesce(F.lead(F.struct(next_of or key)).over(inside), F.col("_next_block")).alias("_next"))


def first_versions(users: DataFrame) -> DataFrame:
    """The user table's rows as the events from which histories start."""
    return users.select(
        F.col("id").cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("version"), F.lit(0).alias("pos"),
        F.lit(None).cast("bigint").alias("changed_at"), F.lit(True).alias("opens"),
        *[F.struct(F.col(c).cast("string").alias("value")).alias(c) for c in USER_COLUMNS])


def user_events(changes: DataFrame) -> DataFrame:
    """User changes as events: when they happened (``changed_at``), whether
    they open a version (deletes do not) and, in a struct, every column they
    carry.  ``changes`` must have their time."""
    row = F.col("row")
    kept = changes.where((F.col("table") == "user_info") & F.col("op").isin("insert", "update", "delete"))
    opens = F.col("op") != "delete"
    return kept.select(
        J.as_type(row, "$.id", "bigint").alias("id"), "version", "pos", "changed_at", opens.alias("opens"),
        *[F.when(opens & J.node(row, f"$.{c}").isNotNull(), F.struct(J.as_text(row, f"$.{c}").alias("value"))).alias(c)
          for c in USER_COLUMNS]).where(F.col("id").isNotNull())


def user_versions(events: DataFrame) -> DataFrame:
    """One row per version: ``id, version, pos, user_level, birthday, gender,
    valid_from, valid_to``.

    Events are unique by ``id, version, pos``.  A column that an event does
    not carry keeps its last value; a delete only ends the version before it.
    """
    seen = along(events, "id", F.floor(F.col("version") / VERSIONS_PER_BLOCK), ("version", "pos"), USER_COLUMNS,
                 next_of="changed_at")
    return seen.where("opens").select(
        "id", "version", "pos", *[F.col(c)["value"].alias(c) for c in USER_COLUMNS],
        F.col("changed_at").alias("valid_from"), F.col("_next.changed_at").alias("valid_to"))


def with_version_at(rows: DataFrame, versions: DataFrame, user_col: str, time_ms: Column) -> DataFrame:
    """``rows`` with the ``user_level``, ``birthday`` and ``gender`` that their
    user had at ``time_ms`` (epoch milliseconds).

    They are null for rows without user or time, for unknown users, before a
    user's first version and while a user is deleted.  Versions and rows are
    put in one order of time, so that no row is compared with every version.
    """
    values = F.struct(*[F.col(c) for c in USER_COLUMNS])
    start = F.lit(-(1 << 62)).cast("bigint")
    # An end counts before a version that begins at the same instant.
    events = versions.select(F.col("id").alias("_user"), F.explode(F.array_compact(F.array(
        F.struct(F.coalesce("valid_from", start).alias("_at"), F.lit(1).alias("_rank"), F.col("version").alias("_version"),
                 F.col("pos").alias("_pos"), F.struct(values.alias("is")).alias("_then")),
        F.when(F.col("valid_to").isNotNull(), F.struct(
            F.col("valid_to").alias("_at"), F.lit(0).alias("_rank"), F.col("version").alias("_version"),
            F.col("pos").alias("_pos"), F.struct(F.lit(None).cast(versions.select(values.alias("v")).schema["v"].dataType)
                                                 .alias("is")).alias("_then")))))).alias("_event")).select(
        "_user", "_event.*")
    facts = rows.select(
        F.struct("*").alias("_row"), F.col(user_col).cast("bigint").alias("_user"), time_ms.cast("bigint").alias("_at"),
        F.lit(2).alias("_rank"))
    placed = F.col("_user").isNotNull() & F.col("_at").isNotNull()
    both = events.unionByName(facts.where(placed), allowMissingColumns=True)
    seen = along(both, "_user", F.floor(F.col("_at") / BLOCK_MS), ("_at", "_rank", "_version", "_pos"), ["_then"])
    found = seen.where("_rank = 2").select("_row.*", *[F.col("_then.is")[c].alias(c) for c in USER_COLUMNS])
    return found.unionByName(facts.where(~placed).select(
        "_row.*", *[F.lit(None).cast("string").alias(c) for c in USER_COLUMNS]))
