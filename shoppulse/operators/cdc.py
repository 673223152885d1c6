"""Database change feeds: unpacking envelopes into change rows and routing
them to one topic per table.

Two dialects carry the same changes:

* Canal: ``{"table", "type", "id", "isDdl", "data": [row, ...], ...}`` with
  upper-case operations and every row value as text.  Each element of
  ``data`` is one change; ``pos`` is its 0-based index, ``version`` the
  envelope ``id`` (rising with commit order).
* Maxwell: ``{"table", "type", "xid", "data": {row}, ...}`` with lower-case
  operations, bare numbers, one change per message; ``version`` is ``xid``.

A change row has ``partition, offset, arrival, version, pos, table, op,
row_id`` and ``row`` (the changed row as Variant, so numbers keep their
digits and values keep their JSON types).  ``data`` -- the row as JSON
text -- is produced at the edges with :func:`with_data_text`.
Everything here is stateless and works on streams.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions import jsonvalue as J

# Tables the downstream layers consume, and the operations kept for them.
ODS_TABLES = ("order_info", "order_detail", "user_info", "base_province",
              "base_category3", "sku_info", "spu_info", "base_trademark")
ODS_OPS = ("insert", "update", "bootstrap-insert")
# Tables for which only inserts are kept: orders are immutable facts
# downstream; their status changes are not replayed.
INSERT_ONLY_TABLES = ("order_info",)
TOPIC_PREFIX = "ods_"

# Envelope members the jobs read, as Variant so their JSON types stay
# visible; ``old``, ``sql`` and column type lists are skipped by the parser.
ENVELOPE_MEMBERS = ("`table`: variant, type: variant, id: variant, xid: variant, "
                    "isDdl: variant, data: variant, es: variant")


def _envelope(messages: DataFrame) -> DataFrame:
    return J.with_object(messages, "value", ENVELOPE_MEMBERS, "_env")


def _header_ok(env: Column) -> Column:
    return (env.isNotNull() & J.is_string(env.getField("table"))
            & J.is_string(env.getField("type")))


def canal_changes(messages: DataFrame, with_time: bool = False) -> DataFrame:
    """One change row per element of ``data`` of each valid Canal envelope.

    Valid: a JSON object with string ``table``, string ``type`` and an array
    ``data``.  Null or empty ``data`` (DDL messages) gives no rows; ``op`` is
    ``type`` lower-cased.  ``with_time`` adds ``changed_at``, when the
    database made the change, in epoch milliseconds.
    """
    env = F.col("_env")
    time = ["changed_at"] if with_time else []
    rows = J.as_type(env.getField("data"), "$", "array<variant>")
    parsed = _envelope(messages).select(
        "partition", "offset", "arrival", _header_ok(env).alias("_ok"),
        J.as_type(env.getField("id"), "$", "bigint").alias("version"),
        J.as_text(env.getField("table")).alias("table"),
        F.lower(J.as_text(env.getField("type"))).alias("op"),
        J.as_type(env.getField("es"), "$", "bigint").alias("changed_at"),
        rows.alias("_rows"))
    valid = parsed.where(F.col("_ok") & F.col("_rows").isNotNull())
    exploded = valid.select(
        "partition", "offset", "arrival", "version", "table", "op", "changed_at",
        F.posexplode("_rows").alias("pos", "row"))
    return exploded.select(
        "partition", "offset", "arrival", "version", F.col("pos").cast("int").alias("pos"),
        "table", "op", J.as_text(F.col("row"), "$.id").alias("row_id"), "row", *time)


def maxwell_changes(messages: DataFrame) -> DataFrame:
    """One change row per valid Maxwell message.

    Valid: a JSON object with string ``table``, string ``type`` and an object
    ``data`` (``{}`` counts, as in bootstrap markers).  ``op`` is ``type`` as
    sent; ``pos`` is 0.
    """
    env = F.col("_env")
    data = env.getField("data")
    parsed = _envelope(messages).select(
        "partition", "offset", "arrival", (_header_ok(env) & J.is_object(data)).alias("_ok"),
        J.as_type(env.getField("xid"), "$", "bigint").alias("version"),
        F.lit(0).alias("pos"),
        J.as_text(env.getField("table")).alias("table"),
        J.as_text(env.getField("type")).alias("op"),
        J.as_text(data, "$.id").alias("row_id"),
        data.alias("row"))
    return parsed.where(F.col("_ok")).drop("_ok")


def with_data_text(changes: DataFrame) -> DataFrame:
    """Adds ``data``: the changed row as compact JSON text."""
    return changes.withColumn("data", F.to_json(F.col("row")))


def route_changes(changes: DataFrame, tables: Iterable[str] = ODS_TABLES,
                  ops: Iterable[str] = ODS_OPS,
                  insert_only: Iterable[str] = INSERT_ONLY_TABLES) -> DataFrame:
    """Keeps the changes the downstream layers need and names their topic
    (``ods_`` + table).  Table names and operations compare exactly."""
    tables, ops, insert_only = list(tables), list(ops), list(insert_only)
    keep = F.col("table").isin(tables) & F.col("op").isin(ops)
    if insert_only:
        keep = keep & (~F.col("table").isin(insert_only) | (F.col("op") == F.lit("insert")))
    return (changes.where(keep)
            .withColumn("topic", F.concat(F.lit(TOPIC_PREFIX), F.col("table"))))


def quarantine(messages: DataFrame, dialect: str) -> DataFrame:
    """Messages that yield no change row, with ``reason``:

    ``malformed`` (NULL, not JSON, not an object), ``ddl`` (Canal
    ``isDdl: true`` without rows), ``no_table`` (``table`` or ``type`` missing or not
    text), ``no_data`` (``data`` missing, null, not an array or empty for
    Canal, not an object for Maxwell).  Returns the input columns plus
    ``dialect`` and ``reason``.
    """
    env = F.col("_env")
    parsed = _envelope(messages)
    if dialect == "canal":
        rows = J.as_type(env.getField("data"), "$", "array<variant>")
        has_rows = F.coalesce(F.size(rows) > 0, F.lit(False))
        ddl = env.getField("isDdl")
        is_ddl = F.coalesce(J.as_type(ddl, "$", "boolean")
                            & (J.kind(ddl) == F.lit("BOOLEAN")), F.lit(False))
    elif dialect == "maxwell":
        has_rows = J.is_object(env.getField("data"))
        is_ddl = F.lit(False)
    else:
        raise ValueError(f"unknown dialect {dialect!r}")
    reason = (F.when(env.isNull(), F.lit("malformed"))
              .when(is_ddl & ~has_rows, F.lit("ddl"))
              .when(~_header_ok(env), F.lit("no_table"))
              .when(~has_rows, F.lit("no_data")))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*messages.columns, F.lit(dialect).alias("dialect"), "reason"))


def latest_per_key(changes: DataFrame, keys: list[str],
                   order: list[Column]) -> DataFrame:
    """The newest change per key under ``order`` (highest first).

    ``row_number() = 1``; Spark keeps only the top row of each key in each
    task before the shuffle, so hot keys do not pile up.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return (changes.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def version_order_desc() -> list[Column]:
    """Newest first: envelope version, position in it, then arrival."""
    return [F.col("version").desc_nulls_last(), F.col("pos").desc(),
            F.col("arrival").desc(), F.col("offset").desc()]


def feed_differences(canal: DataFrame, maxwell: DataFrame) -> DataFrame:
    """Rows for which the two feeds delivered different numbers of changes:
    ``table, row_id, canal_changes, maxwell_changes``.

    Both inputs are change rows.  A change counts once however often its
    message was resent; changes without a row id are ignored.
    """
    both = (route_changes(canal).withColumn("_canal", F.lit(1))
            .unionByName(route_changes(maxwell).withColumn("_canal", F.lit(0)))
            .where(F.col("row_id").isNotNull())
            .select("table", "row_id", "version", "pos", "_canal").distinct())
    counts = both.groupBy("table", "row_id").agg(
        F.count_if(F.col("_canal") == 1).alias("canal_changes"),
        F.count_if(F.col("_canal") == 0).alias("maxwell_changes"))
    return counts.where("canal_changes != maxwell_changes")
