"""Visits: a device's messages between two silences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions import jsonvalue as J
from shoppulse.operators.logs import START, distinct_messages, topic_of

SILENCE_MS = 1_800_000
# Messages are first grouped within stretches of this length, so that a
# device with a large share of all messages is spread over many tasks.
STRETCH_MS = 6 * 3_600_000


def without_bodies(messages: DataFrame) -> DataFrame:
    """``messages`` with what visits need of their bodies (``mid, ts,
    is_launch, is_page``) in place of ``value``.  ``mid`` is null unless the
    body is a JSON object with an integer ``ts`` and a text ``common.mid``."""
    parsed = J.with_object(messages, "value", "common: variant, start: variant, ts: variant, page: variant", "_body")
    body = F.col("_body")
    mid = J.node(body.getField("common"), "$.mid")
    return parsed.select(
        *[c for c in messages.columns if c != "value"],
        F.when(J.is_string(mid) & J.is_integer(body.getField("ts")), J.as_text(mid)).alias("mid"),
        J.as_type(body.getField("ts"), "$", "bigint").alias("ts"),
        (topic_of(body) == START).cast("int").alias("is_launch"),
        (body.getField("start").isNull() & J.is_object(body.getField("page"))).cast("int").alias("is_page"))


def device_messages(messages: DataFrame) -> DataFrame:
    """(mid, ts, is_launch, is_page) of every distinct message that tells its
    device and time.  Bodies are read first, so that they are not shuffled."""
    return distinct_messages(without_bodies(messages)).where("mid is not null").select(
        "mid", "ts", "is_launch", "is_page")


def _numbered(rows: DataFrame, keys: list[str], start: str, end: str, silence_ms: int) -> DataFrame:
    """Adds ``_visit``, which rises after each silence within ``keys``."""
    before = Window.partitionBy(*keys).orderBy(start, end)
    reached = F.max(end).over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col(start) - reached > silence_ms, F.lit(False)).cast("int")
    return rows.withColumn("_opens", opens).withColumn("_visit", F.sum("_opens").over(before))


MEASURES = ("messages", "launches", "page_views")


def visit_pieces(rows: DataFrame, silence_ms: int = SILENCE_MS) -> DataFrame:
    """Parts of visits, none across a multiple of ``STRETCH_MS``, from rows of
    :func:`device_messages`."""
    rows = rows.withColumn("_stretch", F.floor(F.col("ts") / STRETCH_MS))
    return _numbered(rows, ["mid", "_stretch"], "ts", "ts", silence_ms).groupBy(
        "mid", "_stretch", "_visit").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("messages"),
        F.sum("is_launch").alias("launches"), F.sum("is_page").alias("page_views")).drop("_stretch", "_visit")


def unite_visits(pieces: DataFrame, keys: list[str], silence_ms: int = SILENCE_MS,
                 measures: list | None = None) -> DataFrame:
    """Pieces of the same ``keys`` without a silence between them, as one row;
    ``measures`` are the aggregates beside its start and end."""
    return _numbered(pieces, keys, "start_ts", "end_ts", silence_ms).groupBy(*keys, "_visit").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        *(measures or [F.sum(c).alias(c) for c in MEASURES])).drop("_visit")


def device_sessions(messages: DataFrame, silence_ms: int = SILENCE_MS) -> DataFrame:
    """One row per visit: ``mid, start_ts, end_ts, messages, launches,
    page_views``.  A message more than ``silence_ms`` after the device's
    previous one, by ``ts``, opens a new visit."""
    return unite_visits(visit_pieces(device_messages(messages), silence_ms), ["mid"], silence_ms)
