"""App log routing and launch decoding.

A body is classified on its top level only:

* not a JSON object (NULL, malformed, array, plain text)  -> ``rejected``
* an object without a ``start`` key                       -> ``event``
* ``start`` is JSON null or its compact text has at most 10 characters
  (``{}``, ``{"a":1}``)                                    -> ``rejected``
* otherwise                                                -> ``start``

A start message becomes a launch row when ``ts`` is a JSON integer (epoch
milliseconds) and ``common.mid`` is a JSON string; start messages that fail
either go to quarantine with the reason.  Day and hour are computed in an
explicit zone, UTC by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions import jsonvalue as J
from shoppulse.functions import timecols as T

START_MIN_CHARS = 10  # a start object of this many characters or fewer is empty

START, EVENT, REJECTED = "start", "event", "rejected"

COMMON_FIELDS = ("uid", "ar", "ba", "ch", "md", "os", "vc")

LAUNCH_COLUMNS = ("mid", "uid", "ar", "ba", "ch", "md", "os", "vc",
                  "ts", "event_time", "log_date", "log_hour")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message: redelivered copies share (partition, offset)."""
    return messages.dropDuplicates(["partition", "offset"])


# Only the three top-level members the jobs read are materialised, as
# Variant so their JSON types stay visible; the rest of a body (display
# lists, free text of several KB) is skipped by the parser.
BODY_MEMBERS = "common: variant, start: variant, ts: variant"
# Epoch milliseconds of a launch: years 1 to 9999, a day inside the ends so
# that every zone's local date exists.
EARLIEST_TS, LATEST_TS = -62_135_510_400_000, 253_402_214_400_000


def with_body(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``_body``: the parsed ``common``, ``start`` and ``ts`` members,
    NULL when the text is not exactly one JSON object."""
    return J.with_object(messages, value_col, BODY_MEMBERS, "_body")


def topic_of(body) -> "F.Column":
    """Routing topic of a parsed body (see module doc)."""
    start = body.getField("start")
    return (F.when(body.isNull(), F.lit(REJECTED))
            .when(start.isNull(), F.lit(EVENT))
            .when(J.is_json_null(start)
                  | (F.length(J.compact_text(start)) <= START_MIN_CHARS), F.lit(REJECTED))
            .otherwise(F.lit(START)))


def route_logs(messages: DataFrame) -> DataFrame:
    """Each message with its destination topic; the value is untouched.

    Stateless; works on a stream.  Returns the input columns plus ``topic``.
    """
    parsed = with_body(messages)
    return parsed.select(*messages.columns, topic_of(F.col("_body")).alias("topic"))


def _launch_candidates(messages: DataFrame, tz: str) -> DataFrame:
    parsed = with_body(messages)
    body = F.col("_body")
    ts = J.as_type(body.getField("ts"), "$", "bigint")
    common = body.getField("common")
    ts_node = body.getField("ts")
    mid_node = J.node(common, "$.mid")
    return parsed.select(
        *messages.columns,
        (topic_of(body) == F.lit(START)).alias("_is_start"),
        J.is_string(mid_node).alias("_mid_ok"),
        (J.is_integer(ts_node) & F.coalesce(ts.between(EARLIEST_TS, LATEST_TS), F.lit(False)))
        .alias("_ts_ok"),
        J.as_text(common, "$.mid").alias("mid"),
        ts.alias("ts"),
        *[J.as_text(common, f"$.{f}").alias(f) for f in COMMON_FIELDS],
    ).where(F.col("_is_start"))


def launch_facts(messages: DataFrame, tz: str = "UTC", on_error: str = "quarantine") -> DataFrame:
    """Typed launch rows from app log messages.

    Columns: the transport columns of the input (except ``value``), then
    ``mid, uid, ar, ba, ch, md, os, vc`` exactly as sent, ``ts`` (epoch ms),
    ``event_time`` (instant), ``log_date`` and two-digit ``log_hour`` in
    ``tz``.  Copies of one message give identical rows; use
    :func:`distinct_messages` first where messages are counted.
    Stateless; works on a stream.

    ``on_error="quarantine"`` (the default) leaves start messages without a
    valid ``mid`` or ``ts`` out (see :func:`launch_quarantine`);
    ``on_error="fail"`` makes the job fail on the first such message.
    """
    keep = [c for c in messages.columns if c != "value"]
    cand = _launch_candidates(messages, tz)
    if on_error == "fail":
        # The check sits in the filter, ahead of the validity test, so it
        # sees every start message (an unused column would be pruned).
        ok = F.col("_mid_ok") & F.col("_ts_ok")
        cand = cand.where(F.assert_true(
            ok, F.concat(F.lit("undecodable start message at offset "),
                         F.col("offset").cast("string"))).isNull())
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    cand = cand.where(F.col("_mid_ok") & F.col("_ts_ok"))
    wall = T.epoch_ms_to_local(F.col("ts"), tz)
    return cand.select(
        *keep,
        "mid", *COMMON_FIELDS, "ts",
        T.epoch_ms_to_instant(F.col("ts")).alias("event_time"),
        T.local_date(wall).alias("log_date"),
        T.local_hour(wall).alias("log_hour"),
    )


def launch_quarantine(messages: DataFrame) -> DataFrame:
    """Start messages that cannot become launches, with ``error``:
    ``mid`` when ``common.mid`` is missing, null or not a string, else
    ``ts`` when ``ts`` is missing, not a JSON integer or outside the years
    1 to 9999.

    Returns the input columns plus ``error``.  Stateless.
    """
    cand = _launch_candidates(messages, "UTC")
    err = (F.when(~F.col("_mid_ok"), F.lit("mid"))
           .when(~F.col("_ts_ok"), F.lit("ts")))
    return (cand.withColumn("error", err).where(F.col("error").isNotNull())
            .select(*messages.columns, "error"))


def late_launches(launches: DataFrame) -> DataFrame:
    """Launches that arrived after their own UTC day had ended.

    ``lateness_ms`` = arrival in epoch ms (truncated) minus ``ts``.  Launches
    that arrive before their ``ts`` (clock skew) never qualify.
    """
    arrival_day = T.local_date(T.instant_to_local(F.col("arrival"), "UTC"))
    utc_day = T.local_date(T.epoch_ms_to_local(F.col("ts"), "UTC"))
    return (launches
            .where(arrival_day > utc_day)
            .select("partition", "offset", "mid", utc_day.alias("log_date"), "arrival",
                    (T.instant_millis(F.col("arrival")) - F.col("ts")).alias("lateness_ms")))
