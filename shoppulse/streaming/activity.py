"""Live jobs over the app log stream.

* :func:`run_log_collect` -- archive every raw body and route every message
  to its topic folder.
* :func:`run_dau` -- keep the day-partitioned table of each device's first
  launch per day.
* :func:`run_dedup_launches` -- pass the first arriving launch per device
  and day with state that expires behind an event-time watermark.
* :func:`run_hourly_live` -- keep first-arrival device-days and the hourly
  counts of each touched day.
* :func:`run_first_seen` -- keep the per-device first-seen table, from which
  the devices first seen per day are counted.

Every job takes a stream of transport-shaped messages (``partition, offset,
arrival, value``) from :mod:`shoppulse.sources.topics` and a checkpoint
folder; restarting on the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.functions import timecols as T
from shoppulse.operators import activity, logs
from shoppulse.session import path_exists
from shoppulse.sinks import files
from shoppulse.sinks.tables import (BUCKET_COL, held, in_days, read_keyed_buckets, write_daily,
                                    write_keyed_buckets, write_partitioned)
from shoppulse.streaming.runner import run_file_sink, run_foreach_batch

DAY_TABLE_ORDER = ("ts", "arrival", "partition", "offset")
ARRIVAL_ORDER = ("arrival", "partition", "offset")
# Default event-time delay for the expiring launch de-duplication; at least
# a whole local day plus the zone offset so a day is complete before its
# state goes.
DEDUP_DELAY = "48 hours"


WRITTEN_SCHEMA = "`partition` int, `offset` bigint, ingest_date date, batch_id bigint"


def not_written_before(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """``rows`` without messages that earlier micro-batches have written to
    the table at ``path``, which is filed by arrival day and batch.

    A redelivered copy carries the arrival instant and offset of its message,
    so only the batch's arrival days and range of offsets are looked up.
    """
    spark = rows.sparkSession
    reach = rows.agg(F.min("offset").alias("low"), F.max("offset").alias("high")).first()
    if reach["low"] is None or not path_exists(spark, path):
        return rows
    days = [r[0] for r in rows.select("ingest_date").distinct().collect()]
    written = (spark.read.schema(WRITTEN_SCHEMA).parquet(path)
               .where(in_days("ingest_date", days) & (F.col("batch_id") != batch_id)
                      & F.col("offset").between(reach["low"], reach["high"]))
               .select("partition", "offset"))
    return rows.join(written, ["partition", "offset"], "left_anti")


def log_collect_batch_writer(archive_path: str, topics_path: str):
    """foreachBatch function: archive and route the messages of a batch that
    no earlier batch has written.  A replayed batch replaces its own files."""
    def write(batch: DataFrame, batch_id: int) -> None:
        routed = logs.route_logs(logs.distinct_messages(batch)).withColumn(
            "ingest_date", T.local_date(T.instant_to_local(F.col("arrival"), "UTC")))
        with held(routed) as rows, held(not_written_before(rows, topics_path, batch_id)) as fresh:
            files.archive_logs(fresh, archive_path, batch_id)
            write_partitioned(
                fresh.select("partition", "offset", "value", "topic", "ingest_date")
                .withColumn("batch_id", F.lit(batch_id)),
                topics_path, "topic", "ingest_date", "batch_id")
    return write


def run_log_collect(messages: DataFrame, archive_path: str, topics_path: str,
                    checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Archive raw bodies by UTC arrival day and write routed messages
    (``partition, offset, topic, value``) under one folder per topic.

    Every message is written once, however late it is read and whatever the
    order of arrival.
    """
    return [run_foreach_batch(messages, log_collect_batch_writer(archive_path, topics_path),
                              checkpoint, trigger)]


def first_rows_of_batch(launches: DataFrame, by: str) -> DataFrame:
    """Within one micro-batch, the first launch per device and day."""
    first = activity.first_launches(launches, by=by)
    return first.select(*logs.LAUNCH_COLUMNS, "arrival", "partition", "offset")


def dau_batch_writer(table_path: str, tz: str = "UTC"):
    """foreachBatch function merging a batch of messages into the daily
    active-device table (earliest launch per device and day wins)."""
    order = [F.col(c).asc() for c in DAY_TABLE_ORDER]

    def write(batch: DataFrame, batch_id: int) -> None:
        with held(first_rows_of_batch(logs.launch_facts(batch, tz), by="event_time")) as rows:
            write_daily(rows, table_path, "log_date", keys=["mid", "log_date"], order=order)
    return write


def run_dau(messages: DataFrame, table_path: str, checkpoint: str,
            trigger: dict | None = None, tz: str = "UTC") -> StreamingQuery:
    """Keep the day-partitioned table of each device's earliest launch per
    day.  No launch is dropped for lateness: a late, earlier launch replaces
    the stored row, and only the days a batch touches are rewritten."""
    return run_foreach_batch(messages, dau_batch_writer(table_path, tz), checkpoint, trigger)


def read_dau_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*logs.LAUNCH_COLUMNS)


# Shortest delay that still spans a whole local day plus a zone offset.
MIN_DEDUP_HOURS = 25

_DELAY = re.compile(r"^\s*(\d+)\s*(second|minute|hour|day)s?\s*$")
_UNIT_HOURS = {"second": 1 / 3600, "minute": 1 / 60, "hour": 1, "day": 24}


def delay_hours(delay: str) -> float:
    """Hours in a delay written like ``48 hours`` or ``2 days``."""
    m = _DELAY.match(delay.lower())
    if not m:
        raise ValueError(f"delay must look like '48 hours', not {delay!r}")
    return int(m.group(1)) * _UNIT_HOURS[m.group(2)]


def dedup_launches(launches: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    """First arriving launch per (mid, log_date) across micro-batches.

    Launches more than ``delay`` behind the largest event time seen in
    earlier batches are dropped; state of a pair expires once the watermark
    passes it.  ``delay`` must be at least 25 hours, so a day's state lives
    until that day is over in every zone.
    """
    if delay_hours(delay) < MIN_DEDUP_HOURS:
        raise ValueError(f"delay {delay!r} is shorter than {MIN_DEDUP_HOURS} hours")
    return (launches.withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(["mid", "log_date"]))


def run_dedup_launches(messages: DataFrame, path: str, checkpoint: str,
                       delay: str = DEDUP_DELAY, trigger: dict | None = None,
                       tz: str = "UTC") -> StreamingQuery:
    """Append each device-day's first arriving launch (``mid, log_date,
    ts``) to files, exactly once per pair."""
    firsts = dedup_launches(logs.launch_facts(messages, tz), delay)
    return run_file_sink(firsts.select("mid", "log_date", "ts"), path, checkpoint,
                         trigger=trigger)


def hourly_batch_writer(device_path: str, counts_path: str, tz: str = "UTC"):
    """foreachBatch function: merge first-arriving device-days, then rewrite
    the hourly counts of the days the batch touched."""
    order = [F.col(c).asc() for c in ARRIVAL_ORDER]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = first_rows_of_batch(logs.launch_facts(batch, tz), by="arrival")
        with held(rows.select("mid", "log_date", "log_hour", *ARRIVAL_ORDER)) as firsts:
            days = write_daily(firsts, device_path, "log_date", keys=["mid", "log_date"],
                               order=order)
        if not days:
            return
        spark = batch.sparkSession
        touched = spark.read.parquet(device_path).where(F.col("log_date").isin(days))
        write_partitioned(activity.hourly_counts(touched), counts_path, "log_date")
    return write


def run_hourly_live(messages: DataFrame, device_path: str, counts_path: str,
                    checkpoint: str, trigger: dict | None = None,
                    tz: str = "UTC") -> StreamingQuery:
    """Live hourly active-device counts per day: a device-day counts once,
    in the hour of its first-arriving launch; late launches are kept."""
    return run_foreach_batch(messages, hourly_batch_writer(device_path, counts_path, tz),
                             checkpoint, trigger)


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return spark.read.parquet(counts_path).select("log_date", "log_hour", "dau")


FIRST_SEEN_COLUMNS = ("mid", "first_ts", "first_date", "launches")


def _merge_first_seen(rows: DataFrame) -> DataFrame:
    """Stored and incoming first-seen rows of the same devices, merged: the
    earlier first launch wins and launch counts add up.  Incoming rows of a
    piece the table has already absorbed (a replay) are ignored."""
    seen = F.max(F.when(F.col("_incoming") == 0, F.col("last_piece"))).over(
        Window.partitionBy("mid"))
    fresh = rows.withColumn("_seen", seen).where(
        (F.col("_incoming") == 0) | F.col("_seen").isNull()
        | (F.col("last_piece") > F.col("_seen")))
    merged = fresh.groupBy("mid", BUCKET_COL).agg(
        F.min("first_ts").alias("first_ts"), F.sum("launches").alias("launches"),
        F.max("last_piece").alias("last_piece"))
    return merged.withColumn(
        "first_date", T.local_date(T.epoch_ms_to_local(F.col("first_ts"), "UTC")))


def update_first_seen(launches: DataFrame, path: str, piece: int) -> None:
    """Fold one piece of launch rows (pieces numbered in arrival order, each
    message in exactly one piece) into the keyed per-device first-seen table.

    Only the hash buckets of the piece's devices are rewritten; applying a
    piece twice changes nothing, and the pieces together give the same table
    as a rebuild from all launches.
    """
    per_device = logs.distinct_messages(launches).groupBy("mid").agg(
        F.min("ts").alias("first_ts"), F.count("*").alias("launches"))
    rows = per_device.select(
        "mid", "first_ts",
        T.local_date(T.epoch_ms_to_local(F.col("first_ts"), "UTC")).alias("first_date"),
        "launches", F.lit(piece).cast("bigint").alias("last_piece"))
    write_keyed_buckets(rows, path, ["mid"], combine=_merge_first_seen)


def run_first_seen(messages: DataFrame, path: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep the per-device first-seen table from the log stream; each
    micro-batch is one piece, numbered by its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        update_first_seen(logs.launch_facts(batch), path, batch_id)
    return run_foreach_batch(messages, write, checkpoint, trigger)


def read_first_seen(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed_buckets(spark, path).select(*FIRST_SEEN_COLUMNS)


def read_new_devices(spark: SparkSession, path: str) -> DataFrame:
    """(log_date, new_mid) from the maintained first-seen table; a late,
    earlier launch has moved its device to the earlier day."""
    return activity.new_devices_from_first_seen(read_first_seen(spark, path))
