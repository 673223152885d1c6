"""Live job over the event topic: page views, displays, actions and errors.

Each kind has a table of its own under ``kind=<name>/``.  A micro-batch writes
all of them at once, filed under its arrival day and batch id, so that a
replay after a crash replaces exactly its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.functions import timecols as T
from shoppulse.operators import events
from shoppulse.operators.logs import distinct_messages
from shoppulse.sinks.tables import held, write_partitioned
from shoppulse.streaming.activity import not_written_before
from shoppulse.streaming.runner import run_foreach_batch

DETAIL_SCHEMA = ("`partition` int, `offset` bigint, mid string, page_id string, pos int, name string, item string, "
                 "ts bigint, kind string, ingest_date date, batch_id bigint")


def event_batch_writer(tables_path: str, quarantine_path: str, read_path: str):
    """foreachBatch function; ``read_path`` lists the event messages that were
    read, so that a copy delivered later is not written again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        found = events.event_bodies(distinct_messages(batch)).withColumn(
            "ingest_date", T.local_date(T.instant_to_local(F.col("arrival"), "UTC")))
        filed = ["ingest_date", "batch_id"]
        with held(not_written_before(found, read_path, batch_id).withColumn("batch_id", F.lit(batch_id))) as fresh:
            write_partitioned(events.event_details(fresh).drop("arrival"), tables_path, "kind", *filed)
            write_partitioned(fresh.where("not decodable").select("partition", "offset", "value", *filed),
                              quarantine_path, *filed)
            write_partitioned(fresh.select("partition", "offset", *filed), read_path, *filed)
    return write


def run_event_details(messages: DataFrame, tables_path: str, quarantine_path: str, read_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the four event tables, and a quarantine of event messages without
    a usable time or device."""
    return run_foreach_batch(messages, event_batch_writer(tables_path, quarantine_path, read_path), checkpoint, trigger)


def read_event_details(spark: SparkSession, tables_path: str) -> DataFrame:
    """All four tables, told apart by ``kind``; a filter on it reads only one."""
    return spark.read.schema(DETAIL_SCHEMA).parquet(tables_path).select(
        "kind", "partition", "offset", "pos", "mid", "page_id", "name", "item", "ts")
