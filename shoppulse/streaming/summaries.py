"""Live job that keeps one small summary of its devices per day.

A summary is a sketch of the set of devices.  Sketches of several days can be
united, so weekly and monthly numbers never need the days' logs again, and
neither a repeated message nor a replayed batch changes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators import logs, sketches
from shoppulse.sinks.tables import write_daily
from shoppulse.sources.tables import read_live_table
from shoppulse.streaming.runner import run_foreach_batch


def write_summaries(launches: DataFrame, path: str) -> None:
    """Add launches to the summaries of their days; other days stay as they are."""
    write_daily(sketches.daily_devices(launches), path, "log_date", keys=["log_date"],
                combine=lambda rows: rows.groupBy("log_date").agg(F.hll_union_agg("devices").alias("devices")))


def run_summaries(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                  tz: str = "UTC") -> StreamingQuery:
    """Keep the daily summaries current from the log stream.  A late launch
    counts for the day on which it happened."""
    return run_foreach_batch(messages, lambda batch, _: write_summaries(logs.launch_facts(batch, tz), path),
                             checkpoint, trigger)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return read_live_table(spark, path, "devices binary, log_date date")
