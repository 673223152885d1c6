"""Batch jobs that land raw messages: the archive, topic folders, replays
from saved positions, and rebuilding a day of the active-device table from
the archive.

Each ``*_SQL`` constant is the DuckDB statement that states the same result
over the raw tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import activity, logs
from shoppulse.plans.common import LAUNCHES_SQL, REPORT_DATE, app_log
from shoppulse.session import work_dir
from shoppulse.sinks import files
from shoppulse.sinks.tables import held, keep_first, write_daily
from shoppulse.sources.topics import from_offsets

# Columns of the daily active-device table, plus the arrival position that
# breaks ties between launches of equal ``ts``.
DAILY_COLUMNS = logs.LAUNCH_COLUMNS
DAILY_ORDER = ("ts", "arrival", "partition", "offset")


def archive_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every distinct message's body by UTC arrival day, and read
    the archive back."""
    out = work_dir(spark, "archive")
    files.archive_logs(logs.distinct_messages(app_log(spark, tables_dir)), out)
    return files.read_archive(spark, out)


ARCHIVE_LOGS_SQL = """
SELECT CAST(timezone('UTC', arrival) AS DATE) AS ingest_date, value
FROM (SELECT DISTINCT "partition", "offset", arrival, value FROM app_log)
WHERE value IS NOT NULL
"""


def write_topic_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every distinct message, write it under its topic's folder and
    read the folders back."""
    routed = logs.route_logs(logs.distinct_messages(app_log(spark, tables_dir)))
    out = work_dir(spark, "topics")
    files.write_topics(routed.select("topic", "value"), out)
    return files.read_topic_folders(spark, out).select("topic", "value")


WRITE_TOPIC_FOLDERS_SQL = f"""
WITH {LAUNCHES_SQL}
SELECT topic, value FROM routed
"""

REPLAY_SKIP = 1000


def read_topics_from_offsets(spark: SparkSession, tables_dir: str,
                             skip: int = REPLAY_SKIP) -> DataFrame:
    """Replay the log topic from a saved position per partition: each
    partition's smallest offset plus ``skip``.

    The positions form a map with one entry per topic partition -- the same
    small map a Kafka ``startingOffsets`` option takes -- so it is gathered
    on the driver and applied as a filter, without a join.
    """
    msgs = app_log(spark, tables_dir)
    starts = {r["partition"]: r["start"] for r in
              msgs.groupBy("partition").agg((F.min("offset") + skip).alias("start")).collect()}
    replay = from_offsets(msgs, starts)
    return logs.distinct_messages(replay).select("partition", "offset", "arrival", "value")


READ_TOPICS_FROM_OFFSETS_SQL = f"""
WITH m AS (SELECT DISTINCT "partition", "offset", arrival, value FROM app_log),
s AS (SELECT "partition", min("offset") + {REPLAY_SKIP} AS start FROM app_log GROUP BY 1)
SELECT m."partition", m."offset", m.arrival, m.value
FROM m JOIN s ON m."partition" = s."partition"
WHERE m."offset" >= s.start
"""


def first_launch_rows(launches: DataFrame) -> DataFrame:
    """Rows of the daily active-device table (with their arrival position)."""
    first = activity.first_launches(launches, by="event_time")
    return first.select(*DAILY_COLUMNS, "arrival", "partition", "offset")


def rebuild_day_from_archive(spark: SparkSession, archive_path: str, table_path: str,
                             date, tz: str = "UTC") -> DataFrame:
    """Rebuild one day's partition of the daily active-device table from the
    raw archive (all arrival days), replacing what the day held.  Only that
    partition is rewritten.  Returns the rebuilt rows.

    The archive keeps bodies only, so among launches of equal ``ts`` any one
    may supply the other columns.
    """
    day = dt.date.fromisoformat(date) if isinstance(date, str) else date
    bodies = files.read_archive(spark, archive_path)
    launches = logs.launch_facts(bodies.select("value"), tz).where(F.col("log_date") == F.lit(day))
    rows = activity.first_launches(launches, by="event_time", tie_break=())
    rebuilt = rows.select(*DAILY_COLUMNS,
                          F.lit(None).cast("timestamp").alias("arrival"),
                          F.lit(None).cast("int").alias("partition"),
                          F.lit(None).cast("bigint").alias("offset"))
    # The day's folder is written directly, so that it ends up empty when the
    # archive has no launches for the day.
    rebuilt.drop("log_date").write.mode("overwrite").parquet(f"{table_path}/log_date={day}")
    return rebuilt


def daily_dau_table(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write every device's first launch per day into the table at ``path``.

    The earliest launch per device and day is the same with redelivered
    copies, so messages are not de-duplicated first.
    """
    write_daily(first_launch_rows(logs.launch_facts(app_log(spark, tables_dir))), path, "log_date",
                keys=["mid", "log_date"], order=[F.col(c).asc() for c in DAILY_ORDER])


def write_daily_dau(spark: SparkSession, tables_dir: str, batches: Sequence[int] = (0, 1, 1, 2, 3)) -> DataFrame:
    """The daily active-device table, written in batches by arrival, and read
    back.

    The range of arrivals is cut into equal parts; ``batches`` says in which
    order they are written.  One is written twice, as after a crash.  Each
    write merges the batch's first launches into the stored ones, and only
    those are kept in memory between the writes.
    """
    launches = logs.launch_facts(app_log(spark, tables_dir))
    at = F.unix_micros("arrival")
    reach = app_log(spark, tables_dir).agg(F.min(at).alias("low"), F.max(at).alias("high")).first()
    path = work_dir(spark, "daily_dau")
    order = [F.col(c).asc() for c in DAILY_ORDER]
    parts = max(batches) + 1
    width = ((reach.high or 0) - (reach.low or 0)) // parts + 1
    part = F.floor((at - F.lit(reach.low or 0)) / width).cast("int")
    firsts = keep_first(launches.select(*DAILY_COLUMNS, "arrival", "partition", "offset", part.alias("_part")),
                        ["mid", "log_date", "_part"], order)
    with held(firsts) as rows:
        for batch in batches:
            write_daily(rows.where(F.col("_part") == batch).drop("_part"), path, "log_date",
                        keys=["mid", "log_date"], order=order)
    return spark.read.schema(rows.drop("_part").schema).parquet(path).select("mid", "log_date", "ts", "uid")


WRITE_DAILY_DAU_SQL = f"""
WITH {LAUNCHES_SQL}
SELECT mid, log_date, ts, uid FROM launch
QUALIFY row_number() OVER (PARTITION BY mid, log_date
                           ORDER BY ts, arrival, "partition", "offset") = 1
"""


def dau_backfill_from_archive(spark: SparkSession, tables_dir: str,
                              date: str = REPORT_DATE) -> DataFrame:
    """Archive the log, build the daily active-device table from the live
    launches, rebuild ``date`` from the archive and read that day back."""
    msgs = logs.distinct_messages(app_log(spark, tables_dir))
    archive = work_dir(spark, "archive")
    files.archive_logs(msgs, archive)
    table_path = work_dir(spark, "dau")
    order = [F.col(c).asc() for c in DAILY_ORDER]
    write_daily(first_launch_rows(logs.launch_facts(msgs)), table_path, "log_date",
                keys=["mid", "log_date"], order=order)
    rebuild_day_from_archive(spark, archive, table_path, date)
    day = dt.date.fromisoformat(date)
    back = spark.read.parquet(table_path).where(F.col("log_date") == F.lit(day))
    return back.select("mid", "log_date", "ts", "log_hour")


DAU_BACKFILL_FROM_ARCHIVE_SQL = f"""
WITH {LAUNCHES_SQL}
SELECT mid, log_date, min(ts) AS ts, strftime(epoch_ms(min(ts)), '%H') AS log_hour
FROM launch WHERE log_date = DATE '{REPORT_DATE}'
GROUP BY mid, log_date
"""
