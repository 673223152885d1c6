"""File sinks for raw messages: the text archive and per-topic folders.

Both accept batch or streaming frames.  For streams they use Spark's file
sink, whose commit log makes each micro-batch land exactly once; reading the
folder back through Spark honours that log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.functions import timecols as T

# Archived bodies are separated by a line feed.  The rare body that holds a
# line feed itself has it written as the escape character and an ``n``; all
# other bodies stand in the files exactly as they were sent.
ARCHIVE_LINE_SEP = "\n"
_ESCAPE = "\x1e"


def _swapped(value: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        value = F.replace(value, F.lit(old), F.lit(new))
    return value


def archive_rows(messages: DataFrame) -> DataFrame:
    """(ingest_date, value) of every message with a non-NULL body, dated by
    the UTC day of its arrival; the body as one line of text."""
    return messages.where(F.col("value").isNotNull()).select(
        T.local_date(T.instant_to_local(F.col("arrival"), "UTC")).alias("ingest_date"),
        _swapped(F.col("value"), [(_ESCAPE, _ESCAPE + "e"), ("\n", _ESCAPE + "n")]).alias("value"))


def archive_logs(messages: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Add raw bodies as text files under ``ingest_date=YYYY-MM-DD``.

    Earlier files are never rewritten.  Rows are rebalanced by day first, so
    each day gets few, full files.  The frame should hold each message once
    (see ``distinct_messages``).  With ``batch_id`` the files lie in a folder
    of that micro-batch below the day, which a replay of the batch replaces.
    """
    rows = archive_rows(messages).hint("rebalance", "ingest_date")
    if batch_id is None:
        writer = rows.write.mode("append").partitionBy("ingest_date")
    else:
        writer = (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic")
                  .partitionBy("ingest_date", "batch_id"))
    writer.option("lineSep", ARCHIVE_LINE_SEP).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive as (ingest_date, value), one row per archived body."""
    df = spark.read.option("lineSep", ARCHIVE_LINE_SEP).text(path)
    value = _swapped(F.col("value"), [(_ESCAPE + "n", "\n"), (_ESCAPE + "e", _ESCAPE)])
    return df.select(F.col("ingest_date").cast("date").alias("ingest_date"), value.alias("value"))


def write_topics(df: DataFrame, path: str, checkpoint: str | None = None,
                 trigger: dict | None = None, fmt: str = "parquet") -> StreamingQuery | None:
    """Write each row under the folder of the topic named in its ``topic``
    column (``topic=<name>/``)."""
    if df.isStreaming:
        writer = (df.writeStream.format(fmt).outputMode("append").partitionBy("topic")
                  .option("checkpointLocation", checkpoint))
        return writer.trigger(**(trigger or {"availableNow": True})).start(path)
    df.hint("rebalance", "topic").write.mode("append").partitionBy("topic").format(fmt).save(path)
    return None


def write_topics_kafka(df: DataFrame, bootstrap: str, checkpoint: str | None = None,
                       trigger: dict | None = None) -> StreamingQuery | None:
    """Send each row to the Kafka topic named in its ``topic`` column, with
    ``key`` (optional) and ``value`` as the message."""
    cols = [c for c in ("topic", "key", "value", "headers") if c in df.columns]
    out = df.select(*cols)
    if out.isStreaming:
        writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
                  .option("checkpointLocation", checkpoint))
        return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap).save()
    return None


def read_topic_folders(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Everything written by :func:`write_topics`, with its ``topic``."""
    return spark.read.format(fmt).load(path)
