"""Message streams: Kafka topics, or folders of transport-shaped files.

Every reader returns the transport columns ``partition, offset, arrival,
value`` (plus ``topic``), whatever the transport, so the operators never see
the difference.  The file transport is what replays, backfills and tests use:
a folder (or a filtered set of files) of Parquet with those columns.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators.joins import broadcast_if_bounded
from shoppulse.sources.tables import TOPIC_SCHEMA

# Upper bound on the partitions of one topic, for broadcasting positions.
MAX_TOPIC_PARTITIONS = 100_000


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("arrival"),
        F.col("value").cast("string").alias("value"),
    )


#: Stands for the latest offset in a Kafka start position.
KAFKA_LATEST = -1


def kafka_start(start: Mapping[str, Mapping[int, int]], partitions: Mapping[str, int]) -> str:
    """Start positions in the form that Spark's Kafka source takes.

    It wants an offset for every partition of every topic, so partitions
    without a saved one get the latest; ``partitions`` tells how many each
    topic has.  Saved partitions beyond that number are kept as well.
    """
    return json.dumps({
        topic: {str(p): int(start.get(topic, {}).get(p, KAFKA_LATEST))
                for p in sorted({*range(count), *start.get(topic, {})})}
        for topic, count in partitions.items()})


def read_topics(spark: SparkSession, bootstrap: str, topics: Iterable[str],
                start: Mapping[str, Mapping[int, int]] | None = None,
                options: Mapping[str, str] | None = None,
                min_partitions: int | None = None,
                partitions: Mapping[str, int] | None = None) -> DataFrame:
    """One stream over several Kafka topics (an implicit UNION ALL).

    ``start`` maps topic -> partition -> first offset to read.  It needs
    ``partitions``, the number of partitions of every topic; those it leaves
    out start from the latest offset, and without ``start`` all do.  Positions
    after the first run live in the query's checkpoint, not here.
    ``min_partitions`` splits large topic partitions into more tasks per
    micro-batch (Kafka's ``minPartitions``), so decoding is spread over the
    cluster without a shuffle when there are fewer topic partitions than
    task slots.
    """
    topics = list(topics)
    if start and not {*topics} <= {*(partitions or {})}:
        raise ValueError("start positions need the number of partitions of every topic")
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", kafka_start(start, {t: partitions[t] for t in topics})
                      if start else "latest"))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return _from_kafka(reader.load())


def read_each_topic(spark: SparkSession, bootstrap: str, topics: Iterable[str],
                    start: Mapping[str, Mapping[int, int]] | None = None,
                    options: Mapping[str, str] | None = None,
                    partitions: Mapping[str, int] | None = None) -> dict[str, DataFrame]:
    """One independent Kafka stream per topic, each with its own position
    (and so its own checkpoint once started)."""
    return {t: read_topics(spark, bootstrap, [t], {t: start[t]} if start and t in start else None, options,
                           partitions=partitions) for t in topics}


def starting_positions(messages: DataFrame, saved: Mapping[int, int] | None = None) -> DataFrame:
    """``partition, next_offset`` from which to go on reading a topic.

    It is the saved offset where there is one, else the position after the
    latest of ``messages``, all that the topic holds now.
    """
    latest = messages.groupBy("partition").agg((F.max("offset") + 1).alias("latest"))
    known = messages.sparkSession.createDataFrame(
        [(int(p), int(o)) for p, o in (saved or {}).items()], "`partition` int, saved bigint")
    return latest.join(known, "partition", "full").select("partition", F.coalesce("saved", "latest").alias("next_offset"))


def read_topic_files(spark: SparkSession, path: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None,
                     topic: str | None = None) -> DataFrame:
    """A stream over a folder of transport-shaped Parquet files.

    New files are picked up as they land; ``max_files_per_trigger`` bounds a
    micro-batch.  ``file_glob`` restricts the files read (for example one
    exported topic among several tables in the same folder).
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(path)
    return df.withColumn("topic", F.lit(topic)) if topic else df


def from_offsets(messages: DataFrame, start: Mapping[int, int] | DataFrame) -> DataFrame:
    """Messages at or after a saved position, per topic partition.

    ``start`` is either a mapping partition -> first offset or a frame with
    columns ``partition, start_offset``.  Partitions without a start are read
    from the beginning.  The frame form is joined, broadcast once it is
    checked to hold at most one row per plausible topic partition; a mapping
    becomes a column expression.
    """
    if isinstance(start, DataFrame):
        positions = broadcast_if_bounded(start, MAX_TOPIC_PARTITIONS)
        joined = messages.join(positions, "partition", "left")
        return joined.where(F.col("start_offset").isNull()
                            | (F.col("offset") >= F.col("start_offset"))).drop("start_offset")
    if not start:
        return messages
    cond = None
    for part, first in start.items():
        c = (F.col("partition") == F.lit(int(part))) & (F.col("offset") < F.lit(int(first)))
        cond = c if cond is None else cond | c
    return messages.where(~cond)
