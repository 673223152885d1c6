"""Reading topics that each keep their own position.

A topic's positions are the next offset of every partition.  They are stored
beside the messages read so far, so a new job, or one that lost its
checkpoint, goes on where the last one stopped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.logs import distinct_messages
from shoppulse.sinks.tables import held, read_keyed, replace_snapshot
from shoppulse.sources.topics import from_offsets, starting_positions
from shoppulse.streaming.runner import run_foreach_batch


def keep_positions(messages: DataFrame, positions_path: str, saved: Mapping[int, int] | None = None) -> None:
    """Store a topic's first positions, unless it has some already.

    ``messages`` is what the topic holds now: partitions without a saved
    offset start after it.
    """
    if read_keyed(messages.sparkSession, positions_path) is None:
        replace_snapshot(starting_positions(messages, saved).select(
            "partition", F.lit(None).cast("bigint").alias("start_offset"), "next_offset",
            F.lit(-1).cast("bigint").alias("batch_id")), positions_path)


def topic_batch_writer(out_path: str, positions_path: str):
    """foreachBatch function: add the messages at or after the positions, each
    once, and move the positions on.

    The positions remember where their batch began, so that a replayed batch
    reads, and replaces, exactly its own messages.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_keyed(spark, positions_path)
        start = stored.select("partition", F.when(F.col("batch_id") == batch_id, F.col("start_offset"))
                              .otherwise(F.col("next_offset")).alias("start_offset"))
        with held(from_offsets(distinct_messages(batch), start)) as fresh:
            (fresh.select("partition", "offset", "arrival", "value", F.lit(batch_id).alias("batch_id"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(out_path))
            reached = fresh.groupBy("partition").agg((F.max("offset") + 1).alias("reached"))
            replace_snapshot(start.join(reached, "partition", "full").select(
                "partition", "start_offset", F.greatest("start_offset", "reached").alias("next_offset"),
                F.lit(batch_id).cast("bigint").alias("batch_id")), positions_path)
    return write


def run_topic(messages: DataFrame, out_path: str, positions_path: str, checkpoint: str,
              trigger: dict | None = None) -> StreamingQuery:
    """Store a topic's messages from its own positions on; see
    :func:`keep_positions` for the first ones."""
    return run_foreach_batch(messages, topic_batch_writer(out_path, positions_path), checkpoint, trigger)
