"""Starting streaming queries with the package's defaults."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoppulse.sources.tables import spread_input


# Micro-batch cadence of the live jobs.
DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
# Process everything available, then stop: backfills, replays and tests.
BACKFILL_TRIGGER = {"availableNow": True}


def run_foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                      trigger: dict | None = None, name: str | None = None,
                      output_mode: str = "append") -> StreamingQuery:
    """Run ``fn(batch_frame, batch_id)`` per micro-batch under a checkpoint.

    A micro-batch whose write failed is replayed with the same id and the
    same rows after a restart, so ``fn`` must be idempotent.  A batch that
    arrives in fewer splits than there are task slots is spread over them
    before ``fn`` decodes it.
    """
    def spread_then(batch: DataFrame, batch_id: int) -> None:
        fn(spread_input(batch), batch_id)

    writer = (df.writeStream.outputMode(output_mode).foreachBatch(spread_then)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def run_file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Append a stream to files; Spark's file sink commit log makes each
    micro-batch land exactly once."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start(path)


def wait_all(queries: list[StreamingQuery]) -> None:
    """Block until each query stops (``availableNow`` queries stop by
    themselves once the input is consumed); re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
