"""Live job over the app log: every device's visits, late messages included.

The visits table is filed by UTC day.  A micro-batch is first reduced to its
own visits; these are then united with the stored ones of the days it touches,
so closed days are neither read nor rewritten.  A visit that goes on over
midnight has one row per day, and reading puts them together.

Counts must not rise when a batch is replayed after a crash.  Every stored row
therefore names the last batch it took in, and ignores that batch from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.functions import timecols as T
from shoppulse.operators.logs import distinct_messages
from shoppulse.operators.sessions import MEASURES, SILENCE_MS, unite_visits, visit_pieces, without_bodies
from shoppulse.sinks.tables import held, write_daily, write_partitioned
from shoppulse.sources.tables import read_live_table
from shoppulse.streaming.activity import not_written_before
from shoppulse.streaming.runner import run_foreach_batch

DAY_MS = 86_400_000
# ``day`` counts days since 1970, so that any whole number can be a time.
VISIT_SCHEMA = ("mid string, start_ts bigint, end_ts bigint, messages bigint, launches bigint, page_views bigint, "
                "last_batch bigint, day bigint")


def merge_visits(rows: DataFrame) -> DataFrame:
    """Stored and incoming visits of a day, united.  Incoming ones count only
    where no stored visit beside them has taken in their batch already."""
    stored, incoming = F.col("_incoming") == 0, F.col("_incoming") == 1
    taken = F.max(F.when(stored, F.col("last_batch")))
    batch = F.max(F.when(incoming, F.col("last_batch")))
    again = F.coalesce(taken >= batch, F.lit(False))
    measures = [(F.coalesce(F.sum(F.when(stored, F.col(c))), F.lit(0))
                 + F.when(again, 0).otherwise(F.coalesce(F.sum(F.when(incoming, F.col(c))), F.lit(0)))).alias(c)
                for c in MEASURES]
    return unite_visits(rows, ["mid", "day"], measures=[*measures, F.max("last_batch").alias("last_batch")])


def visits_batch_writer(visits_path: str, read_path: str):
    """foreachBatch function; ``read_path`` lists the messages that were read,
    so that a copy delivered later is not counted again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        filed = without_bodies(batch).withColumns({
            "ingest_date": T.local_date(T.instant_to_local(F.col("arrival"), "UTC")), "batch_id": F.lit(batch_id)})
        # Bodies are most of a batch and are read once; what is held has none.
        with held(distinct_messages(not_written_before(filed, read_path, batch_id))) as fresh:
            pieces = visit_pieces(fresh.where("mid is not null")).withColumn(
                "day", F.expr(f"floor(start_ts / {DAY_MS})"))
            write_daily(pieces.withColumn("last_batch", F.lit(batch_id).cast("bigint")), visits_path, "day",
                        keys=["mid", "start_ts"], combine=merge_visits)
            write_partitioned(fresh.select("partition", "offset", "ingest_date", "batch_id"), read_path,
                              "ingest_date", "batch_id")
    return write


def run_visits(messages: DataFrame, visits_path: str, read_path: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Keep the visits table current.  A late message extends the visits it
    belongs to, joins two of them or adds one."""
    return run_foreach_batch(messages, visits_batch_writer(visits_path, read_path), checkpoint, trigger)


def read_visits(spark: SparkSession, visits_path: str) -> DataFrame:
    """One row per visit.  ``is_open``: the device may still go on with it, as
    seen from the latest message of all devices."""
    stored = read_live_table(spark, visits_path, VISIT_SCHEMA)
    latest = stored.agg(F.max("end_ts")).scalar()
    return unite_visits(stored, ["mid"]).select(
        "mid", "start_ts", "end_ts", *MEASURES, (F.col("end_ts") >= latest - SILENCE_MS).alias("is_open"))
