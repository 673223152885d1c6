"""Live join of order lines with their orders, whichever arrives first.

What a micro-batch leaves for later ones -- orders, and lines with or without
their order -- is written as that batch's state and read by the next.  Both are
forgotten ``WAIT`` after their arrival, so the state holds one day of the feed
however long the job runs.  Everything a batch writes lies under its own id:
a replay reads the same state again and replaces its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators import cdc, orders
from shoppulse.session import remove_own_dir
from shoppulse.sinks.tables import held, keep_first
from shoppulse.streaming.runner import run_foreach_batch

WAIT = dt.timedelta(hours=24)
LINE = ("id", "order_id", "sku_id", "order_price", "sku_num")
ORDER = ("user_id", "province_id", "order_time")
_LINE_SCHEMA = "id bigint, order_id bigint, sku_id bigint, order_price decimal(10,2), sku_num bigint, arrival timestamp"
_ORDER_SCHEMA = "user_id bigint, province_id bigint, order_time timestamp_ntz"
LINE_STATE = f"{_LINE_SCHEMA}, joined boolean"
ORDER_STATE = f"order_id bigint, {_ORDER_SCHEMA}, order_arrival timestamp"


def _earliest(rows: DataFrame, key: str, arrival: str, *order) -> DataFrame:
    return keep_first(rows.where(F.col(key).isNotNull()), [key], [*order, F.col(arrival).asc()])


def _new_rows(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    changes = cdc.canal_changes(batch).where("op = 'insert'")
    lines = orders.decode_order_lines(changes.where("table = 'order_detail'")).select(
        *LINE, "arrival", F.lit(False).alias("joined"))
    heads = orders.decode_orders(changes.where("table = 'order_info'")).select(
        F.col("id").alias("order_id"), "user_id", "province_id", F.col("create_time").alias("order_time"),
        F.col("arrival").alias("order_arrival"))
    return lines, heads


def line_join_batch_writer(base: str):
    """foreachBatch function writing ``joined``, ``orphans`` and ``state``
    below ``base``.  Old states that this run wrote are removed."""
    own: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines, heads = _new_rows(batch)
        latest = batch.agg(F.max("arrival").alias("latest"))
        if batch_id:
            before = f"{base}/state/batch_id={batch_id - 1}"
            lines = lines.unionByName(spark.read.schema(LINE_STATE).parquet(f"{before}/lines"))
            heads = heads.unionByName(spark.read.schema(ORDER_STATE).parquet(f"{before}/orders"))
            latest = latest.unionByName(spark.read.schema("latest timestamp").parquet(f"{before}/latest")).agg(
                F.max("latest").alias("latest"))
        state = f"{base}/state/batch_id={batch_id}"
        latest.write.mode("overwrite").parquet(f"{state}/latest")
        # One value: the arrival before which nothing is waited for.
        kept_from = spark.read.parquet(f"{state}/latest").select(F.col("latest") - WAIT).scalar()
        with held(_earliest(heads, "order_id", "order_arrival")) as heads:
            near = F.col("order_arrival").between(F.col("arrival") - WAIT, F.col("arrival") + WAIT)
            # A line that was joined before stays so, whatever copies come.
            lines = _earliest(lines, "id", "arrival", F.col("joined").desc())
            met = lines.alias("l").join(heads.alias("o"), (F.col("l.order_id") == F.col("o.order_id")) & near, "left")
            with held(met.select("l.*", *ORDER, F.col("order_arrival").isNotNull().alias("_met"))) as met:
                met.where("_met and not joined").select(*LINE, "arrival", *ORDER).write.mode("overwrite").parquet(
                    f"{base}/joined/batch_id={batch_id}")
                waits = F.col("arrival") >= kept_from
                met.where(~waits & ~F.col("_met") & ~F.col("joined")).select(*LINE, "arrival").write.mode(
                    "overwrite").parquet(f"{base}/orphans/batch_id={batch_id}")
                met.where(waits).select(*LINE, "arrival", (F.col("joined") | F.col("_met")).alias("joined")).write.mode(
                    "overwrite").parquet(f"{state}/lines")
            heads.where(F.col("order_arrival") >= kept_from).write.mode("overwrite").parquet(f"{state}/orders")
        if state not in own:
            own.append(state)
        # The state before the last is still needed if this batch is replayed.
        while len(own) > 2:
            remove_own_dir(spark, own.pop(0))
    return write


def run_line_join(messages: DataFrame, base: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Join new order lines with their orders from the Canal stream.

    A line and its order belong together if they arrive at most a day apart.
    Joined lines are written at once; lines whose order has not come by then
    go to ``orphans``.  A checkpoint belongs to its ``base`` folder.
    """
    return run_foreach_batch(messages, line_join_batch_writer(base), checkpoint, trigger)


def read_line_join(spark: SparkSession, base: str, last_batch: int) -> DataFrame:
    """Every line once, with its ``state`` after ``last_batch``: joined,
    orphan or waiting."""
    joined = spark.read.schema(f"{_LINE_SCHEMA}, {_ORDER_SCHEMA}").parquet(f"{base}/joined")
    orphans = spark.read.schema(_LINE_SCHEMA).parquet(f"{base}/orphans")
    waiting = spark.read.schema(LINE_STATE).parquet(f"{base}/state/batch_id={last_batch}/lines").where("not joined")
    rows = joined.withColumn("state", F.lit("joined")).unionByName(
        orphans.withColumn("state", F.lit("orphan")), allowMissingColumns=True).unionByName(
        waiting.drop("joined").withColumn("state", F.lit("waiting")), allowMissingColumns=True)
    return keep_first(rows, ["id"], [F.col("arrival").asc()]).select(*LINE, "state", *ORDER)
