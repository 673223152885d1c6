"""Reading the shop's tables and topic snapshots from a folder of Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.session import path_exists

# Transport shape shared by every topic: position within a topic partition,
# the instant the broker took the message, and the raw body.
TOPIC_SCHEMA = "`partition` int, `offset` bigint, arrival timestamp, value string"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; Parquet column pruning and filter pushdown
    apply to whatever the caller selects from it."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_live_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a live job keeps; empty as long as the job has written nothing."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a batch input over all task slots when its files split into
    fewer pieces than there are slots.

    A topic export of a few large row groups would otherwise be decoded by
    one or two tasks.  Inputs that already split into enough pieces -- any
    table of real size -- are returned untouched, so no shuffle is added.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic snapshot as a batch frame with the transport columns, spread
    over the task slots (see :func:`spread_input`)."""
    return spread_input(spark.read.schema(TOPIC_SCHEMA).parquet(table_path(tables_dir, name)))


def read_days(spark: SparkSession, path: str, dates, date_col: str = "log_date",
              schema: str | None = None) -> DataFrame:
    """All rows of the named days of a day-partitioned table.

    The filter is on the partition column, so only those days' folders are
    listed and read.
    """
    import datetime as dt

    days = [dt.date.fromisoformat(d) if isinstance(d, str) else d for d in dates]
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).where(F.col(date_col).isin(days))
