"""Current copies of the business tables, kept from their change streams.

Each table has a stream of its own (``ods_<table>``, see
:func:`shoppulse.streaming.changes.run_ods_split`), a query and a checkpoint of
its own, and one row per id: ``row_id`` and ``fields``, which maps a column's
name to its ``value`` as text and the ``version`` and ``pos`` of the change
that set it.

A change sets only the columns it carries.  Every column keeps its newest
version, so the table does not depend on the order in which changes arrive,
and a change that comes twice changes nothing.  New columns need no new
schema; :func:`read_current_table` gives them their types.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators import cdc
from shoppulse.sinks.tables import BUCKET_COL, held, read_keyed_buckets, write_keyed_buckets
from shoppulse.streaming.changes import table_changes
from shoppulse.streaming.runner import run_foreach_batch


def changed_fields(changes: DataFrame) -> DataFrame:
    """``row_id`` and ``fields`` of every change: the columns it carries, nulls
    included, under its version and position."""
    carried = F.from_json(F.to_json("row"), "map<string, string>")
    return changes.select("row_id", F.transform_values(carried, lambda _, value: F.struct(
        F.col("version").alias("version"), F.col("pos").alias("pos"), value.alias("value"))).alias("fields"))


def newest_fields(rows: DataFrame) -> DataFrame:
    """One row per id with the newest version of each of its columns.

    Columns are compared one by one before a row is put together, so that an
    id with very many changes is reduced where they lie.
    """
    newest = rows.select(BUCKET_COL, "row_id", F.explode("fields").alias("field", "set")).groupBy(
        BUCKET_COL, "row_id", "field").agg(F.max("set").alias("set"))
    return newest.groupBy(BUCKET_COL, "row_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "set"))).alias("fields"))


def current_table_writer(table_path: str, quarantine_path: str):
    """foreachBatch function: merge a batch of changes into the table; changes
    without an id go to quarantine, filed by batch so that a replay replaces
    its own rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        with held(batch) as changes:
            known = F.col("row_id").isNotNull()
            write_keyed_buckets(changed_fields(changes.where(known)), table_path, ["row_id"], combine=newest_fields)
            lost = changes.where(~known).select(
                "partition", "offset", "version", "pos", F.to_json("row").alias("data"),
                F.lit(batch_id).alias("batch_id"))
            (lost.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(quarantine_path))
    return write


def run_current_tables(spark: SparkSession, ods_path: str, tables_path: str, quarantine_path: str, checkpoint: str,
                       trigger: dict | None = None, tables: Iterable[str] = cdc.ODS_TABLES) -> list[StreamingQuery]:
    """Keep one current table per business table, each by a query that stops,
    fails and resumes by itself."""
    def start(table: str) -> StreamingQuery:
        topic = f"{cdc.TOPIC_PREFIX}{table}"
        return run_foreach_batch(
            table_changes(spark, ods_path, table),
            current_table_writer(f"{tables_path}/{topic}", f"{quarantine_path}/{topic}"),
            f"{checkpoint}/{topic}", trigger)

    return [start(table) for table in tables]


def read_current_table(spark: SparkSession, tables_path: str, table: str,
                       columns: Mapping[str, str]) -> DataFrame | None:
    """The current rows of a table with ``columns`` (name -> SQL type); a
    column that no change has set, or whose text does not fit, is null."""
    rows = read_keyed_buckets(spark, f"{tables_path}/{cdc.TOPIC_PREFIX}{table}")
    return rows and rows.select(*[
        F.col("fields")[name]["value"].try_cast(kind).alias(name) for name, kind in columns.items()])


def read_current_fields(spark: SparkSession, tables_path: str,
                        tables: Iterable[str] = cdc.ODS_TABLES) -> DataFrame:
    """All current tables column by column: ``topic, row_id, field, value,
    version``."""
    found = None
    for table in tables:
        topic = f"{cdc.TOPIC_PREFIX}{table}"
        rows = read_keyed_buckets(spark, f"{tables_path}/{topic}")
        if rows is None:
            continue
        fields = rows.select(F.lit(topic).alias("topic"), "row_id", F.explode("fields").alias("field", "set")).select(
            "topic", "row_id", "field", "set.value", "set.version")
        found = fields if found is None else found.unionByName(fields)
    if found is None:
        raise ValueError(f"no current tables under {tables_path}")
    return found
