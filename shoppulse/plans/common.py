"""Inputs shared by the batch jobs, and their default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import logs
from shoppulse.session import work_dir
from shoppulse.sinks.tables import read_keyed_buckets, write_keyed_buckets
from shoppulse.sources.tables import read_table, read_topic

# Default report day of the dashboard jobs, and the as-of days for buyer
# ages of the order tables and of the live dimensions.
REPORT_DATE = "2026-03-08"
SALES_REPORT_DATE = "2026-02-14"
ORDER_AGE_AS_OF = "2026-03-01"
DIMENSION_AS_OF = "2026-03-15"
SEARCH_KEYWORD = " Red "


def app_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, tables_dir, "app_log")


def launches(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Launch rows of the whole app log (copies of a message included)."""
    return logs.launch_facts(app_log(spark, tables_dir), tz)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def keep_keyed(rows: DataFrame, key: str, order: list | None = None) -> DataFrame:
    """Write rows to a new keyed table, one row per ``key``, and read it back."""
    path = work_dir(rows.sparkSession, "keyed")
    write_keyed_buckets(rows, path, [key], order)
    return read_keyed_buckets(rows.sparkSession, path).select(*rows.columns)


# DuckDB definitions shared by the SQL checks of the log jobs: one
# row per distinct message, its parse, and the launch rows.
LAUNCHES_SQL = """
msg AS (
  SELECT DISTINCT "partition", "offset", arrival, value FROM app_log
),
body AS (
  SELECT "partition", "offset", arrival, value,
         CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM msg
),
routed AS (
  SELECT *,
    CASE
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'rejected'
      WHEN NOT list_contains(json_keys(j), 'start') THEN 'event'
      WHEN json_type(j, '$.start') = 'NULL'
        OR length(CAST(json_extract(j, '$.start') AS VARCHAR)) <= 10 THEN 'rejected'
      ELSE 'start'
    END AS topic
  FROM body
),
launch AS (
  SELECT "partition", "offset", arrival,
         json_extract_string(j, '$.common.mid') AS mid,
         json_extract_string(j, '$.common.uid') AS uid,
         json_extract_string(j, '$.common.ar') AS ar,
         json_extract_string(j, '$.common.ba') AS ba,
         json_extract_string(j, '$.common.ch') AS ch,
         json_extract_string(j, '$.common.md') AS md,
         json_extract_string(j, '$.common.os') AS os,
         json_extract_string(j, '$.common.vc') AS vc,
         CAST(json_extract(j, '$.ts') AS BIGINT) AS ts,
         CAST(epoch_ms(CAST(json_extract(j, '$.ts') AS BIGINT)) AS DATE) AS log_date,
         strftime(epoch_ms(CAST(json_extract(j, '$.ts') AS BIGINT)), '%H') AS log_hour
  FROM routed
  WHERE topic = 'start'
    AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.common.mid') = 'VARCHAR'
)
"""
