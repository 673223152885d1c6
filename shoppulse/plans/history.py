"""User histories: every version of each user, and orders as their buyers were.

The events of all users are kept in a keyed table.  A batch of changes adds its
events and renews the history of the buckets it touches, so the table is the
same however the feed is split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions import labels as L
from shoppulse.operators import cdc, history
from shoppulse.plans.changes import CANAL_ROWS_SQL, canal_feed_changes
from shoppulse.plans.common import table
from shoppulse.plans.orders import all_orders
from shoppulse.session import work_dir
from shoppulse.sinks.tables import (BUCKET_COL, bucket_of, read_keyed_buckets, table_buckets, write_keyed_buckets,
                                    write_partitioned)
from shoppulse.sources.tables import read_topic

HISTORY_SCHEMA = ("id bigint, version bigint, pos int, user_level string, birthday string, gender string, "
                  f"valid_from bigint, valid_to bigint, {BUCKET_COL} int")


def update_history(events: DataFrame, events_path: str, history_path: str) -> None:
    """Add user events and renew the histories of the buckets they fall in.

    An event that comes again is dropped.  After a crash, the same batch
    renews the same buckets.
    """
    spark = events.sparkSession
    touched = write_keyed_buckets(events, events_path, ["id", "version", "pos"], bucket_by=["id"])
    versions = history.user_versions(read_keyed_buckets(spark, events_path, touched))
    write_partitioned(versions.withColumn(BUCKET_COL, bucket_of(["id"], table_buckets(spark, events_path))),
                      history_path, BUCKET_COL)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_path).drop(BUCKET_COL)


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each user with its period of validity."""
    base = work_dir(spark, "user_history")
    changes = cdc.canal_changes(read_topic(spark, tables_dir, "canal_feed"), with_time=True)
    events = history.first_versions(table(spark, tables_dir, "user_info")).unionByName(history.user_events(changes))
    update_history(events, f"{base}/events", f"{base}/history")
    return read_history(spark, f"{base}/history")


USER_EVENTS_SQL = """
raw AS (
  SELECT DISTINCT CAST(json_extract_string(r, '$.id') AS BIGINT) AS id, version, pos, op,
         CAST(json_extract(e.j, '$.es') AS BIGINT) AS es, CAST(r AS VARCHAR) AS r
  FROM canal JOIN (SELECT "partition" AS p, "offset" AS o, j FROM cv) e
    ON canal."partition" = e.p AND canal."offset" = e.o
  WHERE "table" = 'user_info' AND op IN ('insert', 'update', 'delete')
),
ev AS (
  SELECT id, 0 AS version, 0 AS pos, NULL::BIGINT AS es, true AS opens, true AS hl, user_level, true AS hb,
         birthday, true AS hg, gender FROM user_info
  UNION ALL
  SELECT id, version, pos, es, op <> 'delete',
         op <> 'delete' AND json_exists(r, '$.user_level'), json_extract_string(r, '$.user_level'),
         op <> 'delete' AND json_exists(r, '$.birthday'), json_extract_string(r, '$.birthday'),
         op <> 'delete' AND json_exists(r, '$.gender'), json_extract_string(r, '$.gender')
  FROM raw WHERE id IS NOT NULL
),
versions AS (
  SELECT id, version, pos, opens,
    (last_value(CASE WHEN hl THEN {'v': user_level} END IGNORE NULLS) OVER w).v AS user_level,
    (last_value(CASE WHEN hb THEN {'v': birthday} END IGNORE NULLS) OVER w).v AS birthday,
    (last_value(CASE WHEN hg THEN {'v': gender} END IGNORE NULLS) OVER w).v AS gender,
    es AS valid_from, lead(es) OVER (PARTITION BY id ORDER BY version, pos) AS valid_to
  FROM ev
  WINDOW w AS (PARTITION BY id ORDER BY version, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
history AS (SELECT * EXCLUDE (opens) FROM versions WHERE opens)
"""

USER_HISTORY_SQL = f"WITH {CANAL_ROWS_SQL}, {USER_EVENTS_SQL} SELECT * FROM history"


def order_buyer_then(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its buyer's level, gender and age as they were when it
    was placed: ``id, user_id, create_time, user_level, gender, age``.

    The database's wall clock is taken as UTC.
    """
    orders = all_orders(table(spark, tables_dir, "order_info"), canal_feed_changes(spark, tables_dir))
    placed_at = F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "create_time")
    found = history.with_version_at(orders, user_history(spark, tables_dir), "user_id", placed_at)
    age = L.age_years(L.strict_date(F.col("birthday")), F.to_date("create_time"))
    return found.select("id", "user_id", "create_time", "user_level", "gender", age.alias("age"))


ORDER_BUYER_THEN_SQL = f"""
WITH {CANAL_ROWS_SQL}, {USER_EVENTS_SQL},
orders AS (
  SELECT id, user_id, create_time FROM order_info
  UNION
  SELECT CAST(json_extract_string(r, '$.id') AS BIGINT), CAST(json_extract_string(r, '$.user_id') AS BIGINT),
         CAST(json_extract_string(r, '$.create_time') AS TIMESTAMP)
  FROM canal WHERE "table" = 'order_info' AND op = 'insert'
)
SELECT o.id, o.user_id, o.create_time, h.user_level, h.gender,
       CASE WHEN regexp_full_match(birthday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(floor(
         date_diff('day', TRY_CAST(h.birthday AS DATE), CAST(o.create_time AS DATE)) / 365) AS INTEGER) END AS age
FROM orders o LEFT JOIN history h
  ON o.user_id = h.id AND coalesce(h.valid_from, -1) <= epoch_ms(o.create_time)
  AND (h.valid_to IS NULL OR epoch_ms(o.create_time) < h.valid_to)
"""
