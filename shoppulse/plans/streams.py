"""The live jobs run as one-shot backfills over topic exports.

Each function streams a topic export from the tables folder (a Parquet
file with the transport columns) through the live job with an
``availableNow`` trigger, into a fresh folder under the shared work folder,
and returns the job's output read back.  Running a job again on the same
checkpoint processes only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.plans import activity as batch_logs
from shoppulse.plans import changes as batch_changes
from shoppulse.plans import orders as batch_orders
from shoppulse.plans import sales as batch_sales
from shoppulse.plans.common import DIMENSION_AS_OF, LAUNCHES_SQL, table
from shoppulse.operators.sketches import rolling_devices
from shoppulse.session import is_folder, work_dir
from shoppulse.sources.tables import TOPIC_SCHEMA, read_topic, table_path
from shoppulse.sources.topics import read_topic_files
from shoppulse.streaming import activity as live
from shoppulse.streaming import changes as cdc_live
from shoppulse.streaming import current_tables
from shoppulse.streaming import events as event_live
from shoppulse.streaming import line_join
from shoppulse.streaming import orders as order_live
from shoppulse.streaming import summaries
from shoppulse.streaming import topics as topics_live
from shoppulse.streaming import visits
from shoppulse.streaming.runner import BACKFILL_TRIGGER, wait_all


def topic_stream(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """The export of a topic as a stream, stored as one file or as a folder."""
    path = table_path(tables_dir, topic)
    if is_folder(spark, path):
        return read_topic_files(spark, path)
    return read_topic_files(spark, tables_dir, file_glob=f"{topic}.parquet")


def log_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and route the log stream; return the routed rows read back."""
    base = work_dir(spark, "log_collect")
    queries = live.run_log_collect(topic_stream(spark, tables_dir, "app_log"),
                                   f"{base}/archive", f"{base}/topics", f"{base}/_checkpoints",
                                   BACKFILL_TRIGGER)
    wait_all(queries)
    return spark.read.parquet(f"{base}/topics").select("partition", "offset", "topic", "value")


def dau_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily active-device table kept from the log stream."""
    base = work_dir(spark, "dau_stream")
    q = live.run_dau(topic_stream(spark, tables_dir, "app_log"), f"{base}/table",
                     f"{base}/_checkpoint", BACKFILL_TRIGGER)
    wait_all([q])
    return live.read_dau_table(spark, f"{base}/table")


def dedup_launches_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arriving launch per device and day, with expiring state."""
    base = work_dir(spark, "dedup_launches")
    q = live.run_dedup_launches(topic_stream(spark, tables_dir, "app_log"), f"{base}/out",
                                f"{base}/_checkpoint", trigger=BACKFILL_TRIGGER)
    wait_all([q])
    return spark.read.parquet(f"{base}/out").select("mid", "log_date", "ts")


def dau_hourly_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly active-device counts per day kept from the log stream."""
    base = work_dir(spark, "hourly_live")
    q = live.run_hourly_live(topic_stream(spark, tables_dir, "app_log"), f"{base}/devices",
                             f"{base}/counts", f"{base}/_checkpoint", BACKFILL_TRIGGER)
    wait_all([q])
    return live.read_hourly_counts(spark, f"{base}/counts")


def new_devices_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices first seen per day, kept from the log stream."""
    base = work_dir(spark, "new_devices")
    q = live.run_first_seen(topic_stream(spark, tables_dir, "app_log"), f"{base}/devices",
                            f"{base}/_checkpoint", BACKFILL_TRIGGER)
    wait_all([q])
    return live.read_new_devices(spark, f"{base}/devices")


def canal_ods_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-table change folders kept from the Canal stream."""
    return _ods_split(spark, tables_dir, "canal").select("topic", "row_id", "version", "pos",
                                                         "data")


def maxwell_ods_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-table change folders kept from the Maxwell stream."""
    return _ods_split(spark, tables_dir, "maxwell").select("topic", "row_id", "version", "data")


def _split_feed(spark: SparkSession, tables_dir: str, dialect: str, base: str) -> str:
    """Split a feed into its per-table change streams; returns their folder."""
    wait_all(cdc_live.run_ods_split(topic_stream(spark, tables_dir, f"{dialect}_feed"), dialect,
                                    f"{base}/ods", f"{base}/quarantine", f"{base}/_checkpoints/split",
                                    BACKFILL_TRIGGER))
    return f"{base}/ods"


def _ods_split(spark: SparkSession, tables_dir: str, dialect: str) -> DataFrame:
    return spark.read.parquet(_split_feed(spark, tables_dir, dialect, work_dir(spark, f"{dialect}_ods")))


def ods_current_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current copies of the eight business tables, kept from the Canal
    feed's per-table streams; one row per table, id and column."""
    base = work_dir(spark, "current_tables")
    ods = _split_feed(spark, tables_dir, "canal", base)
    wait_all(current_tables.run_current_tables(spark, ods, f"{base}/tables", f"{base}/without_id",
                                               f"{base}/_checkpoints/tables", BACKFILL_TRIGGER))
    return current_tables.read_current_fields(spark, f"{base}/tables")


def _dimension_sync(spark: SparkSession, tables_dir: str, dialect: str, as_of: str) -> DataFrame:
    base = work_dir(spark, f"{dialect}_dimensions")
    ods = _split_feed(spark, tables_dir, dialect, base)
    wait_all(cdc_live.run_dimension_sync(spark, ods, dialect, f"{base}/users", f"{base}/provinces",
                                         f"{base}/_checkpoints/dimensions", BACKFILL_TRIGGER))
    valid, bad = cdc_live.read_user_dimension(spark, f"{base}/users", as_of)
    bad.write.parquet(f"{base}/invalid_birthdays")
    return valid


def dimension_sync(spark: SparkSession, tables_dir: str,
                   as_of: str = DIMENSION_AS_OF) -> DataFrame:
    """The user dimension kept from the Canal stream (valid birthdays)."""
    return _dimension_sync(spark, tables_dir, "canal", as_of)


def maxwell_dimension_sync(spark: SparkSession, tables_dir: str,
                           as_of: str = DIMENSION_AS_OF) -> DataFrame:
    """The user dimension kept from the Maxwell stream (valid birthdays)."""
    return _dimension_sync(spark, tables_dir, "maxwell", as_of)


def order_decode_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed new orders kept from the Canal stream."""
    base = work_dir(spark, "order_decode")
    q = cdc_live.run_order_decode(spark, _split_feed(spark, tables_dir, "canal", base), f"{base}/orders",
                                  f"{base}/undecodable", f"{base}/_checkpoints/orders", BACKFILL_TRIGGER)
    wait_all([q])
    return cdc_live.read_orders(spark, f"{base}/orders")


def order_wide_stream(spark: SparkSession, tables_dir: str,
                      as_of: str = DIMENSION_AS_OF) -> DataFrame:
    """New orders of the Canal stream with first-order flag, province and
    buyer labels, seeded from the order and user tables."""
    base = work_dir(spark, "order_wide_stream")
    order_live.seed_first_orders(
        table(spark, tables_dir, "order_info").select("id", "user_id", "create_time"),
        f"{base}/firsts")
    order_live.seed_users(table(spark, tables_dir, "user_info"), f"{base}/users")
    q = order_live.run_order_wide(topic_stream(spark, tables_dir, "canal_feed"),
                                  f"{base}/firsts", f"{base}/users", f"{base}/wide",
                                  f"{base}/repairs", table(spark, tables_dir, "base_province"),
                                  f"{base}/_checkpoint", BACKFILL_TRIGGER)
    wait_all([q])
    return order_live.read_order_wide(spark, f"{base}/wide", f"{base}/users", as_of)


def sale_detail_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales detail table kept from the Canal stream, seeded from the
    order, line, user and product tables."""
    base = work_dir(spark, "sale_detail_stream")
    state = f"{base}/state"
    order_live.seed_sales(spark, table(spark, tables_dir, "order_info"),
                          table(spark, tables_dir, "order_detail"),
                          table(spark, tables_dir, "user_info"), state)
    q = order_live.run_sale_detail(topic_stream(spark, tables_dir, "canal_feed"), state,
                                   f"{base}/_checkpoint", BACKFILL_TRIGGER)
    wait_all([q])
    return order_live.read_sale_detail(spark, state, table(spark, tables_dir, "sku_info"),
                                       table(spark, tables_dir, "category_tree"))


def event_detail_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views, displays, actions and errors kept from the log stream."""
    base = work_dir(spark, "event_details")
    q = event_live.run_event_details(topic_stream(spark, tables_dir, "app_log"), f"{base}/tables", f"{base}/quarantine",
                                     f"{base}/read", f"{base}/_checkpoint", BACKFILL_TRIGGER)
    wait_all([q])
    return event_live.read_event_details(spark, f"{base}/tables")


#: Saved positions of :func:`resume_each_topic`: how many offsets of a
#: partition were read before, and whether the topic's first partition has any.
READ_BEFORE = {"app_log": (50, False), "canal_feed": (20, True), "maxwell_feed": None}


def saved_offsets(messages: DataFrame, read_before: tuple[int, bool] | None) -> dict[int, int]:
    if read_before is None:
        return {}
    count, first_too = read_before
    begins = sorted(messages.groupBy("partition").agg(F.min("offset")).collect())
    return {part: first + count for part, first in begins[0 if first_too else 1:]}


def resume_each_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three topics resumed, each from its own saved positions; partitions
    without one start after the latest message."""
    base = work_dir(spark, "resume_each_topic")
    queries = []
    for topic, read_before in READ_BEFORE.items():
        present = read_topic(spark, tables_dir, topic).select("partition", "offset")
        topics_live.keep_positions(present, f"{base}/positions/{topic}", saved_offsets(present, read_before))
        queries.append(topics_live.run_topic(
            topic_stream(spark, tables_dir, topic), f"{base}/messages/topic={topic}", f"{base}/positions/{topic}",
            f"{base}/_checkpoints/{topic}", BACKFILL_TRIGGER))
    wait_all(queries)
    return spark.read.schema(f"{TOPIC_SCHEMA}, topic string, batch_id bigint").parquet(f"{base}/messages").select(
        "topic", "partition", "offset", "arrival", "value")


def live_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device's visits kept from the log stream, and which are open."""
    base = work_dir(spark, "live_visits")
    wait_all([visits.run_visits(topic_stream(spark, tables_dir, "app_log"), f"{base}/visits", f"{base}/read",
                                f"{base}/_checkpoint", BACKFILL_TRIGGER)])
    return visits.read_visits(spark, f"{base}/visits")


def rolling_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated devices of the last 7 and 30 days, for every day, from daily
    summaries kept from the log stream."""
    base = work_dir(spark, "rolling_devices")
    wait_all([summaries.run_summaries(topic_stream(spark, tables_dir, "app_log"), f"{base}/days",
                                      f"{base}/_checkpoint", BACKFILL_TRIGGER)])
    return rolling_devices(summaries.read_summaries(spark, f"{base}/days"))


def order_line_join_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines joined with their orders while both arrive; lines without
    an order are orphans after a day and waiting until then."""
    base = work_dir(spark, "line_join")
    query = line_join.run_line_join(topic_stream(spark, tables_dir, "canal_feed"), base, f"{base}/_checkpoint",
                                    BACKFILL_TRIGGER)
    wait_all([query])
    return line_join.read_line_join(spark, base, query.lastProgress["batchId"])


# -- DuckDB statements of the final tables ---------------------------------

LOG_COLLECT_SQL = batch_logs.ROUTE_LOGS_SQL
DAU_STREAM_SQL = batch_logs.FIRST_LAUNCHES_SQL
NEW_DEVICES_STREAM_SQL = batch_logs.NEW_DEVICES_SQL

DAU_HOURLY_LIVE_SQL = f"""
WITH {LAUNCHES_SQL},
f AS (
  SELECT * FROM launch
  QUALIFY row_number() OVER (PARTITION BY mid, log_date
                             ORDER BY arrival, "partition", "offset") = 1
)
SELECT log_date, log_hour, count(*) AS dau FROM f GROUP BY log_date, log_hour
"""

CANAL_ODS_SPLIT_SQL = f"""
WITH {batch_changes.CANAL_ROWS_SQL}
SELECT 'ods_' || "table" AS topic, json_extract_string(r, '$.id') AS row_id, version, pos,
       CAST(r AS VARCHAR) AS data
FROM canal WHERE {batch_changes.ROUTE_FILTER_SQL}
"""

MAXWELL_ODS_SPLIT_SQL = f"""
WITH {batch_changes.MAXWELL_ROWS_SQL}
SELECT 'ods_' || "table" AS topic, json_extract_string(r, '$.id') AS row_id, version,
       CAST(r AS VARCHAR) AS data
FROM maxwell WHERE {batch_changes.ROUTE_FILTER_SQL}
"""

EVENT_MESSAGES_SQL = """
em AS (SELECT DISTINCT "partition", "offset", value FROM app_log),
ej AS (SELECT "partition", "offset", CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM em),
ev AS (
  SELECT "partition", "offset", j, json_extract_string(j, '$.common.mid') AS mid FROM ej
  WHERE json_type(j) = 'OBJECT' AND NOT list_contains(json_keys(j), 'start') AND json_type(j, '$.common.mid') = 'VARCHAR'
)
"""

EVENT_DETAIL_STREAM_SQL = f"""
WITH {EVENT_MESSAGES_SQL},
t AS (
  SELECT *, json_extract_string(j, '$.page.page_id') AS page_id, CAST(json_extract(j, '$.ts') AS BIGINT) AS ts
  FROM ev WHERE json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
),
d AS (
  SELECT *, unnest(CAST(json_extract(j, '$.displays') AS JSON[])) AS e,
         generate_subscripts(CAST(json_extract(j, '$.displays') AS JSON[]), 1) - 1 AS pos
  FROM t WHERE json_type(j, '$.displays') = 'ARRAY'
),
a AS (
  SELECT *, unnest(CAST(json_extract(j, '$.actions') AS JSON[])) AS e,
         generate_subscripts(CAST(json_extract(j, '$.actions') AS JSON[]), 1) - 1 AS pos
  FROM t WHERE json_type(j, '$.actions') = 'ARRAY'
)
SELECT 'page' AS kind, "partition", "offset", 0 AS pos, mid, page_id, page_id AS name,
       json_extract_string(j, '$.page.item') AS item, ts FROM t WHERE json_type(j, '$.page') = 'OBJECT'
UNION ALL
SELECT 'display', "partition", "offset", pos, mid, page_id, json_extract_string(e, '$.display_type'),
       json_extract_string(e, '$.item'), ts FROM d
UNION ALL
SELECT 'action', "partition", "offset", pos, mid, page_id, json_extract_string(e, '$.action_id'),
       json_extract_string(e, '$.item'), CAST(json_extract(e, '$.ts') AS BIGINT) FROM a
UNION ALL
SELECT 'error', "partition", "offset", 0, mid, page_id, json_extract_string(j, '$.err.error_code'), NULL, ts
FROM t WHERE json_type(j, '$.err') = 'OBJECT'
"""

RESUME_EACH_TOPIC_SQL = """
WITH starts AS (
  SELECT 'app_log' AS topic, "partition", min("offset") + 50 AS first FROM app_log
  WHERE "partition" > (SELECT min("partition") FROM app_log) GROUP BY "partition"
  UNION ALL
  SELECT 'canal_feed', "partition", min("offset") + 20 FROM canal_feed GROUP BY "partition"
),
m AS (
  SELECT DISTINCT 'app_log' AS topic, * FROM app_log
  UNION ALL
  SELECT DISTINCT 'canal_feed', * FROM canal_feed
)
SELECT topic, "partition", "offset", arrival, value
FROM m JOIN starts USING (topic, "partition") WHERE "offset" >= first
"""

ODS_CURRENT_TABLES_SQL = f"""
WITH {batch_changes.CANAL_ROWS_SQL},
f AS (
  SELECT 'ods_' || "table" AS topic, json_extract_string(r, '$.id') AS row_id, version, pos,
         r, unnest(json_keys(r)) AS field
  FROM canal WHERE {batch_changes.ROUTE_FILTER_SQL} AND json_extract_string(r, '$.id') IS NOT NULL
)
SELECT topic, row_id, field, json_extract_string(r, '$.' || field) AS value, version
FROM f QUALIFY row_number() OVER (PARTITION BY topic, row_id, field ORDER BY version DESC, pos DESC) = 1
"""


def _latest_users_sql(src: str, ops: str) -> str:
    return f"""
uchg AS (
  SELECT CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
         json_extract_string(r, '$.user_level') AS user_level,
         json_extract_string(r, '$.birthday') AS birthday,
         json_extract_string(r, '$.gender') AS gender, version, pos, arrival, "offset"
  FROM {src} WHERE "table" = 'user_info' AND op IN ({ops})
),
ulatest AS (
  SELECT id, user_level, birthday, gender FROM uchg WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC NULLS LAST, pos DESC,
                             arrival DESC, "offset" DESC) = 1
)
"""


DIMENSION_SYNC_SQL = f"""
WITH {batch_changes.CANAL_ROWS_SQL}, {_latest_users_sql('canal', "'insert', 'update'")}
SELECT id, user_level, birthday, gender, age_group, gender_name
FROM ({batch_changes.user_labels_sql('ulatest', DIMENSION_AS_OF)})
WHERE birthday IS NOT NULL
"""

MAXWELL_DIMENSION_SYNC_SQL = f"""
WITH {batch_changes.MAXWELL_ROWS_SQL},
{_latest_users_sql('maxwell', "'insert', 'update', 'bootstrap-insert'")}
SELECT id, user_level, birthday, gender, age_group, gender_name
FROM ({batch_changes.user_labels_sql('ulatest', DIMENSION_AS_OF)})
WHERE birthday IS NOT NULL
"""

ORDER_DECODE_STREAM_SQL = f"""
WITH {batch_changes.CANAL_ROWS_SQL}, {batch_orders.FEED_ORDERS_SQL}
SELECT * FROM fo
WHERE {batch_orders.ORDERS_OK_SQL}
"""

_CURRENT_USERS_SQL = f"""
{_latest_users_sql('canal', "'insert', 'update'")},
ucur AS (
  SELECT * FROM ulatest
  UNION ALL
  SELECT id, user_level, birthday, gender FROM user_info
  WHERE id NOT IN (SELECT id FROM ulatest)
)
"""

ORDER_WIDE_STREAM_SQL = f"""
WITH {batch_changes.CANAL_ROWS_SQL}, {batch_orders.FEED_ORDERS_SQL}, {_CURRENT_USERS_SQL},
allo AS (
  SELECT id, user_id, create_time FROM order_info
  UNION ALL SELECT id, user_id, create_time FROM fo
),
f AS (
  SELECT user_id, arg_min(id, (create_time, id)) AS first_id FROM allo
  WHERE user_id IS NOT NULL AND create_time IS NOT NULL GROUP BY user_id
),
ul AS ({batch_changes.user_labels_sql('ucur', DIMENSION_AS_OF)})
SELECT o.id, o.user_id, o.create_time, coalesce(o.id = f.first_id, false) AS is_first_order,
       p.name AS province_name, p.area_code AS province_area_code,
       p.iso_code AS province_iso_code,
       ul.age_group AS user_age_group, ul.gender_name AS user_gender
FROM fo o
LEFT JOIN f ON o.user_id = f.user_id
LEFT JOIN base_province p ON o.province_id = p.id
LEFT JOIN ul ON o.user_id = ul.id
"""

SALE_DETAIL_STREAM_SQL = f"""
WITH {batch_changes.CANAL_ROWS_SQL}, {batch_orders.FEED_ORDERS_SQL}, {_CURRENT_USERS_SQL},
{batch_changes.SKU_MERGE_CTE_SQL},
fl AS ({batch_orders.FEED_LINES_SQL}),
lines_all AS (
  SELECT id, order_id, sku_id, order_price, sku_num FROM order_detail
  UNION ALL
  SELECT id, order_id, sku_id, order_price, sku_num FROM fl WHERE {batch_orders.LINES_OK_SQL}
),
orders_all AS (
  SELECT id, user_id, create_time FROM order_info
  UNION ALL SELECT id, user_id, create_time FROM fo
),
{batch_sales.sale_detail_cte('lines_all', 'orders_all', 'ucur', 'skus_merged')}
SELECT * FROM sd
"""

LIVE_VISITS_SQL = f"""
SELECT *, end_ts >= max(end_ts) OVER () - 1800000 AS is_open FROM ({batch_logs.DEVICE_SESSIONS_SQL})
"""

#: Exact numbers; the job's are estimates.
ROLLING_ACTIVE_DEVICES_SQL = f"""
WITH {LAUNCHES_SQL},
device_day AS (SELECT DISTINCT mid, log_date FROM launch),
days AS (SELECT DISTINCT log_date FROM launch)
SELECT d.log_date, count(DISTINCT a.mid) FILTER (a.log_date > d.log_date - 7) AS active_7,
       count(DISTINCT a.mid) AS active_30
FROM days d JOIN device_day a ON a.log_date BETWEEN d.log_date - 29 AND d.log_date
GROUP BY d.log_date
"""

ORDER_LINE_JOIN_STREAM_SQL = """
WITH m AS (
  SELECT arrival, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM canal_feed
),
e AS (
  SELECT arrival, json_extract_string(j, '$.table') AS t, unnest(json_extract(j, '$.data[*]')) AS d
  FROM m WHERE json_type(j, '$.data') = 'ARRAY' AND lower(json_extract_string(j, '$.type')) = 'insert'
),
l AS (
  SELECT DISTINCT ON (id) try_cast(json_extract_string(d, '$.id') AS BIGINT) AS id,
         try_cast(json_extract_string(d, '$.order_id') AS BIGINT) AS order_id,
         try_cast(json_extract_string(d, '$.sku_id') AS BIGINT) AS sku_id,
         try_cast(json_extract_string(d, '$.order_price') AS DECIMAL(10,2)) AS order_price,
         try_cast(json_extract_string(d, '$.sku_num') AS BIGINT) AS sku_num, arrival
  FROM e WHERE t = 'order_detail' ORDER BY id, arrival
),
o AS (
  SELECT DISTINCT ON (id) try_cast(json_extract_string(d, '$.id') AS BIGINT) AS id,
         try_cast(json_extract_string(d, '$.user_id') AS BIGINT) AS user_id,
         try_cast(json_extract_string(d, '$.province_id') AS BIGINT) AS province_id,
         try_cast(json_extract_string(d, '$.create_time') AS TIMESTAMP) AS order_time, arrival
  FROM e WHERE t = 'order_info' ORDER BY id, arrival
)
SELECT l.id, l.order_id, l.sku_id, l.order_price, l.sku_num,
       CASE WHEN o.id IS NOT NULL THEN 'joined'
            WHEN (SELECT max(arrival) FROM canal_feed) > l.arrival + INTERVAL 24 HOUR THEN 'orphan'
            ELSE 'waiting' END AS state,
       o.user_id, o.province_id, o.order_time
FROM l LEFT JOIN o ON l.order_id = o.id
  AND o.arrival BETWEEN l.arrival - INTERVAL 24 HOUR AND l.arrival + INTERVAL 24 HOUR
WHERE l.id IS NOT NULL
"""
