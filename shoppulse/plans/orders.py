"""Batch jobs over orders: decoded order and line changes, first orders,
province and buyer enrichment, and the order detail table.

Each ``*_SQL`` constant is the DuckDB statement that states the same result
over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import orders as O
from shoppulse.plans.changes import (CANAL_ROWS_SQL, MAXWELL_ROWS_SQL, canal_feed_changes,
                                     maxwell_feed_changes, user_labels_sql)
from shoppulse.plans.common import ORDER_AGE_AS_OF, keep_keyed, table
from shoppulse.session import work_dir
from shoppulse.sinks.tables import write_partitioned

ORDER_WIDE_COLUMNS = ("id", "user_id", "province_id", "order_status", "final_total_amount",
                      "create_time", "create_date", "create_hour", "is_first_order",
                      "province_name", "province_area_code", "province_iso_code",
                      "user_age_group", "user_gender")


def feed_orders(changes: DataFrame, op: str = "insert") -> DataFrame:
    """Decoded new orders of a change stream (with the ``_ok`` flag)."""
    return O.decode_orders(changes.where((F.col("table") == "order_info") & (F.col("op") == op)))


def order_facts(spark: SparkSession, tables_dir: str,
                on_error: str = "quarantine") -> DataFrame:
    """Typed new orders from the Maxwell feed, one row per order id;
    undecodable orders are left out, or fail the job with ``on_error="fail"``."""
    decoded = feed_orders(maxwell_feed_changes(spark, tables_dir))
    return O.one_per_id(O.handle_errors(decoded, on_error, "order")).select(*O.ORDER_COLUMNS)


def orders_sql(src: str) -> str:
    ts = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
    amounts = ",\n".join(
        f"TRY_CAST(json_extract_string(r, '$.{c}') AS DECIMAL(16,2)) AS {c}"
        for c in O.AMOUNT_COLUMNS)

    def t(c):
        return (f"CASE WHEN regexp_full_match(json_extract_string(r, '$.{c}'), {ts}) "
                f"THEN TRY_CAST(json_extract_string(r, '$.{c}') AS TIMESTAMP) END")
    return f"""
    SELECT TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
           TRY_CAST(json_extract_string(r, '$.province_id') AS BIGINT) AS province_id,
           json_extract_string(r, '$.order_status') AS order_status,
           TRY_CAST(json_extract_string(r, '$.user_id') AS BIGINT) AS user_id,
           {amounts},
           {t('create_time')} AS create_time,
           {t('operate_time')} AS operate_time,
           {t('expire_time')} AS expire_time,
           CAST({t('create_time')} AS DATE) AS create_date,
           substr(json_extract_string(r, '$.create_time'), 12, 2) AS create_hour
    FROM {src}
    """


ORDERS_OK_SQL = ("id IS NOT NULL AND user_id IS NOT NULL AND create_time IS NOT NULL AND "
              + " AND ".join(f"{c} IS NOT NULL" for c in O.AMOUNT_COLUMNS))

ORDER_FACTS_SQL = f"""
WITH {MAXWELL_ROWS_SQL},
o AS (SELECT r FROM maxwell WHERE "table" = 'order_info' AND op = 'insert')
SELECT DISTINCT * FROM ({orders_sql('o')}) WHERE {ORDERS_OK_SQL}
"""


def order_line_facts(spark: SparkSession, tables_dir: str,
                     on_error: str = "quarantine") -> DataFrame:
    """Typed new order lines from the Canal feed, one row per line id;
    undecodable lines are left out, or fail the job with ``on_error="fail"``."""
    ch = canal_feed_changes(spark, tables_dir)
    lines = O.decode_order_lines(ch.where((F.col("table") == "order_detail")
                                          & (F.col("op") == "insert")))
    return O.one_per_id(O.handle_errors(lines, on_error, "order line")).select(*O.LINE_COLUMNS)


def order_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-order and order-line changes that cannot be decoded, with where
    they came from and the changed row as sent: the quarantine of
    :func:`order_facts` (Maxwell) and :func:`order_line_facts` (Canal)."""
    orders = feed_orders(maxwell_feed_changes(spark, tables_dir)).withColumn(
        "kind", F.lit("order")).withColumn("dialect", F.lit("maxwell"))
    ch = canal_feed_changes(spark, tables_dir)
    lines = O.decode_order_lines(ch.where((F.col("table") == "order_detail")
                                          & (F.col("op") == "insert"))).withColumn(
        "kind", F.lit("order_line")).withColumn("dialect", F.lit("canal"))
    cols = ["dialect", "kind", "partition", "offset", "pos", F.to_json("row").alias("data")]
    return (orders.where(~F.col("_ok")).select(*cols)
            .unionByName(lines.where(~F.col("_ok")).select(*cols)))


FEED_LINES_SQL = """
SELECT TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
       TRY_CAST(json_extract_string(r, '$.order_id') AS BIGINT) AS order_id,
       TRY_CAST(json_extract_string(r, '$.sku_id') AS BIGINT) AS sku_id,
       TRY_CAST(json_extract_string(r, '$.order_price') AS DECIMAL(10,2)) AS order_price,
       TRY_CAST(json_extract_string(r, '$.sku_num') AS BIGINT) AS sku_num,
       CASE WHEN regexp_full_match(json_extract_string(r, '$.create_time'),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(json_extract_string(r, '$.create_time') AS TIMESTAMP) END AS create_time
FROM canal WHERE "table" = 'order_detail' AND op = 'insert'
"""

LINES_OK_SQL = ("id IS NOT NULL AND order_id IS NOT NULL AND sku_id IS NOT NULL "
                "AND sku_num IS NOT NULL AND order_price IS NOT NULL")

ORDER_LINE_FACTS_SQL = f"""
WITH {CANAL_ROWS_SQL}, l AS ({FEED_LINES_SQL})
SELECT DISTINCT * FROM l WHERE {LINES_OK_SQL}
"""

FEED_ORDERS_SQL = f"""
fo_all AS (
  {orders_sql("canal WHERE \"table\" = 'order_info' AND op = 'insert'")}
),
fo AS (SELECT DISTINCT ON (id) * FROM fo_all WHERE id IS NOT NULL)
"""


def first_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first order in the order table."""
    orders = table(spark, tables_dir, "order_info").select("id", "user_id", "create_time")
    return O.first_orders(orders)


FIRST_ORDERS_SQL = """
SELECT user_id, arg_min(id, (create_time, id)) AS order_id, min(create_time) AS create_time,
       count(*) AS orders
FROM order_info WHERE user_id IS NOT NULL AND create_time IS NOT NULL
GROUP BY user_id
"""


def order_with_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with their province's name, area code and ISO code."""
    orders = table(spark, tables_dir, "order_info").select("id", "province_id")
    return O.with_province(orders, table(spark, tables_dir, "base_province")).select(
        "id", "province_id", "province_name", "province_area_code", "province_iso_code")


ORDER_WITH_PROVINCE_SQL = """
SELECT o.id, o.province_id, p.name AS province_name, p.area_code AS province_area_code,
       p.iso_code AS province_iso_code
FROM order_info o LEFT JOIN base_province p ON o.province_id = p.id
"""


def order_with_user(spark: SparkSession, tables_dir: str,
                    as_of: str = ORDER_AGE_AS_OF) -> DataFrame:
    """Orders with their buyer's age band and gender label."""
    orders = table(spark, tables_dir, "order_info").select("id", "user_id")
    users = table(spark, tables_dir, "user_info").select("id", "birthday", "gender")
    return O.with_user(orders, users, as_of).select("id", "user_id", "user_age_group",
                                                    "user_gender")


_USERS_LABELLED_SQL = f"ul AS ({user_labels_sql('user_info', ORDER_AGE_AS_OF)})"

ORDER_WITH_USER_SQL = f"""
WITH {_USERS_LABELLED_SQL}
SELECT o.id, o.user_id, ul.age_group AS user_age_group, ul.gender_name AS user_gender
FROM order_info o LEFT JOIN ul ON o.user_id = ul.id
"""


def build_order_wide(orders: DataFrame, users: DataFrame, provinces: DataFrame,
                     as_of) -> DataFrame:
    """The order detail table from typed orders and the two dimensions.

    Orders are shuffled by ``user_id`` once: the first-order aggregate and
    the user labels join on the same key, and provinces are broadcast.
    """
    flagged = O.flag_first_orders(orders)
    with_prov = O.with_province(flagged, provinces)
    return O.with_user(with_prov, users, as_of).select(*ORDER_WIDE_COLUMNS)


def order_wide(spark: SparkSession, tables_dir: str, as_of: str = ORDER_AGE_AS_OF) -> DataFrame:
    """Write the order detail table partitioned by ``create_date`` and read
    it back."""
    orders = O.order_table_facts(table(spark, tables_dir, "order_info"))
    users = table(spark, tables_dir, "user_info").select("id", "birthday", "gender")
    wide = build_order_wide(orders, users, table(spark, tables_dir, "base_province"), as_of)
    out = work_dir(spark, "order_wide")
    write_partitioned(wide, out, "create_date")
    return spark.read.parquet(out).select(*ORDER_WIDE_COLUMNS)


ORDER_WIDE_SQL = f"""
WITH {_USERS_LABELLED_SQL},
f AS (
  SELECT user_id, arg_min(id, (create_time, id)) AS first_id
  FROM order_info WHERE user_id IS NOT NULL AND create_time IS NOT NULL GROUP BY user_id
)
SELECT o.id, o.user_id, o.province_id, o.order_status, o.final_total_amount, o.create_time,
       CAST(o.create_time AS DATE) AS create_date, strftime(o.create_time, '%H') AS create_hour,
       coalesce(o.id = f.first_id, false) AS is_first_order,
       p.name AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
       ul.age_group AS user_age_group, ul.gender_name AS user_gender
FROM order_info o
LEFT JOIN f ON o.user_id = f.user_id
LEFT JOIN base_province p ON o.province_id = p.id
LEFT JOIN ul ON o.user_id = ul.id
"""


def all_orders(order_info: DataFrame, feed_changes: DataFrame) -> DataFrame:
    """(id, user_id, create_time) of the order table and the feed's new
    orders, one row per order id."""
    table_rows = order_info.select("id", "user_id", "create_time")
    decoded = feed_orders(feed_changes).select("id", "user_id", "create_time")
    return table_rows.unionByName(decoded).where(F.col("id").isNotNull()).dropDuplicates(["id"])


def user_first_order_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's earliest order over the order table and the Canal feed,
    kept in a keyed table and read back."""
    orders = all_orders(table(spark, tables_dir, "order_info"),
                        canal_feed_changes(spark, tables_dir))
    firsts = O.first_orders(orders)
    return keep_keyed(firsts.select("user_id", F.col("order_id").alias("first_order_id"),
                                    F.col("create_time").alias("first_create_time")), "user_id")


USER_FIRST_ORDER_STATE_SQL = f"""
WITH {CANAL_ROWS_SQL},
fo AS (
  SELECT TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
         TRY_CAST(json_extract_string(r, '$.user_id') AS BIGINT) AS user_id,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.create_time'),
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN TRY_CAST(json_extract_string(r, '$.create_time') AS TIMESTAMP) END AS create_time
  FROM canal WHERE "table" = 'order_info' AND op = 'insert'
),
a AS (
  SELECT DISTINCT ON (id) * FROM (
    SELECT id, user_id, create_time FROM order_info
    UNION ALL SELECT * FROM fo
  ) WHERE id IS NOT NULL
)
SELECT user_id, arg_min(id, (create_time, id)) AS first_order_id,
       min(create_time) AS first_create_time
FROM a WHERE user_id IS NOT NULL AND create_time IS NOT NULL
GROUP BY user_id
"""


def order_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders created, paid and deleted per creation day, with the Canal
    feed's order changes applied to the order table."""
    changes = canal_feed_changes(spark, tables_dir).where(F.col("table") == "order_info")
    return O.status_funnel(table(spark, tables_dir, "order_info"), changes)


ORDER_STATUS_FUNNEL_SQL = f"""
WITH {CANAL_ROWS_SQL},
ch AS (
  SELECT TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id, version, pos, "offset", op, r
  FROM canal WHERE "table" = 'order_info'
),
cur AS (
  SELECT id, 0 AS src, NULL::BIGINT AS version, 0 AS pos, NULL::BIGINT AS "offset",
         true AS creates, true AS hs, order_status, true AS hc, create_time
  FROM order_info
  UNION ALL
  SELECT id, 1, version, pos, "offset", op = 'insert',
         json_exists(r, '$.order_status'), json_extract_string(r, '$.order_status'),
         json_exists(r, '$.create_time'),
         TRY_CAST(json_extract_string(r, '$.create_time') AS TIMESTAMP)
  FROM ch WHERE op IN ('insert', 'update')
),
merged AS (
  SELECT id,
    arg_max_null(order_status, (src, version, pos, "offset")) FILTER (WHERE hs) AS order_status,
    arg_max_null(create_time, (src, version, pos, "offset")) FILTER (WHERE hc) AS create_time
  FROM cur WHERE id IS NOT NULL GROUP BY id HAVING bool_or(creates)
),
gone AS (SELECT DISTINCT id FROM ch WHERE op = 'delete' AND id IS NOT NULL)
SELECT CAST(m.create_time AS DATE) AS dt, count(*) AS created,
       count(*) FILTER (WHERE g.id IS NULL AND m.order_status >= '1002') AS paid,
       count(g.id) AS deleted
FROM merged m LEFT JOIN gone g ON m.id = g.id
GROUP BY 1
"""
