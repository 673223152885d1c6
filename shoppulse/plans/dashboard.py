"""Dashboard reports over several sources: hourly curves of all days, and each
product's way from being shown to being bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions import timecols as T
from shoppulse.operators import events
from shoppulse.operators import orders as O
from shoppulse.plans.changes import CANAL_ROWS_SQL, canal_feed_changes
from shoppulse.plans.common import LAUNCHES_SQL, app_log, table
from shoppulse.plans.landing import daily_dau_table
from shoppulse.plans.orders import FEED_LINES_SQL, FEED_ORDERS_SQL, LINES_OK_SQL, feed_orders
from shoppulse.plans.streams import EVENT_MESSAGES_SQL
from shoppulse.session import work_dir

MEASURES = {"dau": "bigint", "order_count": "bigint", "order_amount": "decimal(38,2)"}


def hourly_history(dau: DataFrame, orders: DataFrame) -> DataFrame:
    """24 rows for every day of ``dau``: devices and sales by hour, beside those
    of the calendar day before.

    ``dau`` has one row per device and day; ``orders`` one row per order with
    ``create_time`` and ``final_total_amount``.  Both are counted by hour
    first.  What follows handles a few rows per day.
    """
    zero = {name: F.lit(0).cast(kind).alias(name) for name, kind in MEASURES.items()}
    devices = dau.groupBy("log_date", "log_hour").agg(F.count("*").alias("dau")).select(
        "log_date", "log_hour", "dau", zero["order_count"], zero["order_amount"], F.lit(True).alias("launched"))
    placed = orders.where(F.col("create_time").isNotNull()).groupBy(
        F.to_date("create_time").alias("log_date"), F.date_format("create_time", "HH").alias("log_hour")).agg(
        F.count("*").alias("order_count"), F.sum("final_total_amount").alias("order_amount"))
    sales = placed.select("log_date", "log_hour", zero["dau"], "order_count",
                          F.coalesce("order_amount", F.lit(0)).cast("decimal(38,2)").alias("order_amount"),
                          F.lit(False).alias("launched"))
    # Every hour counts for its own day and, as yesterday, for the next one.
    # Days with a launch also get an empty row for each hour.
    both = devices.unionByName(sales)
    day, before = F.struct("log_date", F.lit(0).alias("ago")), F.struct(
        F.date_add("log_date", 1).alias("log_date"), F.lit(1).alias("ago"))
    counted = both.select(F.explode(F.array(day, before)).alias("_at"), "log_hour", *MEASURES).select("_at.*", "log_hour", *MEASURES)
    hours = F.explode(F.array(*[F.lit(h) for h in T.hours_of_day()]))
    grid = both.where("launched").select("log_date").distinct().select("log_date", hours.alias("log_hour"))
    found = counted.groupBy("log_date", "log_hour").agg(*[
        F.sum(F.when(F.col("ago") == ago, F.col(name))).alias(f"{name}{suffix}")
        for name in MEASURES for ago, suffix in ((0, ""), (1, "_yesterday"))])
    columns = {"dau": "dau", "dau_yesterday": "dau", "order_count": "order_count", "order_amount": "order_amount",
               "order_amount_yesterday": "order_amount"}
    return grid.join(found, ["log_date", "log_hour"], "left").select("log_date", "log_hour", *[
        F.coalesce(F.col(name), F.lit(0)).cast(MEASURES[measure]).alias(name) for name, measure in columns.items()])


def hourly_dashboard_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's hourly curves for every day.

    Devices come from the stored day table, which the log is merged into
    first; the report itself reads no log.
    """
    path = work_dir(spark, "dau_table")
    daily_dau_table(spark, tables_dir, path)
    columns = ["id", "create_time", "final_total_amount"]
    orders = O.order_table_facts(table(spark, tables_dir, "order_info")).select(*columns).unionByName(
        feed_orders(canal_feed_changes(spark, tables_dir)).select(*columns)).where("id is not null")
    dau = spark.read.schema("log_hour string, log_date date").parquet(path)
    return hourly_history(dau, O.one_per_id(orders))


HOURLY_DASHBOARD_HISTORY_SQL = f"""
WITH {LAUNCHES_SQL}, {CANAL_ROWS_SQL}, {FEED_ORDERS_SQL},
f AS (SELECT log_date, mid, strftime(epoch_ms(min(ts)), '%H') AS log_hour FROM launch GROUP BY log_date, mid),
d AS (SELECT log_date, log_hour, count(*) AS n FROM f GROUP BY ALL),
o AS (
  SELECT CAST(create_time AS DATE) AS day, strftime(create_time, '%H') AS hour, count(*) AS n,
         coalesce(sum(final_total_amount), 0) AS amount
  FROM (SELECT id, create_time, final_total_amount FROM order_info
        UNION SELECT id, create_time, final_total_amount FROM fo)
  WHERE create_time IS NOT NULL GROUP BY ALL
),
g AS (SELECT log_date, printf('%02d', h) AS log_hour FROM (SELECT DISTINCT log_date FROM launch), range(24) t(h))
SELECT g.log_date, g.log_hour, coalesce(d.n, 0) AS dau, coalesce(dy.n, 0) AS dau_yesterday,
       coalesce(o.n, 0) AS order_count, CAST(coalesce(o.amount, 0) AS DECIMAL(38,2)) AS order_amount,
       CAST(coalesce(oy.amount, 0) AS DECIMAL(38,2)) AS order_amount_yesterday
FROM g
LEFT JOIN d ON d.log_date = g.log_date AND d.log_hour = g.log_hour
LEFT JOIN d dy ON dy.log_date = g.log_date - 1 AND dy.log_hour = g.log_hour
LEFT JOIN o ON o.day = g.log_date AND o.hour = g.log_hour
LEFT JOIN o oy ON oy.day = g.log_date - 1 AND oy.hour = g.log_hour
"""

FUNNEL_STAGES = ("shown", "viewed", "carted", "buyers")


def funnel(contacts: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``sku_id``, distinct devices ``shown``, ``viewed`` and ``carted``,
    distinct ``buyers`` and ``units`` sold.

    ``contacts`` are :func:`shoppulse.operators.events.product_contacts`,
    ``lines`` and ``orders`` unique by id.  Devices and buyers are all counted
    in one aggregation over tagged rows: each once per product first, so that
    neither a busy device nor a popular product meets in one task row by row.
    """
    sold = lines.join(orders.select(F.col("id").alias("order_id"), "user_id"), "order_id", "left").select(
        "sku_id", F.lit("buyers").alias("stage"), F.col("user_id").cast("string").alias("who"),
        F.col("sku_num").alias("units"))
    seen = contacts.select("sku_id", "stage", "who", F.lit(0).cast("bigint").alias("units"))
    once = seen.unionByName(sold).groupBy("sku_id", "stage", "who").agg(F.sum("units").alias("units"))
    return once.groupBy("sku_id").agg(
        *[F.count_if((F.col("stage") == stage) & F.col("who").isNotNull()).alias(stage) for stage in FUNNEL_STAGES],
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units")).where(
        " or ".join(f"{name} > 0" for name in (*FUNNEL_STAGES, "units")))


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product from being shown in the app to its buyers and units sold."""
    changes = canal_feed_changes(spark, tables_dir).where(F.col("op") == "insert")
    lines = O.decode_order_lines(changes.where(F.col("table") == "order_detail"))
    orders = O.decode_orders(changes.where(F.col("table") == "order_info"))
    return funnel(
        events.product_contacts(events.event_bodies(app_log(spark, tables_dir))),
        O.one_per_id(lines.where("sku_id is not null").select("id", "order_id", "sku_id", "sku_num")),
        O.one_per_id(orders.where("id is not null").select("id", "user_id")))


PRODUCT_FUNNEL_SQL = f"""
WITH {EVENT_MESSAGES_SQL}, {CANAL_ROWS_SQL}, {FEED_ORDERS_SQL}, fl AS ({FEED_LINES_SQL}),
e AS (
  SELECT 'shown' AS stage, mid, unnest(CAST(json_extract(j, '$.displays') AS JSON[])) AS e FROM ev
  WHERE json_type(j, '$.displays') = 'ARRAY'
  UNION ALL
  SELECT 'carted', mid, unnest(CAST(json_extract(j, '$.actions') AS JSON[])) FROM ev
  WHERE json_type(j, '$.actions') = 'ARRAY'
  UNION ALL
  SELECT 'viewed', mid, json_extract(j, '$.page') FROM ev
  WHERE json_extract_string(j, '$.page.page_id') = 'good_detail'
),
c AS (
  SELECT TRY_CAST(json_extract_string(e, '$.item') AS BIGINT) AS sku_id, stage, mid AS who, 0 AS units FROM e
  WHERE json_extract_string(e, '$.item_type') = 'sku_id'
    AND regexp_full_match(json_extract_string(e, '$.item'), '[0-9]+')
    AND (stage <> 'carted' OR json_extract_string(e, '$.action_id') = 'cart_add')
  UNION ALL
  SELECT sku_id, 'buyers', CAST(o.user_id AS VARCHAR), sku_num
  FROM (SELECT DISTINCT id, order_id, sku_id, sku_num FROM fl WHERE {LINES_OK_SQL}) l
  LEFT JOIN (SELECT DISTINCT id, user_id FROM fo) o ON o.id = l.order_id
)
SELECT sku_id, count(DISTINCT who) FILTER (stage = 'shown') AS shown,
       count(DISTINCT who) FILTER (stage = 'viewed') AS viewed,
       count(DISTINCT who) FILTER (stage = 'carted') AS carted,
       count(DISTINCT who) FILTER (stage = 'buyers') AS buyers, CAST(sum(units) AS BIGINT) AS units
FROM c GROUP BY sku_id
"""
