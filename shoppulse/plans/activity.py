"""Batch jobs over the app log: launches, daily active devices, new devices.

Every job reads the raw log topic, decodes launches (one Variant parse per
message), and aggregates.  Counting jobs never need the message de-duplication
shuffle: copies of one message are identical rows, which neither a distinct
count nor a minimum can see.  Jobs that list messages de-duplicate after
narrowing the rows to launches.

Each ``*_SQL`` constant is the DuckDB statement that states the same result
over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import activity, logs, sessions, sketches
from shoppulse.plans.common import LAUNCHES_SQL, REPORT_DATE, app_log, launches
from shoppulse.session import work_dir
from shoppulse.streaming import activity as live


def route_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(partition, offset, topic, value): the destination of every message."""
    msgs = logs.distinct_messages(app_log(spark, tables_dir))
    return logs.route_logs(msgs).select("partition", "offset", "topic", "value")


ROUTE_LOGS_SQL = f"""
WITH {LAUNCHES_SQL}
SELECT "partition", "offset", topic, value FROM routed
"""


def launch_facts(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """One typed launch row per distinct start message."""
    msgs = app_log(spark, tables_dir)
    rows = logs.launch_facts(msgs, tz)
    return logs.distinct_messages(rows)


LAUNCH_FACTS_SQL = f"""
WITH {LAUNCHES_SQL}
SELECT "partition", "offset", arrival, mid, uid, ar, ba, ch, md, os, vc, ts,
       make_timestamptz(ts * 1000) AS event_time, log_date, log_hour
FROM launch
"""


def launch_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start messages that cannot become launches, with the reason."""
    bad = logs.launch_quarantine(app_log(spark, tables_dir))
    return logs.distinct_messages(bad.select("partition", "offset", "value", "error"))


LAUNCH_QUARANTINE_SQL = f"""
WITH {LAUNCHES_SQL}
SELECT "partition", "offset", value,
       CASE WHEN json_type(j, '$.common.mid') IS DISTINCT FROM 'VARCHAR' THEN 'mid'
            ELSE 'ts' END AS error
FROM routed
WHERE topic = 'start'
  AND (json_type(j, '$.common.mid') IS DISTINCT FROM 'VARCHAR'
       OR json_type(j, '$.ts') IS NULL OR json_type(j, '$.ts') NOT IN ('BIGINT', 'UBIGINT'))
"""


def late_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launches that arrived after their UTC day had ended."""
    late = logs.late_launches(launches(spark, tables_dir))
    return logs.distinct_messages(late)


LATE_LAUNCHES_SQL = f"""
WITH {LAUNCHES_SQL}
SELECT "partition", "offset", mid, log_date, arrival,
       (epoch_us(arrival) // 1000) - ts AS lateness_ms
FROM launch
WHERE CAST(timezone('UTC', arrival) AS DATE) > log_date
"""


def first_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole launch row per device and day: the earliest launch."""
    first = activity.first_launches(launches(spark, tables_dir), by="event_time")
    return first.select(*logs.LAUNCH_COLUMNS)


FIRST_LAUNCHES_SQL = f"""
WITH {LAUNCHES_SQL}
SELECT mid, uid, ar, ba, ch, md, os, vc, ts, make_timestamptz(ts * 1000) AS event_time,
       log_date, log_hour
FROM launch
QUALIFY row_number() OVER (PARTITION BY mid, log_date
                           ORDER BY ts, arrival, "partition", "offset") = 1
"""


def first_launches_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One launch row per device and day: the first to arrive."""
    first = activity.first_launches(launches(spark, tables_dir), by="arrival")
    return first.select(*logs.LAUNCH_COLUMNS, "arrival")


FIRST_LAUNCHES_BY_ARRIVAL_SQL = f"""
WITH {LAUNCHES_SQL}
SELECT mid, uid, ar, ba, ch, md, os, vc, ts, make_timestamptz(ts * 1000) AS event_time,
       log_date, log_hour, arrival
FROM launch
QUALIFY row_number() OVER (PARTITION BY mid, log_date
                           ORDER BY arrival, "partition", "offset") = 1
"""


def dau_total(spark: SparkSession, tables_dir: str, date: str = REPORT_DATE) -> DataFrame:
    """One row: distinct devices with a launch on ``date``."""
    return activity.dau_total(launches(spark, tables_dir), date)


DAU_TOTAL_SQL = f"""
WITH {LAUNCHES_SQL}
SELECT count(DISTINCT mid) AS dau FROM launch WHERE log_date = DATE '{REPORT_DATE}'
"""


def dau_by_hour(spark: SparkSession, tables_dir: str, date: str = REPORT_DATE) -> DataFrame:
    """Devices by the hour of their first launch on ``date``."""
    return activity.dau_by_hour(launches(spark, tables_dir), date)


_DEVICE_DAYS_SQL = """
dd AS (
  SELECT mid, log_date, strftime(epoch_ms(min(ts)), '%H') AS log_hour
  FROM launch GROUP BY mid, log_date
)
"""

DAU_BY_HOUR_SQL = f"""
WITH {LAUNCHES_SQL}, {_DEVICE_DAYS_SQL}
SELECT log_hour, count(*) AS dau FROM dd
WHERE log_date = DATE '{REPORT_DATE}' GROUP BY log_hour
"""


def dau_day_over_day(spark: SparkSession, tables_dir: str,
                     date: str = REPORT_DATE) -> DataFrame:
    """Hourly first-launch counts for ``date`` beside the day before."""
    return activity.dau_day_over_day(launches(spark, tables_dir), date)


DAU_DAY_OVER_DAY_SQL = f"""
WITH {LAUNCHES_SQL}, {_DEVICE_DAYS_SQL}
SELECT log_hour,
       count(*) FILTER (WHERE log_date = DATE '{REPORT_DATE}') AS today,
       count(*) FILTER (WHERE log_date = DATE '{REPORT_DATE}' - INTERVAL 1 DAY) AS yesterday
FROM dd
WHERE log_date IN (DATE '{REPORT_DATE}', CAST(DATE '{REPORT_DATE}' - INTERVAL 1 DAY AS DATE))
GROUP BY log_hour
"""


def hourly_dau_filled(spark: SparkSession, tables_dir: str,
                      date: str = REPORT_DATE) -> DataFrame:
    """24 rows (log_hour, dau) for ``date``, zeros where no device started."""
    hourly = activity.dau_by_hour(launches(spark, tables_dir), date)
    return activity.fill_hours(spark, hourly, ["dau"])


_HOURS_SQL = "hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS log_hour FROM range(24) t(h))"

HOURLY_DAU_FILLED_SQL = f"""
WITH {LAUNCHES_SQL}, {_DEVICE_DAYS_SQL}, {_HOURS_SQL},
byh AS (SELECT log_hour, count(*) AS dau FROM dd
        WHERE log_date = DATE '{REPORT_DATE}' GROUP BY log_hour)
SELECT hours.log_hour, coalesce(byh.dau, 0) AS dau
FROM hours LEFT JOIN byh USING (log_hour)
"""


def dau_hourly_compare(spark: SparkSession, tables_dir: str,
                       date: str = REPORT_DATE) -> DataFrame:
    """24 rows (log_hour, today, yesterday) for ``date`` and the day before."""
    dod = activity.dau_day_over_day(launches(spark, tables_dir), date)
    return activity.fill_hours(spark, dod, ["today", "yesterday"])


DAU_HOURLY_COMPARE_SQL = f"""
WITH {LAUNCHES_SQL}, {_DEVICE_DAYS_SQL}, {_HOURS_SQL},
byh AS (
  SELECT log_hour,
         count(*) FILTER (WHERE log_date = DATE '{REPORT_DATE}') AS today,
         count(*) FILTER (WHERE log_date = DATE '{REPORT_DATE}' - INTERVAL 1 DAY) AS yesterday
  FROM dd GROUP BY log_hour
)
SELECT hours.log_hour, coalesce(byh.today, 0) AS today, coalesce(byh.yesterday, 0) AS yesterday
FROM hours LEFT JOIN byh USING (log_hour)
"""


def new_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices first seen per day over the whole log."""
    return activity.new_devices(launches(spark, tables_dir))


NEW_DEVICES_SQL = f"""
WITH {LAUNCHES_SQL},
firsts AS (SELECT mid, min(log_date) AS log_date FROM launch GROUP BY mid)
SELECT log_date, count(*) AS new_mid FROM firsts GROUP BY log_date
"""


def device_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the keyed per-device first-seen table from the whole log (one
    piece) and read it back; live updates fold further pieces into it."""
    path = work_dir(spark, "first_seen")
    live.update_first_seen(launches(spark, tables_dir), path, 0)
    return live.read_first_seen(spark, path)


DEVICE_FIRST_SEEN_SQL = f"""
WITH {LAUNCHES_SQL}
SELECT mid, min(ts) AS first_ts, CAST(epoch_ms(min(ts)) AS DATE) AS first_date,
       count(*) AS launches
FROM launch GROUP BY mid
"""


def dau_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active devices for every day with launches."""
    return activity.dau_daily_series(launches(spark, tables_dir))


DAU_DAILY_SERIES_SQL = f"""
WITH {LAUNCHES_SQL}
SELECT log_date, count(DISTINCT mid) AS dau FROM launch GROUP BY log_date
"""


def kpi_summary(spark: SparkSession, tables_dir: str, date: str = REPORT_DATE) -> DataFrame:
    """Headline rows for ``date``: daily active and new devices."""
    return activity.kpi_summary(launches(spark, tables_dir), date)


KPI_SUMMARY_SQL = f"""
WITH {LAUNCHES_SQL},
firsts AS (SELECT mid, min(log_date) AS first_date FROM launch GROUP BY mid)
SELECT 'dau' AS id, '新增日活' AS name,
       (SELECT count(DISTINCT mid) FROM launch WHERE log_date = DATE '{REPORT_DATE}') AS value
UNION ALL
SELECT 'new_mid', '新增设备',
       (SELECT count(*) FROM firsts WHERE first_date = DATE '{REPORT_DATE}')
"""


def dau_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: active devices, and how many return the next day and seven
    days later, with the rates."""
    return activity.retention(launches(spark, tables_dir), (1, 7))


DAU_RETENTION_SQL = f"""
WITH {LAUNCHES_SQL},
dd AS (SELECT DISTINCT mid, log_date FROM launch),
r AS (
  SELECT a.log_date, count(*) AS active,
         CASE WHEN a.log_date + 1 <= (SELECT max(log_date) FROM dd) THEN count(b.mid) END AS r1,
         CASE WHEN a.log_date + 7 <= (SELECT max(log_date) FROM dd) THEN count(c.mid) END AS r7
  FROM dd a
  LEFT JOIN dd b ON b.mid = a.mid AND b.log_date = a.log_date + 1
  LEFT JOIN dd c ON c.mid = a.mid AND c.log_date = a.log_date + 7
  GROUP BY a.log_date
)
SELECT log_date, active, r1 AS returned_1d, r7 AS returned_7d, r1 / active AS rate_1d,
       r7 / active AS rate_7d
FROM r
"""


def dau_total_approx(spark: SparkSession, tables_dir: str,
                     date: str = REPORT_DATE) -> DataFrame:
    """Estimated distinct devices on ``date`` from a mergeable sketch."""
    return sketches.dau_estimate(launches(spark, tables_dir), date)


def dau_daily_series_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices for every day with launches."""
    return sketches.dau_estimate_by_day(launches(spark, tables_dir))


def new_devices_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices first seen per day, as an estimate without error.

    The growth of merged sketches has an error relative to all devices so
    far, which can exceed a day's new ones many times.  One minimum per
    device, combined before the shuffle, costs little more.
    """
    exact = activity.new_devices(launches(spark, tables_dir))
    return exact.select("log_date", F.col("new_mid").cast("double").alias("new_mid_estimate"))


def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device's visits, separated by half an hour of silence."""
    return sessions.device_sessions(app_log(spark, tables_dir))


DEVICE_SESSIONS_SQL = f"""
WITH {LAUNCHES_SQL},
m AS (
  SELECT json_extract_string(j, '$.common.mid') AS mid, CAST(json_extract(j, '$.ts') AS BIGINT) AS ts,
         topic = 'start' AS launch,
         NOT list_contains(json_keys(j), 'start') AND json_type(j, '$.page') = 'OBJECT' AS page
  FROM routed
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.common.mid') = 'VARCHAR'
),
g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS opens
  FROM m
),
v AS (
  SELECT *, sum(opens) OVER (PARTITION BY mid ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM g
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS messages,
       count(*) FILTER (launch) AS launches, count(*) FILTER (page) AS page_views
FROM v GROUP BY mid, visit
"""
