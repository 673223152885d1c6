"""Daily active devices (DAU) and new devices.

All functions take launch rows (see :func:`shoppulse.operators.logs.launch_facts`)
or the first-launch table derived from them.  A device is counted by ``mid``
compared exactly.  Aggregations are written so partial aggregation happens
before any shuffle: a device that sends a large share of all launches is
reduced to one row per task before its rows meet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse.functions import timecols as T

ARRIVAL_ORDER = ("arrival", "partition", "offset")



def first_launches(launches: DataFrame, by: str = "event_time",
                   tie_break: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """One whole launch row per (mid, log_date).

    ``by="event_time"`` keeps the launch with the smallest ``ts``, ties by
    ``tie_break`` (arrival, partition, offset); ``by="arrival"`` keeps the
    first to arrive, whatever its ``ts``.  Planned as ``row_number() = 1``,
    which Spark turns into a partial top-1 per task before the shuffle.
    """
    if by == "event_time":
        order = ["ts", *tie_break]
    elif by == "arrival":
        order = list(tie_break)
    else:
        raise ValueError(f"by must be 'event_time' or 'arrival', not {by!r}")
    w = Window.partitionBy("mid", "log_date").orderBy(*[F.col(c).asc() for c in order])
    return (launches.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def device_days(launches: DataFrame, tz: str = "UTC") -> DataFrame:
    """(mid, log_date, ts, log_hour) of each device's earliest launch per day.

    Only the minimum ``ts`` is needed for counting, so this is a hash
    aggregate on primitive columns with map-side combine.
    """
    first = launches.groupBy("mid", "log_date").agg(F.min("ts").alias("ts"))
    return first.withColumn("log_hour", T.local_hour(T.epoch_ms_to_local(F.col("ts"), tz)))


def dau_total(launches: DataFrame, date) -> DataFrame:
    """One row ``dau``: distinct devices with a launch on ``date`` (0 if none)."""
    return (launches.where(F.col("log_date") == F.lit(T.as_date(date)))
            .agg(F.count_distinct("mid").alias("dau")))


def dau_by_hour(launches: DataFrame, date, tz: str = "UTC") -> DataFrame:
    """(log_hour, dau): devices by the hour of their first launch on ``date``.

    Hours without devices are absent; the counts sum to :func:`dau_total`.
    """
    day = launches.where(F.col("log_date") == F.lit(T.as_date(date)))
    return (device_days(day, tz).groupBy("log_hour")
            .agg(F.count("*").alias("dau")))


def dau_day_over_day(launches: DataFrame, date, tz: str = "UTC") -> DataFrame:
    """(log_hour, today, yesterday) for ``date`` and the calendar day before,
    from one scan and one aggregation; only hours where either day has a
    first launch appear."""
    today = T.as_date(date)
    yesterday = today - dt.timedelta(days=1)
    two_days = launches.where(F.col("log_date").isin(today, yesterday))
    return (device_days(two_days, tz).groupBy("log_hour").agg(
        F.count_if(F.col("log_date") == F.lit(today)).alias("today"),
        F.count_if(F.col("log_date") == F.lit(yesterday)).alias("yesterday")))


def fill_hours(spark: SparkSession, hourly: DataFrame, value_cols: list[str],
               hour_col: str = "log_hour") -> DataFrame:
    """Align an hourly series to the 24 hours ``00``..``23``, 0 for gaps.

    The series holds at most one row per hour label, so it is broadcast to
    the 24-row hour grid.
    """
    grid = spark.createDataFrame([(h,) for h in T.hours_of_day()], f"{hour_col} string")
    joined = grid.join(F.broadcast(hourly), hour_col, "left")
    return joined.select(hour_col, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in value_cols]).orderBy(hour_col)


def device_first_seen(launches: DataFrame) -> DataFrame:
    """(mid, first_ts, first_date, launches): each device's earliest launch
    over all history and its number of distinct launch messages."""
    per_device = launches.groupBy("mid").agg(
        F.min("ts").alias("first_ts"),
        F.count_distinct("partition", "offset").alias("launches"))
    return per_device.select(
        "mid", "first_ts",
        T.local_date(T.epoch_ms_to_local(F.col("first_ts"), "UTC")).alias("first_date"),
        "launches")


def new_devices(launches: DataFrame) -> DataFrame:
    """(log_date, new_mid): devices whose first launch day over the whole
    history is ``log_date``; sums to the number of distinct devices."""
    firsts = launches.groupBy("mid").agg(F.min("log_date").alias("log_date"))
    return firsts.groupBy("log_date").agg(F.count("*").alias("new_mid"))


def new_devices_from_first_seen(first_seen: DataFrame) -> DataFrame:
    """:func:`new_devices` from a maintained first-seen table."""
    return (first_seen.groupBy(F.col("first_date").alias("log_date"))
            .agg(F.count("*").alias("new_mid")))


def dau_daily_series(launches: DataFrame) -> DataFrame:
    """(log_date, dau) for every day with launches."""
    return launches.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))


def retention(launches: DataFrame, gaps: tuple[int, ...] = (1, 7)) -> DataFrame:
    """(log_date, active, returned_<g>d, rate_<g>d for each gap g): devices
    active on a day and how many of them are active again g days later.

    No self-join and one scan: every launch is also filed under the days
    ``g`` days before it, then one aggregation per (mid, day) tells whether the device
    was active that day and on each later day.  Map-side combine reduces a
    hot device to one row per day and task.  Where the later day lies beyond
    the last day with launches, the count and rate are NULL.
    """
    marks = F.array(*[F.struct(F.lit(g).alias("_gap"),
                               F.date_sub("log_date", g).alias("log_date"))
                      for g in (0, *gaps)])
    rows = launches.select("mid", F.explode(marks).alias("_m")).select(
        "mid", "_m.log_date", "_m._gap")
    per_device = rows.groupBy("mid", "log_date").agg(
        F.max((F.col("_gap") == 0).cast("int")).alias("_active"),
        *[F.max((F.col("_gap") == g).cast("int")).alias(f"_r{g}") for g in gaps])
    active = per_device.where(F.col("_active") == 1)
    out = active.groupBy("log_date").agg(
        F.count("*").alias("active"),
        *[F.sum(f"_r{g}").cast("bigint").alias(f"returned_{g}d") for g in gaps])
    # One row per day, so a window over all of them is small.
    last = F.max("log_date").over(Window.partitionBy())
    out = out.select("log_date", "active", *[
        F.when(F.date_add("log_date", g) <= last, F.col(f"returned_{g}d")).alias(f"returned_{g}d")
        for g in gaps])
    return out.select("log_date", "active",
                      *[F.col(f"returned_{g}d") for g in gaps],
                      *[(F.col(f"returned_{g}d") / F.col("active")).alias(f"rate_{g}d")
                        for g in gaps])


# Headline ids and names shown on the dashboard: daily active devices and
# new devices.
KPI_DAU = ("dau", "新增日活")
KPI_NEW_MID = ("new_mid", "新增设备")


def kpi_summary(launches: DataFrame, date) -> DataFrame:
    """Two rows (id, name, value): ``dau`` and ``new_mid`` for ``date``.

    One scan and one per-device aggregation give both figures: whether the
    device was active on ``date`` and its first day over all history.
    """
    day = T.as_date(date)
    per_device = launches.groupBy("mid").agg(
        F.max((F.col("log_date") == F.lit(day)).cast("int")).alias("_active"),
        F.min("log_date").alias("_first"))
    totals = per_device.agg(
        F.count_if(F.col("_active") == 1).alias("dau"),
        F.count_if(F.col("_first") == F.lit(day)).alias("new_mid"))
    return totals.select(F.explode(F.array(
        F.struct(F.lit(KPI_DAU[0]).alias("id"), F.lit(KPI_DAU[1]).alias("name"),
                 F.col("dau").alias("value")),
        F.struct(F.lit(KPI_NEW_MID[0]).alias("id"), F.lit(KPI_NEW_MID[1]).alias("name"),
                 F.col("new_mid").alias("value")))).alias("_kpi")).select("_kpi.*")


def hourly_counts(first_rows: DataFrame) -> DataFrame:
    """(log_date, log_hour, dau) over a table of one row per device and day."""
    return first_rows.groupBy("log_date", "log_hour").agg(F.count("*").alias("dau"))

