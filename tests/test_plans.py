"""Shapes of the physical plans: pruning, broadcasts, no Python in batch jobs."""

from __future__ import annotations

import datetime as dt

from shoppulse.operators import activity
from shoppulse.plans import activity as A
from shoppulse.plans import orders as O
from shoppulse.plans.landing import first_launch_rows
from shoppulse.sinks.tables import write_daily
from shoppulse.sources.tables import read_days


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_reports_from_the_day_table_read_only_their_days(spark, tables_dir, scratch):
    from pyspark.sql import functions as F
    path = f"{scratch}/dau"
    rows = first_launch_rows(A.launches(spark, tables_dir))
    write_daily(rows, path, "log_date", keys=["mid", "log_date"],
                order=[F.col("ts").asc(), F.col("arrival").asc()])
    day = dt.date(2026, 3, 8)
    two_days = read_days(spark, path, [day, day - dt.timedelta(days=1)])
    plan = plan_of(two_days)
    scan = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert scan and "log_date" in scan[0] and " IN (" in scan[0]
    from_table = activity.dau_day_over_day(two_days, day)
    from_log = A.dau_day_over_day(spark, tables_dir, "2026-03-08")
    assert sorted(from_table.collect()) == sorted(from_log.collect())


def test_province_lookup_is_broadcast(spark, tables_dir):
    assert "BroadcastHashJoin" in plan_of(O.order_with_province(spark, tables_dir))


def test_log_bodies_are_parsed_once_per_row(spark, tables_dir):
    plan = plan_of(A.dau_total(spark, tables_dir))
    assert plan.count("from_json(") == 1
