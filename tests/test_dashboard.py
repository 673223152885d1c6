"""Reports over several sources against their SQL and small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoppulse.plans import dashboard, landing
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", ["hourly_dashboard_history", "product_funnel"])
def test_matches_sql(spark, tables_dir, name):
    assert_same(getattr(dashboard, name)(spark, tables_dir), duck(tables_dir), getattr(dashboard, f"{name.upper()}_SQL"))


def test_daily_table_in_batches(spark, tables_dir):
    assert_same(landing.write_daily_dau(spark, tables_dir, (3, 0, 0, 2, 1)), duck(tables_dir), landing.WRITE_DAILY_DAU_SQL)


def test_hourly_history_reads_the_stored_table_only(spark, tables_dir):
    plan = dashboard.hourly_dashboard_history(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "start" not in plan and "common" not in plan


def test_hourly_history_of_few_rows(spark):
    day = dt.date(2026, 3, 2)
    dau = spark.createDataFrame([(day, "07"), (day, "07"), (day + dt.timedelta(2), "00")], "log_date date, log_hour string")
    orders = spark.createDataFrame(
        [(1, "2026-03-01 07:10:00", Decimal("2.50")), (2, "2026-03-02 07:59:59", None), (3, None, Decimal("9"))],
        "id long, t string, final_total_amount decimal(16,2)").selectExpr(
        "id", "cast(t as timestamp_ntz) as create_time", "final_total_amount")
    rows = dashboard.hourly_history(dau, orders).collect()
    assert len(rows) == 48
    found = {(r.log_date, r.log_hour): tuple(r)[2:] for r in rows if any(tuple(r)[2:])}
    assert found == {(day, "07"): (2, 0, 1, Decimal("0.00"), Decimal("2.50")),
                     (day + dt.timedelta(2), "00"): (1, 0, 0, Decimal("0.00"), Decimal("0.00"))}


def test_funnel_counts_each_device_and_buyer_once(spark):
    contacts = spark.createDataFrame(
        [(1, "shown", "a"), (1, "shown", "a"), (1, "shown", "b"), (1, "carted", "a"), (2, "viewed", "a")],
        "sku_id long, stage string, who string")
    lines = spark.createDataFrame([(1, 10, 1, 2), (2, 11, 1, 3), (3, 99, 3, 4)], "id long, order_id long, sku_id long, sku_num long")
    orders = spark.createDataFrame([(10, 7), (11, 7)], "id long, user_id long")
    assert sorted(map(tuple, dashboard.funnel(contacts, lines, orders).collect())) == [
        (1, 2, 0, 1, 1, 5), (2, 0, 1, 0, 0, 0), (3, 0, 0, 0, 0, 4)]
