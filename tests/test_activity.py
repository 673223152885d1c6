"""Log routing, launch decoding and device counts against DuckDB statements."""

from __future__ import annotations

import pytest

from shoppulse.plans import activity as A
from tests.compare import assert_same, duck

CASES = [
    ("route_logs", A.route_logs, A.ROUTE_LOGS_SQL),
    ("launch_facts", A.launch_facts, A.LAUNCH_FACTS_SQL),
    ("launch_quarantine", A.launch_quarantine, A.LAUNCH_QUARANTINE_SQL),
    ("late_launches", A.late_launches, A.LATE_LAUNCHES_SQL),
    ("first_launches", A.first_launches, A.FIRST_LAUNCHES_SQL),
    ("first_launches_by_arrival", A.first_launches_by_arrival, A.FIRST_LAUNCHES_BY_ARRIVAL_SQL),
    ("dau_total", A.dau_total, A.DAU_TOTAL_SQL),
    ("dau_by_hour", A.dau_by_hour, A.DAU_BY_HOUR_SQL),
    ("dau_day_over_day", A.dau_day_over_day, A.DAU_DAY_OVER_DAY_SQL),
    ("hourly_dau_filled", A.hourly_dau_filled, A.HOURLY_DAU_FILLED_SQL),
    ("dau_hourly_compare", A.dau_hourly_compare, A.DAU_HOURLY_COMPARE_SQL),
    ("new_devices", A.new_devices, A.NEW_DEVICES_SQL),
    ("device_first_seen", A.device_first_seen, A.DEVICE_FIRST_SEEN_SQL),
    ("dau_daily_series", A.dau_daily_series, A.DAU_DAILY_SERIES_SQL),
    ("kpi_summary", A.kpi_summary, A.KPI_SUMMARY_SQL),
    ("device_sessions", A.device_sessions, A.DEVICE_SESSIONS_SQL),
    ("dau_retention", A.dau_retention, A.DAU_RETENTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, name, job, sql):
    n = assert_same(job(spark, tables_dir), duck(tables_dir), sql)
    assert n > 0


@pytest.mark.parametrize("exact,approx,key,value,estimate", [
    (A.dau_daily_series, A.dau_daily_series_approx, "log_date", "dau", "dau_estimate"),
    (A.new_devices, A.new_devices_approx, "log_date", "new_mid", "new_mid_estimate"),
    (A.dau_total, A.dau_total_approx, None, "dau", "dau_estimate"),
])
def test_estimates_within_five_percent(spark, tables_dir, exact, approx, key, value, estimate):
    if key is None:
        truth = {0: exact(spark, tables_dir).first()[value]}
        got = {0: approx(spark, tables_dir).first()[estimate]}
    else:
        truth = {r[key]: r[value] for r in exact(spark, tables_dir).collect()}
        got = {r[key]: r[estimate] for r in approx(spark, tables_dir).collect()}
    assert set(got) == set(truth)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in truth.items())
