"""The live jobs, run as backfills over the topic exports, against DuckDB
statements of their final tables."""

from __future__ import annotations

import pytest

from shoppulse.plans import streams as ST
from tests.compare import assert_same, duck

CASES = [
    ("log_collect", ST.log_collect, ST.LOG_COLLECT_SQL, ()),
    ("dau_stream", ST.dau_stream, ST.DAU_STREAM_SQL, ()),
    ("dau_hourly_live", ST.dau_hourly_live, ST.DAU_HOURLY_LIVE_SQL, ()),
    ("new_devices_stream", ST.new_devices_stream, ST.NEW_DEVICES_STREAM_SQL, ()),
    ("canal_ods_split", ST.canal_ods_split, ST.CANAL_ODS_SPLIT_SQL, ("data",)),
    ("maxwell_ods_split", ST.maxwell_ods_split, ST.MAXWELL_ODS_SPLIT_SQL, ("data",)),
    ("dimension_sync", ST.dimension_sync, ST.DIMENSION_SYNC_SQL, ()),
    ("maxwell_dimension_sync", ST.maxwell_dimension_sync, ST.MAXWELL_DIMENSION_SYNC_SQL, ()),
    ("order_decode_stream", ST.order_decode_stream, ST.ORDER_DECODE_STREAM_SQL, ()),
    ("order_wide_stream", ST.order_wide_stream, ST.ORDER_WIDE_STREAM_SQL, ()),
    ("sale_detail_stream", ST.sale_detail_stream, ST.SALE_DETAIL_STREAM_SQL, ()),
]


@pytest.mark.parametrize("name,job,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, name, job, sql, json_cols):
    assert assert_same(job(spark, tables_dir), duck(tables_dir), sql, json_cols=json_cols) > 0


def test_dedup_launches_keeps_one_launch_per_device_day(spark, tables_dir):
    from shoppulse.plans.activity import FIRST_LAUNCHES_SQL
    from shoppulse.plans.common import LAUNCHES_SQL
    got = ST.dedup_launches_stream(spark, tables_dir).collect()
    con = duck(tables_dir)
    keys = {(r[0], r[1]) for r in con.execute(
        f"SELECT mid, log_date FROM ({FIRST_LAUNCHES_SQL})").fetchall()}
    launches = set(con.execute(f"WITH {LAUNCHES_SQL} SELECT mid, log_date, ts FROM launch")
                   .fetchall())
    assert len(got) == len({(r.mid, r.log_date) for r in got})
    assert {(r.mid, r.log_date) for r in got} == keys
    assert all((r.mid, r.log_date, r.ts) in launches for r in got)
