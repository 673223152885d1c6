"""Visits, rolling device counts, joined order lines and the name index:
against SQL, across restarts and replays, and on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoppulse.operators import name_index
from shoppulse.plans import streams
from shoppulse.plans.common import app_log
from shoppulse.sources.tables import TOPIC_SCHEMA
from shoppulse.streaming import line_join, visits
from shoppulse.streaming.runner import BACKFILL_TRIGGER
from tests.compare import assert_same, duck
from tests.test_restarts import run_twice, stream_of


def assert_close(got, tables_dir):
    got = {r["log_date"]: r for r in got.collect()}
    exact = duck(tables_dir).execute(streams.ROLLING_ACTIVE_DEVICES_SQL).fetchall()
    assert got.keys() == {row[0] for row in exact}
    for day, week, month in exact:
        assert got[day]["active_7"] == pytest.approx(week, rel=0.05)
        assert got[day]["active_30"] == pytest.approx(month, rel=0.05)


def test_visits_survive_restart(spark, tables_dir, scratch):
    run_twice(tables_dir, "app_log", scratch, lambda: [visits.run_visits(
        stream_of(spark, f"{scratch}/landing"), f"{scratch}/visits", f"{scratch}/read", f"{scratch}/ck",
        BACKFILL_TRIGGER)])
    assert_same(visits.read_visits(spark, f"{scratch}/visits"), duck(tables_dir), streams.LIVE_VISITS_SQL)


def test_visits_take_late_messages_and_replays(spark, tables_dir, scratch):
    write = visits.visits_batch_writer(f"{scratch}/visits", f"{scratch}/read")
    log = app_log(spark, tables_dir)
    # Pieces in no order of time: every batch is late for some visits.
    parts = [log.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(3)) == n) for n in range(3)]
    write(parts[2], 0)
    write(parts[0], 1)
    write(parts[0], 1)
    write(parts[1].union(parts[2]), 2)
    assert_same(visits.read_visits(spark, f"{scratch}/visits"), duck(tables_dir), streams.LIVE_VISITS_SQL)


def test_visits_hold_no_message_bodies(spark, small_tables_dir, scratch, monkeypatch):
    columns = []

    class watched(visits.held):
        def __init__(self, df):
            columns.append(df.columns)
            super().__init__(df)

    monkeypatch.setattr(visits, "held", watched)
    log = app_log(spark, small_tables_dir)
    visits.visits_batch_writer(f"{scratch}/visits", f"{scratch}/read")(log, 0)
    assert columns and not any("value" in held for held in columns)
    assert spark.read.parquet(f"{scratch}/read").count() == log.select("partition", "offset").distinct().count()


def test_line_join_survives_restart(spark, tables_dir, scratch):
    run_twice(tables_dir, "canal_feed", scratch, lambda: [line_join.run_line_join(
        stream_of(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ck", BACKFILL_TRIGGER)])
    assert_same(line_join.read_line_join(spark, f"{scratch}/out", 3), duck(tables_dir),
                streams.ORDER_LINE_JOIN_STREAM_SQL)


def change(offset, hours, table, **row):
    value = json.dumps({"table": table, "type": "INSERT", "id": offset, "data": [row]})
    return 0, offset, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours), value


def test_line_join_waits_one_day(spark, scratch):
    write = line_join.line_join_batch_writer(scratch)
    batches = [
        [change(1, 0, "order_detail", id=1, order_id=10), change(2, 0, "order_detail", id=2, order_id=20),
         change(3, 0, "order_detail", id=3), change(4, 1, "order_info", id=30, user_id=7)],
        [change(5, 24, "order_info", id=10, user_id=8), change(6, 24, "order_detail", id=1, order_id=10)],
        [change(7, 25, "order_info", id=20, user_id=9), change(8, 25, "order_detail", id=4, order_id=30),
         change(9, 25.5, "order_detail", id=5, order_id=30), change(10, 26, "order_detail", id=6, order_id=60)],
    ]
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, TOPIC_SCHEMA)
        write(batch, number)
        write(batch, number)
    got = {r["id"]: (r["state"], r["user_id"]) for r in line_join.read_line_join(spark, scratch, 2).collect()}
    assert got == {1: ("joined", 8), 2: ("orphan", None), 3: ("orphan", None), 4: ("joined", 7),
                   5: ("waiting", None), 6: ("waiting", None)}
    state = f"{scratch}/state/batch_id=2"
    assert {r["id"] for r in spark.read.parquet(f"{state}/lines").collect()} == {4, 5, 6}
    assert {r["order_id"] for r in spark.read.parquet(f"{state}/orders").collect()} == {10, 20}


def test_name_index_finds_terms_of_any_length(spark, scratch):
    names = {1: "Red Screen", 2: "screened red", 3: "GRÖSSE 花", 4: "größe", 5: None, 6: "", 7: "abcabdabcd", 8: "re d"}
    name_index.write_name_index(spark.createDataFrame(list(names.items()), "id bigint, sku_name string"), scratch)
    keywords = ["red", "Red SCREEN", "e", "grösse", "ß", "花", "abcd", "abdabcd", "bcabcd", "d", "screened"]
    got = {(r["keyword"], r["sku_id"]) for r in name_index.find_products(spark, scratch, keywords).collect()}
    assert got == {(k, i) for k in keywords for i, name in names.items()
                   if name and all(term in name.lower() for term in k.lower().split())}
    with pytest.raises(ValueError):
        name_index.find_products(spark, scratch, [" "])


def test_name_search_reads_matching_fragments_only(spark, scratch):
    name_index.write_name_index(spark.createDataFrame([(1, "red")], "id bigint, sku_name string"), scratch)
    plan = name_index.find_products(spark, scratch, ["red"])._jdf.queryExecution().toString()
    assert "EqualTo(fragment,red)" in plan
