"""The event tables across restarts, crashes and copies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoppulse.operators import events
from shoppulse.plans import streams as ST
from shoppulse.plans.common import app_log
from shoppulse.sources.tables import TOPIC_SCHEMA
from shoppulse.streaming import events as live
from shoppulse.streaming.runner import BACKFILL_TRIGGER
from tests.compare import assert_same, duck
from tests.test_restarts import run_twice, stream_of

PATHS = ("tables", "quarantine", "read")


def test_event_tables_survive_restart(spark, tables_dir, scratch):
    paths = [f"{scratch}/{name}" for name in PATHS]
    run_twice(tables_dir, "app_log", scratch, lambda: [live.run_event_details(
        stream_of(spark, f"{scratch}/landing"), *paths, f"{scratch}/ck", BACKFILL_TRIGGER)])
    con = duck(tables_dir)
    assert_same(live.read_event_details(spark, paths[0]), con, ST.EVENT_DETAIL_STREAM_SQL)
    assert_same(spark.read.schema("`partition` int, `offset` bigint").parquet(paths[1]), con, f"""
        WITH {ST.EVENT_MESSAGES_SQL}
        SELECT "partition", "offset" FROM ej
        WHERE json_type(j) = 'OBJECT' AND NOT list_contains(json_keys(j), 'start')
          AND (coalesce(json_type(j, '$.common.mid'), '') <> 'VARCHAR'
               OR coalesce(json_type(j, '$.ts'), '') NOT IN ('BIGINT', 'UBIGINT'))""")


def test_decoding_odd_events(spark):
    """Made-up bodies: fields of other types, empty and null lists, no device, no time."""
    bodies = [
        '{"common":{"mid":"m"},"ts":5,"page":{"page_id":"home","item":7},"displays":[{"item":"1"},3,{"display_type":"ad"}],'
        '"actions":[{"action_id":"cart_add","item":"9","ts":6}],"err":{"error_code":404}}',
        '{"common":{"mid":"m"},"ts":5,"page":[],"displays":null,"actions":[],"err":null}',
        '{"common":{"mid":null},"ts":5,"page":{}}', '{"common":{"mid":"m"},"ts":"5","page":{}}', '{"page":{}}',
        '{"common":{"mid":"m"},"ts":5,"page":{},"start":null}', '[]', None]
    messages = spark.createDataFrame(
        [(0, i, dt.datetime(2026, 3, 1), b) for i, b in enumerate(bodies)], TOPIC_SCHEMA)
    found = events.event_bodies(messages)
    assert {(r.offset, r.decodable) for r in found.collect()} == {(0, True), (1, True), (2, False), (3, False), (4, False)}
    rows = events.event_details(found).select("kind", "offset", "pos", "mid", "page_id", "name", "item", "ts").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("page", 0, 0, "m", "home", "home", "7", 5), ("error", 0, 0, "m", "home", "404", None, 5),
        ("display", 0, 0, "m", "home", None, "1", 5), ("display", 0, 1, "m", "home", None, None, 5),
        ("display", 0, 2, "m", "home", "ad", None, 5), ("action", 0, 0, "m", "home", "cart_add", "9", 6)], key=str)


def test_event_tables_are_right_after_a_crash_between_writes(spark, tables_dir, scratch, monkeypatch):
    paths = [f"{scratch}/{name}" for name in PATHS]
    write, messages = live.event_batch_writer(*paths), app_log(spark, tables_dir).persist()
    early = F.col("offset") % 2 == 0
    write(messages.where(early), 0)
    done = []

    def crash(df, path, *by):
        if done:
            raise RuntimeError("lost")
        done.append(path)
        return write_partitioned(df, path, *by)

    write_partitioned = live.write_partitioned
    with monkeypatch.context() as m:
        m.setattr(live, "write_partitioned", crash)
        with pytest.raises(RuntimeError):
            write(messages, 1)
    write(messages, 1)
    messages.unpersist()
    assert_same(live.read_event_details(spark, paths[0]), duck(tables_dir), ST.EVENT_DETAIL_STREAM_SQL)
