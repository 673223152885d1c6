"""Archive, topic folders, offset replays and the archive backfill."""

from __future__ import annotations

import datetime as dt

import pytest

from shoppulse.operators import logs
from shoppulse.plans import landing as G
from shoppulse.sinks import files
from shoppulse.sinks.tables import write_daily
from shoppulse.sources.tables import TOPIC_SCHEMA
from tests.compare import assert_same, duck

CASES = [
    ("archive_logs", G.archive_logs, G.ARCHIVE_LOGS_SQL),
    ("write_topic_folders", G.write_topic_folders, G.WRITE_TOPIC_FOLDERS_SQL),
    ("read_topics_from_offsets", G.read_topics_from_offsets, G.READ_TOPICS_FROM_OFFSETS_SQL),
    ("write_daily_dau", G.write_daily_dau, G.WRITE_DAILY_DAU_SQL),
    ("dau_backfill_from_archive", G.dau_backfill_from_archive, G.DAU_BACKFILL_FROM_ARCHIVE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, name, job, sql):
    assert assert_same(job(spark, tables_dir), duck(tables_dir), sql) > 0


def messages(spark, bodies):
    rows = [(0, i, dt.datetime(2026, 3, 1, 12), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_archive_keeps_bodies_with_line_feeds(spark, scratch):
    bodies = ["one", "two\nlines\n", "\n", "", " \x1en \x1e", "three\r\n", '{"a": "\\n"}']
    files.archive_logs(messages(spark, [*bodies, None]), scratch + "/a")
    assert sorted(r.value for r in files.read_archive(spark, scratch + "/a").collect()) == sorted(bodies)


def test_rebuilding_a_day_without_launches_empties_it(spark, scratch):
    launch = '{"common":{"mid":"m1"},"start":{"entry":"icon"},"ts":1772366400000}'
    rows = G.first_launch_rows(logs.launch_facts(messages(spark, [launch])))
    write_daily(rows, scratch + "/dau", "log_date", keys=["mid", "log_date"])
    day = rows.first()["log_date"]
    files.archive_logs(messages(spark, ["not a launch"]), scratch + "/archive")
    G.rebuild_day_from_archive(spark, scratch + "/archive", scratch + "/dau", day)
    assert spark.read.parquet(scratch + "/dau").count() == 0
