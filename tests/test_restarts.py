"""Live jobs across micro-batches and restarts.

Each test lands a topic export as several files in arrival order, runs the
job over the first files, stops, lands the rest and runs again on the same
checkpoint.  The final tables must equal the DuckDB statements over the
whole tables, whatever the batch split.
"""

from __future__ import annotations

import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoppulse.plans import streams as ST
from shoppulse.sources.topics import read_topic_files
from shoppulse.streaming import activity as live
from shoppulse.streaming.runner import BACKFILL_TRIGGER, wait_all
from tests.compare import assert_same, duck

SLICES = 4


def land_slices(tables_dir: str, topic: str, folder: str, first: int, last: int) -> None:
    """Write slices ``first``..``last - 1`` of the topic (equal row counts in
    arrival order) as separate files, oldest first."""
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    table = con.sql(
        f"SELECT * FROM read_parquet('{tables_dir}/{topic}.parquet') "
        f"ORDER BY arrival, \"partition\", \"offset\"").to_arrow_table()
    size = -(-table.num_rows // SLICES)
    for i in range(first, last):
        path = os.path.join(folder, f"slice-{i:02d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))


def stream_of(spark, folder):
    return read_topic_files(spark, folder, max_files_per_trigger=1)


def run_twice(tables_dir, topic, scratch, start_job):
    """Land half the slices, run the job, land the rest, run it again."""
    folder = os.path.join(scratch, "landing")
    land_slices(tables_dir, topic, folder, 0, SLICES // 2)
    wait_all(start_job())
    land_slices(tables_dir, topic, folder, SLICES // 2, SLICES)
    wait_all(start_job())
    return folder


def test_dau_table_survives_restart(spark, tables_dir, scratch):
    table, ck = f"{scratch}/dau", f"{scratch}/ck"
    run_twice(tables_dir, "app_log", scratch, lambda: [live.run_dau(
        stream_of(spark, f"{scratch}/landing"), table, ck, BACKFILL_TRIGGER)])
    assert_same(live.read_dau_table(spark, table), duck(tables_dir), ST.DAU_STREAM_SQL)


def test_dau_batch_replay_leaves_table_unchanged(spark, tables_dir, scratch):
    from shoppulse.plans.common import app_log
    table = f"{scratch}/dau"
    write = live.dau_batch_writer(table)
    msgs = app_log(spark, tables_dir)
    middle = msgs.agg(F.percentile_approx(F.unix_micros("arrival"), 0.5)).first()[0]
    half = msgs.where(F.unix_micros("arrival") < middle)
    write(half, 0)
    write(msgs, 1)
    write(half, 0)
    assert_same(live.read_dau_table(spark, table), duck(tables_dir), ST.DAU_STREAM_SQL)


def test_hourly_live_survives_restart(spark, tables_dir, scratch):
    devices, counts, ck = f"{scratch}/devices", f"{scratch}/counts", f"{scratch}/ck"
    run_twice(tables_dir, "app_log", scratch, lambda: [live.run_hourly_live(
        stream_of(spark, f"{scratch}/landing"), devices, counts, ck, BACKFILL_TRIGGER)])
    assert_same(live.read_hourly_counts(spark, counts), duck(tables_dir), ST.DAU_HOURLY_LIVE_SQL)


def test_new_devices_survive_restart(spark, tables_dir, scratch):
    devices, ck = f"{scratch}/devices", f"{scratch}/ck"
    run_twice(tables_dir, "app_log", scratch, lambda: [live.run_first_seen(
        stream_of(spark, f"{scratch}/landing"), devices, ck, BACKFILL_TRIGGER)])
    assert_same(live.read_new_devices(spark, devices), duck(tables_dir), ST.NEW_DEVICES_STREAM_SQL)


def test_dedup_launches_never_repeats_a_pair(spark, tables_dir, scratch):
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run_twice(tables_dir, "app_log", scratch, lambda: [live.run_dedup_launches(
        stream_of(spark, f"{scratch}/landing"), out, ck, trigger=BACKFILL_TRIGGER)])
    rows = spark.read.parquet(out).collect()
    pairs = [(r.mid, r.log_date) for r in rows]
    assert len(pairs) == len(set(pairs))
    keys = {(r[0], r[1]) for r in duck(tables_dir).execute(
        f"SELECT mid, log_date FROM ({ST.DAU_STREAM_SQL})").fetchall()}
    assert set(pairs) <= keys
    assert len(pairs) >= 0.9 * len(keys)


def test_log_collect_survives_restart(spark, tables_dir, scratch):
    base = f"{scratch}/out"
    run_twice(tables_dir, "app_log", scratch, lambda: live.run_log_collect(
        stream_of(spark, f"{scratch}/landing"), f"{base}/archive", f"{base}/topics",
        f"{base}/ck", BACKFILL_TRIGGER))
    routed = spark.read.parquet(f"{base}/topics").select("partition", "offset", "topic", "value")
    assert_same(routed, duck(tables_dir), ST.LOG_COLLECT_SQL)
    from shoppulse.plans.landing import ARCHIVE_LOGS_SQL
    from shoppulse.sinks.files import read_archive
    assert_same(read_archive(spark, f"{base}/archive"), duck(tables_dir), ARCHIVE_LOGS_SQL)


def test_first_seen_pieces_equal_a_rebuild(spark, tables_dir, scratch):
    path, ck = f"{scratch}/first_seen", f"{scratch}/ck"
    run_twice(tables_dir, "app_log", scratch, lambda: [live.run_first_seen(
        stream_of(spark, f"{scratch}/landing"), path, ck, BACKFILL_TRIGGER)])
    from shoppulse.operators.activity import new_devices_from_first_seen
    from shoppulse.plans.activity import DEVICE_FIRST_SEEN_SQL, NEW_DEVICES_SQL
    first_seen = live.read_first_seen(spark, path)
    assert_same(first_seen, duck(tables_dir), DEVICE_FIRST_SEEN_SQL)
    assert_same(new_devices_from_first_seen(first_seen), duck(tables_dir), NEW_DEVICES_SQL)


def test_first_seen_replayed_piece_changes_nothing(spark, tables_dir, scratch):
    from shoppulse.plans.activity import DEVICE_FIRST_SEEN_SQL
    from shoppulse.plans.common import launches
    path = f"{scratch}/first_seen"
    rows = launches(spark, tables_dir)
    middle = rows.agg(F.percentile_approx(F.unix_micros("arrival"), 0.5)).first()[0]
    early = rows.where(F.unix_micros("arrival") < middle)
    late = rows.where(F.unix_micros("arrival") >= middle)
    live.update_first_seen(early, path, 0)
    live.update_first_seen(late, path, 1)
    live.update_first_seen(late, path, 1)
    live.update_first_seen(early, path, 0)
    assert_same(live.read_first_seen(spark, path), duck(tables_dir), DEVICE_FIRST_SEEN_SQL)


def test_log_collect_keeps_every_message_in_any_order(spark, tables_dir, scratch):
    """One topic partition after another, with copies, and a replayed batch."""
    from shoppulse.plans.common import app_log
    from shoppulse.plans.landing import ARCHIVE_LOGS_SQL
    from shoppulse.sinks.files import read_archive
    write = live.log_collect_batch_writer(f"{scratch}/archive", f"{scratch}/topics")
    msgs = app_log(spark, tables_dir).persist()
    parts = sorted(r[0] for r in msgs.select("partition").distinct().collect())
    batches = [msgs.where(F.col("partition") == p) for p in reversed(parts)]
    batches.append(msgs.where(F.col("offset") % 3 == 0))
    for batch_id, batch in enumerate(batches):
        write(batch, batch_id)
    write(batches[1], 1)
    msgs.unpersist()
    routed = spark.read.parquet(f"{scratch}/topics").select("partition", "offset", "topic", "value")
    assert_same(routed, duck(tables_dir), ST.LOG_COLLECT_SQL)
    assert_same(read_archive(spark, f"{scratch}/archive"), duck(tables_dir), ARCHIVE_LOGS_SQL)


def test_streams_read_exports_stored_as_folders(spark, tables_dir, scratch):
    rows = spark.read.parquet(f"{tables_dir}/app_log.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/tables/app_log.parquet")
    assert_same(ST.dau_stream(spark, f"{scratch}/tables"), duck(tables_dir), ST.DAU_STREAM_SQL)
