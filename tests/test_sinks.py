"""Keyed and day-partitioned table sinks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoppulse.sinks import tables


def rows(spark, data):
    return spark.createDataFrame(data, "id bigint, version bigint, day date, name string")


def newest():
    return [F.col("version").desc()]


def test_keyed_buckets_record_their_count_and_merge_idempotently(spark, scratch):
    path = f"{scratch}/t"
    first = rows(spark, [(1, 1, None, "a"), (2, 1, None, "b")])
    tables.write_keyed_buckets(first, path, ["id"], newest(), buckets=4)
    assert tables.table_buckets(spark, path) == 4
    assert any(n == "_buckets-4" for n in os.listdir(path))
    update = rows(spark, [(1, 2, None, "a2"), (3, 1, None, "c")])
    tables.write_keyed_buckets(update, path, ["id"], newest(), buckets=64)
    tables.write_keyed_buckets(update, path, ["id"], newest())
    tables.write_keyed_buckets(rows(spark, [(1, 1, None, "stale")]), path, ["id"], newest())
    got = sorted((r.id, r.version, r.name) for r in tables.read_keyed_buckets(spark, path).collect())
    assert got == [(1, 2, "a2"), (2, 1, "b"), (3, 1, "c")]
    assert tables.table_buckets(spark, path) == 4


def test_a_table_created_by_an_empty_write_can_be_read_and_filled(spark, scratch):
    path = f"{scratch}/t"
    tables.write_keyed_buckets(rows(spark, []), path, ["id"], newest())
    assert tables.read_keyed_buckets(spark, path).count() == 0
    tables.write_keyed_buckets(rows(spark, [(i, 1, None, "a") for i in range(200)]), path, ["id"], newest())
    assert tables.table_buckets(spark, path) == tables.DEFAULT_BUCKETS
    assert tables.read_keyed_buckets(spark, path).count() == 200
    filled = [n for n in os.listdir(path) if n.startswith("_bucket=") and n != "_bucket=-1"]
    assert len(filled) == tables.DEFAULT_BUCKETS


def test_an_interrupted_overwrite_is_completed_by_the_next_write(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    write = lambda data: tables.write_daily(rows(spark, data), path, "day", keys=["id", "day"], order=newest())
    write([(1, 1, d1, "a"), (2, 1, d1, "b")])

    def crash(df, path, *cols):  # after the old files are gone
        spark.read.parquet(path).limit(0).drop("day").write.mode("overwrite").parquet(f"{path}/day={d1}")
        raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr(tables, "write_partitioned", crash)
        with pytest.raises(RuntimeError):
            write([(3, 1, d1, "c")])
    write([(4, 1, d2, "d")])
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]


def test_daily_merge_rewrites_only_touched_days_including_unknown_day(spark, scratch):
    path = f"{scratch}/d"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    tables.write_daily(rows(spark, [(1, 1, d1, "a"), (2, 1, d2, "b"), (3, 1, None, "n")]),
                       path, "day", keys=["id", "day"], order=newest())
    touched = tables.write_daily(rows(spark, [(1, 2, d1, "a2"), (3, 2, None, "n2")]),
                                 path, "day", keys=["id", "day"], order=newest())
    assert sorted(touched, key=str) == sorted([d1, None], key=str)
    got = sorted((r.id, r.version, r.name) for r in spark.read.parquet(path).collect())
    assert got == [(1, 2, "a2"), (2, 1, "b"), (3, 2, "n2")]


def test_snapshots_replace_and_keep_the_newest(spark, scratch):
    path = f"{scratch}/s"
    for i in range(3):
        tables.replace_snapshot(rows(spark, [(i, i, None, str(i))]), path)
    assert [r.id for r in tables.read_keyed(spark, path).collect()] == [2]
    assert sorted(n for n in os.listdir(path) if n.startswith("v=")) == ["v=1", "v=2"]
