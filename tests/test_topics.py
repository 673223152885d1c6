"""Positions of topics: saved, missing, kept across restarts and replays."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shoppulse.plans import streams as ST
from shoppulse.sinks.tables import read_keyed
from shoppulse.sources import topics
from shoppulse.sources.tables import TOPIC_SCHEMA
from shoppulse.streaming.runner import BACKFILL_TRIGGER, wait_all
from shoppulse.streaming.topics import keep_positions, run_topic, topic_batch_writer
from tests.compare import assert_same, duck


def messages(spark, *places):
    return spark.createDataFrame([(p, o, dt.datetime(2026, 3, 1), f"{p}/{o}") for p, o in places], TOPIC_SCHEMA)


def stored(spark, path):
    return sorted((r.partition, r.offset) for r in spark.read.parquet(path).collect())


def test_resume_each_topic(spark, tables_dir):
    assert_same(ST.resume_each_topic(spark, tables_dir), duck(tables_dir), ST.RESUME_EACH_TOPIC_SQL)


def test_later_messages_are_read_in_every_partition(spark, scratch):
    landing, out, positions = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/positions"
    now = messages(spark, *[(p, o) for p in (0, 1) for o in range(10, 20)])
    now.write.parquet(landing)
    keep_positions(now, positions, {1: 15})

    def run():
        wait_all([run_topic(topics.read_topic_files(spark, landing), out, positions, f"{scratch}/ck", BACKFILL_TRIGGER)])

    run()
    assert stored(spark, out) == [(1, o) for o in range(15, 20)]
    # Partition 0 had no saved offset, partition 2 did not exist; one message is a copy.
    messages(spark, (0, 20), (0, 21), (1, 19), (1, 20), (2, 0)).write.mode("append").parquet(landing)
    run()
    assert stored(spark, out) == [(0, 20), (0, 21), *[(1, o) for o in range(15, 21)], (2, 0)]
    keep_positions(now, positions, {1: 0})
    assert {(r.partition, r.next_offset) for r in read_keyed(spark, positions).collect()} == {(0, 22), (1, 21), (2, 1)}


def test_replayed_batch_keeps_its_messages(spark, scratch):
    out, positions = f"{scratch}/out", f"{scratch}/positions"
    keep_positions(messages(spark), positions)
    write = topic_batch_writer(out, positions)
    write(messages(spark, (0, 1), (0, 2), (0, 2)), 0)
    for _ in range(2):  # the first run ended before its checkpoint was written
        write(messages(spark, (0, 2), (0, 3), (1, 7)), 1)
    assert stored(spark, out) == [(0, 1), (0, 2), (0, 3), (1, 7)]


def test_kafka_start_fills_in_the_latest():
    start = json.loads(topics.kafka_start({"a": {1: 5, 4: 9}}, {"a": 3, "b": 2}))
    assert start == {"a": {"0": -1, "1": 5, "2": -1, "4": 9}, "b": {"0": -1, "1": -1}}


class Reader:
    """Stands for Spark's stream reader, to see which options it is given."""
    def __init__(self):
        self.options = {}

    def format(self, name):
        assert name == "kafka"
        return self

    def option(self, key, value):
        self.options[key] = value
        return self


def test_kafka_options(spark):
    made = []

    class Session:
        @property
        def readStream(self):
            reader = Reader()
            reader.load = lambda: spark.createDataFrame(
                [("t", 1, 2, dt.datetime(2026, 3, 1), b"body", 0)],
                "topic string, `partition` int, `offset` long, timestamp timestamp, value binary, timestampType int")
            made.append(reader.options)
            return reader

    found = topics.read_each_topic(Session(), "broker:9092", ["a", "b"], {"a": {0: 7}}, partitions={"a": 2})
    assert [(o["subscribe"], o["startingOffsets"]) for o in made] == [("a", '{"a": {"0": 7, "1": -1}}'), ("b", "latest")]
    assert found["a"].columns == ["topic", "partition", "offset", "arrival", "value"]
    assert found["a"].first().value == "body"
    with pytest.raises(ValueError):
        topics.read_topics(Session(), "broker:9092", ["a", "b"], {"a": {0: 7}}, partitions={"a": 2})
