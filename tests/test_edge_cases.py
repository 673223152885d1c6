"""Hand-written boundary cases for the operators.

All message bodies, users and orders below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from shoppulse.operators import activity, cdc, logs

UTC = dt.timezone.utc


def messages(spark, bodies, arrival=None):
    arrival = arrival or dt.datetime(2024, 1, 15, 12, tzinfo=UTC)
    rows = [(0, i, arrival, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "`partition` int, `offset` bigint, arrival timestamp, "
                                       "value string")


def launch(mid="m1", ts=1609778531000, start=None, **common):
    body = {"common": {"mid": mid, **common},
            "start": start if start is not None else {"entry": "icon", "loading_time": 1},
            "ts": ts}
    return json.dumps(body)


def topics(spark, bodies):
    out = logs.route_logs(messages(spark, bodies)).orderBy("offset").collect()
    return [r.topic for r in out]


def test_start_threshold_and_shapes(spark):
    eleven = '{"a":"1234"}'    # compact text of 12 characters
    ten = '{"a":"123"}'        # 11 characters
    exactly_ten = '{"a":"12"}'
    assert len(exactly_ten) == 10
    bodies = [
        '{"start":' + eleven + ',"ts":1}',
        '{"start":' + exactly_ten + ',"ts":1}',
        '{"start":{},"ts":1}',
        '{"start":null,"ts":1}',
        '{"page":{"start":{"entry":"icon","x":1}},"ts":1}',
        '{"start":{"entry":"icon"',
        '["start", 1]',
        'plain text',
        None,
        '  {"start":' + ten + '}  ',
        '{"Start":{"entry":"icon","x":1}}',
    ]
    assert topics(spark, bodies) == ["start", "rejected", "rejected", "rejected", "event",
                                     "rejected", "rejected", "rejected", "rejected", "start",
                                     "event"]


def test_launch_day_and_hour_follow_the_zone(spark):
    msgs = messages(spark, [launch(ts=1609778531000)])
    utc = logs.launch_facts(msgs, "UTC").first()
    assert (utc.log_date, utc.log_hour) == (dt.date(2021, 1, 4), "16")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        sh = logs.launch_facts(msgs, "Asia/Shanghai").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (sh.log_date, sh.log_hour) == (dt.date(2021, 1, 5), "00")


def test_launch_quarantine_reasons(spark):
    bodies = [launch(ts="1609778531000"), launch(mid=None), launch(mid=7),
              json.dumps({"start": {"entry": "icon", "a": 1}, "ts": 1}), launch()]
    msgs = messages(spark, bodies)
    bad = {r.offset: r.error for r in logs.launch_quarantine(msgs).collect()}
    good = [r.offset for r in logs.launch_facts(msgs).collect()]
    assert bad == {0: "ts", 1: "mid", 2: "mid", 3: "mid"}
    assert good == [4]


def test_fields_kept_exactly_as_sent(spark):
    msgs = messages(spark, [launch(mid=" Mid_1 ", ch=" APPSTORE ", md="Ünï Phone", uid=None)])
    row = logs.launch_facts(msgs).first()
    assert (row.mid, row.ch, row.md, row.uid) == (" Mid_1 ", " APPSTORE ", "Ünï Phone", None)


def test_first_launch_by_time_and_by_arrival(spark):
    early = dt.datetime(2024, 1, 15, 10, tzinfo=UTC)
    later = dt.datetime(2024, 1, 15, 11, tzinfo=UTC)
    ten = int(dt.datetime(2024, 1, 15, 10, tzinfo=UTC).timestamp() * 1000)
    eight = int(dt.datetime(2024, 1, 15, 8, tzinfo=UTC).timestamp() * 1000)
    rows = [(0, 1, early, launch(ts=ten)), (0, 2, later, launch(ts=eight))]
    msgs = spark.createDataFrame(rows, "`partition` int, `offset` bigint, arrival timestamp, "
                                       "value string")
    launches = logs.launch_facts(msgs)
    assert activity.first_launches(launches).first().log_hour == "08"
    assert activity.first_launches(launches, by="arrival").first().log_hour == "10"


def test_empty_day_and_leap_day(spark):
    launches = logs.launch_facts(messages(spark, [launch(ts=1709251200000)]))  # 2024-03-01
    assert activity.dau_total(launches, "2024-02-10").first().dau == 0
    assert activity.dau_by_hour(launches, "2024-02-10").count() == 0
    filled = activity.fill_hours(spark, activity.dau_by_hour(launches, "2024-02-10"), ["dau"])
    assert [r.dau for r in filled.collect()] == [0] * 24
    leap = logs.launch_facts(messages(spark, [launch(ts=1709164800000)]))  # 2024-02-29
    dod = activity.dau_day_over_day(launches.unionByName(leap), "2024-03-01").collect()
    assert [(r.log_hour, r.today, r.yesterday) for r in dod] == [("00", 1, 1)]


def test_day_boundary_gives_two_days(spark):
    last_ms = int(dt.datetime(2024, 1, 15, 23, 59, 59, 999000, tzinfo=UTC).timestamp() * 1000)
    launches = logs.launch_facts(messages(spark, [launch(ts=last_ms), launch(ts=last_ms + 1)]))
    days = sorted((r.log_date, r.log_hour) for r in activity.first_launches(launches).collect())
    assert days == [(dt.date(2024, 1, 15), "23"), (dt.date(2024, 1, 16), "00")]


def test_canal_rows_per_element(spark):
    env = {"table": "user_info", "type": "INSERT", "id": 9, "isDdl": False}
    bodies = [json.dumps({**env, "data": [{"id": "1"}, {"id": "2"}]}),
              json.dumps({**env, "data": []}),
              json.dumps({**env, "data": None, "isDdl": True, "type": "ALTER"}),
              json.dumps({**env, "data": [{"id": "3", "price": "123.40"}]})]
    rows = cdc.with_data_text(cdc.canal_changes(messages(spark, bodies))).orderBy(
        "offset", "pos").collect()
    assert [(r.offset, r.pos, r.row_id, r.op) for r in rows] == [
        (0, 0, "1", "insert"), (0, 1, "2", "insert"), (3, 0, "3", "insert")]
    assert json.loads(rows[2].data)["price"] == "123.40"
    bad = {r.offset: r.reason for r in cdc.quarantine(messages(spark, bodies), "canal").collect()}
    assert bad == {1: "no_data", 2: "ddl"}


def test_routing_by_dialect(spark):
    canal = messages(spark, [json.dumps({"table": "user_info", "type": "INSERT", "id": 1,
                                         "data": [{"id": "1"}]})])
    maxwell = messages(spark, [json.dumps({"table": "user_info", "type": "INSERT", "xid": 1,
                                           "data": {"id": 1}}),
                               json.dumps({"table": "order_info", "type": "update", "xid": 2,
                                           "data": {"id": 1}}),
                               json.dumps({"table": "order_info", "type": "bootstrap-insert",
                                           "xid": 3, "data": {"id": 2}}),
                               json.dumps({"table": "user_info", "type": "delete", "xid": 4,
                                           "data": {"id": 1}}),
                               json.dumps({"table": "cart_info", "type": "insert", "xid": 5,
                                           "data": {"id": 1}})])
    assert cdc.route_changes(cdc.canal_changes(canal)).count() == 1
    assert cdc.route_changes(cdc.maxwell_changes(maxwell)).count() == 0


def test_replay_from_positions_as_map_or_frame(spark):
    from shoppulse.sources.topics import from_offsets
    rows = [(p, o, dt.datetime(2024, 1, 1, tzinfo=UTC), "x") for p in (0, 1) for o in range(5)]
    msgs = spark.createDataFrame(rows, "`partition` int, `offset` bigint, arrival timestamp, "
                                       "value string")
    starts = spark.createDataFrame([(0, 3)], "`partition` int, start_offset bigint")
    by_map = sorted((r.partition, r.offset) for r in from_offsets(msgs, {0: 3}).collect())
    by_frame = sorted((r.partition, r.offset) for r in from_offsets(msgs, starts).collect())
    assert by_map == by_frame == [(0, 3), (0, 4)] + [(1, o) for o in range(5)]


def test_dedup_delay_must_cover_a_day(spark):
    from shoppulse.streaming.activity import dedup_launches, delay_hours
    launches = logs.launch_facts(messages(spark, [launch()]))
    assert delay_hours("2 days") == 48 and delay_hours("25 hours") == 25
    with pytest.raises(ValueError):
        dedup_launches(launches, "24 hours")
    with pytest.raises(ValueError):
        dedup_launches(launches, "soon")
    assert "mid" in dedup_launches(launches, "25 hours").columns


def test_launch_decoding_can_fail_fast(spark):
    from pyspark.errors import PySparkException
    good = messages(spark, [launch()])
    assert logs.launch_facts(good, on_error="fail").count() == 1
    bad = messages(spark, [launch(), launch(ts="1609778531000")])
    assert logs.launch_facts(bad).count() == 1
    with pytest.raises((PySparkException, Exception)):
        logs.launch_facts(bad, on_error="fail").collect()
    with pytest.raises(ValueError):
        logs.launch_facts(bad, on_error="ignore")
