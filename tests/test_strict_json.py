"""Texts that look like JSON objects but are not, and launch times out of range."""

from __future__ import annotations

import datetime as dt

import pytest

from shoppulse.operators import cdc, logs
from shoppulse.sources.tables import TOPIC_SCHEMA

BODY = '{"common":{"mid":"m1"},"start":{"entry":"icon"},"ts":1772366400000}'
ENVELOPE = '{"table":"user_info","type":"INSERT","data":[{"id":"1"}],"id":5}'


def messages(spark, *values):
    return spark.createDataFrame([(0, i, dt.datetime(2026, 3, 1), v) for i, v in enumerate(values)], TOPIC_SCHEMA)


def damaged(text):
    return [text.replace('"', "'"), text[:-1] + ',"x":NaN}', text + " trailing", text + text, text + "," + text,
            text + "]", "[" + text + "]", text[:-1], "5", "null", "", None,
            text + ',"x":1', text + ',"body":' + text, text + "],[" + text, text + "}", text + ",", "," + text,
            text + ',{"end":1}]', "null," + text, '{"a":' + text, '"' + text + '"']


def test_only_whole_objects_are_routed(spark):
    found = logs.route_logs(messages(spark, BODY, f"  {BODY}\n", *damaged(BODY))).orderBy("offset").collect()
    assert [r.topic for r in found] == ["start", "start"] + ["rejected"] * len(damaged(BODY))


@pytest.mark.parametrize("dialect,read", [("canal", cdc.canal_changes), ("maxwell", cdc.maxwell_changes)])
def test_only_whole_envelopes_give_changes(spark, dialect, read):
    text = ENVELOPE if dialect == "canal" else ENVELOPE.replace("[", "").replace("]", "")
    rows = messages(spark, text, *damaged(text))
    assert [r.offset for r in read(rows).collect()] == [0]
    bad = cdc.quarantine(rows, dialect).collect()
    assert {(r.offset, r.reason) for r in bad} == {(i + 1, "malformed") for i in range(len(damaged(text)))}


def test_impossible_times_go_to_quarantine(spark):
    late = BODY.replace("1772366400000", "9223372036854775807")
    rows = messages(spark, BODY, late, late.replace(":92", ":-92"))
    assert [r.offset for r in logs.launch_facts(rows).collect()] == [0]
    assert sorted((r.offset, r.error) for r in logs.launch_quarantine(rows).collect()) == [(1, "ts"), (2, "ts")]
