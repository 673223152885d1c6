"""Current tables from changes that are late, partial, repeated or without id."""

from __future__ import annotations

import datetime as dt
import itertools
import json

from shoppulse.operators import cdc
from shoppulse.sources.tables import TOPIC_SCHEMA
from shoppulse.streaming.current_tables import current_table_writer, read_current_table
from shoppulse.sinks.tables import read_keyed_buckets

#: Made-up user changes: envelope id and the rows it carries.
CHANGES = [
    (1, [{"id": "7", "nick_name": "old", "gender": "F", "user_level": "1"}]),
    (2, [{"id": "7", "nick_name": "new"}, {"id": "8", "gender": None}]),
    (3, [{"id": "7", "gender": None}, {"id": "7", "gender": "M"}, {"nick_name": "nobody"}]),
    (4, [{"id": "8", "birthday": "1990-01-02"}]),
]
EXPECTED = {
    ("7", "id"): ("7", 3), ("7", "nick_name"): ("new", 2), ("7", "gender"): ("M", 3), ("7", "user_level"): ("1", 1),
    ("8", "id"): ("8", 4), ("8", "gender"): (None, 2), ("8", "birthday"): ("1990-01-02", 4),
}


def changes_of(spark, chosen):
    rows = [(0, number, dt.datetime(2026, 3, 1), json.dumps(
        {"table": "user_info", "type": "UPDATE", "id": number, "data": data})) for number, data in chosen]
    return cdc.canal_changes(spark.createDataFrame(rows, TOPIC_SCHEMA))


def current(spark, path):
    return {(r.row_id, name): (field["value"], field["version"])
            for r in read_keyed_buckets(spark, path).collect() for name, field in r.fields.items()}


def test_any_order_and_replays_give_the_same_table(spark, scratch):
    for number, order in enumerate(itertools.islice(itertools.permutations(CHANGES), 0, 24, 7)):
        base = f"{scratch}/{number}"
        write = current_table_writer(f"{base}/ods_user_info", f"{base}/without_id")
        for batch_id, at in enumerate((0, 2)):
            write(changes_of(spark, order[at:at + 2]), batch_id)
        write(changes_of(spark, order[2:4]), 1)
        assert current(spark, f"{base}/ods_user_info") == EXPECTED
        lost = spark.read.parquet(f"{base}/without_id").collect()
        assert [(r.version, r.pos, json.loads(r.data)) for r in lost] == [(3, 2, {"nick_name": "nobody"})]
    typed = read_current_table(spark, base, "user_info", {"id": "bigint", "birthday": "date", "email": "string"})
    assert {tuple(r) for r in typed.collect()} == {(7, None, None), (8, dt.date(1990, 1, 2), None)}
