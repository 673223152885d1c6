"""User histories and reading orders with the buyer's data of their time."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoppulse.operators import cdc, history
from shoppulse.plans import history as plans
from shoppulse.sources.tables import TOPIC_SCHEMA, read_topic
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", ["user_history", "order_buyer_then"])
def test_matches_sql(spark, tables_dir, name):
    assert_same(getattr(plans, name)(spark, tables_dir), duck(tables_dir), getattr(plans, f"{name.upper()}_SQL"))


def test_batches_in_any_order_give_the_same_history(spark, tables_dir, scratch):
    changes = history.user_events(cdc.canal_changes(read_topic(spark, tables_dir, "canal_feed"), with_time=True))
    users = history.first_versions(spark.read.parquet(f"{tables_dir}/user_info.parquet"))
    for part in (changes.where("version % 3 = 2"), users, changes.where("version % 3 < 2"), changes.where("pos = 0")):
        plans.update_history(part, f"{scratch}/events", f"{scratch}/history")
    assert_same(plans.read_history(spark, f"{scratch}/history"), duck(tables_dir), plans.USER_HISTORY_SQL)


#: Made-up changes of one user: envelope id, time, operation and row.
CHANGES = [(5, 1000, "INSERT", {"user_level": "1", "gender": "F"}), (6, 2000, "UPDATE", {"gender": None}),
           (9, 3000, "DELETE", {"user_level": "1"}), (2_000_000, 4000, "INSERT", {"user_level": "3"}),
           (9_000_000, 5000, "UPDATE", {})]


def versions(spark):
    rows = [(0, n, dt.datetime(2026, 3, 1), json.dumps(
        {"table": "user_info", "type": op, "id": n, "es": es, "data": [{"id": "1", **row}]})) for n, es, op, row in CHANGES]
    return history.user_versions(history.user_events(
        cdc.canal_changes(spark.createDataFrame(rows, TOPIC_SCHEMA), with_time=True)))


def test_versions_across_blocks(spark):
    found = sorted(tuple(r)[1:] for r in versions(spark).collect())
    assert found == [(5, 0, "1", None, "F", 1000, 2000), (6, 0, "1", None, None, 2000, 3000),
                     (2_000_000, 0, "3", None, None, 4000, 5000), (9_000_000, 0, "3", None, None, 5000, None)]


def test_rows_get_the_version_of_their_time(spark):
    times = [999, 1000, 2500, 3000, 3999, 4000, 10 * history.BLOCK_MS, None]
    rows = spark.createDataFrame([(k, 1, t) for k, t in enumerate(times)] + [(90, 2, 1500), (91, None, 1500)],
                                 "k int, buyer long, t long")
    found = {r.k: (r.user_level, r.gender) for r in history.with_version_at(
        rows, versions(spark), "buyer", F.col("t")).collect()}
    nothing = (None, None)
    assert found == {0: nothing, 1: ("1", "F"), 2: ("1", None), 3: nothing, 4: nothing, 5: ("3", None),
                     6: ("3", None), 7: nothing, 90: nothing, 91: nothing}
