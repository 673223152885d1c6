"""Order decoding, enrichment and sales reports against DuckDB statements."""

from __future__ import annotations

import pytest

from shoppulse.plans import orders as O


def test_order_quarantine_and_facts_split_the_new_orders(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from shoppulse.plans.changes import maxwell_feed_changes
    tables = os.path.join(data_root, "odd")
    decoded = O.feed_orders(maxwell_feed_changes(spark, tables))
    bad = O.order_quarantine(spark, tables)
    assert (decoded.where(F.col("_ok")).count() + bad.where(F.col("kind") == "order").count()
            == decoded.count())
    decoded_ids = {r.id for r in O.order_facts(spark, tables).collect()}
    assert len(decoded_ids) == O.order_facts(spark, tables).count()
    assert bad.where(F.col("data").isNull()).count() == 0
