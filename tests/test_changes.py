"""Change-feed unpacking, routing and dimensions against DuckDB statements."""

from __future__ import annotations

import pytest

from shoppulse.plans import changes as C
from tests.compare import assert_same, duck

CASES = [
    ("canal_changes", C.canal_changes, C.CANAL_CHANGES_SQL, ("data",)),
    ("maxwell_changes", C.maxwell_changes, C.MAXWELL_CHANGES_SQL, ("data",)),
    ("route_changes", C.route_changes, C.ROUTE_CHANGES_SQL, ("data",)),
    ("cdc_quarantine", C.cdc_quarantine, C.CDC_QUARANTINE_SQL, ()),
    ("user_dimension", C.user_dimension, C.USER_DIMENSION_SQL, ()),
    ("province_dimension", C.province_dimension, C.PROVINCE_DIMENSION_SQL, ()),
    ("upsert_dimension", C.upsert_dimension, C.UPSERT_DIMENSION_SQL, ()),
    ("user_dimension_merge", C.user_dimension_merge, C.USER_DIMENSION_MERGE_SQL, ()),
    ("users_by_age_band", C.users_by_age_band, C.USERS_BY_AGE_BAND_SQL, ()),
    ("feed_reconciliation", C.feed_reconciliation, C.FEED_RECONCILIATION_SQL, ()),
    ("sku_dimension_merge", C.sku_dimension_merge, C.SKU_DIMENSION_MERGE_SQL, ()),
]


@pytest.mark.parametrize("name,job,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, name, job, sql, json_cols):
    n = assert_same(job(spark, tables_dir), duck(tables_dir), sql, json_cols=json_cols)
    assert n > 0
