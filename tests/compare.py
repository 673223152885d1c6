"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

SHOP_TABLES = ("app_log", "canal_feed", "maxwell_feed", "user_info", "order_info",
               "order_detail", "sku_info", "base_province", "category_tree")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _norm_json(v):
    if v is None:
        return None
    try:
        return json.dumps(json.loads(v, parse_float=decimal.Decimal), sort_keys=True,
                          default=lambda d: str(d.normalize()) if isinstance(d, decimal.Decimal) else d)
    except ValueError:
        return v


def rows_of_spark(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_norm_json(r[c]) if c in json_cols else _norm(r[c]) for c in cols))
    return cols, out


def rows_of_duck(con, sql, json_cols=()):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        out.append(tuple(_norm_json(v) if c in json_cols else _norm(v) for c, v in zip(cols, r)))
    return cols, out


def _row_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df, con, sql, json_cols=(), ignore_cols=()):
    s_cols, s_rows = rows_of_spark(df, json_cols)
    d_cols, d_rows = rows_of_duck(con, sql, json_cols)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if ignore_cols:
        keep = [i for i, c in enumerate(s_cols) if c not in ignore_cols]
        s_rows = [tuple(r[i] for i in keep) for r in s_rows]
        d_rows = [tuple(r[i] for i in keep) for r in d_rows]
    s_sorted, d_sorted = sorted(s_rows, key=_row_key), sorted(d_rows, key=_row_key)
    if s_sorted != d_sorted:
        s_set, d_set = set(s_sorted), set(d_sorted)
        only_s = [r for r in s_sorted if r not in d_set][:5]
        only_d = [r for r in d_sorted if r not in s_set][:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}")
    return len(s_rows)
