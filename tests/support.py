"""Helpers for comparing Spark results with DuckDB statements and Python models."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["movie_catalog", "sensor_messages", "visit_log", "catalog_crawls", "device_connects"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(norm(x) for x in r) for r in cur.fetchall()]


def assert_same(df, tables_dir: str, sql: str):
    cols, expected = duck(tables_dir, sql)
    assert df.columns == cols
    got = rows_of(df)
    a, b = Counter(got), Counter(expected)
    assert a == b, f"only spark: {list((a - b).elements())[:5]} only duckdb: {list((b - a).elements())[:5]}"


def assert_multiset(got_rows, expected_rows):
    a = Counter(tuple(norm(x) for x in r) for r in got_rows)
    b = Counter(tuple(norm(x) for x in r) for r in expected_rows)
    assert a == b, f"only spark: {list((a - b).elements())[:5]} only model: {list((b - a).elements())[:5]}"
