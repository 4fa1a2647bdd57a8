"""Helpers that compare Spark results with expected rows as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("game_events", "event_log", "ingress_posts", "archive_lines", "deliveries", "traced_log")


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def spark_rows(df) -> Counter:
    return rows_of([tuple(r) for r in df.collect()])


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_same(spark_df, expected_rows, columns=None):
    if columns is not None:
        assert spark_df.columns == list(columns), (spark_df.columns, columns)
    got = spark_rows(spark_df)
    want = rows_of(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
