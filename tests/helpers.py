"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["task_changes", "change_messages", "operator_statistics", "department_statistics",
          "consumer_offsets", "events", "open_tasks", "change_messages_next"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in df.collect())


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    order = [rel.columns.index(c) for c in columns]
    return Counter(tuple(norm(row[i]) for i in order) for row in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"{sum(a.values())} vs {sum(b.values())} rows; only first: {only_a}; only second: {only_b}"
