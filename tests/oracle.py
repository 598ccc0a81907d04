"""Running reference SQL with DuckDB over the same Parquet tables and comparing rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("text_files", "log_lines", "dict_lines", "index_rows")


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return [tuple(r) for r in rel.fetchall()]


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of(df) -> Counter:
    return Counter(norm(tuple(r)) for r in df.collect())


def sql_rows(data_dir: str, sql: str) -> Counter:
    return Counter(norm(r) for r in run_sql(data_dir, sql))


def diff(got: Counter, want: Counter, limit: int = 3) -> str:
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return f"extra={extra} missing={missing} got={sum(got.values())} want={sum(want.values())}"
