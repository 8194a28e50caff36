"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import Row

TABLES = ("trades", "tick_messages", "bar_messages", "bar_archive", "daily_quotes", "universe", "events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _key(v):
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    if isinstance(v, float):
        return (1, round(v, 6))
    if v is None:
        return (0, "")
    return (2, repr(v))


def _same(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want, context: str = "") -> None:
    """Multiset equality of two row lists, floats compared with a tiny tolerance."""
    g = sorted((norm(r) for r in got), key=_key)
    w = sorted((norm(r) for r in want), key=_key)
    assert len(g) == len(w), f"{context}: {len(g)} rows, expected {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert _same(a, b), f"{context}: row {i} differs\n got  {a}\n want {b}"


def parsed_json(v):
    return json.loads(bytes(v).decode("utf-8") if isinstance(v, (bytes, bytearray, memoryview)) else v)
