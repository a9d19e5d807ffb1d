"""Helpers to compare a Spark result with rows from another engine or a brute force."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("equity_bars", "feat_daily", "feat_daily_prior", "fact_prices", "snapshot_lines", "loader_runs", "vendor_pulls", "vendor_rows")


def duckdb_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(expected: list[tuple], got: list[tuple], rel: float = 1e-6, ordered: bool = False) -> None:
    e = [tuple(_norm(x) for x in r) for r in expected]
    g = [tuple(_norm(x) for x in r) for r in got]
    if not ordered:
        e, g = sorted(e, key=_sort_key), sorted(g, key=_sort_key)
    assert len(e) == len(g), f"row count {len(g)} != expected {len(e)}"
    for a, b in zip(e, g):
        assert len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)), f"{b} != expected {a}"
