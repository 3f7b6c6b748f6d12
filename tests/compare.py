"""Comparing Spark results with DuckDB results, row sets and doubles by relative tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = (
    "point_lines",
    "fundamental_lines",
    "prices",
    "edges",
    "weighted_edges",
    "price_lines",
    "link_lines",
    "road_lines",
    "customer",
    "orders",
    "lineitem",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def _sortable(row, float_digits: int):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((1, round(x, float_digits)))
        elif x is None:
            out.append((0, ""))
        elif isinstance(x, (int, bool)):
            out.append((1, float(x)))
        else:
            out.append((2, str(x)))
    return tuple(out)


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9, ordered: bool = False) -> None:
    left = [tuple(_norm(x) for x in r) for r in spark_rows]
    right = [tuple(_norm(x) for x in r) for r in duck_rows]
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} expected"
    if not ordered:
        left.sort(key=lambda r: _sortable(r, 12))
        right.sort(key=lambda r: _sortable(r, 12))
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
