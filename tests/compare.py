"""Compare a Spark result with the same result computed by DuckDB SQL over the Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["bars", "listings", "predictions", "bar_drops", "quote_payloads", "member_pages",
          "forecast_requests"]


def duck(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def norm(v):
    """A comparable, hashable form: floats rounded to 9 significant digits, containers recursed."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (dt.date, str, int, bool)):
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_rows, sql_rows, columns: list[str]) -> None:
    left = sorted((tuple(norm(r[c]) for c in columns) for r in spark_rows), key=repr)
    right = sorted((tuple(norm(r[c]) for c in columns) for r in sql_rows), key=repr)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not close(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]!r} sql={bad[0][1]!r}"
