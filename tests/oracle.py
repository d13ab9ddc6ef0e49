"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, digits: int = 6):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i}: spark {a} != duckdb {b}"
