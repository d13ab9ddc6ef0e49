"""Naming and typing plain-SQL statements the way a job returns its rows."""

from __future__ import annotations

import re

_DUCK_TYPES = {
    "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR", "boolean": "BOOLEAN",
    "date": "DATE", "timestamp": "TIMESTAMPTZ", "timestamp_ntz": "TIMESTAMP",
}


def _duck_type(spark_type: str) -> str:
    t = spark_type.strip()
    if t.startswith("array<") and t.endswith(">"):
        return _duck_type(t[6:-1]) + "[]"
    if t.startswith("decimal"):
        return t.upper()
    return _DUCK_TYPES[t]


def _split_schema(schema: str) -> list[tuple[str, str]]:
    fields, depth, cur = [], 0, ""
    for ch in schema:
        depth += ch in "<("
        depth -= ch in ">)"
        if ch == "," and depth == 0:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    out = []
    for f in fields:
        name, typ = re.match(r"\s*(\S+)\s+(.+)", f).groups()
        out.append((name, typ))
    return out


def typed(sql: str, schema: str) -> str:
    """``sql`` with its result columns renamed, by position, and cast to the
    columns of ``schema`` (a Spark DDL string)."""
    fields = _split_schema(schema)
    slots = ", ".join(f"_c{i}" for i in range(len(fields)))
    cols = ", ".join(f"CAST(_c{i} AS {_duck_type(t)}) AS {n}" for i, (n, t) in enumerate(fields))
    return f"SELECT {cols} FROM ({sql}) AS _q({slots})"
