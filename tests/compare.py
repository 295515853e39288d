"""Multiset comparison of Spark rows with DuckDB rows, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from churnlens.sources.tables import TABLES


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (Decimal, float, int)):
        f = float(value)
        return "nan" if math.isnan(f) else f
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        if value and isinstance(value[0], tuple) and len(value[0]) == 2 and isinstance(value[0][0], str):
            return tuple(sorted((k, norm(v)) for k, v in value))
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 4)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return tuple(out)


def close(a, b, tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def duck_rows(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def spark_rows(df, columns: list[str]):
    return [tuple(norm(r[c]) for c in columns) for r in df.collect()]


def diff(left, right, tol=1e-6):
    """Rows of ``left`` without a partner in ``right`` (and the reverse)."""
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    if len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b)):
        return [], []
    sb = list(b)
    only_a = []
    for x in a:
        for i, y in enumerate(sb):
            if close(x, y, tol):
                sb.pop(i)
                break
        else:
            only_a.append(x)
    return only_a, sb
