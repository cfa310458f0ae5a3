"""Compare a Spark result with SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ("repositories", "commits", "file_changes", "blobs", "ref_updates", "index_entries", "merge_requests", "orders")
PLANS = os.path.join(os.path.dirname(os.path.dirname(__file__)), "treeline", "plans")
STREAMING = os.path.join(os.path.dirname(os.path.dirname(__file__)), "treeline", "streaming")


def plan_sql(name: str) -> str:
    for folder in (PLANS, STREAMING):
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path) as f:
                return f.read()
    raise FileNotFoundError(name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def rows_of_sql(root: str, sql: str, columns):
    con = duck(root)
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    return sorted(out, key=_key)


def assert_matches_sql(df, root: str, sql: str, columns=None):
    columns = list(columns or df.columns)
    got = rows_of_spark(df, columns)
    want = rows_of_sql(root, sql, columns)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=_key)[:5]
        missing = sorted(ws - gs, key=_key)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
        )
