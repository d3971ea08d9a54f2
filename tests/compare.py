"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from portolan.sources.schemas import STORED_TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        return Decimal(repr(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def duck_rows(table_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for name in STORED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_dir}/{name}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same(df, table_dir: str, sql: str) -> int:
    cols, got = spark_rows(df)
    want = duck_rows(table_dir, sql, cols)
    g, w = Counter(got), Counter(want)
    if g != w:
        extra = list((g - w).elements())[:5]
        lacking = list((w - g).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; columns {cols}\n"
            f"unexpected: {extra}\nmissing: {lacking}")
    return len(got)
