"""Comparing a Spark result with a DuckDB reference query over the same
Parquet tables, ignoring row order and rounding doubles."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["accidents", "lsoa_england", "lsoa_wales", "lsoa_mood"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(tables_dir: str, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    return names, sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def assert_matches(df, tables_dir: str, sql: str, digits: int = 6):
    names, expected = rows_of_sql(tables_dir, sql, digits)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = rows_of_spark(df, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        diff = [(a, b) for a, b in zip(got, expected) if a != b][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
