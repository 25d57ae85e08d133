"""Comparison of a Spark result with plain SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

from shelfwise.sources.tables import SCHEMAS

TABLES = list(SCHEMAS)


def duck(tables_dir: str, more: tuple[str, ...] = ()) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in [*TABLES, *more]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def rows_of_spark(df, digits=6):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x.asDict(recursive=True) if hasattr(x, "asDict") else x, digits) for x in r))
    return out


def rows_of_sql(con, sql, digits=6):
    return [tuple(_norm(x, digits) for x in r) for r in con.sql(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same_rows(spark_rows, sql_rows, msg=""):
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    assert len(a) == len(b), f"{msg}: {len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        assert x == y, f"{msg}: {x} != {y}"
