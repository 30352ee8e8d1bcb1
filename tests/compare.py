"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_tables(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool = False) -> None:
    a, b = (spark_rows, sql_rows) if ordered else (sorted(spark_rows, key=_key), sorted(sql_rows, key=_key))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs:\n spark     {x}\n reference {y}"
