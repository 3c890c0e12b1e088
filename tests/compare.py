"""Helpers to compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from gavel.schema import TABLES


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round((v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1)))
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    return ("s", v)


def rows_of(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def spark_rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return rows_of(con.sql(sql).fetchall())


def duck_columns(con, sql):
    return [d[0] for d in con.sql(sql).description]
