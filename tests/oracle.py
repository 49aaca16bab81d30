"""Compare a DataFrame with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canon(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for p in glob.glob(f"{data_dir}/*.parquet"):
        con.sql(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).fetchall()


def assert_same(df, data_dir: str, sql: str) -> None:
    got = canon([tuple(r) for r in df.collect()])
    exp = canon(duckdb_rows(data_dir, sql))
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    if got != exp:
        a, b = set(got), set(exp)
        raise AssertionError(f"rows differ; only spark: {list(a - b)[:3]} only sql: {list(b - a)[:3]}")
