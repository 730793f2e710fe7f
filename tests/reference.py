"""Run reference SQL in DuckDB over a data folder and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duckdb_over(folder: str):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    cols = spark_df.columns
    got = normalized(tuple(r) for r in spark_df.select(cols).collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    want = normalized(tuple(row[i] for i in idx) for row in res.fetchall())
    if got == want:
        return True, ""
    missing = [r for r in want if r not in got][:3]
    extra = [r for r in got if r not in want][:3]
    return False, f"spark={len(got)} sql={len(want)} missing={missing} extra={extra}"
