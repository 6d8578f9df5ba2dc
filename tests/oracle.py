"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # Sines and cosines of whole periods differ by rounding: 6e-17 in one engine, 0 in the other.
        if abs(v) < 1e-15:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, digits: int):
    out = []
    for rec in pdf.astype(object).where(pd.notnull(pdf), None).itertuples(index=False):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df, digits=9):
    rows = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    return sorted(rows, key=repr)


def assert_same(df, con, sql, digits: int = 9):
    got = spark_rows(df, digits)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want_raw = res.fetchall()
    want = sorted(
        [tuple(_norm(v, digits) for v in r) for r in want_raw],
        key=repr,
    )
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in Spark: {only_got}; only in SQL: {only_want}"
        )
