"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows (Python values) of ``sql`` over the folder's tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in row) for row in rows), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    collected = df.collect()
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in collected), key=repr)


def compare(df, folder: str, sql: str) -> str | None:
    """None when equal; otherwise a short description of the first difference."""
    cols, got = spark_rows(df)
    want_cols, want_rows = duckdb_result(folder, sql)
    if want_cols != cols:
        return f"columns differ: spark {cols} duckdb {want_cols}"
    want = rows_of(want_rows)
    if got == want:
        return None
    extra = [r for r in got if r not in set(want)][:3]
    missing = [r for r in want if r not in set(got)][:3]
    return f"rows differ: spark {len(got)} duckdb {len(want)}; only spark {extra}; only duckdb {missing}"
