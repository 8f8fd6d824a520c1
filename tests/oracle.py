"""Run a query's DuckDB SQL over a corpus folder and compare it with the Spark result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def compare(spark_df, folder: str, sql: str, float_tol: float = 1e-6) -> str | None:
    """None when both sides hold the same rows (as multisets); else a short description."""
    d_cols, d_rows = duck_rows(folder, sql)
    s_cols = spark_df.columns
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark={s_cols} sql={d_cols}"
    s_rows = normalize([tuple(r) for r in spark_df.collect()])
    d_rows = normalize(d_rows)
    if len(s_rows) != len(d_rows):
        extra_s = [r for r in s_rows if r not in set(d_rows)][:3]
        extra_d = [r for r in d_rows if r not in set(s_rows)][:3]
        return f"row counts differ: spark={len(s_rows)} sql={len(d_rows)}; spark-only {extra_s}; sql-only {extra_d}"
    for a, b in zip(s_rows, d_rows):
        if a == b:
            continue
        same = len(a) == len(b) and all(
            x == y or (isinstance(x, float) and isinstance(y, float) and abs(x - y) <= float_tol * max(1, abs(y)))
            or (isinstance(x, (int, float)) and isinstance(y, (int, float)) and abs(x - y) <= float_tol * max(1, abs(y)))
            for x, y in zip(a, b))
        if not same:
            return f"first difference: spark={a} sql={b}"
    return None
