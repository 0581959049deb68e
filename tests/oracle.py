"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return rows


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v))
                 for v in row)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9, ordered: bool = False):
    """The Spark DataFrame holds exactly the rows the SQL returns."""
    got_cols = spark_df.columns
    g = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    w = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert got_cols == want_cols, (got_cols, want_cols)
    if not ordered:
        g, w = sorted(g, key=_sort_key), sorted(w, key=_sort_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        ok = all(_same(a, b, rel) for a, b in zip(x, y))
        assert ok, f"row {i}: {x} != {y}"
