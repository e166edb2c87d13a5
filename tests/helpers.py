"""Comparison helpers: Spark results against DuckDB reference SQL or literal rows."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb
import numpy as np
import pandas as pd

from moodcast.sources.tables import LANDED_TABLES, table_path


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def same_value(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a == b
    if isinstance(a, date) or isinstance(b, date):
        return str(a)[:10] == str(b)[:10]
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None,
                        tol: float = 1e-9) -> None:
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (list(actual.columns), cols)
    assert len(actual) == len(expected), (len(actual), len(expected))
    order = keys or cols
    a = sorted(_rows(actual, order + cols), key=lambda r: _key(r[:len(order)]))
    e = sorted(_rows(expected, order + cols), key=lambda r: _key(r[:len(order)]))
    for ra, re_ in zip(a, e):
        for name, va, ve in zip(order + cols, ra, re_):
            assert same_value(va, ve, tol), f"{name}: {va!r} != {ve!r} in {ra[:len(order)]}"


def assert_matches_sql(spark_df, sql: str, root: str, keys: list[str] | None = None, tol: float = 1e-9) -> None:
    assert_frames_match(spark_df.toPandas(), duckdb_result(sql, root), keys, tol)
