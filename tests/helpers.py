"""Comparison of Spark results with DuckDB results as multisets of canonical rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def canon(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.ndarray):
        return repr([canon(x) for x in v.tolist()])
    if isinstance(v, (list, tuple)):
        return repr([canon(x) for x in v])
    if isinstance(v, dict):
        return repr(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.floating):
        return canon(float(v))
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(canon(x) for x in rec) for rec in pdf.itertuples(index=False)]


def _sort_key(row):
    return tuple("" if x is None else f"{x:.6f}" if isinstance(x, float) else str(x) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], float_tol: float = 1e-9) -> None:
    a = sorted(actual, key=_sort_key)
    b = sorted(expected, key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        for u, v in zip(ra, rb):
            if isinstance(u, float) or isinstance(v, float):
                assert (u is None) == (v is None) and (u is None or abs(float(u) - float(v)) <= float_tol), (ra, rb)
            else:
                assert u == v or str(u) == str(v), (ra, rb)


def assert_matches_sql(df, con, sql: str) -> None:
    assert_same_rows(rows_of(df.toPandas()), rows_of(con.execute(sql).fetchdf()))
