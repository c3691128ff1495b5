"""Compare a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

SOURCES = ("posts_questions", "posts_answers", "users", "tags", "comments", "votes", "badges")


def duck_frame(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray) or isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in list(v))
    if isinstance(v, (pd.Timestamp, np.datetime64, dt.date)) or hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts is pd.NaT:
            return None
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64()
    if pd.isna(v):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return round(float(v), 9)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm_value(v) for v in rec) for rec in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False):
    assert list(actual.columns) == list(expected.columns), \
        f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    a, e = _rows(actual), _rows(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), \
                    f"row {i} col {actual.columns[j]}: {x} != {y}\n{ra}\n{re_}"
            elif isinstance(y, float) and isinstance(x, (int,)) and x is not None:
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert x == y, f"row {i} col {actual.columns[j]}: {x!r} != {y!r}\n{ra}\n{re_}"


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()
