"""Comparison of Spark results with reference SQL run by DuckDB."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

TABLES = ["observations", "feature_sets", "score_requests", "models", "model_vectors", "tree_nodes"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.ma.MaskedArray):  # a list with null elements
        v = v.tolist()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, tol: float = 1e-6):
    """Compare a Spark result with DuckDB reference SQL: same columns, same rows within ``tol``."""
    left = spark_df.toPandas()
    right = duck(data_dir, sql)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    cols = list(left.columns)
    a, b = rows_of(left, cols), rows_of(right, cols)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            _close(x, y, tol, ra, rb)


def _close(x, y, tol, ra, rb):
    if isinstance(x, tuple) and isinstance(y, tuple):
        assert len(x) == len(y), (ra, rb)
        for p, q in zip(x, y):
            _close(p, q, tol, ra, rb)
    elif isinstance(x, float) or isinstance(y, float):
        assert x is not None and y is not None, (ra, rb)
        assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (ra, rb)
    else:
        assert x == y, (ra, rb)
