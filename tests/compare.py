"""Comparison of a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    """Run ``sql`` with every Parquet table under ``root`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for entry in sorted(os.listdir(root)):
        if entry.endswith(".parquet"):
            name = entry[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{entry}/**/*.parquet')"
                        if os.path.isdir(f"{root}/{entry}") else
                        f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{entry}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (str, bytes, bool, int)):
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return str(ts.date()) if ts.time().isoformat() == "00:00:00" else ts.isoformat()
    return v


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in frame[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_frame: pd.DataFrame, sql_frame: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, floats equal up to ``tol`` (relative above 1)."""
    assert list(spark_frame.columns) == list(sql_frame.columns), (list(spark_frame.columns), list(sql_frame.columns))
    columns = list(spark_frame.columns)
    left, right = _rows(spark_frame, columns), _rows(sql_frame, columns)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b, tol)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
