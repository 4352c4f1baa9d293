"""Test data folders, DuckDB views over the landed tables, and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pytest

TABLES = ("hospital_records", "secretary_records", "who_reports", "deliveries", "regions", "feed_messages")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1", 2)
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(name: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables of ``name`` registered as views."""
    if name not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(data_dir(name), f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _DUCK[name] = con
    return _DUCK[name]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(("f", f"{v:.6e}"))
        elif v is None:
            out.append(("", ""))
        else:
            out.append(("v", repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, dataset: str, rel: float = 1e-9) -> int:
    """The Spark result and the DuckDB reference hold the same rows (doubles within ``rel``)."""
    con = duck(dataset)
    cur = con.execute(sql)
    ref_cols = [d[0] for d in cur.description]
    ref_rows = cur.fetchall()
    cols = spark_df.columns
    assert sorted(cols) == sorted(ref_cols), f"columns differ: {cols} vs {ref_cols}"
    idx = [ref_cols.index(c) for c in cols]
    ref = sorted((tuple(_norm(r[i]) for i in idx) for r in ref_rows), key=_sort_key)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    assert len(got) == len(ref), f"row counts differ: spark {len(got)} vs reference {len(ref)}"
    for g, r in zip(got, ref):
        assert _close(g, r, rel), f"row differs:\n spark     {g}\n reference {r}"
    return len(got)
