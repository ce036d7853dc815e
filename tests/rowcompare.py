"""Multiset comparison of a Spark result with the rows of a DuckDB query
over the same Parquet tables (registered as views under their names)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("purchases", "purchase_uploads", "products", "product_changes", "traces", "group_traces", "customer_accounts", "purchase_products")


def data_dir(name: str) -> str:
    """One of the table sets in the folder that TEST_DATA_DIR names."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def oracle_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):+024.4f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, base_dir: str, sql: str, check_columns: bool = True):
    """The Spark result and the SQL result hold the same rows as multisets."""
    got_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, want = oracle_rows(base_dir, sql)
    want_rows = [tuple(_norm(v) for v in r) for r in want]
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    got_rows.sort(key=_sort_key)
    want_rows.sort(key=_sort_key)
    for g, w in zip(got_rows, want_rows):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
