"""Comparing a job's rows with the rows of its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "accounts",
    "report_runs",
    "database_catalog",
    "scope_list",
    "table_catalog",
    "storage_history",
    "warehouse_metering",
    "ratio_cache",
    "ratio_files",
    "size_log",
    "credit_budgets",
    "tenant_contacts",
    "sensor_readings",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, rel: float):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, Decimal)) and not isinstance(value, bool):
        return ("num", Decimal(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("float", value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v, rel)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, rel)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, rel) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _key_part(v):
    if v is None:
        return (0, 0.0, "")
    if isinstance(v, tuple) and v and v[0] in ("num", "float"):
        return (2, round(float(v[1]), 6), "")
    return (1, 0.0, repr(v))


def _key(row):
    return tuple(_key_part(v) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] in ("num", "float") and b[0] in ("num", "float"):
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return False


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9, columns: list[str] | None = None):
    """The DataFrame and the SQL return the same multiset of rows (numbers within tolerance)."""
    cols, expected = duckdb_rows(data_dir, sql)
    columns = columns or cols
    got = spark_df.select(*columns).collect()
    exp_idx = [cols.index(c) for c in columns]
    got_rows = sorted((tuple(_norm(v, rel) for v in r) for r in got), key=_key)
    exp_rows = sorted((tuple(_norm(r[i], rel) for i in exp_idx) for r in expected), key=_key)
    assert len(got_rows) == len(exp_rows), f"row count {len(got_rows)} != expected {len(exp_rows)}"
    for g, e in zip(got_rows, exp_rows):
        assert _close(g, e, rel, abs_tol), f"row differs:\n got      {g}\n expected {e}"
