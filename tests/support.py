"""Helpers for comparing query results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "sensor_messages", "offset_commits", "order_extract", "customers", "customer_changes", "feature_rows",
    "device_labels", "catalog_datasets", "lineage_edges", "lineitem", "part", "orders",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def spark_rows(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 9) -> Counter:
    out = con.execute(sql).fetchall()
    return Counter(tuple(_norm(_duck_value(x), digits) for x in r) for r in out)


def _duck_value(x):
    if hasattr(x, "item") and not isinstance(x, (str, bytes)):
        try:
            return x.item()
        except Exception:
            return x
    if type(x).__name__ == "Decimal":
        return float(x)
    return x


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in query: {only_a}\nonly in reference: {only_b}"
