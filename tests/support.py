"""Helpers for comparing Spark results with the DuckDB SQL that states them."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "market_orders",
    "market_customers",
    "market_order_items",
    "market_payments",
    "market_reviews",
    "market_products",
    "market_sellers",
    "market_geolocation",
    "category_names",
    "order_topic",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_connection(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{dataset_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, Decimal):
        return Decimal(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel=1e-9):
    left, right = normalize(spark_rows), normalize(duck_rows)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} != {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert close(x, y, rel), f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{b}"


def assert_matches_sql(df, con, sql, rel=1e-9):
    assert_same_rows([tuple(r) for r in df.collect()], con.execute(sql).fetchall(), rel)
