"""Helpers for comparing a Spark result with the rows DuckDB computes from reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from ordertide.plans import file_reports, landing_loads, stored_reports, synthetic

TABLES = ["order_file", "landing_orders", "product_catalog", "daily_sales_prior", "city_revenue_prior"]
QUERY_MODULES = [file_reports, stored_reports, landing_loads, synthetic]


def query_function(name: str):
    """The library query function named ``name``."""
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(spark_cols: list[str], spark_rows: list, sql_cols: list[str], sql_rows: list, rel: float = 1e-9):
    """Return a list of differences (empty when the row multisets agree)."""
    missing = [c for c in spark_cols if c not in sql_cols]
    if missing:
        return [f"columns missing from SQL result: {missing}"]
    idx = [sql_cols.index(c) for c in spark_cols]
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(r[i]) for i in idx) for r in sql_rows), key=_key)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} vs sql {len(b)}"]
    diffs = []
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            diffs.append(f"spark {ra} != sql {rb}")
            if len(diffs) >= 5:
                break
    return diffs
