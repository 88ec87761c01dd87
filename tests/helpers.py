"""Helpers for comparing Spark results with DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math
from collections import Counter

import duckdb

TABLES = ("transaction_line_item", "product_data", "supplier_sku_lookup", "landing_files")


def norm(v):
    if v is None:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 4)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat()
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck(tables_dir: str | None = None, frames: dict | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    if tables_dir:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    for name, pdf in (frames or {}).items():
        con.register(name, pdf)
    return con


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    return Counter(got) == Counter(want)
