"""Supplier revenue kept up to date from changed rows alone.

Lines are kept as totals per product key, and product and lookup rows as counts per pair. Added and
withdrawn rows change these sums by signed amounts. What that changes for a supplier is the sum of
three small joins, each of one table's changes with the others' sums, so unchanged lines are never
read again and suppliers without any changed row keep their total.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.models import KEY
from tessera.sources.schemas import LINES, LOOKUP, PRODUCTS

#: For each table: the columns that its sums are kept by, and the names of the sums.
SUMS = {LINES: ([KEY], ["lines", "revenue"]), PRODUCTS: ([KEY, "sku"], ["products"]), LOOKUP: (["sku", "supplier_name"], ["listings"])}
COUNT, MONEY = "decimal(20,0)", "decimal(38,4)"
NAME = ["supplier_name"]


def row_sums(table: str, rows: DataFrame, sign: int = 1) -> DataFrame:
    """The sums of one table's rows, negative with ``sign`` -1. Rows whose key or sku is null match nothing and are left out."""
    by, sums = SUMS[table]
    joined = [F.col(c).isNotNull() for c in by if c in (KEY, "sku")]
    for condition in joined:
        rows = rows.where(condition)
    totals = [(F.count(F.lit(1)) * sign).cast(COUNT).alias(sums[0])]
    if table == LINES:
        totals.append((F.coalesce(F.sum("line_total"), F.lit(0)) * sign).cast(MONEY).alias("revenue"))
    return rows.groupBy(*by).agg(*totals)


def added_up(parts: list[DataFrame], by: list[str], sums: list[str]) -> DataFrame:
    """The total of several sets of sums, without groups that have no row left."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    totals = rows.groupBy(*by).agg(*[F.sum(c).cast(COUNT if c != "revenue" else MONEY).alias(c) for c in sums])
    return totals.where(F.col(sums[0]) != 0)


def supplier_sums(sums: Mapping[str, DataFrame]) -> DataFrame:
    """``supplier_name, pairs, revenue`` of all pairs of line, product and lookup rows behind ``sums``."""
    by_sku = (
        sums[LINES].join(sums[PRODUCTS], KEY).groupBy("sku")
        .agg(F.sum((F.col("lines") * F.col("products")).cast(COUNT)).alias("n"), F.sum((F.col("revenue") * F.col("products")).cast(MONEY)).alias("r"))
    )
    return by_sku.join(sums[LOOKUP], "sku").groupBy(*NAME).agg(
        F.sum((F.col("n") * F.col("listings")).cast(COUNT)).cast(COUNT).alias("pairs"),
        F.sum((F.col("r") * F.col("listings")).cast(MONEY)).cast(MONEY).alias("revenue"),
    )


def supplier_changes(before: Mapping[str, DataFrame], changes: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> list[DataFrame]:
    """What ``changes`` in the sums add to each supplier; tables to the left are taken as before, those to the right as after."""
    tables = list(SUMS)
    return [
        supplier_sums({t: before[t] if i < k else changes[t] if i == k else after[t] for i, t in enumerate(tables)})
        for k in range(len(tables))
    ]
