"""Lines that arrive again are stored once, and revenue kept up to date equals a full run."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators.models import KEY
from tessera.plans import flows
from tessera.plans.staging import MAIN, Warehouse
from tessera.sources.schemas import LINES, LOOKUP, PRODUCTS


@pytest.fixture
def wh(spark, workdir):
    return Warehouse(spark, f"{workdir}/warehouse", f"again_{uuid.uuid4().hex[:8]}")


def test_each_line_is_stored_once(spark, wh):
    rows = [  # file a comes before b and c, and the unlisted one before all
        ("unlisted", 1, "x"), ("a", 1, "x"), ("a", 1, "y"), ("a", 2, None), ("a", 2, None), ("a", 3, "p"), ("a", 3, "q"),
        ("b", 2, None), ("b", 2, "z"), ("b", 3, "p"), ("b", 4, "n"), ("c", 4, "n"), ("c", 5, "m"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, transaction_line_item_id long, transaction_id string")
    listing = spark.createDataFrame([(f, dt.datetime(2025, 1, k)) for k, f in enumerate("abc", 1)], "path string, modified_at timestamp")

    def load(*files):
        report = flows.load_lines_once(wh, lines.where(F.col("source_file").isin(*files)), listing)
        return {tuple(r) for r in report.collect()}

    def stored():
        return sorted((r.transaction_line_item_id, r.transaction_id) for r in wh.read(MAIN, LINES).collect())

    assert load("unlisted", "a") == {("unlisted", 1, 0, 0), ("a", 1, 2, 3)}
    assert load("b") == {("b", 1, 1, 2)}
    assert stored() == [(1, "x"), (2, None), (4, "n")]
    assert load("a", "b") == {("a", 0, 3, 3), ("b", 0, 2, 2)}  # nothing new
    assert load("c") == {("c", 1, 1, 0)}
    assert stored() == [(1, "x"), (2, None), (4, "n"), (5, "m")]
    aside = wh.read(MAIN, "set_aside_lines").groupBy("source_file").agg(F.sum("row_count").alias("n"))
    assert {tuple(r) for r in aside.collect()} == {("a", 3), ("b", 2)}


def _counting(lines, column):
    """``lines``, and a counter of how many of its rows were computed."""
    computed = lines.sparkSession.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        computed.add(1)
        return value

    return lines.withColumn(column, counted(column)), computed


def test_lines_are_read_and_shuffled_once(spark, wh):
    rows = [("a" if k % 3 else "b", k // 2, f"t{k % 5}", f"p{k % 7}", Decimal(k)) for k in range(40)]
    schema = f"source_file string, transaction_line_item_id long, transaction_id string, {KEY} string, line_total decimal(18,4)"
    listing = spark.createDataFrame([("a", dt.datetime(2025, 1, 1))], "path string, modified_at timestamp")
    lines, computed = _counting(spark.createDataFrame(rows, schema), "transaction_id")
    flows.load_lines_once(wh, lines, listing)
    assert computed.value == 40
    lines, computed = _counting(spark.createDataFrame(rows, schema), "transaction_id")
    products = spark.createDataFrame([("p1", "K", "a")], f"{KEY} string, sku string, source_file string")
    lookup = spark.createDataFrame([("K", "ann", "a")], "sku string, supplier_name string, source_file string")
    flows.clean_history_flow(Warehouse(spark, wh.root, f"{wh.namespace}_clean"), lines, products, lookup)
    assert computed.value == 40


def test_refreshed_revenue_equals_a_full_run(spark, wh):
    line = f"{KEY} string, line_total decimal(18,4)"
    product, listed = f"{KEY} string, sku string", "sku string, supplier_name string"
    lines = [("A", Decimal(1)), ("A", Decimal(2)), ("B", None), ("C", Decimal(5)), (None, Decimal(9)), ("D", Decimal(7))]
    products = [("A", "K"), ("A", "K"), ("B", "L"), ("C", "M"), ("D", "N"), ("D", None)]
    lookup = [("K", "ann"), ("K", None), ("L", "bob"), ("M", "cid"), ("N", "ann"), (None, "dan")]

    def frames(a, b, c):
        return {LINES: spark.createDataFrame(a, line), PRODUCTS: spark.createDataFrame(b, product), LOOKUP: spark.createDataFrame(c, listed)}

    def shown(table):
        return {(r.supplier_name, r.pairs, r.revenue) for r in table.collect()}

    before = flows.store_supplier_revenue(wh, frames(lines[:4], products[:4], lookup[:4]))
    assert shown(before) == {("ann", 4, 6), (None, 4, 6), ("bob", 1, 0), ("cid", 1, 5)}
    withdrawn = frames(lines[3:4], products[:1], lookup[1:2])
    refreshed = shown(flows.refresh_supplier_revenue(wh, frames(lines[4:], products[4:], lookup[4:]), withdrawn))
    full = Warehouse(spark, f"{wh.root}-full", f"{wh.namespace}_full")
    left = frames(lines[:3] + lines[4:], products[1:], lookup[:1] + lookup[2:])
    assert refreshed == shown(flows.store_supplier_revenue(full, left)) == {("ann", 3, 10), ("bob", 1, 0)}
    assert shown(flows.refresh_supplier_revenue(wh, {LINES: spark.createDataFrame([("B", Decimal(3))], line)}, {})) == {("ann", 3, 10), ("bob", 2, 3)}
