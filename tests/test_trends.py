"""Selling reports, the product catalogue and table comparison on rows with known results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tessera import jobs
from tessera.operators import compare, deliveries_sql, models_sql, trends, trends_sql
from tests.helpers import duck, rows_of, same_rows, sql_rows

DAY = "s3://z/1_demo-data-2025-01-{}-transaction_line_item.csv"


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.daily_supplier_revenue, trends_sql.DAILY_SUPPLIER_REVENUE_SQL),
        (jobs.product_margins, trends_sql.PRODUCT_MARGINS_SQL),
        (jobs.products_bought_together, trends_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
        (jobs.upsert_product_deliveries, deliveries_sql.PRODUCT_CATALOGUE_SQL),
        (jobs.clean_history_flow, models_sql.CLEAN_SUPPLIER_TOTALS_SQL),
    ],
)
def test_jobs_match_sql(spark, sf001, job, sql):
    assert same_rows(rows_of(job(spark, sf001)), sql_rows(duck(sf001), sql))


def test_revenue_of_a_week_skips_missing_days_and_null_dates(spark):
    rows = [("P1", 10, DAY.format("01")), ("P1", 5, DAY.format("07")), ("P1", 1, DAY.format("08")), ("P1", 3, "x.csv"),
            ("P1", 2, DAY.format("45")), (None, 9, DAY.format("01")), ("PX", 9, DAY.format("01"))]
    lines = spark.createDataFrame(
        [(k, Decimal(v), f) for k, v, f in rows],
        "customer_product_id string, line_total decimal(18,4), source_file string",
    )
    products = spark.createDataFrame([("P1", "K1"), ("P1", "K1"), (None, "K1")], "customer_product_id string, sku string")
    lookup = spark.createDataFrame([("K1", "Acme"), (None, "Acme")], "sku string, supplier_name string")
    got = {r[1]: (r[2], r[3]) for r in trends.daily_supplier_revenue(lines, products, lookup).collect()}
    assert got == {  # the repeated product row doubles each line
        dt.date(2025, 1, 1): (20, 20), dt.date(2025, 1, 7): (10, 30), dt.date(2025, 1, 8): (2, 12), None: (10, None),
    }


def test_margins_leave_out_incomplete_lines(spark):
    rows = [("A", "2", "3", "6", "10"), ("A", "1", None, "6", "99"), ("A", "-1", "3", "6", "-5"), ("B", "1", "1", "1", None)]
    lines = spark.createDataFrame(rows, "k string, q string, c string, l string, t string").selectExpr(
        "k AS customer_product_id", "CAST(q AS DECIMAL(18,4)) AS order_quantity", "CAST(c AS DECIMAL(18,4)) AS unit_cost",
        "CAST(l AS DECIMAL(18,4)) AS list_price", "CAST(t AS DECIMAL(18,4)) AS line_total",
    )
    got = {tuple(r) for r in trends.product_margins(lines).collect()}
    assert got == {("A", 5, 3, 2, 1, 1), ("B", None, None, None, None, 1)}


def test_pairs_count_each_order_once(spark):
    rows = [("T1", "A", 1), ("T1", "A", 1), ("T1", "B", None), ("T2", "A", 1), ("T2", "B", 1), ("T3", "B", 1), ("T3", "C", -1),
            ("T4", "C", 1), (None, "A", 1), (None, "C", 1), ("T4", None, 1)]
    lines = spark.createDataFrame(rows, "transaction_id string, customer_product_id string, order_quantity int")
    assert [tuple(r) for r in trends.products_bought_together(lines).collect()] == [("A", "B", 2, 2 * 4 / (2 * 3))]


def test_changed_rows_count_copies(spark):
    main = spark.createDataFrame([("a", None), ("a", None), ("b", "x"), ("c", "x")], "k string, v string")
    stage = spark.createDataFrame([("a", None), ("b", "x"), ("d", "x")], "k string, v string")
    got = {tuple(r) for r in compare.changed_rows(main, stage, ["k", "v"]).collect()}
    assert got == {("a", None, 2, 1, "recounted"), ("c", "x", 1, 0, "removed"), ("d", "x", 0, 1, "added")}


def test_stored_reports_run_again_after_the_checkpoint_folder_changes(spark, sf001, workdir):
    before = spark.sparkContext.getCheckpointDir()
    first = rows_of(jobs.top_selling_suppliers(spark, sf001))
    spark.sparkContext.setCheckpointDir(workdir)
    try:
        assert rows_of(jobs.top_selling_suppliers(spark, sf001)) == first
    finally:
        spark.sparkContext.setCheckpointDir(before)
