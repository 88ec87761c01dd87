"""Ingest, write-audit-publish, model runs and the whole flow over a small landing zone."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import flows
from tessera.plans.staging import MAIN, Warehouse
from tessera.sources.schemas import LANDING_LISTING

LINE_HEADER = "transaction_line_item_id,transaction_id,customer_product_id,order_quantity,unit_cost,unit_price,list_price,line_total"
PRODUCT_HEADER = "customer_product_id,product_name,sku,category_name"
LOOKUP_HEADER = "supplier_id,supplier_name,sku,sku_supplier_cost"


class Zone:
    """A small landing zone on local disk with its listing."""

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root
        self.rows = []

    def add(self, name: str, lines: list[str] | None, day: int, hour: int = 0):
        path = f"s3://landing/raw/{name}"
        local = f"{self.root}/{name}"
        os.makedirs(self.root, exist_ok=True)
        text = "" if lines is None else "\n".join(lines) + "\n"
        with open(local, "w", encoding="utf-8") as fh:
            fh.write(text)
        self.rows.append((path, len(text.encode()), dt.datetime(2025, 1, day, hour), "file:" + local))
        return path

    def listing(self):
        df = self.spark.createDataFrame([r[:3] for r in self.rows], LANDING_LISTING)
        locations = self.spark.createDataFrame([(r[0], r[3]) for r in self.rows], "path string, location string")
        return df.join(locations, "path")


def _zone(spark, workdir, null_key_in_last_products=False) -> Zone:
    z = Zone(spark, f"{workdir}/zone")
    z.add("1_demo-data-2025-01-01-product_data.csv", [PRODUCT_HEADER, "P1,Anvil,K1,tools", ",Ghost,K9,tools"], 1)
    last_products = [PRODUCT_HEADER, "P1,Anvil,K1,tools", "P2,Bolt,K2,parts"]
    if null_key_in_last_products:
        last_products.append(",Ghost,K9,tools")
    z.add("2_demo-data-2025-01-01-product_data.csv.bak", last_products, 2)
    z.add("3_demo-data-2025-01-01-supplier_sku_lookup.csv", [LOOKUP_HEADER, 'S1,"Acme, Inc",K1,1.0000', "S2,Birch,K2,2.0000"], 1)
    z.add("4_demo-data-2025-01-01-transaction_line_item.csv", [LINE_HEADER, "1,T1,P1,2.0000,1,2,3,10.0000"], 1)
    z.add("5_demo-data-2025-01-02-transaction_line_item.csv", [LINE_HEADER, "2,T2,P1,1.0000,1,2,3,5.5000", "3,T3,P2,1.0000,1,2,3,4.0000"], 3)
    z.add("6_demo-data-2025-01-03-transaction_line_item.csv", None, 4)
    z.add("other_7.csv", ["a,b", "1,2"], 4)
    return z


@pytest.fixture
def wh(spark, workdir):
    return Warehouse(spark, f"{workdir}/warehouse", f"t_{uuid.uuid4().hex[:8]}")


def test_gated_load_publishes_then_models_stay_in_sandbox(spark, workdir, wh):
    zone = _zone(spark, workdir)
    result = flows.medallion_flow(wh, zone.listing())
    got = {r["supplier_name"]: r["total_supplier_revenue"] for r in result.collect()}
    assert got == {"Acme, Inc": Decimal("5.5"), "Birch": Decimal("4")}
    assert "top_selling_suppliers" not in wh.tables(MAIN)
    assert wh.read(MAIN, "product_data").count() == 2


def test_failed_gate_leaves_main_unchanged_and_keeps_stage(spark, workdir, wh):
    zone = _zone(spark, workdir, null_key_in_last_products=True)
    wh.create_ref(MAIN)
    load = flows.write_audit_publish(wh, zone.listing(), stage="rejected")
    report = load.report.first()
    assert not load.published and report["violations"] == 1 and report["passed"] is False
    assert wh.tables(MAIN) == []
    assert wh.read("rejected", "product_data").count() == 3
    with pytest.raises(flows.AuditFailed):
        flows.medallion_flow(wh, zone.listing())
    assert wh.tables(MAIN) == []


def test_interactive_load_publishes(spark, workdir, wh):
    zone = _zone(spark, workdir, null_key_in_last_products=True)
    got = {r["table_name"]: r["rows"] for r in flows.interactive_load(wh, zone.listing()).collect()}
    assert got == {"product_data": 3, "supplier_sku_lookup": 2, "transaction_line_item": 2}


def _parquet(zone, name, columns, day):
    path = zone.add(name, [], day)
    pq.write_table(pa.table(columns), f"{zone.root}/{name}")
    return path


def test_clean_history_credits_each_sale_once(spark, wh):
    lines = spark.createDataFrame(
        [(1, "P1", "10", "a"), (1, "P1", "10", "b"), (2, "P1", None, "a"), (3, "P1", "5", "a"), (3, "P2", "7", "a"),
         (4, "P2", "4", "a"), (5, None, "9", "a")],
        "transaction_line_item_id long, customer_product_id string, line_total string, source_file string",
    ).withColumn("line_total", F.col("line_total").cast("decimal(18,4)"))
    products = spark.createDataFrame(
        [("P1", "old", "K1", "a"), ("P1", "new", "K1", "b"), ("P2", "x", "K2", "a"), (None, "y", "K1", "a")],
        "customer_product_id string, product_name string, sku string, source_file string",
    )
    lookup = spark.createDataFrame(
        [("S1", "Acme", "K1", "a"), ("S2", "Acme", "K1", "a"), ("S3", None, "K2", "a"), ("S4", "Birch", "K2", "a"),
         ("S5", "Idle", "K9", "a")],
        "supplier_id string, supplier_name string, sku string, source_file string",
    )
    got = {tuple(r) for r in flows.clean_history_flow(wh, lines, products, lookup).collect()}
    assert got == {("Acme", Decimal(10)), (None, Decimal(4)), ("Birch", Decimal(4))}
    assert wh.tables(MAIN) == ["product_data", "supplier_sku_lookup", "transaction_line_item"]
    quarantine = next(r for r in wh.refs() if r.startswith("quarantine"))
    reasons = sorted((r[0], r["reason"]) for r in wh.read(quarantine, "quarantined_lines").collect())
    assert reasons == [(2, "null_total"), (3, "duplicate_id"), (3, "duplicate_id")]
    assert wh.read(quarantine, "quarantined_products").count() == 1
