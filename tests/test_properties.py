"""Generated tables: the models equal a brute-force evaluation of their definitions."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import models

KEYS = st.sampled_from(["P1", "P2", "p1", "P1 ", None])
SKUS = st.sampled_from(["K1", "K2", "K3", None])
NAMES = st.sampled_from(["Acme", "Birch", "acme", None])
AMOUNTS = st.one_of(st.none(), st.integers(-500, 5000).map(lambda v: Decimal(v) / 100))

LINES = st.lists(st.tuples(st.integers(1, 20), KEYS, AMOUNTS, AMOUNTS), max_size=25)
PRODUCTS = st.lists(st.tuples(KEYS, st.sampled_from(["n1", "n2"]), SKUS, st.sampled_from(["c1", None])), max_size=8)
LOOKUP = st.lists(st.tuples(st.sampled_from(["S1", "S2", "S3"]), NAMES, SKUS), max_size=8)


def _sum(values):
    present = [v for v in values if v is not None]
    return sum(present, Decimal(0)) if present else None


def brute_force(lines, products, lookup):
    pairs = defaultdict(list)
    for _, key, qty, total in lines:
        for pkey, name, sku, cat in products:
            if key is not None and key == pkey:
                pairs[(pkey, name, sku, cat)].append((qty, total))
    totals = {g: (_sum(q for q, _ in v), _sum(t for _, t in v)) for g, v in pairs.items()}
    credited = defaultdict(list)
    for (_, _, sku, _), (_, revenue) in totals.items():
        for _, name, lsku in lookup:
            if sku is not None and sku == lsku:
                credited[name].append(revenue)
    suppliers = {name: _sum(v) if _sum(v) is not None else Decimal(0) for name, v in credited.items()}
    return totals, suppliers


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES, products=PRODUCTS, lookup=LOOKUP)
def test_models_equal_brute_force(spark, lines, products, lookup):
    lines_df = spark.createDataFrame(
        lines, "transaction_line_item_id long, customer_product_id string, order_quantity decimal(18,4), line_total decimal(18,4)"
    )
    products_df = spark.createDataFrame(
        products, "customer_product_id string, product_name string, sku string, category_name string"
    )
    lookup_df = spark.createDataFrame(lookup, "supplier_id string, supplier_name string, sku string")
    want_totals, want_suppliers = brute_force(lines, products, lookup)
    totals = models.product_totals(lines_df, products_df)
    got_totals = {tuple(r[:4]): (r[4], r[5]) for r in totals.collect()}
    got_suppliers = {r[0]: r[1] for r in models.supplier_totals(totals, lookup_df).collect()}
    assert got_totals == want_totals
    assert got_suppliers == want_suppliers
