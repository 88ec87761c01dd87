"""Approximate statistics against exact answers, and supplier components against union-find."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.operators import graph, sketches


@pytest.fixture(scope="module")
def lines_pdf(spark, sf01):
    return spark.read.parquet(f"{sf01}/transaction_line_item.parquet").toPandas()


def test_distinct_transactions_within_5_percent(spark, sf01, lines_pdf):
    got = {r[0]: r[1] for r in jobs.approx_distinct_transactions_per_product(spark, sf01).collect()}
    keyed = lines_pdf[lines_pdf["customer_product_id"].notna()]
    exact = keyed.groupby("customer_product_id")["transaction_id"].nunique(dropna=True).to_dict()
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_distinct_of_all_null_values_is_zero(spark):
    df = spark.createDataFrame([("A", None), ("A", None), ("B", "x")], "k string, v string")
    got = dict(sketches.approx_distinct_per_key(df, "k", "v").collect())
    assert got == {"A": 0.0, "B": 1.0}


def test_quantiles_within_1_percent(spark, sf01, lines_pdf):
    got = dict(jobs.approx_line_total_quantiles(spark, sf01).collect())
    values = sorted(float(v) for v in lines_pdf["line_total"].dropna())
    n = len(values)
    for q in (0.5, 0.9, 0.99):
        exact = values[math.ceil(q * n) - 1]
        assert abs(got[q] - exact) <= 0.01 * abs(exact), (q, got[q], exact)


def test_quantiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([(None,)], "line_total decimal(18,4)")
    assert [r["value"] for r in sketches.approx_line_total_quantiles(df).collect()] == [None, None, None]


def test_heavy_hitters(spark, sf01, lines_pdf):
    got = dict(jobs.approx_top_products(spark, sf01).collect())
    keyed = lines_pdf[lines_pdf["customer_product_id"].notna()]
    counts = keyed["customer_product_id"].value_counts().to_dict()
    n = len(keyed)
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
    for key, estimate in got.items():
        assert counts[key] >= 0.005 * n
        assert abs(estimate - counts[key]) <= 0.05 * counts[key]


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for node, via in pairs:
        find(node)
        if via is not None:
            by_via.setdefault(via, []).append(node)
    for nodes in by_via.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_a_long_chain_and_odd_rows(spark):
    # a chain s00 - k0 - s01 - k1 - ... plus repeats, null skus and a lone supplier
    pairs = [(f"s{i:02d}", f"k{i}") for i in range(30)] + [(f"s{i + 1:02d}", f"k{i}") for i in range(29)]
    pairs += [("s05", "k5"), ("lone", None), ("pair_a", "kz"), ("pair_b", "kz"), ("s07", None)]
    df = spark.createDataFrame(pairs, "supplier_id string, sku string")
    got = {r[0]: (r[1], r[2]) for r in graph.sku_supplier_components(df).collect()}
    assert got == _union_find(pairs)


def test_components_match_union_find_on_tables(spark, sf01):
    lookup = spark.read.parquet(f"{sf01}/supplier_sku_lookup.parquet")
    pairs = [(r[0], r[1]) for r in lookup.select("supplier_id", "sku").collect()]
    got = {r[0]: (r[1], r[2]) for r in jobs.sku_supplier_components(spark, sf01).collect()}
    assert got == _union_find(pairs)


def test_components_keep_suppliers_without_skus(spark):
    df = spark.createDataFrame([("a", None), ("b", None)], "supplier_id string, sku string")
    got = graph.sku_supplier_components(df).orderBy("supplier_id").collect()
    assert [(r[0], r[1], r[2]) for r in got] == [("a", "a", 1), ("b", "b", 1)]
    assert graph.sku_supplier_components(df).where(F.col("component_size") > 1).count() == 0


def test_heavy_hitters_take_every_key_from_the_support_on(spark):
    # 20,000 rows: one key with 30%, one with 1.5%, one with exactly 1%, one with 0.9%, the rest spread thin
    df = spark.range(20000).select(
        F.when(F.col("id") < 6000, F.lit("hot"))
        .when(F.col("id") < 6300, F.lit("warm"))
        .when(F.col("id") < 6500, F.lit("edge"))
        .when(F.col("id") < 6680, F.lit("cool"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 5000).cast("string")))
        .alias("k")
    ).unionByName(spark.range(3000).select(F.lit(None).cast("string").alias("k")))
    assert dict(sketches.heavy_hitters(df, "k", support=0.01).collect()) == {"hot": 6000.0, "warm": 300.0, "edge": 200.0}


def test_quantiles_of_negative_and_long_tailed_values(spark):
    # half the values are negative; the positive ones grow with the fourth power
    values = [-(i + 1) / 7 for i in range(20000)] + [((i + 1) / 100) ** 4 for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(6)
    ordered = sorted(values)
    for q, value in sketches.approx_quantiles(df, "v", (0.01, 0.25, 0.9, 0.99)).collect():
        exact = ordered[math.ceil(q * len(ordered)) - 1]
        assert abs(value - exact) <= 0.01 * abs(exact), (q, value, exact)


def test_a_long_chain_of_shuffled_ids_is_one_group(spark):
    names = [f"s{i:03d}" for i in range(300)]
    random.Random(5).shuffle(names)
    pairs = [(a, f"k{i}") for i, a in enumerate(names)] + [(b, f"k{i}") for i, b in enumerate(names[1:])]
    df = spark.createDataFrame(pairs, "supplier_id string, sku string")
    assert {tuple(r)[1:] for r in graph.sku_supplier_components(df).collect()} == {("s000", 300)}
