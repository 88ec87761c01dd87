"""Revenue models, reports and audits: a hand-worked edge case and SQL comparisons."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import jobs
from tessera.operators import audits, audits_sql, graph_sql, models, models_sql, quality
from tests.helpers import duck, rows_of, same_rows, sql_rows

D = Decimal
MONEY = T.DecimalType(18, 4)

PRODUCTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("customer_product_id", "product_name", "sku", "category_name")]
)
LINES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_line_item_id", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_product_id", T.StringType()),
        T.StructField("order_quantity", MONEY),
        T.StructField("line_total", MONEY),
    ]
)
LOOKUP_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("supplier_id", "supplier_name", "sku")]
    + [T.StructField("sku_supplier_cost", MONEY)]
)


@pytest.fixture(scope="module")
def edge(spark):
    """Small tables covering null keys, repeated product rows, returns, case and multi-supplier skus."""
    products = spark.createDataFrame(
        [
            ("P1", "Anvil", "K1", "tools"),
            ("P2", "Bolt", "K2", None),
            ("P3", "Clamp", "K3", "tools"),
            ("P4", "Drill", "K4", "power"),
            ("P4", "Drill", "K4", "power"),
            ("P5", "Easel", None, "art"),
            ("P6", "File", "K6", "tools"),
            (None, "Ghost", "K7", "tools"),
        ],
        PRODUCTS_SCHEMA,
    )
    lines = spark.createDataFrame(
        [
            (1, "T1", "P1", D("1.5"), D("10.25")),
            (2, "T1", "P1", D("2.0"), D("20.00")),
            (3, "T2", "P2", D("1.0"), D("30.25")),
            (4, "T3", "P3", None, None),
            (5, "T4", "P4", D("-1.0"), D("-4.00")),
            (6, "T5", "P5", D("1.0"), D("7.00")),
            (7, "T6", "p1", D("1.0"), D("100.00")),
            (7, "T7", None, D("1.0"), D("200.00")),
        ],
        LINES_SCHEMA,
    )
    lookup = spark.createDataFrame(
        [
            ("S1", "Acme, Inc", "K1", D("1")),
            ("S2", "Birch", "K1", D("1")),
            ("S3", "Birch", "K2", None),
            ("S4", "Cedar", "K3", D("1")),
            ("S5", "Dune", "K4", D("1")),
            ("S6", "Elm", None, D("1")),
            ("S7", "Fir", "K6", D("1")),
        ],
        LOOKUP_SCHEMA,
    )
    return lines, products, lookup


def test_product_totals_edge_order_and_values(edge):
    lines, products, _ = edge
    got = [
        (r["customer_product_id"], r["total_units_sold"], r["total_revenue"])
        for r in models.top_selling_products(lines, products).collect()
    ]
    assert got == [
        ("P1", D("3.5"), D("30.25")),
        ("P2", D("1"), D("30.25")),
        ("P5", D("1"), D("7")),
        ("P4", D("-2"), D("-8")),
        ("P3", None, None),
    ]


def test_supplier_totals_edge(edge):
    lines, products, lookup = edge
    totals = models.product_totals(lines, products)
    got = [tuple(r) for r in models.top_selling_suppliers(totals, lookup).collect()]
    assert got == [("Birch", D("60.5")), ("Acme, Inc", D("30.25")), ("Cedar", D("0")), ("Dune", D("-8"))]
    rev = models.total_revenue(models.supplier_totals(totals, lookup)).first()["rev"]
    assert rev == D("82.75")


def test_supplier_revenue_share_edge(edge):
    lines, products, lookup = edge
    totals = models.product_totals(lines, products)
    got = [
        (r["supplier_name"], r["total_supplier_revenue"], round(r["revenue_share"], 6), r["shared_sku_revenue"], r["skus"], r["shared_skus"])
        for r in models.supplier_revenue_share(totals, lookup).collect()
    ]
    # K1 is supplied by S1 and S2, so its 30.25 is credited to both names; K3's
    # revenue is all null and K6 has no sales, so Fir gets no row.
    assert got == [
        ("Birch", D("60.5"), round(60.5 / 82.75, 6), D("30.25"), 2, 1),
        ("Acme, Inc", D("30.25"), round(30.25 / 82.75, 6), D("30.25"), 1, 1),
        ("Cedar", D("0"), 0.0, D("0"), 1, 0),
        ("Dune", D("-8"), round(-8 / 82.75, 6), D("0"), 1, 0),
    ]


def test_supplier_revenue_share_counts_repeated_lookup_rows(spark):
    products = spark.createDataFrame([("P1", "Anvil", "K1", "tools")], PRODUCTS_SCHEMA)
    lines = spark.createDataFrame([(1, "T1", "P1", D("1"), D("5"))], LINES_SCHEMA)
    lookup = spark.createDataFrame([("S1", "Acme", "K1", None), ("S1", "Acme", "K1", None)], LOOKUP_SCHEMA)
    totals = models.product_totals(lines, products)
    row = models.supplier_revenue_share(totals, lookup).first()
    model = models.supplier_totals(totals, lookup).first()
    assert row["total_supplier_revenue"] == model["total_supplier_revenue"] == D("10")
    assert (row["revenue_share"], row["shared_sku_revenue"], row["skus"], row["shared_skus"]) == (1.0, D("0"), 1, 0)


def test_supplier_revenue_share_of_zero_total_is_null(spark):
    products = spark.createDataFrame([("P1", "Anvil", "K1", "tools")], PRODUCTS_SCHEMA)
    lines = spark.createDataFrame([(1, "T1", "P1", D("1"), None)], LINES_SCHEMA)
    lookup = spark.createDataFrame([("S1", "Acme", "K1", None)], LOOKUP_SCHEMA)
    row = models.supplier_revenue_share(models.product_totals(lines, products), lookup).first()
    assert row["total_supplier_revenue"] == D("0") and row["revenue_share"] is None


def test_supplier_total_types(edge):
    lines, products, lookup = edge
    totals = models.product_totals(lines, products)
    assert totals.schema["total_revenue"].dataType == T.DecimalType(28, 4)
    assert models.supplier_totals(totals, lookup).schema["total_supplier_revenue"].dataType == T.DecimalType(38, 4)


def test_audits_edge(edge):
    lines, products, _ = edge
    report = {(r["table_name"], r["check_name"]): (r["violations"], r["passed"]) for r in audits.audit_report(products, lines).collect()}
    assert report == {
        ("product_data", "not_null"): (1, False),
        ("transaction_line_item", "not_null"): (1, False),
        ("transaction_line_item", "unique"): (1, False),
    }
    assert audits.count_non_null_among_null(products).first()["non_null_keys"] == 0
    assert audits.null_keys(products).count() == 1


def test_audit_passes_on_clean_rows(spark):
    clean = spark.createDataFrame([("A", "x", "K", "c"), ("B", "y", "K", "c")], PRODUCTS_SCHEMA)
    row = audits.not_null(clean, "product_data", "customer_product_id").first()
    assert row["violations"] == 0 and row["passed"] is True


def test_quarantine_split_partitions_input(edge):
    lines, _, _ = edge
    clean, quarantined = audits.quarantine_split(lines)
    reasons = {r["transaction_line_item_id"]: r["reason"] for r in quarantined.collect() if r["transaction_id"] != "T6"}
    assert reasons == {4: "null_total", 7: "null_key"}
    assert {r["transaction_id"]: r["reason"] for r in quarantined.collect()}["T6"] == "duplicate_id"
    assert clean.count() + quarantined.count() == lines.count()


def test_orphans_and_unsupplied(edge):
    lines, products, lookup = edge
    orphans = {r["customer_product_id"]: (r["line_count"], r["total_revenue"]) for r in models.orphan_line_revenue(lines, products).collect()}
    assert orphans == {"p1": (1, D("100")), None: (1, D("200"))}
    unsupplied = {r["customer_product_id"] for r in models.products_without_supplier(models.product_totals(lines, products), lookup).collect()}
    assert unsupplied == {"P5"}


def test_near_miss_keys(spark):
    products = spark.createDataFrame(
        [("Ab-1", "x", "K", "c"), ("Ab-1", "x", "K", "c"), ("AB-1", "y", "K", "c"), ("Cd-2", "z", "K", "c"), (None, "n", "K", "c")],
        PRODUCTS_SCHEMA,
    )
    lines = spark.createDataFrame(
        [
            (1, "T", "ab-1", D("1"), D("5")),
            (2, "T", "ab-1", D("1"), D("6")),
            (3, "T", "Cd-2 ", D("1"), None),
            (4, "T", "Ab-1", D("1"), D("1")),
            (5, "T", "Zz-9", D("1"), D("2")),
            (6, "T", None, D("1"), D("2")),
        ],
        LINES_SCHEMA,
    )
    got = [tuple(r) for r in models.near_miss_keys(lines, products).collect()]
    # "ab-1" folds onto two product keys; exact matches, unknown keys and null keys are not near misses
    assert got == [("ab-1", "AB-1", 2, D("11")), ("ab-1", "Ab-1", 2, D("11")), ("Cd-2 ", "Cd-2", 1, None)]


def test_category_variants(spark):
    products = spark.createDataFrame(
        [("P1", "a", "K", "Tools"), ("P2", "b", "K", "tools "), ("P3", "c", "K", "TOOLS"), ("P4", "d", "K", "Art"),
         ("P5", "e", "K", None), ("P6", "f", "K", "Art")],
        PRODUCTS_SCHEMA,
    )
    lines = spark.createDataFrame(
        [(i, "T", f"P{i}", D("1"), D(str(i))) for i in range(1, 7)] + [(7, "T", "P2", D("1"), None)],
        LINES_SCHEMA,
    )
    got = [tuple(r) for r in models.category_variants(models.product_totals(lines, products)).collect()]
    # "Art" has one spelling and null is no category, so only the three tools spellings fold together
    assert got == [("tools", 3, "TOOLS | Tools | tools ", 3, D("6"))]


def test_returns_by_product(spark):
    lines = spark.createDataFrame(
        [
            (1, "T", "P1", D("2"), D("20")),
            (2, "T", "P1", D("-1"), D("-10")),
            (3, "T", "P1", None, D("-2.5")),
            (4, "T", "P2", D("1"), D("5")),
            (5, "T", "P3", D("-1"), D("-4")),
            (6, "T", None, D("-1"), D("-1")),
            (7, "T", "P4", D("-1"), None),
        ],
        LINES_SCHEMA,
    )
    got = [tuple(r) for r in models.returns_by_product(lines).collect()]
    # P2 has no return and P4's only line has no recorded revenue; P3 sold nothing, so its share is null
    assert got == [
        ("P1", 2, D("1"), D("12.5"), D("20"), 0.625),
        ("P3", 1, D("1"), D("4"), D("0"), None),
        (None, 1, D("1"), D("1"), D("0"), None),
    ]


def test_results_do_not_depend_on_partitioning(edge):
    lines, products, lookup = edge
    one = rows_of(models.supplier_totals(models.product_totals(lines.coalesce(1), products), lookup))
    many = rows_of(models.supplier_totals(models.product_totals(lines.repartition(7), products.repartition(5)), lookup))
    assert same_rows(one, many)


SQL_CHECKED = {
    jobs.top_selling_products: models_sql.TOP_SELLING_PRODUCTS_SQL,
    jobs.top_selling_suppliers: models_sql.TOP_SELLING_SUPPLIERS_SQL,
    jobs.top10_products: models_sql.TOP10_PRODUCTS_SQL,
    jobs.preview_top10: models_sql.TOP10_SUPPLIERS_SQL,
    jobs.join_lines_products: models_sql.LINES_WITH_PRODUCTS_SQL,
    jobs.project_columns: models_sql.MODEL_INPUT_COLUMNS_SQL,
    jobs.join_products_suppliers: models_sql.PRODUCTS_WITH_SUPPLIERS_SQL,
    jobs.total_revenue: models_sql.TOTAL_REVENUE_SQL,
    jobs.supplier_revenue_share: models_sql.SUPPLIER_REVENUE_SHARE_SQL,
    jobs.revenue_by_category: models_sql.REVENUE_BY_CATEGORY_SQL,
    jobs.category_variants: models_sql.CATEGORY_VARIANTS_SQL,
    jobs.returns_by_product: models_sql.RETURNS_BY_PRODUCT_SQL,
    jobs.revenue_reconciliation: models_sql.REVENUE_RECONCILIATION_SQL,
    jobs.products_without_supplier: models_sql.PRODUCTS_WITHOUT_SUPPLIER_SQL,
    jobs.orphan_line_revenue: models_sql.ORPHAN_LINE_REVENUE_SQL,
    jobs.near_miss_keys: models_sql.NEAR_MISS_KEYS_SQL,
    jobs.audit_report: audits_sql.AUDIT_REPORT_SQL,
    jobs.audit_unique: audits_sql.LINE_ID_UNIQUE_SQL,
    jobs.quarantine_bad_lines: audits_sql.QUARANTINED_LINES_SQL,
    jobs.filter_is_null: audits_sql.NULL_KEYS_SQL,
    jobs.count_non_null: audits_sql.COUNT_NON_NULL_AMONG_NULL_SQL,
    jobs.exact_duplicate_lines: audits_sql.EXACT_DUPLICATE_LINES_SQL,
    jobs.conflicting_line_ids: audits_sql.CONFLICTING_LINE_IDS_SQL,
    jobs.duplicate_product_keys: audits_sql.DUPLICATE_PRODUCT_KEYS_SQL,
    jobs.multi_supplier_skus: audits_sql.MULTI_SUPPLIER_SKUS_SQL,
    jobs.supplier_name_collisions: audits_sql.SUPPLIER_NAME_COLLISIONS_SQL,
    jobs.sku_supplier_components: graph_sql.SKU_SUPPLIER_COMPONENTS_SQL,
}


@pytest.mark.parametrize("job", list(SQL_CHECKED), ids=lambda f: f.__name__)
def test_jobs_match_sql(spark, sf01, job):
    con = duck(sf01)
    sql = SQL_CHECKED[job]
    got = rows_of(job(spark, sf01))
    want = sql_rows(con, sql)
    if "ORDER BY" in sql:
        assert got == want
    else:
        assert same_rows(got, want)


def test_quarantine_matches_sql(spark, sf01):
    from tessera.sources.tables import read_table

    _, quarantined = audits.quarantine_split(read_table(spark, sf01, "transaction_line_item").drop("source_file"))
    assert same_rows(rows_of(quarantined), sql_rows(duck(sf01), audits_sql.QUARANTINED_LINES_SQL))


def test_line_content_reports_treat_nulls_as_equal(spark):
    rows = [(1, None, "A", None, None), (1, None, "A", None, None), (1, "T", "A", None, None)]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    for c in ("unit_cost", "unit_price", "list_price"):
        lines = lines.withColumn(c, F.lit(None).cast(MONEY))
    dupes = quality.exact_duplicate_lines(lines).collect()
    assert len(dupes) == 1 and dupes[0]["copies"] == 2
    conflict = quality.conflicting_line_ids(lines).first()
    assert (conflict["variants"], conflict["rows"]) == (2, 3)
