"""Jobs over a folder of stored tables.

Each job takes a session and the folder holding ``<table>.parquet`` for
``transaction_line_item``, ``product_data``, ``supplier_sku_lookup`` and
``landing_files``, and returns a lazy DataFrame. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import audits, deliveries, graph, models, quality, restated, shifts, sketches, sourcing, spelling, trends
from tessera.plans import flows
from tessera.plans.staging import MAIN, Warehouse
from tessera.session import stored_models_dir
from tessera.sources import landing
from tessera.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transaction_line_item")


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_data")


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "supplier_sku_lookup")


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def _product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.product_totals(_lines(spark, tables_dir), _products(spark, tables_dir))


def _supplier_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.supplier_totals(_product_totals(spark, tables_dir), _lookup(spark, tables_dir))


# -- revenue models ---------------------------------------------------------
def top_selling_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per product, highest revenue first."""
    return models.top_selling_products(_lines(spark, tables_dir), _products(spark, tables_dir))


def sum_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product totals in no particular order."""
    return _product_totals(spark, tables_dir)


def sort_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product totals ordered by revenue, nulls last, ties by the group columns."""
    return _product_totals(spark, tables_dir).orderBy(*models.product_order())


def top10_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return models.top_products(_lines(spark, tables_dir), _products(spark, tables_dir), 10)


def join_lines_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their product attributes, one row per (line, product row) pair."""
    return models.lines_with_products(_lines(spark, tables_dir), _products(spark, tables_dir))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six columns the product model reads from each joined pair."""
    return models.model_input_columns(_lines(spark, tables_dir), _products(spark, tables_dir))


def join_products_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product totals with every supplier of their sku."""
    return models.products_with_suppliers(_product_totals(spark, tables_dir), _lookup(spark, tables_dir))


def top_selling_suppliers(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Revenue per supplier name, highest first, ties by name.

    The result is stored as table ``top_selling_suppliers`` in ``main`` of
    ``warehouse`` (by default under the session's warehouse folder), replacing
    earlier contents, and returned as read back from storage.
    """
    warehouse = warehouse or Warehouse(spark, stored_models_dir(spark, "models"), "models")
    warehouse.create_ref(MAIN)
    warehouse.replace(MAIN, "top_selling_suppliers", _supplier_totals(spark, tables_dir))
    return warehouse.read(MAIN, "top_selling_suppliers").orderBy(*models.supplier_order())


def sum_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier totals in no particular order."""
    return _supplier_totals(spark, tables_dir)


def sort_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier totals ordered by revenue, ties by name."""
    return _supplier_totals(spark, tables_dir).orderBy(*models.supplier_order())


def preview_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten suppliers with the highest revenue."""
    return models.top_suppliers(_product_totals(spark, tables_dir), _lookup(spark, tables_dir), 10)


def supplier_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each supplier's share of credited revenue and the part from skus shared with other suppliers."""
    return models.supplier_revenue_share(_product_totals(spark, tables_dir), _lookup(spark, tables_dir))


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand total of supplier revenue."""
    return models.total_revenue(_supplier_totals(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per category, highest revenue first."""
    return models.revenue_by_category(_product_totals(spark, tables_dir))


def category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category names that differ only by blanks or case, with their combined revenue."""
    return models.category_variants(_product_totals(spark, tables_dir))


def returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned units and refunded revenue per product key, against its gross sales."""
    return models.returns_by_product(_lines(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded, product-model and supplier-model revenue side by side."""
    return models.revenue_reconciliation(
        _lines(spark, tables_dir), _products(spark, tables_dir), _lookup(spark, tables_dir)
    )


def products_without_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product totals whose sku reaches no supplier."""
    return models.products_without_supplier(_product_totals(spark, tables_dir), _lookup(spark, tables_dir))


def orphan_line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of lines whose product key matches no product."""
    return models.orphan_line_revenue(_lines(spark, tables_dir), _products(spark, tables_dir))


def near_miss_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line keys that match a product only after trimming blanks and folding case."""
    return models.near_miss_keys(_lines(spark, tables_dir), _products(spark, tables_dir))


def daily_supplier_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier revenue per business day, with the sum of the last seven days."""
    return trends.daily_supplier_revenue(
        _lines(spark, tables_dir), _products(spark, tables_dir), _lookup(spark, tables_dir)
    )


def product_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost, margin and discount per product key."""
    return trends.product_margins(_lines(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products found together in at least 0.1% of the orders."""
    return trends.products_bought_together(_lines(spark, tables_dir))


# -- audits -----------------------------------------------------------------
def audit_key_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load gate: product keys are never null."""
    return audits.not_null(_products(spark, tables_dir), "product_data", "customer_product_id")


def audit_measure_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line revenue is never null."""
    return audits.not_null(_lines(spark, tables_dir), "transaction_line_item", "line_total")


def audit_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line ids are unique."""
    return audits.unique(_lines(spark, tables_dir), "transaction_line_item", "transaction_line_item_id")


def audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three load audits in one job."""
    return audits.audit_report(_products(spark, tables_dir), _lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Order lines that fail an audit, with the first failing reason.

    Clean lines are stored as ``clean_lines`` and failing ones as
    ``quarantined_lines`` (with ``reason``) in ``main`` of ``warehouse`` (by
    default the session's quality warehouse), replacing earlier contents; the
    quarantined rows are returned as read back, without ``source_file``.
    """
    warehouse = warehouse or Warehouse(spark, stored_models_dir(spark, "quality"), "quality")
    warehouse.create_ref(MAIN)
    clean, quarantined = audits.quarantine_split(_lines(spark, tables_dir))
    warehouse.replace_all(MAIN, {"clean_lines": clean, "quarantined_lines": quarantined})
    stored = warehouse.read(MAIN, "quarantined_lines")
    return stored.select(*[c for c in stored.columns if c != "source_file"])


def filter_is_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product keys that are null."""
    return audits.null_keys(_products(spark, tables_dir))


def count_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manual null check, which always reports 0."""
    return audits.count_non_null_among_null(_products(spark, tables_dir))


# -- data quality -----------------------------------------------------------
def exact_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line contents that repeat exactly."""
    return quality.exact_duplicate_lines(_lines(spark, tables_dir))


def conflicting_line_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line ids reused by lines with different content."""
    return quality.conflicting_line_ids(_lines(spark, tables_dir))


def duplicate_product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product keys held by several product rows."""
    return quality.duplicate_product_keys(_products(spark, tables_dir))


def multi_supplier_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skus sold by more than one supplier."""
    return quality.multi_supplier_skus(_lookup(spark, tables_dir))


def supplier_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier names shared by several supplier ids."""
    return quality.supplier_name_collisions(_lookup(spark, tables_dir))


def sku_supplier_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of suppliers connected through shared skus."""
    return graph.sku_supplier_components(_lookup(spark, tables_dir))


def suggest_product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product keys within two edits of each order-line key that matches none."""
    return spelling.suggest_keys(_lines(spark, tables_dir), _products(spark, tables_dir))


def sales_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each product's daily revenue moved most clearly to another level."""
    return shifts.sales_level_shifts(_lines(spark, tables_dir))


def restated_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier revenue per month as first reported and as known now."""
    return restated.restated_monthly_revenue(
        _lines(spark, tables_dir), _products(spark, tables_dir), _lookup(spark, tables_dir), _listing(spark, tables_dir)
    )


# -- sourcing ---------------------------------------------------------------
def apportioned_supplier_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier revenue that adds up to sales, shared products being split equally."""
    return sourcing.apportioned_revenue(_lines(spark, tables_dir), _products(spark, tables_dir), _lookup(spark, tables_dir))


def sourcing_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What buying each sku from its cheapest supplier would have saved."""
    return sourcing.sourcing_savings(_lines(spark, tables_dir), _products(spark, tables_dir), _lookup(spark, tables_dir))


# -- sketches ---------------------------------------------------------------
def approx_distinct_transactions_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct orders per product key."""
    return sketches.approx_distinct_transactions_per_product(_lines(spark, tables_dir))


def approx_line_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line revenue."""
    return sketches.approx_line_total_quantiles(_lines(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product keys holding at least 1% of the order lines."""
    return sketches.approx_top_products(_lines(spark, tables_dir))


# -- landing zone -----------------------------------------------------------
def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target table of every landing object."""
    return landing.route_files(_listing(spark, tables_dir))


def landing_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing-zone inventory per routed table."""
    return landing.landing_file_report(_listing(spark, tables_dir))


def rejected_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing objects a replacing load skips, with the reason."""
    return landing.rejected_landing_files(_listing(spark, tables_dir))


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Parquet landing object read unchanged."""
    return landing.read_landing_parquet(spark, f"{tables_dir.rstrip('/')}/product_data.parquet")


def arrow_interchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplier lookup sent out to Arrow and built back, unchanged."""
    from tessera.sources.arrow import arrow_round_trip

    return arrow_round_trip(_lookup(spark, tables_dir))


# -- deliveries -------------------------------------------------------------
def reuploaded_line_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line files whose rows repeat an earlier file exactly (uploaded twice)."""
    return deliveries.reuploaded_files(_lines(spark, tables_dir), _listing(spark, tables_dir), "transaction_line_item")


def late_line_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line files that arrived three or more days after their business date."""
    return deliveries.late_files(_lines(spark, tables_dir), _listing(spark, tables_dir), "transaction_line_item")


def upsert_product_deliveries(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The current product catalogue after all deliveries, stored as ``product_catalogue``.

    Rows without a key are stored as ``quarantined_products``. Both lie in ``main`` of
    ``warehouse`` (by default under the session's warehouse folder).
    """
    warehouse = warehouse or Warehouse(spark, stored_models_dir(spark, "catalogue"), "catalogue")
    warehouse.create_ref(MAIN)
    products = _products(spark, tables_dir)
    warehouse.replace_all(
        MAIN,
        {
            "product_catalogue": deliveries.current_rows(products, _listing(spark, tables_dir), "customer_product_id"),
            "quarantined_products": products.where(F.col("customer_product_id").isNull()),
        },
    )
    return warehouse.read(MAIN, "product_catalogue")


def clean_history_flow(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Supplier revenue over all deliveries, each sale credited once per supplier; see
    :func:`tessera.plans.flows.clean_history_flow`."""
    warehouse = warehouse or Warehouse(spark, stored_models_dir(spark, "history"), "history")
    return flows.clean_history_flow(
        warehouse, _lines(spark, tables_dir), _products(spark, tables_dir), _lookup(spark, tables_dir)
    )
