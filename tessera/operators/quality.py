"""Data-quality reports that explain where revenue is lost, doubled or merged.

Every report is a chain of aggregations: the inner one collapses repeats with
a map-side partial aggregate, the outer one counts per key. No group is ever
gathered into one task, so a key holding a third of all rows costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_CONTENT = [
    "transaction_line_item_id",
    "transaction_id",
    "customer_product_id",
    "order_quantity",
    "unit_cost",
    "unit_price",
    "list_price",
    "line_total",
]


def exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Order-line contents (all columns but ``source_file``; null equals null) that occur
    more than once, with the number of copies. Re-uploaded files show up here."""
    return (
        lines.groupBy(*LINE_CONTENT)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def conflicting_line_ids(lines: DataFrame) -> DataFrame:
    """Non-null line ids whose rows carry more than one distinct content: the number of
    contents (``variants``) and of rows."""
    contents = (
        lines.where(F.col("transaction_line_item_id").isNotNull())
        .groupBy(*LINE_CONTENT)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        contents.groupBy("transaction_line_item_id")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("copies").cast("bigint").alias("rows"))
        .where(F.col("variants") > 1)
    )


def duplicate_product_keys(products: DataFrame) -> DataFrame:
    """Non-null product keys held by several product rows, which multiply that
    product's sums: the row count and the number of distinct (name, sku, category)."""
    attributes = (
        products.where(F.col("customer_product_id").isNotNull())
        .groupBy("customer_product_id", "product_name", "sku", "category_name")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        attributes.groupBy("customer_product_id")
        .agg(F.sum("copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("row_count") > 1)
    )


def multi_supplier_skus(lookup: DataFrame) -> DataFrame:
    """Non-null skus with more than one distinct supplier id; their revenue is credited to each."""
    pairs = (
        lookup.where(F.col("sku").isNotNull())
        .groupBy("sku", "supplier_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        pairs.groupBy("sku")
        .agg(F.count(F.lit(1)).alias("suppliers"), F.sum("copies").cast("bigint").alias("rows"))
        .where(F.col("suppliers") > 1)
    )


def supplier_name_collisions(lookup: DataFrame) -> DataFrame:
    """Non-null supplier names used by more than one supplier id, which the supplier model merges."""
    pairs = lookup.where(F.col("supplier_name").isNotNull()).select("supplier_name", "supplier_id").distinct()
    return (
        pairs.groupBy("supplier_name")
        .agg(F.count(F.lit(1)).alias("supplier_ids"))
        .where(F.col("supplier_ids") > 1)
    )
