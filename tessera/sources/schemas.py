"""Schemas of the three business tables as they arrive in landing files.

Money and quantities carry four decimals and are never read as floating point,
so sums do not depend on how rows are partitioned. Landing files hold these
columns in this order; the stored tables may add ``source_file``, the landing
object each row came from.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

LINES = "transaction_line_item"
PRODUCTS = "product_data"
LOOKUP = "supplier_sku_lookup"

# Tables a landing file may be routed to, in the order the flow loads them.
TABLE_NAMES = (LINES, PRODUCTS, LOOKUP)

TRANSACTION_LINE_ITEM = T.StructType(
    [
        T.StructField("transaction_line_item_id", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_product_id", T.StringType()),
        T.StructField("order_quantity", MONEY),
        T.StructField("unit_cost", MONEY),
        T.StructField("unit_price", MONEY),
        T.StructField("list_price", MONEY),
        T.StructField("line_total", MONEY),
    ]
)

PRODUCT_DATA = T.StructType(
    [
        T.StructField("customer_product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("category_name", T.StringType()),
    ]
)

SUPPLIER_SKU_LOOKUP = T.StructType(
    [
        T.StructField("supplier_id", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("sku_supplier_cost", MONEY),
    ]
)

FILE_SCHEMAS: dict[str, T.StructType] = {
    LINES: TRANSACTION_LINE_ITEM,
    PRODUCTS: PRODUCT_DATA,
    LOOKUP: SUPPLIER_SKU_LOOKUP,
}

# Listing of a landing zone: one row per object.
LANDING_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
    ]
)

# Result of a revenue model: product totals and supplier totals.
PRODUCT_TOTALS = T.StructType(
    [
        T.StructField("customer_product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("total_units_sold", T.DecimalType(28, 4)),
        T.StructField("total_revenue", T.DecimalType(28, 4)),
    ]
)

SUPPLIER_TOTALS = T.StructType(
    [
        T.StructField("supplier_name", T.StringType()),
        T.StructField("total_supplier_revenue", T.DecimalType(38, 4)),
    ]
)
