"""Reports on how products and suppliers sell: by day, by margin and together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.deliveries import DATE_PATTERN
from tessera.operators.models import KEY

REVENUE_TYPE = "decimal(38,4)"


def daily_supplier_revenue(lines: DataFrame, products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Credited revenue per supplier name and business date, and over the seven days up to it.

    The business date is the one in the name of a line's file (null if there is none), so late
    deliveries count on their own day. Revenue is credited as in the supplier model: every matching
    pair of product and lookup rows counts.

    Lines are summed per key and day, and product and lookup rows counted per value, before
    anything is joined; a hot product reaches the joins as one row per day.
    """
    date = F.try_to_date(F.regexp_extract("source_file", DATE_PATTERN, 1), "yyyy-MM-dd")
    per_key = (
        lines.where(F.col(KEY).isNotNull())
        .groupBy(KEY, date.alias("business_date"))
        .agg(F.sum("line_total").alias("key_revenue"))
    )
    copies = F.count(F.lit(1)).cast("decimal(10,0)")
    skus = products.where(F.col("sku").isNotNull()).groupBy(KEY, "sku").agg(copies.alias("products"))
    names = lookup.where(F.col("sku").isNotNull()).groupBy("sku", "supplier_name").agg(copies.alias("listings"))
    per_sku = (
        per_key.join(skus, KEY)
        .groupBy("sku", "business_date")
        .agg(F.sum(F.col("key_revenue") * F.col("products")).alias("sku_revenue"))
    )
    daily = (
        per_sku.join(names, "sku")
        .groupBy("supplier_name", "business_date")
        .agg(F.coalesce(F.sum(F.col("sku_revenue") * F.col("listings")), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"))
    )
    week = Window.partitionBy("supplier_name").orderBy(F.unix_date("business_date")).rangeBetween(-6, 0)
    in_week = F.when(F.col("business_date").isNotNull(), F.sum("revenue").over(week))
    return daily.withColumn("revenue_7_days", in_week.cast(REVENUE_TYPE))


def product_margins(lines: DataFrame) -> DataFrame:
    """Revenue, cost, margin and discount per product key (null is one key), exact.

    Only lines with quantity, cost, list price and revenue count; the others are numbered in
    ``incomplete_lines``, so a missing cost never looks like profit. The sums are null for a
    key without a complete line.
    """
    needed = ["order_quantity", "unit_cost", "list_price", "line_total"]
    cost = F.col("order_quantity") * F.col("unit_cost")
    listed = F.col("order_quantity") * F.col("list_price")
    complete = F.lit(True)
    for column in needed:
        complete = complete & F.col(column).isNotNull()
    return lines.groupBy(KEY).agg(
        F.sum(F.when(complete, F.col("line_total"))).cast(REVENUE_TYPE).alias("revenue"),
        F.sum(F.when(complete, cost)).cast("decimal(38,8)").alias("cost"),
        F.sum(F.when(complete, F.col("line_total") - cost)).cast("decimal(38,8)").alias("margin"),
        F.sum(F.when(complete, listed - F.col("line_total"))).cast("decimal(38,8)").alias("discount"),
        F.count_if(~complete).alias("incomplete_lines"),
    )


def products_bought_together(lines: DataFrame, baskets_per_pair: int = 1000) -> DataFrame:
    """Pairs of products in at least one of every ``baskets_per_pair`` orders, with their lift.

    An order's basket is its set of product keys; returns don't count. Lift is how much more
    often the two meet than if they were bought independently.

    A product in fewer baskets than a pair needs can't be part of one, so only frequent
    products are paired. Their number depends on the average basket, not on the data's size,
    and so bounds the pairs that one order can give.
    """
    bought = F.coalesce(F.col("order_quantity") >= 0, F.lit(True))
    baskets = (
        lines.where(F.col("transaction_id").isNotNull() & F.col(KEY).isNotNull() & bought)
        .select("transaction_id", KEY)
        .distinct()
    )
    n = baskets.agg(F.count_distinct("transaction_id")).scalar()
    frequent = (
        baskets.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") * baskets_per_pair >= n)
    )
    sold = baskets.join(frequent, KEY)
    left = sold.select("transaction_id", F.col(KEY).alias("product_a"), F.col("orders").alias("orders_a"))
    right = sold.select("transaction_id", F.col(KEY).alias("product_b"), F.col("orders").alias("orders_b"))
    pairs = (
        left.join(right, "transaction_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b", "orders_a", "orders_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") * baskets_per_pair >= n)
    )
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "baskets", (F.col("baskets") * n.cast("double") / expected).alias("lift"))
