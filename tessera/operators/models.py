"""The two revenue models and the reports built on their results.

Product totals: order lines joined to product rows of exactly equal
``customer_product_id`` (case, blanks and Unicode form count; null never
matches), grouped by the four product attributes, summing ``order_quantity`` and
``line_total``. A key held by k product rows counts each of its lines k times,
lines without a product are dropped, and revenue is the recorded ``line_total``,
never recomputed from prices.

Supplier totals: product totals joined to supplier lookup rows of exactly equal
``sku`` and summed per ``supplier_name``. A sku with several suppliers credits
its full revenue to each, ids sharing a name merge, and a name whose revenue is
all null gets 0.

Plan shape. Both joins are aggregated *before* they happen: lines are summed per
product key, and product totals per sku, with a map-side partial aggregate.
That turns the hottest key (a tenth of all lines, or more) into one row before
any shuffle, so neither join sees skew, and the join inputs shrink to one row per
key. Because the per-key sums are hash-partitioned on the key, the grouping by
(key, name, sku, category) after the join needs no further exchange. Join
algorithms are left to the planner: a side is broadcast only when its measured
size is under the broadcast threshold, and sort-merge otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import salted_inner_join

KEY = "customer_product_id"
PRODUCT_GROUP = ["customer_product_id", "product_name", "sku", "category_name"]
UNITS_TYPE = "decimal(28,4)"
SUPPLIER_REVENUE_TYPE = "decimal(38,4)"


def line_sums_by_product(lines: DataFrame) -> DataFrame:
    """Units and revenue summed per non-null product key, nulls skipped.

    A key whose values are all null keeps a row with null sums, so it still
    pairs with its products.
    """
    return (
        lines.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.sum("order_quantity").alias("key_units"),
            F.sum("line_total").alias("key_revenue"),
        )
    )


def product_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per (customer_product_id, product_name, sku, category_name).

    Unordered; see :func:`top_selling_products` for the ranked model.
    """
    attributes = products.select(*PRODUCT_GROUP).where(F.col(KEY).isNotNull())
    return (
        line_sums_by_product(lines)
        .join(attributes, KEY, "inner")
        .groupBy(*PRODUCT_GROUP)
        .agg(
            F.sum("key_units").cast(UNITS_TYPE).alias("total_units_sold"),
            F.sum("key_revenue").cast(UNITS_TYPE).alias("total_revenue"),
        )
    )


def product_order() -> list[Column]:
    """Revenue first, highest first, null revenue last, ties by the group columns."""
    return [F.col("total_revenue").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in PRODUCT_GROUP]


def top_selling_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Product totals ranked by revenue (the first model)."""
    return product_totals(lines, products).orderBy(*product_order())


def top_products(lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest revenue, in rank order.

    Planned as a per-partition top-n followed by one merge of n rows per
    partition, never a full sort.
    """
    return product_totals(lines, products).orderBy(*product_order()).limit(n)


def supplier_totals(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Revenue per supplier name from product totals and the supplier lookup.

    Unordered; see :func:`top_selling_suppliers` for the ranked model.

    Lookup rows are counted per (sku, name) with a map-side partial aggregate
    before the join, so repeated lookup rows and a sku listed by many rows reach
    the join as one row per pair; each pair credits the sku once per copy, as the
    row-by-row join would.
    """
    per_sku = (
        totals.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.sum("total_revenue").alias("sku_revenue"))
    )
    name_skus = (
        lookup.select("sku", "supplier_name")
        .where(F.col("sku").isNotNull())
        .groupBy("sku", "supplier_name")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    credited = F.col("sku_revenue") * F.col("copies").cast("decimal(10,0)")
    return (
        per_sku.join(name_skus, "sku", "inner")
        .groupBy("supplier_name")
        .agg(
            F.coalesce(F.sum(credited), F.lit(0))
            .cast(SUPPLIER_REVENUE_TYPE)
            .alias("total_supplier_revenue")
        )
    )


def supplier_totals_once(lines: DataFrame, products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Revenue per supplier name with each line credited once to each name it is linked to,
    however many product and lookup rows link them. Names that no line reaches are left out."""
    skus = products.select(KEY, "sku").distinct()
    names = lookup.select("sku", "supplier_name").distinct()
    links = skus.join(names, "sku").select(KEY, "supplier_name").distinct()
    return (
        lines.groupBy(KEY)
        .agg(F.sum("line_total").alias("key_revenue"))
        .join(links, KEY)
        .groupBy("supplier_name")
        .agg(F.coalesce(F.sum("key_revenue"), F.lit(0)).cast(SUPPLIER_REVENUE_TYPE).alias("total_supplier_revenue"))
    )


def supplier_order() -> list[Column]:
    return [F.col("total_supplier_revenue").desc_nulls_last(), F.col("supplier_name").asc_nulls_first()]


def top_selling_suppliers(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Supplier totals ranked by revenue, ties by name (the second model)."""
    return supplier_totals(totals, lookup).orderBy(*supplier_order())


def top_suppliers(totals: DataFrame, lookup: DataFrame, n: int = 10) -> DataFrame:
    """The n suppliers with the highest revenue, as a preview shows them."""
    return supplier_totals(totals, lookup).orderBy(*supplier_order()).limit(n)


def supplier_revenue_share(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each supplier name's credited revenue, its share of all credited revenue, and
    the part of it that comes from skus other supplier ids also supply.

    Columns: ``supplier_name``, ``total_supplier_revenue`` (as the supplier model),
    ``revenue_share`` (of the sum over all names; null when that sum is 0),
    ``shared_sku_revenue``, ``skus`` (distinct credited skus) and ``shared_skus``.
    A sku is shared when its lookup rows name more than one distinct supplier id;
    its full revenue is credited to each of them, which is why supplier revenue can
    exceed line revenue. Highest revenue first, ties by name.

    Lookup rows are counted per (name, sku) before the join, so the join sees one
    row per pair, and a repeated lookup row credits the sku once per copy, as in
    the model. The grand total is a scalar subquery over the per-name rows, so no
    window gathers all suppliers into one task.
    """
    per_sku = (
        totals.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.sum("total_revenue").alias("sku_revenue"))
    )
    rows = lookup.select("sku", "supplier_id", "supplier_name").where(F.col("sku").isNotNull())
    suppliers_per_sku = rows.groupBy("sku").agg(F.countDistinct("supplier_id").alias("sku_suppliers"))
    name_skus = rows.groupBy("supplier_name", "sku").agg(F.count(F.lit(1)).alias("copies"))
    credited = (
        name_skus.join(per_sku, "sku", "inner")
        .join(suppliers_per_sku, "sku", "inner")
        .select(
            "supplier_name",
            (F.col("sku_suppliers") > 1).alias("shared"),
            (F.col("sku_revenue") * F.col("copies").cast("decimal(10,0)")).alias("credited"),
        )
    )
    per_name = credited.groupBy("supplier_name").agg(
        F.coalesce(F.sum("credited"), F.lit(0)).cast(SUPPLIER_REVENUE_TYPE).alias("total_supplier_revenue"),
        F.coalesce(F.sum(F.when(F.col("shared"), F.col("credited"))), F.lit(0))
        .cast(SUPPLIER_REVENUE_TYPE)
        .alias("shared_sku_revenue"),
        F.count(F.lit(1)).alias("skus"),
        F.count_if(F.col("shared")).alias("shared_skus"),
    )
    grand_total = per_name.agg(F.sum("total_supplier_revenue").cast("double")).scalar()
    return per_name.select(
        "supplier_name",
        "total_supplier_revenue",
        F.try_divide(F.col("total_supplier_revenue").cast("double"), grand_total).alias("revenue_share"),
        "shared_sku_revenue",
        "skus",
        "shared_skus",
    ).orderBy(*supplier_order())


def lines_with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every (line, product row) pair of equal product key, one row per pair.

    Pairs cannot be pre-aggregated, so the hot product keys of the lines are
    salted across tasks (see :mod:`tessera.operators.skew`) and the rest is an
    ordinary join.
    """
    l = lines.select("transaction_line_item_id", KEY, "order_quantity", "line_total")
    p = products.select(KEY, "product_name", "sku", "category_name").where(F.col(KEY).isNotNull())
    return salted_inner_join(l, p, KEY).select(
        "transaction_line_item_id", KEY, "order_quantity", "line_total", "product_name", "sku", "category_name"
    )


def model_input_columns(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The six columns the product model reads from each (line, product) pair."""
    l = lines.select(KEY, "order_quantity", "line_total")
    p = products.select(KEY, "product_name", "sku", "category_name").where(F.col(KEY).isNotNull())
    return salted_inner_join(l, p, KEY).select(
        KEY, "product_name", "sku", "category_name", "order_quantity", "line_total"
    )


def products_with_suppliers(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every (product total, lookup row) pair of equal non-null sku."""
    suppliers = lookup.select("sku", "supplier_id", "supplier_name", "sku_supplier_cost").where(
        F.col("sku").isNotNull()
    )
    return totals.join(suppliers, "sku", "inner").select(
        *PRODUCT_GROUP, "total_units_sold", "total_revenue", "supplier_id", "supplier_name", "sku_supplier_cost"
    )


def total_revenue(suppliers: DataFrame) -> DataFrame:
    """Grand total of supplier revenue, one row ``rev``; null when there are no suppliers."""
    return suppliers.agg(F.sum("total_supplier_revenue").cast(SUPPLIER_REVENUE_TYPE).alias("rev"))


def revenue_by_category(totals: DataFrame) -> DataFrame:
    """Units and revenue per exact category name (null is one category), highest revenue first."""
    return (
        totals.groupBy("category_name")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("total_units_sold").cast(SUPPLIER_REVENUE_TYPE).alias("total_units_sold"),
            F.sum("total_revenue").cast(SUPPLIER_REVENUE_TYPE).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category_name").asc_nulls_first())
    )


def category_variants(totals: DataFrame) -> DataFrame:
    """Category names that differ only by surrounding blanks or letter case, which split
    one category's revenue across several rows of :func:`revenue_by_category`.

    One row per folded name (``category_key``) with more than one spelling: the
    number of spellings, the spellings in byte order joined by ``" | "``, and the
    products and revenue of all of them together. Product totals are summed per
    exact name first, so the folding sees one row per spelling.
    """
    per_name = (
        totals.where(F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(F.count(F.lit(1)).alias("products"), F.sum("total_revenue").alias("revenue"))
    )
    return (
        per_name.groupBy(F.lower(F.trim(F.col("category_name"))).alias("category_key"))
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.array_join(F.array_sort(F.collect_list("category_name")), " | ").alias("category_names"),
            F.sum("products").cast("bigint").alias("products"),
            F.sum("revenue").cast(SUPPLIER_REVENUE_TYPE).alias("total_revenue"),
        )
        .where(F.col("spellings") > 1)
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category_key"))
    )


def returns_by_product(lines: DataFrame) -> DataFrame:
    """Returns per product key: lines with negative recorded revenue.

    One row per key (null is one key) with at least one return: ``return_lines``,
    ``units_returned`` and ``refunded_revenue`` (both as positive amounts),
    ``gross_revenue`` (the sum of positive line totals) and ``refund_share``
    (refunded over gross; null when nothing was sold). Most refunded first, ties
    by key. One aggregation with a map-side partial step, so a key holding a third
    of all lines is one row per task before the shuffle.
    """
    is_return = F.col("line_total") < 0
    per_key = lines.groupBy(KEY).agg(
        F.count_if(is_return).alias("return_lines"),
        F.sum(F.when(is_return, -F.col("order_quantity"))).cast(UNITS_TYPE).alias("units_returned"),
        F.coalesce(F.sum(F.when(is_return, -F.col("line_total"))), F.lit(0)).cast(UNITS_TYPE).alias("refunded_revenue"),
        F.coalesce(F.sum(F.when(F.col("line_total") > 0, F.col("line_total"))), F.lit(0))
        .cast(UNITS_TYPE)
        .alias("gross_revenue"),
    )
    share = F.try_divide(F.col("refunded_revenue").cast("double"), F.col("gross_revenue").cast("double"))
    return (
        per_key.where(F.col("return_lines") > 0)
        .withColumn("refund_share", share)
        .orderBy(F.col("refunded_revenue").desc(), F.col(KEY).asc_nulls_first())
    )


def products_without_supplier(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Product totals whose sku is null or has no lookup row, so their revenue reaches no supplier."""
    skus = lookup.select("sku").where(F.col("sku").isNotNull())
    return totals.join(skus, "sku", "left_anti").select(*PRODUCT_GROUP, "total_units_sold", "total_revenue")


def orphan_line_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product key matches no product row (null keys included), per key.

    Lines are counted and summed per key first, so the anti-join compares one
    row per key instead of every line.
    """
    per_key = lines.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("line_total").cast(UNITS_TYPE).alias("total_revenue"),
    )
    known = products.select(KEY).where(F.col(KEY).isNotNull())
    return per_key.join(known, KEY, "left_anti")


def folded_key(column: str) -> Column:
    """A product key with surrounding blanks removed and letters lower-cased."""
    return F.lower(F.trim(F.col(column)))


def near_miss_keys(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Line keys that match no product exactly but match one after trimming blanks and
    folding case, with the product key they would match (``product_match``; one row
    per candidate), the lines they hold and the revenue the product model drops.

    Lines are counted per key before anything else, and the anti-join and the join
    on the folded key both compare one row per distinct key, so a key holding a
    third of all lines is a single row by the time it is joined.
    """
    per_key = lines.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("line_total").cast(UNITS_TYPE).alias("total_revenue"),
    )
    product_keys = products.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    orphans = per_key.join(product_keys, KEY, "left_anti").withColumn("_folded", folded_key(KEY))
    candidates = product_keys.select(F.col(KEY).alias("product_match"), folded_key(KEY).alias("_folded"))
    return (
        orphans.join(candidates, "_folded", "inner")
        .select(KEY, "product_match", "line_count", "total_revenue")
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col(KEY), F.col("product_match"))
    )


def revenue_reconciliation(lines: DataFrame, products: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row: recorded line revenue, revenue kept by product totals and revenue
    credited to suppliers. The gaps are orphan lines (dropped), repeated product
    rows (counted again) and skus with several or no suppliers.

    The three sums run as one aggregate over a tagged union, so the result comes
    from a single job without joining one-row tables.
    """
    totals = product_totals(lines, products)
    suppliers = supplier_totals(totals, lookup)
    tagged = (
        lines.select(F.lit("line").alias("measure"), F.col("line_total").cast("decimal(38,4)").alias("value"))
        .unionByName(totals.select(F.lit("product").alias("measure"), F.col("total_revenue").cast("decimal(38,4)").alias("value")))
        .unionByName(
            suppliers.select(
                F.lit("supplier").alias("measure"), F.col("total_supplier_revenue").cast("decimal(38,4)").alias("value")
            )
        )
    )

    def measure_sum(name: str, dtype: str) -> Column:
        return F.sum(F.when(F.col("measure") == name, F.col("value"))).cast(dtype)

    return tagged.agg(
        measure_sum("line", UNITS_TYPE).alias("line_revenue"),
        measure_sum("product", SUPPLIER_REVENUE_TYPE).alias("product_revenue"),
        measure_sum("supplier", SUPPLIER_REVENUE_TYPE).alias("supplier_revenue"),
    )
