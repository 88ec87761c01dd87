"""The revenue models and their reports stated in plain SQL.

The texts name the stored tables ``transaction_line_item``, ``product_data`` and
``supplier_sku_lookup`` directly, run unchanged on DuckDB, and are what the
DataFrame versions in :mod:`tessera.operators.models` are tested against.
"""

# Units and revenue per product attribute group over (line, product) pairs.
PRODUCT_TOTALS_SQL = """
SELECT t.customer_product_id, p.product_name, p.sku, p.category_name,
       CAST(SUM(t.order_quantity) AS DECIMAL(28,4)) AS total_units_sold,
       CAST(SUM(t.line_total) AS DECIMAL(28,4)) AS total_revenue
FROM transaction_line_item t
JOIN product_data p ON t.customer_product_id = p.customer_product_id
GROUP BY t.customer_product_id, p.product_name, p.sku, p.category_name
"""

# Product totals ranked by revenue, null revenue last, ties by the group columns.
TOP_SELLING_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_TOTALS_SQL}) AS pt
ORDER BY total_revenue DESC NULLS LAST, customer_product_id ASC NULLS FIRST,
         product_name ASC NULLS FIRST, sku ASC NULLS FIRST, category_name ASC NULLS FIRST
"""

# The ten products with the highest revenue.
TOP10_PRODUCTS_SQL = TOP_SELLING_PRODUCTS_SQL + "LIMIT 10\n"

# Revenue per supplier name over (product total, lookup row) pairs of equal sku.
SUPPLIER_TOTALS_SQL = f"""
SELECT s.supplier_name,
       CAST(COALESCE(SUM(pt.total_revenue), 0) AS DECIMAL(38,4)) AS total_supplier_revenue
FROM ({PRODUCT_TOTALS_SQL}) AS pt
JOIN supplier_sku_lookup s ON pt.sku = s.sku
GROUP BY s.supplier_name
"""

# Supplier totals ranked by revenue, ties by name.
TOP_SELLING_SUPPLIERS_SQL = f"""
SELECT * FROM ({SUPPLIER_TOTALS_SQL}) AS st
ORDER BY total_supplier_revenue DESC NULLS LAST, supplier_name ASC NULLS FIRST
"""

# The ten suppliers with the highest revenue.
TOP10_SUPPLIERS_SQL = TOP_SELLING_SUPPLIERS_SQL + "LIMIT 10\n"

# Grand total of supplier revenue.
TOTAL_REVENUE_SQL = f"""
SELECT CAST(SUM(total_supplier_revenue) AS DECIMAL(38,4)) AS rev FROM ({SUPPLIER_TOTALS_SQL}) AS st
"""

# Every (line, product row) pair with the line's measures and the product's attributes.
LINES_WITH_PRODUCTS_SQL = """
SELECT t.transaction_line_item_id, t.customer_product_id, t.order_quantity, t.line_total,
       p.product_name, p.sku, p.category_name
FROM transaction_line_item t
JOIN product_data p ON t.customer_product_id = p.customer_product_id
"""

# The six columns the product model reads from each pair.
MODEL_INPUT_COLUMNS_SQL = """
SELECT t.customer_product_id, p.product_name, p.sku, p.category_name, t.order_quantity, t.line_total
FROM transaction_line_item t
JOIN product_data p ON t.customer_product_id = p.customer_product_id
"""

# Product totals paired with every supplier of their sku.
PRODUCTS_WITH_SUPPLIERS_SQL = f"""
SELECT pt.customer_product_id, pt.product_name, pt.sku, pt.category_name,
       pt.total_units_sold, pt.total_revenue, s.supplier_id, s.supplier_name, s.sku_supplier_cost
FROM ({PRODUCT_TOTALS_SQL}) AS pt
JOIN supplier_sku_lookup s ON pt.sku = s.sku
"""

# Units and revenue per category from product totals, highest revenue first.
REVENUE_BY_CATEGORY_SQL = f"""
SELECT category_name, COUNT(*) AS products,
       CAST(SUM(total_units_sold) AS DECIMAL(38,4)) AS total_units_sold,
       CAST(SUM(total_revenue) AS DECIMAL(38,4)) AS total_revenue
FROM ({PRODUCT_TOTALS_SQL}) AS pt
GROUP BY category_name
ORDER BY total_revenue DESC NULLS LAST, category_name ASC NULLS FIRST
"""

# Category names that fold together after trimming blanks and lower-casing.
CATEGORY_VARIANTS_SQL = f"""
WITH per_name AS (
    SELECT category_name, COUNT(*) AS products, SUM(total_revenue) AS revenue
    FROM ({PRODUCT_TOTALS_SQL}) AS pt
    WHERE category_name IS NOT NULL
    GROUP BY category_name
)
SELECT lower(trim(category_name)) AS category_key, COUNT(*) AS spellings,
       string_agg(category_name, ' | ' ORDER BY category_name) AS category_names,
       SUM(products) AS products, CAST(SUM(revenue) AS DECIMAL(38,4)) AS total_revenue
FROM per_name
GROUP BY lower(trim(category_name))
HAVING COUNT(*) > 1
ORDER BY total_revenue DESC NULLS LAST, category_key
"""

# Returned lines (negative recorded revenue) per product key.
RETURNS_BY_PRODUCT_SQL = """
WITH per_key AS (
    SELECT customer_product_id,
           COUNT(*) FILTER (WHERE line_total < 0) AS return_lines,
           CAST(SUM(CASE WHEN line_total < 0 THEN -order_quantity END) AS DECIMAL(28,4)) AS units_returned,
           CAST(COALESCE(SUM(CASE WHEN line_total < 0 THEN -line_total END), 0) AS DECIMAL(28,4)) AS refunded_revenue,
           CAST(COALESCE(SUM(CASE WHEN line_total > 0 THEN line_total END), 0) AS DECIMAL(28,4)) AS gross_revenue
    FROM transaction_line_item
    GROUP BY customer_product_id
)
SELECT *, CAST(refunded_revenue AS DOUBLE) / NULLIF(CAST(gross_revenue AS DOUBLE), 0) AS refund_share
FROM per_key
WHERE return_lines > 0
ORDER BY refunded_revenue DESC, customer_product_id ASC NULLS FIRST
"""

# Product totals whose sku is null or absent from the lookup.
PRODUCTS_WITHOUT_SUPPLIER_SQL = f"""
SELECT * FROM ({PRODUCT_TOTALS_SQL}) AS pt
WHERE pt.sku IS NULL
   OR NOT EXISTS (SELECT 1 FROM supplier_sku_lookup s WHERE s.sku = pt.sku)
"""

# Lines whose key matches no product row, per key (null keys are one group).
ORPHAN_LINE_REVENUE_SQL = """
SELECT t.customer_product_id, COUNT(*) AS line_count,
       CAST(SUM(t.line_total) AS DECIMAL(28,4)) AS total_revenue
FROM transaction_line_item t
WHERE t.customer_product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM product_data p WHERE p.customer_product_id = t.customer_product_id)
GROUP BY t.customer_product_id
"""

# Orphan line keys that match a product key after trimming blanks and folding case.
NEAR_MISS_KEYS_SQL = """
WITH product_keys AS (
    SELECT DISTINCT customer_product_id FROM product_data WHERE customer_product_id IS NOT NULL
), orphans AS (
    SELECT t.customer_product_id, COUNT(*) AS line_count,
           CAST(SUM(t.line_total) AS DECIMAL(28,4)) AS total_revenue
    FROM transaction_line_item t
    WHERE t.customer_product_id IS NOT NULL
      AND t.customer_product_id NOT IN (SELECT customer_product_id FROM product_keys)
    GROUP BY t.customer_product_id
)
SELECT o.customer_product_id, p.customer_product_id AS product_match, o.line_count, o.total_revenue
FROM orphans o
JOIN product_keys p ON lower(trim(o.customer_product_id)) = lower(trim(p.customer_product_id))
ORDER BY o.total_revenue DESC NULLS LAST, o.customer_product_id, p.customer_product_id
"""

# Recorded line revenue against the revenue each model keeps.
REVENUE_RECONCILIATION_SQL = f"""
SELECT (SELECT CAST(SUM(line_total) AS DECIMAL(28,4)) FROM transaction_line_item) AS line_revenue,
       (SELECT CAST(SUM(total_revenue) AS DECIMAL(38,4)) FROM ({PRODUCT_TOTALS_SQL}) AS pt) AS product_revenue,
       (SELECT CAST(SUM(total_supplier_revenue) AS DECIMAL(38,4)) FROM ({SUPPLIER_TOTALS_SQL}) AS st)
           AS supplier_revenue
"""

# Each supplier name's credited revenue, its share of the total, and the part from
# skus that more than one supplier id supplies.
SUPPLIER_REVENUE_SHARE_SQL = f"""
WITH per_sku AS (
    SELECT sku, SUM(total_revenue) AS sku_revenue
    FROM ({PRODUCT_TOTALS_SQL}) AS pt
    WHERE sku IS NOT NULL
    GROUP BY sku
), sku_suppliers AS (
    SELECT sku, COUNT(DISTINCT supplier_id) AS suppliers
    FROM supplier_sku_lookup
    WHERE sku IS NOT NULL
    GROUP BY sku
), credited AS (
    SELECT s.supplier_name, s.sku, ps.sku_revenue, ss.suppliers
    FROM supplier_sku_lookup s
    JOIN per_sku ps ON s.sku = ps.sku
    JOIN sku_suppliers ss ON s.sku = ss.sku
), per_name AS (
    SELECT supplier_name,
           CAST(COALESCE(SUM(sku_revenue), 0) AS DECIMAL(38,4)) AS total_supplier_revenue,
           CAST(COALESCE(SUM(CASE WHEN suppliers > 1 THEN sku_revenue END), 0) AS DECIMAL(38,4))
               AS shared_sku_revenue,
           COUNT(DISTINCT sku) AS skus,
           COUNT(DISTINCT CASE WHEN suppliers > 1 THEN sku END) AS shared_skus
    FROM credited
    GROUP BY supplier_name
)
SELECT supplier_name, total_supplier_revenue,
       CAST(total_supplier_revenue AS DOUBLE)
           / NULLIF((SELECT CAST(SUM(total_supplier_revenue) AS DOUBLE) FROM per_name), 0) AS revenue_share,
       shared_sku_revenue, skus, shared_skus
FROM per_name
ORDER BY total_supplier_revenue DESC NULLS LAST, supplier_name ASC NULLS FIRST
"""

CLEAN_SUPPLIER_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT * EXCLUDE (source_file) FROM transaction_line_item),
clean AS (
    SELECT * FROM lines
    WHERE line_total IS NOT NULL
      AND transaction_line_item_id NOT IN (
          SELECT transaction_line_item_id FROM lines GROUP BY transaction_line_item_id HAVING COUNT(*) > 1)
), links AS (
    SELECT DISTINCT p.customer_product_id, s.supplier_name
    FROM product_data p JOIN supplier_sku_lookup s ON p.sku = s.sku
)
SELECT supplier_name, SUM(line_total) AS total_supplier_revenue
FROM clean JOIN links USING (customer_product_id)
GROUP BY supplier_name
"""
