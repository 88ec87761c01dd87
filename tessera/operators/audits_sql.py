"""The load audits and reports of :mod:`tessera.operators.audits` and
:mod:`tessera.operators.quality` stated in plain SQL over the stored tables
(runs unchanged on DuckDB); the DataFrame versions are tested against them."""

# Product keys are never null.
KEY_NOT_NULL_SQL = """
SELECT 'product_data' AS table_name, 'not_null' AS check_name, 'customer_product_id' AS column_name,
       COUNT(*) FILTER (WHERE customer_product_id IS NULL) AS violations,
       COUNT(*) FILTER (WHERE customer_product_id IS NULL) = 0 AS passed
FROM product_data
"""

# Line revenue is never null.
MEASURE_NOT_NULL_SQL = """
SELECT 'transaction_line_item' AS table_name, 'not_null' AS check_name, 'line_total' AS column_name,
       COUNT(*) FILTER (WHERE line_total IS NULL) AS violations,
       COUNT(*) FILTER (WHERE line_total IS NULL) = 0 AS passed
FROM transaction_line_item
"""

# Line ids are unique: non-null ids found in more than one row.
LINE_ID_UNIQUE_SQL = """
SELECT 'transaction_line_item' AS table_name, 'unique' AS check_name,
       'transaction_line_item_id' AS column_name, COUNT(*) AS violations, COUNT(*) = 0 AS passed
FROM (SELECT transaction_line_item_id FROM transaction_line_item
      WHERE transaction_line_item_id IS NOT NULL
      GROUP BY transaction_line_item_id HAVING COUNT(*) > 1) AS repeated
"""

# All three load audits.
AUDIT_REPORT_SQL = f"""
{KEY_NOT_NULL_SQL} UNION ALL {MEASURE_NOT_NULL_SQL} UNION ALL {LINE_ID_UNIQUE_SQL}
"""

# The null product keys, one row per offending row.
NULL_KEYS_SQL = """
SELECT customer_product_id FROM product_data WHERE customer_product_id IS NULL
"""

# The manual null check, which is always 0.
COUNT_NON_NULL_AMONG_NULL_SQL = """
SELECT COUNT(customer_product_id) AS non_null_keys FROM product_data WHERE customer_product_id IS NULL
"""

# Order lines that fail an audit, with the first reason that applies.
QUARANTINED_LINES_SQL = """
WITH repeated AS (
  SELECT transaction_line_item_id FROM transaction_line_item
  WHERE transaction_line_item_id IS NOT NULL
  GROUP BY transaction_line_item_id HAVING COUNT(*) > 1
), flagged AS (
  SELECT t.transaction_line_item_id, t.transaction_id, t.customer_product_id, t.order_quantity,
         t.unit_cost, t.unit_price, t.list_price, t.line_total,
         CASE WHEN t.customer_product_id IS NULL THEN 'null_key'
              WHEN t.line_total IS NULL THEN 'null_total'
              WHEN r.transaction_line_item_id IS NOT NULL THEN 'duplicate_id' END AS reason
  FROM transaction_line_item t
  LEFT JOIN repeated r ON t.transaction_line_item_id = r.transaction_line_item_id
)
SELECT * FROM flagged WHERE reason IS NOT NULL
"""

# Line contents (all columns but source_file) occurring more than once.
EXACT_DUPLICATE_LINES_SQL = """
SELECT transaction_line_item_id, transaction_id, customer_product_id, order_quantity, unit_cost,
       unit_price, list_price, line_total, COUNT(*) AS copies
FROM transaction_line_item
GROUP BY ALL HAVING COUNT(*) > 1
"""

# Line ids carried by more than one distinct content.
CONFLICTING_LINE_IDS_SQL = """
SELECT transaction_line_item_id, COUNT(*) AS variants, SUM(copies) AS rows
FROM (SELECT transaction_line_item_id, transaction_id, customer_product_id, order_quantity, unit_cost,
             unit_price, list_price, line_total, COUNT(*) AS copies
      FROM transaction_line_item WHERE transaction_line_item_id IS NOT NULL GROUP BY ALL) AS contents
GROUP BY transaction_line_item_id HAVING COUNT(*) > 1
"""

# Product keys held by several product rows.
DUPLICATE_PRODUCT_KEYS_SQL = """
SELECT customer_product_id, SUM(copies) AS row_count, COUNT(*) AS variants
FROM (SELECT customer_product_id, product_name, sku, category_name, COUNT(*) AS copies
      FROM product_data WHERE customer_product_id IS NOT NULL GROUP BY ALL) AS attrs
GROUP BY customer_product_id HAVING SUM(copies) > 1
"""

# Skus with more than one supplier id.
MULTI_SUPPLIER_SKUS_SQL = """
SELECT sku, COUNT(DISTINCT supplier_id) AS suppliers, COUNT(*) AS rows
FROM supplier_sku_lookup WHERE sku IS NOT NULL
GROUP BY sku HAVING COUNT(DISTINCT supplier_id) > 1
"""

# Supplier names used by more than one supplier id.
SUPPLIER_NAME_COLLISIONS_SQL = """
SELECT supplier_name, COUNT(DISTINCT supplier_id) AS supplier_ids
FROM supplier_sku_lookup WHERE supplier_name IS NOT NULL
GROUP BY supplier_name HAVING COUNT(DISTINCT supplier_id) > 1
"""
