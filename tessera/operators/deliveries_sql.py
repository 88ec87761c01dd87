"""Delivery reports of :mod:`tessera.operators.deliveries` stated in plain SQL
(runs unchanged on DuckDB); the DataFrame versions are tested against them."""

# Line files holding exactly the distinct rows of an earlier line file.
REUPLOADED_LINE_FILES_SQL = """
WITH content AS (
  SELECT source_file AS path, COUNT(DISTINCT (transaction_line_item_id, transaction_id, customer_product_id,
         order_quantity, unit_cost, unit_price, list_price, line_total)) AS rows,
         string_agg(DISTINCT concat_ws('|', transaction_line_item_id, transaction_id, customer_product_id,
                              order_quantity, unit_cost, unit_price, list_price, line_total,
                              (transaction_line_item_id IS NULL)::INT, (transaction_id IS NULL)::INT,
                              (customer_product_id IS NULL)::INT, (order_quantity IS NULL)::INT,
                              (unit_cost IS NULL)::INT, (unit_price IS NULL)::INT,
                              (list_price IS NULL)::INT, (line_total IS NULL)::INT), chr(10)
                    ORDER BY concat_ws('|', transaction_line_item_id, transaction_id, customer_product_id,
                              order_quantity, unit_cost, unit_price, list_price, line_total,
                              (transaction_line_item_id IS NULL)::INT, (transaction_id IS NULL)::INT,
                              (customer_product_id IS NULL)::INT, (order_quantity IS NULL)::INT,
                              (unit_cost IS NULL)::INT, (unit_price IS NULL)::INT,
                              (list_price IS NULL)::INT, (line_total IS NULL)::INT)) AS body
  FROM transaction_line_item GROUP BY source_file
), files AS (
  SELECT c.*, l.modified_at FROM content c JOIN landing_files l ON c.path = l.path
), ranked AS (
  SELECT *, FIRST_VALUE(path) OVER (PARTITION BY body ORDER BY modified_at, path) AS original_path
  FROM files
)
SELECT 'transaction_line_item' AS table_name, path, original_path, rows
FROM ranked WHERE path <> original_path
"""

# Line files that arrived three or more days after their business date.
LATE_LINE_FILES_SQL = r"""
WITH routed AS (
  SELECT path, CAST(regexp_extract(path, 'demo-data-(\d{4}-\d{2}-\d{2})-', 1) AS DATE) AS business_date,
         modified_at AS arrived_at
  FROM landing_files
  WHERE NULLIF(regexp_extract(path, 'demo-data-\d{4}-\d{2}-\d{2}-(.*?)\.csv', 1), '') = 'transaction_line_item'
), per_file AS (
  SELECT source_file AS path, COUNT(*) AS rows, CAST(SUM(line_total) AS DECIMAL(28,4)) AS revenue
  FROM transaction_line_item GROUP BY source_file
)
SELECT r.path, r.business_date, r.arrived_at,
       date_diff('day', r.business_date, CAST(r.arrived_at AS DATE)) AS days_late,
       COALESCE(p.rows, 0) AS rows, p.revenue
FROM routed r LEFT JOIN per_file p ON r.path = p.path
WHERE date_diff('day', r.business_date, CAST(r.arrived_at AS DATE)) >= 3
"""

PRODUCT_CATALOGUE_SQL = """
WITH arrived AS (
    SELECT p.*, RANK() OVER (
        PARTITION BY customer_product_id ORDER BY modified_at DESC NULLS LAST, source_file DESC
    ) AS age
    FROM product_data p LEFT JOIN landing_files f ON f.path = p.source_file
    WHERE customer_product_id IS NOT NULL
)
SELECT DISTINCT customer_product_id, product_name, sku, category_name, source_file AS source_path
FROM arrived WHERE age = 1
"""
