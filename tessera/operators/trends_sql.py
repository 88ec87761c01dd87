"""What the selling reports compute, as plain SQL over the stored tables."""

DAILY_SUPPLIER_REVENUE_SQL = r"""
WITH daily AS (
    SELECT s.supplier_name,
           TRY_CAST(NULLIF(regexp_extract(l.source_file, 'demo-data-(\d{4}-\d{2}-\d{2})-', 1), '') AS DATE) AS business_date,
           COALESCE(SUM(l.line_total), 0) AS revenue
    FROM transaction_line_item l
    JOIN product_data p ON l.customer_product_id = p.customer_product_id
    JOIN supplier_sku_lookup s ON p.sku = s.sku
    GROUP BY ALL
)
SELECT d.supplier_name, d.business_date, d.revenue, (
    SELECT SUM(w.revenue) FROM daily w
    WHERE w.supplier_name IS NOT DISTINCT FROM d.supplier_name
      AND w.business_date BETWEEN d.business_date - 6 AND d.business_date
) AS revenue_7_days
FROM daily d
"""

PRODUCT_MARGINS_SQL = """
WITH marked AS (
    SELECT *, order_quantity IS NOT NULL AND unit_cost IS NOT NULL
              AND list_price IS NOT NULL AND line_total IS NOT NULL AS complete
    FROM transaction_line_item
)
SELECT customer_product_id,
       SUM(line_total) FILTER (complete) AS revenue,
       SUM(order_quantity * unit_cost) FILTER (complete) AS cost,
       SUM(line_total - order_quantity * unit_cost) FILTER (complete) AS margin,
       SUM(order_quantity * list_price - line_total) FILTER (complete) AS discount,
       COUNT(*) FILTER (NOT complete) AS incomplete_lines
FROM marked
GROUP BY customer_product_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
    SELECT DISTINCT transaction_id, customer_product_id AS product
    FROM transaction_line_item
    WHERE transaction_id IS NOT NULL AND customer_product_id IS NOT NULL
      AND (order_quantity >= 0 OR order_quantity IS NULL)
), sold AS (
    SELECT product, COUNT(*) AS orders FROM baskets GROUP BY product
), n AS (
    SELECT COUNT(DISTINCT transaction_id) AS n FROM baskets
), pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS baskets
    FROM baskets a JOIN baskets b ON a.transaction_id = b.transaction_id AND a.product < b.product
    GROUP BY ALL
)
SELECT product_a, product_b, baskets, baskets * n / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs, n, sold a, sold b
WHERE a.product = product_a AND b.product = product_b AND baskets * 1000 >= n
"""
