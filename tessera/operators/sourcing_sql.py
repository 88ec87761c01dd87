"""What the sourcing reports return, in SQL."""

APPORTIONED_REVENUE_SQL = """
WITH revenue AS (
    SELECT customer_product_id, (sum(line_total) * 10000)::HUGEINT AS units
    FROM transaction_line_item GROUP BY customer_product_id HAVING count(line_total) > 0
), suppliers AS (
    SELECT DISTINCT p.customer_product_id, s.supplier_name
    FROM product_data p JOIN supplier_sku_lookup s ON s.sku = p.sku
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY customer_product_id) AS n,
           row_number() OVER (PARTITION BY customer_product_id ORDER BY supplier_name NULLS FIRST) AS place
    FROM suppliers
), shares AS (
    SELECT supplier_name, ((units % n) + n) % n AS rest, (units - rest) // n + (place <= rest)::INTEGER AS share
    FROM placed JOIN revenue USING (customer_product_id)
)
SELECT supplier_name, count(*) AS products, (sum(share)::DECIMAL(33, 0) * 0.0001)::DECIMAL(38, 4) AS revenue
FROM shares GROUP BY supplier_name
"""

SOURCING_SAVINGS_SQL = """
WITH skus AS (
    SELECT DISTINCT customer_product_id, sku FROM product_data WHERE customer_product_id IS NOT NULL AND sku IS NOT NULL
), offers AS (
    SELECT sku, supplier_id, sku_supplier_cost AS best_cost,
           row_number() OVER (PARTITION BY sku ORDER BY sku_supplier_cost, supplier_id) AS place
    FROM supplier_sku_lookup WHERE sku IS NOT NULL AND sku_supplier_cost IS NOT NULL
), bought AS (
    SELECT sku, sum(order_quantity) AS units, sum(order_quantity * unit_cost) AS paid
    FROM transaction_line_item JOIN skus USING (customer_product_id)
    WHERE order_quantity IS NOT NULL AND unit_cost IS NOT NULL GROUP BY sku
)
SELECT sku, supplier_id, best_cost, units::DECIMAL(38, 4) AS units, paid::DECIMAL(38, 8) AS paid,
       (paid - units::DECIMAL(19, 4) * best_cost)::DECIMAL(38, 8) AS saving
FROM bought JOIN offers USING (sku) WHERE place = 1
"""
