"""What the history reports return, in SQL."""

REVENUE_BY_VERSION_SQL = r"""
WITH dated AS (
    SELECT customer_product_id, product_name, sku, category_name, source_file, modified_at,
           try_cast(nullif(regexp_extract(source_file, 'demo-data-(\d{4}-\d{2}-\d{2})-', 1), '') AS DATE) AS valid_from
    FROM product_data p LEFT JOIN landing_files f ON f.path = p.source_file
), ranked AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY customer_product_id, valid_from ORDER BY modified_at DESC NULLS LAST, source_file DESC
    ) AS age
    FROM dated WHERE customer_product_id IS NOT NULL AND valid_from IS NOT NULL
), periods AS (
    SELECT customer_product_id, valid_from,
           lead(valid_from) OVER (PARTITION BY customer_product_id ORDER BY valid_from) AS valid_to
    FROM (SELECT DISTINCT customer_product_id, valid_from FROM ranked)
), versions AS (
    SELECT DISTINCT customer_product_id, valid_from, product_name, sku, category_name FROM ranked WHERE age = 1
), sales AS (
    SELECT customer_product_id, line_total,
           try_cast(nullif(regexp_extract(source_file, 'demo-data-(\d{4}-\d{2}-\d{2})-', 1), '') AS DATE) AS day
    FROM transaction_line_item
), revenue AS (
    SELECT p.customer_product_id, p.valid_from, sum(line_total)::DECIMAL(38, 4) AS revenue
    FROM periods p JOIN sales s ON s.customer_product_id = p.customer_product_id
        AND day >= valid_from AND (valid_to IS NULL OR day < valid_to)
    GROUP BY ALL
)
SELECT customer_product_id, valid_from, product_name, sku, category_name, valid_to, revenue
FROM versions JOIN periods USING (customer_product_id, valid_from)
LEFT JOIN revenue USING (customer_product_id, valid_from)
"""
