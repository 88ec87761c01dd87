"""What the restated revenue report returns, in SQL."""

RESTATED_MONTHLY_REVENUE_SQL = r"""
WITH dated AS (
    SELECT l.*, f.modified_at,
           date_trunc('month', try_cast(nullif(regexp_extract(source_file, 'demo-data-(\d{4}-\d{2}-\d{2})-', 1), '') AS DATE))::DATE AS month
    FROM transaction_line_item l LEFT JOIN landing_files f ON f.path = l.source_file
), pairs AS (
    SELECT s.supplier_name, month, line_total,
           coalesce(greatest(d.modified_at, pf.modified_at, sf.modified_at) < month + INTERVAL 1 MONTH, true) AS in_time
    FROM dated d
    JOIN product_data p USING (customer_product_id) LEFT JOIN landing_files pf ON pf.path = p.source_file
    JOIN supplier_sku_lookup s ON s.sku = p.sku LEFT JOIN landing_files sf ON sf.path = s.source_file
    WHERE month IS NOT NULL
)
SELECT supplier_name, month,
       (CASE WHEN bool_or(in_time) THEN coalesce(sum(line_total) FILTER (in_time), 0) END)::DECIMAL(38, 4) AS reported,
       coalesce(sum(line_total), 0)::DECIMAL(38, 4) AS restated
FROM pairs GROUP BY supplier_name, month
"""
