"""What the search for shifted sales levels returns, in SQL that tries every split."""

SALES_LEVEL_SHIFTS_SQL = r"""
WITH sales AS (
    SELECT customer_product_id, line_total,
           try_cast(nullif(regexp_extract(source_file, 'demo-data-(\d{4}-\d{2}-\d{2})-', 1), '') AS DATE) AS day
    FROM transaction_line_item
), dated AS (
    SELECT * FROM sales WHERE customer_product_id IS NOT NULL AND day IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated
), filled AS (
    SELECT k.customer_product_id, c.day, coalesce(sum(line_total), 0)::DOUBLE AS revenue
    FROM (SELECT DISTINCT customer_product_id FROM dated) k CROSS JOIN calendar c
    LEFT JOIN dated d ON d.customer_product_id = k.customer_product_id AND d.day = c.day
    GROUP BY ALL
), parts AS (
    SELECT a.customer_product_id, s.day AS shift_date, avg(revenue) FILTER (a.day < s.day) AS level_before,
           avg(revenue) FILTER (a.day >= s.day) AS level_after, count(*) FILTER (a.day < s.day) AS n_before,
           count(*) FILTER (a.day >= s.day) AS n_after, var_pop(revenue) * count(*) AS total,
           var_pop(revenue) FILTER (a.day < s.day) * n_before + var_pop(revenue) FILTER (a.day >= s.day) * n_after AS rest
    FROM filled a CROSS JOIN calendar s GROUP BY ALL
), possible AS (
    SELECT *, min(rest) OVER (PARTITION BY customer_product_id) AS least FROM parts
    WHERE n_before >= 7 AND n_after >= 7 AND total > 0
)
SELECT customer_product_id, min(shift_date) AS shift_date, arg_min(level_before, shift_date) AS level_before,
       arg_min(level_after, shift_date) AS level_after, arg_min(1 - rest / total, shift_date) AS explained
FROM possible WHERE rest - least < 1e-9 * total GROUP BY customer_product_id
"""
