"""What the spelling suggestions return, in SQL that compares all pairs."""

SUGGESTED_KEYS_SQL = """
WITH known AS (SELECT DISTINCT customer_product_id AS product_key FROM product_data WHERE customer_product_id IS NOT NULL),
orphans AS (
    SELECT DISTINCT customer_product_id AS orphan_key FROM transaction_line_item
    WHERE customer_product_id IS NOT NULL AND customer_product_id NOT IN (SELECT product_key FROM known)
)
SELECT orphan_key, product_key, levenshtein(orphan_key, product_key)::INTEGER AS edits
FROM orphans, known
WHERE levenshtein(orphan_key, product_key) <= 2
"""
