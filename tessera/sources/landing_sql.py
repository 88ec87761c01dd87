"""Landing-zone routing and reports of :mod:`tessera.sources.landing` stated in
plain SQL over the listing table ``landing_files`` (runs unchanged on DuckDB);
the DataFrame versions are tested against them."""

_ROUTE = r"NULLIF(regexp_extract(path, 'demo-data-\d{4}-\d{2}-\d{2}-(.*?)\.csv', 1), '')"

# Target table of every listed object.
ROUTE_FILES_SQL = f"""
SELECT path, {_ROUTE} AS table_name FROM landing_files
"""

# Inventory per routed table name.
LANDING_FILE_REPORT_SQL = f"""
SELECT {_ROUTE} AS table_name, COUNT(*) AS files,
       COUNT(*) FILTER (WHERE size_bytes = 0) AS empty_files,
       SUM(size_bytes) AS total_bytes, MIN(modified_at) AS first_arrival, MAX(modified_at) AS last_arrival
FROM landing_files GROUP BY 1
"""

# Objects a replacing load skips, with the first reason that applies.
REJECTED_LANDING_FILES_SQL = f"""
WITH routed AS (
  SELECT path, size_bytes, modified_at, {_ROUTE} AS table_name FROM landing_files
), loadable AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY table_name ORDER BY modified_at DESC, path DESC) AS recency
  FROM routed
  WHERE table_name IN ('transaction_line_item', 'product_data', 'supplier_sku_lookup') AND size_bytes > 0
)
SELECT r.path, r.table_name,
       CASE WHEN r.table_name IS NULL THEN 'unrouted'
            WHEN r.table_name NOT IN ('transaction_line_item', 'product_data', 'supplier_sku_lookup')
                 THEN 'unknown_table'
            WHEN r.size_bytes = 0 THEN 'empty'
            ELSE 'superseded' END AS reason
FROM routed r LEFT JOIN loadable l ON r.path = l.path
WHERE l.recency IS NULL OR l.recency > 1
"""

# A Parquet landing object read unchanged (the product export).
PARQUET_SCAN_SQL = "SELECT * FROM product_data"

# The supplier lookup after a round trip through Arrow: unchanged.
ARROW_ROUND_TRIP_SQL = "SELECT * FROM supplier_sku_lookup"
