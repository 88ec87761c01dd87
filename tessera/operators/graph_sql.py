"""Supplier components of :mod:`tessera.operators.graph` stated in plain SQL over
``supplier_sku_lookup`` (runs unchanged on DuckDB): every supplier reaches every
supplier of its group through shared skus, so the group is what it reaches."""

# Suppliers grouped by shared non-null skus, with the smallest id of each group.
SKU_SUPPLIER_COMPONENTS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT a.supplier_id AS src, b.supplier_id AS dst
  FROM supplier_sku_lookup a JOIN supplier_sku_lookup b ON a.sku = b.sku
  WHERE a.sku IS NOT NULL
), reach(src, dst) AS (
  SELECT DISTINCT supplier_id, supplier_id FROM supplier_sku_lookup WHERE supplier_id IS NOT NULL
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
)
SELECT src AS supplier_id, MIN(dst) AS component, COUNT(DISTINCT dst) AS component_size
FROM reach GROUP BY src
"""
