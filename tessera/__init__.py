"""tessera: a Spark-native sales lakehouse.

Landing CSV and Parquet files are routed to tables by name, loaded into isolated
stages, audited, published, and turned into revenue tables by two models:
product totals (order lines joined to product attributes) and supplier totals
(product totals joined to the supplier lookup).

Subpackages:

* ``sources``    - table schemas, landing-zone routing and file scans.
* ``functions``  - column expressions shared by the jobs.
* ``operators``  - the revenue models, audits, data-quality reports and sketches.
* ``plans``      - stages, ingest, write-audit-publish and the whole flow.
* ``streaming``  - Structured Streaming versions of the ingest, audit and models.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
