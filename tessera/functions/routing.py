"""Routing landing files to tables by file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing file names carry the business date and the target table:
# ``[prefix]demo-data-YYYY-MM-DD-<table>.csv``. The pattern is searched anywhere in
# the path, is case-sensitive, and its capture is the shortest one before ``.csv``,
# so ``x.csv.bak`` routes to ``x`` and ``x.v2.csv`` to ``x.v2``.
ROUTE_PATTERN = r"demo-data-\d{4}-\d{2}-\d{2}-(.*?)\.csv"

# The same for deliveries that may come in either format; the second capture is the format.
DELIVERY_PATTERN = r"demo-data-\d{4}-\d{2}-\d{2}-(.*?)\.(csv|parquet)"


def route(path: Column | str, pattern: str = ROUTE_PATTERN) -> Column:
    """Table name captured from a landing path, or null when nothing (or nothing but
    an empty capture) matches. Runs in the JVM, inside whole-stage codegen."""
    col = F.col(path) if isinstance(path, str) else path
    return F.nullif(F.regexp_extract(col, pattern, 1), F.lit(""))
