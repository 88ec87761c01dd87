"""Upkeep of stored tables that grew from many small loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tessera.operators.layout import order_by_all
from tessera.plans.staging import MAIN, Warehouse

#: Rows in a compacted file: some 200 MB of order lines.
ROWS_PER_FILE = 5_000_000
#: Order lines are looked up by product and by order.
LINE_KEYS = ("customer_product_id", "transaction_id")


def compact_table(
    warehouse: Warehouse, table: str, keys: Sequence[str] = LINE_KEYS, ref: str = MAIN, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Store ``table`` again in few files, never more than before, ordered so that a search by any of
    ``keys`` skips most of them.

    The rows stay the same, repeats included. Open stages go on reading the earlier files, which
    :meth:`Warehouse.reclaim` deletes once no stage needs them. A stage that changed the table and was
    opened before is refused when it is published.
    """
    n_files = warehouse.count_files(table, ref)

    def compacted(rows: DataFrame) -> DataFrame:
        return order_by_all(rows, keys, max(1, min(n_files, -(-rows.count() // rows_per_file))))

    warehouse.rewrite(ref, table, compacted)
