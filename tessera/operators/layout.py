"""Row order for stored tables that are searched by more than one key.

Sorting by one key scatters all others. Here each key's values are cut into ranges of about equally
many rows, and rows are sorted by the bits of their range numbers in turn. Each file then covers a
narrow range of every key, and the smallest and largest values that Parquet keeps per file and
row group tell a search which of them to skip.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each key's values are cut into ``2 ** RANGE_BITS`` ranges.
RANGE_BITS = 8
#: About so many rows show where to cut. They only set the order, never what is stored.
SAMPLE_ROWS = 50_000


def spread(number: int, step: int) -> int:
    """``number`` with its bits ``step`` places apart, so that those of other numbers fit between."""
    return sum((number >> bit & 1) << bit * step for bit in range(number.bit_length()))


def range_bits(value: Column, cuts: Sequence, step: int) -> Column:
    """How many of the ascending ``cuts`` are at most ``value``, found by halving, with its bits ``step``
    places apart. Null counts as the highest value."""
    distinct = sorted(set(cuts))

    def among(low: int, high: int) -> Column:
        if low == high:
            return F.lit(spread(bisect_right(cuts, distinct[low - 1]) if low else 0, step)).cast("long")
        middle = (low + high) // 2
        return F.when(value < F.lit(distinct[middle]), among(low, middle)).otherwise(among(middle + 1, high))

    return among(0, len(distinct))


def order_by_all(rows: DataFrame, keys: Sequence[str], n_files: int) -> DataFrame:
    """``rows`` in ``n_files`` partitions, each with a narrow range of every one of ``keys``.

    A key value with very many rows is spread over several partitions by the other keys.
    """
    n = rows.count()
    sample = rows.select(*keys).sample(min(1.0, SAMPLE_ROWS / max(n, 1)), seed=1).collect()
    place = F.lit(0).cast("long")
    for k, key in enumerate(keys):
        values = sorted(row[key] for row in sample if row[key] is not None)
        cuts = [values[len(values) * k >> RANGE_BITS] for k in range(1, 1 << RANGE_BITS)] if values else []
        place = place.bitwiseOR(F.shiftleft(range_bits(F.col(key), cuts, len(keys)), len(keys) - 1 - k))
    order = ["place", *(f"row.{key}" for key in keys)]
    placed = rows.select(place.alias("place"), F.struct("*").alias("row"))
    return placed.repartitionByRange(n_files, *order).sortWithinPartitions(*order).select("row.*")
