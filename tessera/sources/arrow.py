"""Arrow hand-off: moving tables out to Arrow (or pandas) and back.

Large tables stay distributed: :func:`arrow_round_trip` converts each task's
rows to an in-memory Arrow table and builds rows back from it with
``mapInArrow``, so types, decimal scale, nulls and bytes survive exactly.
:func:`to_arrow` and :func:`to_pandas` bring a result to the driver and are
meant for small, already aggregated results such as a top-10 preview.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def _through_arrow_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.to_batches()


def arrow_round_trip(df: DataFrame) -> DataFrame:
    """``df`` sent through in-memory Arrow tables on the executors and back, unchanged."""
    return df.mapInArrow(_through_arrow_table, df.schema)


def to_arrow(df: DataFrame) -> pa.Table:
    """Collect a small result as an Arrow table."""
    return df.toArrow()


def to_pandas(df: DataFrame):
    """Collect a small result as a pandas frame."""
    return df.toPandas()


def from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    """A DataFrame built from a driver-side Arrow table (small inputs only)."""
    return spark.createDataFrame(table)
