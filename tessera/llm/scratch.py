"""Tables kept between the steps of a job, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import shared_work_dir


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """``table`` written as Parquet and read back, so that no later step computes it again."""
    path = shared_work_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
