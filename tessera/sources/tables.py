"""Reading the stored business tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Column pruning and filters in the calling plan reach the Parquet scan, so a
    job that reads two columns scans two columns.
    """
    return spark.read.parquet(table_path(tables_dir, name))
