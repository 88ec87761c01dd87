"""Load audits and the quarantine split.

An audit returns one row ``(table_name, check_name, column_name, violations,
passed)``. Only counts leave the executors: offending rows are never collected.

* not_null: rows whose column is null, repeated rows each counting.
* unique: distinct non-null values found in more than one row, whether the rows
  are identical or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.skew import flag_hot_split

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("check_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("violations", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)


def _audit_row(table: str, check: str, column: str, violations: Column) -> list[Column]:
    v = F.coalesce(violations, F.lit(0)).cast("bigint")
    return [
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"),
        v.alias("violations"),
        (v == 0).alias("passed"),
    ]


def not_null(df: DataFrame, table: str, column: str) -> DataFrame:
    """Audit that ``column`` has no null value."""
    return df.agg(*_audit_row(table, "not_null", column, F.count_if(F.col(column).isNull())))


def unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Audit that non-null values of ``column`` occur at most once.

    Counted with a two-phase aggregate (partial counts per task, then per value),
    so a value repeated in a third of all rows still costs one row per task.
    """
    repeated = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return repeated.agg(*_audit_row(table, "unique", column, F.count(F.lit(1))))


def line_audits(lines: DataFrame, table: str = "transaction_line_item") -> DataFrame:
    """Both order-line audits (null ``line_total`` and unique ``transaction_line_item_id``)
    from one pass over the lines: a single aggregation by id that also counts the
    null totals of each id."""
    per_id = lines.groupBy("transaction_line_item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("line_total").isNull()).alias("null_totals"),
    )
    totals = per_id.agg(
        F.sum("null_totals").alias("null_totals"),
        F.count_if(F.col("transaction_line_item_id").isNotNull() & (F.col("n") > 1)).alias("repeated_ids"),
    )
    null_check = _audit_row(table, "not_null", "line_total", F.col("null_totals"))
    unique_check = _audit_row(table, "unique", "transaction_line_item_id", F.col("repeated_ids"))
    return totals.select(F.inline(F.array(F.struct(*null_check), F.struct(*unique_check))))


def audit_report(products: DataFrame, lines: DataFrame) -> DataFrame:
    """All three load audits: product key not null, line revenue not null, line id unique."""
    return not_null(products, "product_data", "customer_product_id").unionByName(line_audits(lines))


def null_keys(products: DataFrame, column: str = "customer_product_id") -> DataFrame:
    """The rows an interactive null check looks at: the key column of rows whose key is null.
    Empty or blank keys are values, not nulls."""
    return products.where(F.col(column).isNull()).select(column)


def count_non_null_among_null(products: DataFrame, column: str = "customer_product_id") -> DataFrame:
    """``COUNT(col) ... WHERE col IS NULL``: the manual null check. It is always 0,
    so it can never reject a load; it exists to report what the manual audit reports."""
    return products.where(F.col(column).isNull()).agg(F.count(column).cast("bigint").alias("non_null_keys"))


QUARANTINE_REASONS = ("null_key", "null_total", "duplicate_id")


def quarantine_split(lines: DataFrame, need_key: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split order lines into (clean, quarantined).

    Each line gets the first reason that applies: ``null_key`` (no product key),
    ``null_total`` (no revenue), ``duplicate_id`` (its id occurs in more than one
    row). Without ``need_key`` a missing product key is no reason. Quarantined rows keep their columns plus ``reason``; clean plus
    quarantined is the input.

    Repeated ids are found with a partial aggregate and joined back. Ids holding
    a large share of the lines are matched through a broadcast of their (few)
    rows, so a hot id never lands in one shuffle partition; the rest is an
    ordinary join.
    """
    repeated_ids = (
        lines.where(F.col("transaction_line_item_id").isNotNull())
        .groupBy("transaction_line_item_id")
        .agg(F.count(F.lit(1)).alias("id_rows"))
        .where(F.col("id_rows") > 1)
        .select("transaction_line_item_id", F.lit(True).alias("repeated_id"))
    )
    flagged = flag_hot_split(lines, repeated_ids, "transaction_line_item_id").withColumn(
        "reason",
        F.when(F.lit(need_key) & F.col("customer_product_id").isNull(), F.lit("null_key"))
        .when(F.col("line_total").isNull(), F.lit("null_total"))
        .when(F.col("repeated_id"), F.lit("duplicate_id")),
    )
    columns = [c for c in lines.columns]
    clean = flagged.where(F.col("reason").isNull()).select(*columns)
    quarantined = flagged.where(F.col("reason").isNotNull()).select(*columns, "reason")
    return clean, quarantined
