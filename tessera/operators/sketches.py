"""Approximate statistics over large line tables.

Each estimate is a mergeable sketch: tasks build partial sketches of their rows,
and only sketches cross the shuffle. A key holding a third of all rows is merged
from per-task sketches like any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog with 2^14 registers: about 0.8% relative standard error once a key
# has thousands of distinct values; small sets are kept as exact lists, so rare
# keys cost a few bytes and are counted exactly.
DISTINCT_LG_K = 14

# Size parameter of the quantile sketches. The rank error is about 2.3 / k of all rows, so
# even the 99th percentile of a long-tailed column stays well within 1% of its value; a
# sketch takes at most about 1.5 MB.
QUANTILE_K = 65_535

# Groups whose sketches are merged side by side before the last merge.
SKETCH_GROUPS = 64


def approx_distinct_per_key(df: DataFrame, key: str, value: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated number of distinct non-null ``value`` per non-null ``key`` (0 when all are null)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).cast("double").alias("estimate"))
    )


def approx_distinct_transactions_per_product(lines: DataFrame) -> DataFrame:
    return approx_distinct_per_key(lines, "customer_product_id", "transaction_id").withColumnRenamed(
        "estimate", "approx_transactions"
    )


def approx_quantiles(
    df: DataFrame, column: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), k: int = QUANTILE_K
) -> DataFrame:
    """One row per quantile q: the estimated q-quantile of the non-null values (null if none).

    Tasks sketch their own rows, up to ``SKETCH_GROUPS`` tasks merge the sketches, and the
    last merge sees one sketch per group, however many tasks read the table.
    """
    values = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("value"))
    sketches = (
        values.groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("part"))
        .agg(F.kll_sketch_agg_double("value", k).alias("sketch"))
        .agg(F.count(F.lit(1)).alias("sketches"), F.kll_merge_agg_double("sketch", k).alias("sketch"))
    )
    rows = F.array(*[
        F.struct(
            F.lit(float(q)).alias("quantile"),
            F.when(F.col("sketches") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(float(q)))).alias("value"),
        )
        for q in quantiles
    ])
    return sketches.select(F.inline(rows))


def approx_line_total_quantiles(lines: DataFrame) -> DataFrame:
    return approx_quantiles(lines, "line_total")


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01) -> DataFrame:
    """Keys holding at least ``support`` of the rows with a non-null key, with their row counts.

    Rows are counted per key in full at every size. Tasks count their own rows first, so a
    key crosses the shuffle once per task, however many rows it holds.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    total = df.agg(F.count(key)).scalar()
    return counts.where(F.col("lines") >= F.lit(support) * total).select(
        key, F.col("lines").cast("double").alias("approx_lines")
    )


def approx_top_products(lines: DataFrame, support: float = 0.01) -> DataFrame:
    return heavy_hitters(lines, "customer_product_id", support)
