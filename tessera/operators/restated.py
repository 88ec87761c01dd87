"""Supplier revenue per month, as it was known at the month's end and as it is known now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.history import business_date
from tessera.operators.models import KEY

COUNT, MONEY = "decimal(10,0)", "decimal(38,4)"


def restated_monthly_revenue(lines: DataFrame, products: DataFrame, lookup: DataFrame, listing: DataFrame) -> DataFrame:
    """``supplier_name, month, reported, restated`` by the month of the lines' business date.

    Revenue is credited as in the supplier model: every matching pair of product and lookup rows
    counts. ``restated`` counts all rows; ``reported`` only pairs whose three rows had all arrived
    before the next month began, and is null without any. Files missing from ``listing`` have
    always been there. Lines without a business date are left out.

    All that matters of an arrival is its month, so rows are summed per key and month of arrival
    before anything is joined. Months are those of the session's time zone.
    """
    arrivals = listing.select(F.col("path").alias("source_file"), F.trunc("modified_at", "month").alias("arrived"))

    def dated(rows: DataFrame) -> DataFrame:
        found = rows.join(arrivals, "source_file", "left")
        return found.withColumn("arrived", F.coalesce("arrived", F.lit("0001-01-01").cast("date")))

    month = F.trunc(business_date(), "month")
    copies = F.count(F.lit(1)).cast(COUNT)
    per_key = (
        dated(lines.where(F.col(KEY).isNotNull() & month.isNotNull())).groupBy(KEY, month.alias("month"), "arrived")
        .agg(F.coalesce(F.sum("line_total"), F.lit(0)).cast(MONEY).alias("revenue"))
    )
    skus = dated(products.where(F.col(KEY).isNotNull() & F.col("sku").isNotNull())).groupBy(KEY, "sku", F.col("arrived").alias("described")).agg(copies.alias("copies"))
    names = dated(lookup.where(F.col("sku").isNotNull())).groupBy("sku", "supplier_name", F.col("arrived").alias("listed")).agg(copies.alias("copies"))
    credited = (F.col("revenue") * F.col("copies")).cast(MONEY)
    per_sku = per_key.join(skus, KEY).groupBy("sku", "month", F.greatest("arrived", "described").alias("arrived")).agg(
        F.sum(credited).cast(MONEY).alias("revenue")
    )
    in_time = F.greatest("arrived", "listed") <= F.col("month")
    return per_sku.join(names, "sku").groupBy("supplier_name", "month").agg(
        F.sum(F.when(in_time, credited)).cast(MONEY).alias("reported"), F.sum(credited).cast(MONEY).alias("restated")
    )
