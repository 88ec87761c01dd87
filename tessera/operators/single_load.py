"""Decides which lines of new deliveries are stored, repeated, or set aside.

A line is stored once, by the first delivery that holds its id. Whatever else arrives under that id
is a repeat if it equals the stored line, and is set aside otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import hot_key_values

ID = "transaction_line_item_id"


def judge_lines(lines: DataFrame, listing: DataFrame, stored: DataFrame, set_aside: DataFrame) -> DataFrame:
    """``source_file, line, row_count, is_first, is_same`` of each distinct line of each new delivery.

    ``line`` holds all columns but ``source_file``; nulls in it are equal. ``is_same`` says whether
    it equals the line stored under its id, now or before, and ``is_first`` whether this delivery
    brings that line. Deliveries come in order of arrival, files missing from ``listing`` first,
    then of path. An id whose first delivery has different lines for it is never stored; it is known
    from ``set_aside`` later.

    Lines are shuffled once, by id, and all steps go on from there. Only if an id has so many rows
    that they would burden one task does each step shuffle for itself.
    """
    columns = [c for c in lines.columns if c != "source_file"]
    if not hot_key_values(lines, ID):
        lines = lines.repartition(ID)
    arrivals = listing.select(F.col("path").alias("source_file"), "modified_at")
    distinct = (
        lines.groupBy(F.col(ID).alias("id"), "source_file", F.struct(*columns).alias("line")).agg(F.count(F.lit(1)).alias("row_count"))
        .join(arrivals, "source_file", "left")
        .withColumn("delivery", F.struct("modified_at", "source_file"))
    )
    per_delivery = distinct.groupBy("id", "delivery").agg(F.min("line").alias("least"), F.max("line").alias("greatest"))
    first = per_delivery.groupBy("id").agg(F.min(F.struct("delivery", "least", "greatest")).alias("first"))
    before = stored.select(F.col(ID).alias("id"), F.struct(*columns).alias("stored_line"))
    spoilt = set_aside.select(F.col(f"line.{ID}").alias("id")).distinct().withColumn("is_spoilt", F.lit(True))
    new = F.col("stored_line").isNull() & F.col("is_spoilt").isNull() & F.col("first.least").eqNullSafe(F.col("first.greatest"))
    decided = first.join(before, "id", "left").join(spoilt, "id", "left").select(
        "id",
        F.coalesce("stored_line", F.when(new, F.col("first.least"))).alias("kept"),
        F.when(new, F.col("first.delivery")).alias("brought_by"),
    )
    same = F.col("kept").isNotNull() & F.col("line").eqNullSafe(F.col("kept"))
    return distinct.join(decided, "id").select(
        "source_file", "line", "row_count",
        (same & F.col("brought_by").isNotNull() & F.col("delivery").eqNullSafe(F.col("brought_by"))).alias("is_first"),
        same.alias("is_same"),
    )
