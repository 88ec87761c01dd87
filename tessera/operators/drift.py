"""Compares the numbers of each delivery with those of all deliveries before it.

A delivery's values are kept as one mergeable sketch per measure. Sketches are merged over days and
then over the deliveries of a day, so what came before a delivery is never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURES = ("order_quantity", "unit_cost", "unit_price", "list_price", "line_total")
#: Deliveries with fewer values are too small to judge.
MIN_VALUES = 30
MAX_DISTANCE = 0.5
#: Sketches are off by about 0.3 percent of their values.
SKETCH_K = 1000
#: Distributions are compared by this many quantiles each, which adds up to half a step to an error.
QUANTILES = 200


@F.pandas_udf(T.DoubleType())
def largest_difference(left: pd.Series, right: pd.Series) -> pd.Series:
    """The largest difference between two distributions' shares of values up to any number, from their quantiles."""

    def distance(a: np.ndarray, b: np.ndarray) -> float:
        points = np.concatenate([a, b])
        shares = [np.searchsorted(np.sort(x), points, "right") / len(x) for x in (a, b)]
        return float(np.abs(shares[0] - shares[1]).max())

    return pd.Series([None if a is None or b is None else distance(a, b) for a, b in zip(left, right)], dtype="float64")


def compare_deliveries(lines: DataFrame, listing: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """``source_path, measure, value_count, distance, shifted`` for each delivery and measure.

    A delivery is all lines of one ``source_file``. Deliveries come in order of arrival, files
    missing from ``listing`` first, then of path. ``distance`` is the largest difference between the
    share of the delivery's values and the share of all earlier values that are at most x, for any
    x; it is off by at most 0.02 and null where either side has no values. A measure is
    ``shifted`` with at least 30 values and a distance above 0.5.
    """
    columns = [column for m in measures for column in (
        F.count(m).alias(f"{m}_count"), F.kll_sketch_agg_double(F.col(m).cast("double"), F.lit(SKETCH_K)).alias(f"{m}_sketch"),
    )]
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_count").alias("value_count"), F.col(f"{m}_sketch").alias("sketch")) for m in measures
    ])
    sketches = (
        lines.groupBy("source_file").agg(*columns)
        .join(listing.select(F.col("path").alias("source_file"), "modified_at"), "source_file", "left")
        .select("source_file", "modified_at", F.to_date("modified_at").alias("day"), F.inline(rows))
    )

    def merged(sketch: str):
        return F.kll_merge_agg_double(sketch, F.lit(SKETCH_K))

    before = (Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("measure").orderBy("day").rowsBetween(*before)
    same_day = Window.partitionBy("measure", "day").orderBy("modified_at", "source_file").rowsBetween(*before)
    days = sketches.groupBy("measure", "day").agg(merged("sketch").alias("of_day")).select(
        "measure", F.col("day").alias("on"), merged("of_day").over(earlier_days).alias("days_before")
    )
    placed = sketches.withColumn("day_before", merged("sketch").over(same_day)).join(
        days.withColumnRenamed("measure", "of"), (F.col("of") == F.col("measure")) & F.col("on").eqNullSafe(F.col("day"))
    )
    ranks = F.array(*[F.lit((k + 0.5) / QUANTILES) for k in range(QUANTILES)])

    def quantiles(sketch: str):
        return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, ranks))

    compared = placed.withColumn("earlier", F.kll_sketch_merge_double("days_before", "day_before")).select(
        F.col("source_file").alias("source_path"),
        "measure",
        "value_count",
        largest_difference(quantiles("sketch"), quantiles("earlier")).alias("distance"),
    )
    shifted = (F.col("value_count") >= MIN_VALUES) & (F.coalesce("distance", F.lit(0.0)) > MAX_DISTANCE)
    return compared.withColumn("shifted", shifted)
