"""Comparing two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(main: DataFrame, stage: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each distinct content of ``columns`` whose number of copies differs between the two tables.

    ``main_rows`` and ``stage_rows`` are the copies in each, and ``change`` is ``added`` (none in
    main), ``removed`` (none in the stage) or ``recounted``. Nulls equal each other.
    """
    both = main.select(*columns, F.lit(1).alias("in_main"), F.lit(0).alias("in_stage")).unionByName(
        stage.select(*columns, F.lit(0).alias("in_main"), F.lit(1).alias("in_stage"))
    )
    counts = both.groupBy(*columns).agg(F.sum("in_main").alias("main_rows"), F.sum("in_stage").alias("stage_rows"))
    change = (
        F.when(F.col("main_rows") == 0, "added").when(F.col("stage_rows") == 0, "removed").otherwise("recounted")
    )
    return counts.where(F.col("main_rows") != F.col("stage_rows")).withColumn("change", change)
