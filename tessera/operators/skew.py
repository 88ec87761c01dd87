"""Joins that emit every pair while one key may hold a large share of the rows.

A join that must output one row per pair cannot pre-aggregate, and a key
holding a third of the lines would put a third of the work into one task. The
hot keys are found first, on a sample: a key is hot when it holds at least a
``fraction`` of the rows *and* at least ``min_rows`` rows (fewer rows are no
burden for one task). At most ``1 / fraction`` keys can be hot, so the hot-key
list has a proven size bound; it is collected once and broadcast, so both sides
of a join see the same set. Rows of cold keys are joined as usual (the planner
picks broadcast or sort-merge). Rows of hot keys get a salt from a hash of their
columns, spreading each hot key over ``buckets`` tasks, and the matching rows of
the other side are copied once per salt. With no hot key the join is a plain
join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A key holding at least this share of the rows may be split; at most
# 1 / HOT_FRACTION keys can qualify, which bounds the broadcast list.
HOT_FRACTION = 0.001
# ... and only when it holds at least this many rows.
MIN_HOT_ROWS = 1_000_000
MAX_BUCKETS = 512
# Rows sampled to judge which keys are hot; smaller tables are counted in full.
SAMPLE_ROWS = 1_000_000


def hot_keys(
    df: DataFrame,
    key: str,
    fraction: float = HOT_FRACTION,
    min_rows: int = MIN_HOT_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Non-null keys holding at least ``fraction`` of the rows and at least ``min_rows`` rows
    (at most ``1 / fraction`` keys).

    Large tables are judged on a Bernoulli sample of about ``sample_rows`` rows,
    so finding hot keys never shuffles every key. The choice only steers where
    rows are salted; join results do not depend on it.
    """
    keyed = df.select(key).where(F.col(key).isNotNull())
    n = keyed.count()
    if n < min_rows:
        return keyed.limit(0)
    source = keyed if n <= sample_rows else keyed.sample(withReplacement=False, fraction=sample_rows / n, seed=29)
    m = source.agg(F.count(F.lit(1))).scalar()
    threshold = F.greatest(F.lit(fraction) * m, F.lit(min_rows) * m / F.lit(n))
    return source.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= threshold).select(key)


def hot_key_values(df: DataFrame, key: str, fraction: float = HOT_FRACTION, min_rows: int = MIN_HOT_ROWS) -> list:
    """The hot keys brought to the driver once (at most ``1 / fraction`` values)."""
    return [r[0] for r in hot_keys(df, key, fraction, min_rows).collect()]


def _hot_table(df: DataFrame, key: str, values: list) -> DataFrame:
    schema = T.StructType([T.StructField(key, df.schema[key].dataType, True)])
    table = df.sparkSession.createDataFrame([(v,) for v in values], schema)
    return F.broadcast(table.withColumn("_hot", F.lit(True)))


def default_buckets(df: DataFrame) -> int:
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2, min(partitions, MAX_BUCKETS))


def salted_inner_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    fraction: float = HOT_FRACTION,
    buckets: int | None = None,
    min_rows: int = MIN_HOT_ROWS,
    hot_values: list | None = None,
) -> DataFrame:
    """``big`` joined to ``small`` on equal non-null ``key``, one row per pair, with hot keys
    of ``big`` spread over ``buckets`` salted partitions."""
    values = hot_values if hot_values is not None else hot_key_values(big, key, fraction, min_rows)
    if not values:
        return big.join(small, key, "inner")
    buckets = buckets or default_buckets(big)
    hot = _hot_table(big, key, values)
    flagged = big.join(hot, key, "left")
    cold = flagged.where(F.col("_hot").isNull()).drop("_hot").join(small, key, "inner")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(buckets))
    hot_big = flagged.where(F.col("_hot")).drop("_hot").withColumn("_salt", salt)
    hot_small = small.join(hot.select(key), key, "left_semi").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long")))
    )
    hot_pairs = hot_big.join(hot_small, [key, "_salt"], "inner").drop("_salt")
    return cold.unionByName(hot_pairs)


def flag_hot_split(
    big: DataFrame,
    keyed: DataFrame,
    key: str,
    fraction: float = HOT_FRACTION,
    min_rows: int = MIN_HOT_ROWS,
    hot_values: list | None = None,
) -> DataFrame:
    """``big`` left-joined to ``keyed`` (at most one row per key), with hot keys of ``big``
    matched through a broadcast of their few ``keyed`` rows instead of a shuffle.

    ``hot_values`` may pass keys from :func:`hot_key_values` found earlier, for
    loops that join the same ``big`` side again and again.
    """
    values = hot_values if hot_values is not None else hot_key_values(big, key, fraction, min_rows)
    if not values:
        return big.join(keyed, key, "left")
    hot = _hot_table(big, key, values)
    flagged = big.join(hot, key, "left")
    hot_matches = F.broadcast(keyed.join(hot.select(key), key, "left_semi"))
    hot_rows = flagged.where(F.col("_hot")).drop("_hot").join(hot_matches, key, "left")
    cold_rows = flagged.where(F.col("_hot").isNull()).drop("_hot").join(keyed, key, "left")
    return cold_rows.unionByName(hot_rows)
