"""Skew handling: salted pair joins and hot-key splits equal plain joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import skew
from tests.helpers import rows_of, same_rows


def _skewed(spark):
    # a third of the rows share key "hot"; some keys repeat on the small side; null keys on both
    big = spark.range(3000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .alias("key"),
        (F.col("id") % 7).alias("v"),
    )
    small = spark.createDataFrame(
        [("hot", "a"), ("hot", "b"), ("k1", "c"), ("k2", "d"), ("k2", "d"), ("zz", "e"), (None, "f")],
        "key string, attr string",
    )
    return big, small


def test_hot_keys_are_bounded_and_exact(spark):
    big, _ = _skewed(spark)
    assert [r["key"] for r in skew.hot_keys(big, "key", 0.2, min_rows=1).collect()] == ["hot"]
    assert skew.hot_keys(big, "key", 0.001, min_rows=1).count() <= 1000
    assert skew.hot_keys(big, "key", 0.2).count() == 0


def test_salted_join_equals_plain_join(spark):
    big, small = _skewed(spark)
    got = rows_of(skew.salted_inner_join(big, small, "key", fraction=0.05, buckets=8, min_rows=1).select("id", "key", "v", "attr"))
    want = rows_of(big.join(small, "key", "inner").select("id", "key", "v", "attr"))
    assert same_rows(got, want)


def test_flag_split_equals_left_join(spark):
    big, _ = _skewed(spark)
    keyed = spark.createDataFrame([("hot", True), ("k3", True)], "key string, flag boolean")
    got = rows_of(skew.flag_hot_split(big, keyed, "key", fraction=0.05, min_rows=1).select("id", "key", "v", "flag"))
    want = rows_of(big.join(keyed, "key", "left").select("id", "key", "v", "flag"))
    assert same_rows(got, want)


def test_split_paths_are_taken_with_hot_keys(spark):
    big, small = _skewed(spark)
    assert skew.hot_key_values(big, "key", 0.05, min_rows=1) == ["hot"]
    plan = skew.salted_inner_join(big, small, "key", fraction=0.05, buckets=8, min_rows=1)._jdf.queryExecution().analyzed().toString()
    assert "_salt" in plan
