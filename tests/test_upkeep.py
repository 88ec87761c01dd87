"""Compacting stored tables: same rows, fewer files, and searches by either key that skip most of them."""

from __future__ import annotations

import glob
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators.layout import order_by_all, range_bits, spread
from tessera.plans.staging import MAIN, PublishConflict, StageError, Warehouse
from tessera.plans.upkeep import compact_table

KEYS = ("product", "basket")


def _lines(spark, n, first=0):
    """Made-up lines: a third are of one product, some have no keys, and each stands twice."""
    k = F.col("id")
    product = F.when(k % 3 == 0, "hot").when(k % 101 != 0, F.concat(F.lit("p"), F.xxhash64(k) % 5000))
    basket = F.when(k % 97 != 0, F.sha1((k % 3001).cast("string")))
    rows = spark.range(first, first + n).select("id", product.alias("product"), basket.alias("basket"))
    return rows.unionByName(rows)


def test_range_numbers_and_their_bits(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("bb",), ("c",), ("z",), (None,)], "v string")
    got = rows.select(range_bits(F.col("v"), ["b", "b", "c"], 1), range_bits(F.col("v"), ["b", "b", "c"], 2), range_bits(F.col("v"), [], 1))
    assert [tuple(r) for r in got.collect()] == [(0, 0, 0), (2, 4, 0), (2, 4, 0), (3, 5, 0), (3, 5, 0), (3, 5, 0)]
    assert spread(0b101, 2) << 1 | spread(0b011, 2) == 0b100111


def test_searches_by_either_key_skip_most_files(spark, workdir):
    rows = _lines(spark, 40_000)
    order_by_all(rows, KEYS, 64).write.parquet(f"{workdir}/ordered")
    stats = []
    for file in glob.glob(f"{workdir}/ordered/part-*"):
        groups = pq.ParquetFile(file).metadata
        names = groups.schema.names
        found = [groups.row_group(0).column(names.index(key)).statistics for key in KEYS]
        stats.append([(s.min, s.max) for s in found])
    assert len(stats) == 64
    for place, key in enumerate(KEYS):
        values = [r[0] for r in rows.select(key).distinct().where(f"{key} <> 'hot'").orderBy(F.xxhash64(key)).limit(50).collect()]
        opened = [sum(low <= v <= high for low, high in (s[place] for s in stats)) for v in values]
        assert sum(opened) / len(opened) < 64 / 3


def test_compacting_keeps_rows_and_open_stages(spark, workdir):
    wh = Warehouse(spark, f"{workdir}/warehouse", "upkeep")
    wh.create_ref(MAIN)
    wh.replace(MAIN, "t", _lines(spark, 500))
    for k in range(1, 4):
        wh.append(MAIN, "t", _lines(spark, 500, 400 * k))
    before, files = Counter(wh.read(MAIN, "t").collect()), wh.count_files("t", MAIN)
    wh.open_stage("reader")
    wh.open_stage("writer")
    wh.append("writer", "t", _lines(spark, 1))
    compact_table(wh, "t", KEYS, rows_per_file=2000)
    assert Counter(wh.read(MAIN, "t").collect()) == before == Counter(wh.read("reader", "t").collect())
    assert wh.count_files("t", MAIN) == 2 < files
    with pytest.raises(PublishConflict):
        wh.publish("writer")
    assert wh.reclaim("t") == 0
    wh.drop_stage("writer")
    assert wh.reclaim("t") == 1 and Counter(wh.read("reader", "t").collect()) == before
    wh.drop_stage("reader")
    assert wh.reclaim("t") == 4 and wh.count_files("t") == wh.count_files("t", MAIN) == 2
    assert Counter(wh.read(MAIN, "t").collect()) == before


def test_many_appends_are_stored_apart_by_one_job(spark, workdir):
    wh = Warehouse(spark, f"{workdir}/warehouse", "many")
    wh.create_ref(MAIN)
    rows = _lines(spark, 300).withColumn("day", F.when(F.col("id") % 31 > 0, F.concat(F.lit("d/"), F.col("id") % 31)))
    wh.replace(MAIN, "t", rows.limit(0))
    wh.append(MAIN, "t", rows.limit(0), each="day")
    before = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    wh.append(MAIN, "t", rows, each="day")
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - before
    assert jobs < 31 <= wh.count_files("t", MAIN) - 1
    assert wh.read(MAIN, "t").columns == rows.columns and Counter(wh.read(MAIN, "t").collect()) == Counter(rows.collect())
    for file in glob.glob(f"{workdir}/warehouse/many/t/*/*/part-*"):
        days = pq.ParquetFile(file).read(columns=["day"])["day"]
        assert len(set(days.to_pylist())) == 1
    wh.open_stage("reader")
    compact_table(wh, "t", KEYS)
    assert wh.reclaim("t") == 0 and wh.read("reader", "t").count() == 600
    wh.drop_stage("reader")
    assert wh.reclaim("t") == 2 and wh.count_files("t") == wh.count_files("t", MAIN) == 1
    assert Counter(wh.read(MAIN, "t").collect()) == Counter(rows.collect())


def test_only_own_stages_and_loads_are_removed(spark, workdir):
    earlier = Warehouse(spark, f"{workdir}/warehouse", "earlier")
    earlier.create_ref(MAIN)
    earlier.replace(MAIN, "t", _lines(spark, 5))
    earlier.open_stage("s")
    later = Warehouse(spark, f"{workdir}/warehouse", "earlier")
    with pytest.raises(StageError):
        later.drop_stage("s")
    later.replace(MAIN, "t", _lines(spark, 0))
    earlier.drop_stage("s")
    compact_table(later, "t", KEYS)
    assert later.reclaim("t") == 1 and later.count_files("t") > later.count_files("t", MAIN) == 1
    assert later.read(MAIN, "t").count() == 0
