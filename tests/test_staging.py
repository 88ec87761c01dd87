"""Stages: isolation, publishing, conflicts, appends and SQL by unqualified name."""

from __future__ import annotations

import pathlib

import pytest
from pyspark.sql import functions as F

from tessera.plans.staging import MAIN, PublishConflict, PublishFailed, StageError, Warehouse


@pytest.fixture
def wh(spark, workdir, request):
    name = "ns_" + request.node.name.replace("test_", "")[:20].lower().replace("[", "_").replace("]", "")
    warehouse = Warehouse(spark, f"{workdir}/warehouse", name)
    warehouse.create_ref(MAIN)
    return warehouse


def _df(spark, n, start=0):
    return spark.range(start, start + n).select(F.col("id").alias("k"), (F.col("id") % 3).alias("v"))


def test_isolation_both_ways(spark, wh):
    wh.replace(MAIN, "t", _df(spark, 10))
    wh.replace(MAIN, "u", _df(spark, 4))
    wh.open_stage("dev", MAIN)
    wh.replace("dev", "t", _df(spark, 3))
    wh.replace(MAIN, "u", _df(spark, 6))
    assert wh.read(MAIN, "t").count() == 10
    assert wh.read("dev", "t").count() == 3
    assert wh.read("dev", "u").count() == 4
    assert wh.read(MAIN, "u").count() == 6


def test_publish_and_conflict(spark, wh):
    wh.replace(MAIN, "t", _df(spark, 10))
    wh.open_stage("a", MAIN)
    wh.open_stage("b", MAIN)
    wh.replace("a", "t", _df(spark, 2))
    assert wh.publish("a", MAIN) == ["t"]
    assert wh.read(MAIN, "t").count() == 2
    wh.replace("b", "t", _df(spark, 5))
    with pytest.raises(PublishConflict):
        wh.publish("b", MAIN)
    assert wh.read(MAIN, "t").count() == 2
    assert wh.read("b", "t").count() == 5


def test_publish_new_table_and_unchanged_tables(spark, wh):
    wh.replace(MAIN, "t", _df(spark, 10))
    wh.open_stage("s", MAIN)
    wh.replace("s", "fresh", _df(spark, 7))
    assert wh.publish("s", MAIN) == ["fresh"]
    assert wh.read(MAIN, "fresh").count() == 7
    wh.open_stage("s2", MAIN)
    assert wh.publish("s2", MAIN) == []


def test_append_keeps_rows_and_checks_columns(spark, wh):
    wh.create_empty(MAIN, "t", _df(spark, 1).schema)
    assert wh.read(MAIN, "t").count() == 0
    wh.append(MAIN, "t", _df(spark, 3))
    wh.append(MAIN, "t", _df(spark, 3))
    assert wh.read(MAIN, "t").count() == 6
    with pytest.raises(StageError):
        wh.append(MAIN, "t", _df(spark, 3).select("v", "k"))


def test_replace_is_idempotent(spark, wh):
    wh.replace(MAIN, "t", _df(spark, 5))
    first = sorted(wh.read(MAIN, "t").collect())
    wh.replace(MAIN, "t", _df(spark, 5))
    assert sorted(wh.read(MAIN, "t").collect()) == first


def test_sql_resolves_in_chosen_stage(spark, wh, workdir):
    other = Warehouse(spark, f"{workdir}/warehouse", wh.namespace + "_other")
    other.create_ref(MAIN)
    other.replace(MAIN, "t", _df(spark, 50))
    wh.replace(MAIN, "t", _df(spark, 10))
    wh.open_stage("s", MAIN)
    wh.replace("s", "t", _df(spark, 4))
    before = spark.catalog.currentDatabase()
    got = wh.sql("s", "SELECT COUNT(*) AS n FROM t").first()["n"]
    assert got == 4
    assert spark.catalog.currentDatabase() == before


def test_names_are_checked(spark, wh):
    with pytest.raises(StageError):
        wh.open_stage("Bad-Name", MAIN)
    with pytest.raises(StageError):
        wh.read(MAIN, "missing")


def test_same_ref_under_another_root_is_refused(spark, wh, workdir):
    elsewhere = Warehouse(spark, f"{workdir}/elsewhere", wh.namespace)
    with pytest.raises(StageError):
        elsewhere.create_ref(MAIN)


def test_refs_lists_main_and_stages(spark, wh):
    wh.replace(MAIN, "t", _df(spark, 1))
    wh.open_stage("dev", MAIN)
    assert wh.refs() == ["dev", MAIN]


def test_a_publish_that_breaks_off_leaves_every_table_as_it_was(spark, wh, monkeypatch):
    wh.replace_all(MAIN, {"a": _df(spark, 3), "c": _df(spark, 3)})
    wh.open_stage("s", MAIN)
    wh.replace_all("s", {"a": _df(spark, 5), "b": _df(spark, 5), "c": _df(spark, 5)})
    define = Warehouse._define

    def failing(self, ref, table, loads, base):
        if (ref, table) == (MAIN, "c") and not failed:
            failed.append(table)
            raise OSError("catalog lost")
        define(self, ref, table, loads, base)

    failed = []
    monkeypatch.setattr(Warehouse, "_define", failing)
    with pytest.raises(PublishFailed, match="catalog lost"):
        wh.publish("s", MAIN)
    assert {t: wh.read(MAIN, t).count() for t in wh.tables(MAIN)} == {"a": 3, "c": 3}
    assert wh.publish("s", MAIN) == ["a", "b", "c"]
    assert {t: wh.read(MAIN, t).count() for t in wh.tables(MAIN)} == {"a": 5, "b": 5, "c": 5}


def test_a_failed_write_changes_no_table(spark, wh):
    wh.replace_all(MAIN, {"a": _df(spark, 3), "b": _df(spark, 3)})
    bad = _df(spark, 2).withColumn("v", F.raise_error(F.lit("bad row")).cast("long"))
    with pytest.raises(Exception, match="bad row"):
        wh.replace_all(MAIN, {"a": _df(spark, 9), "b": bad})
    assert (wh.read(MAIN, "a").count(), wh.read(MAIN, "b").count()) == (3, 3)


def test_going_on_with_a_batch_folder_leaves_it_as_it_is(spark, wh, workdir):
    schema = _df(spark, 1).schema

    def start_files():
        return sorted(str(p) for p in pathlib.Path(workdir).rglob("start/*.parquet"))

    folder = wh.attach_batches(MAIN, "t", "stream", schema, streamed=True)
    wh.write_batch(folder, 0, _df(spark, 3))
    files = start_files()
    assert len(files) == 1
    assert wh.attach_batches(MAIN, "t", "stream", schema, streamed=True) == folder
    assert start_files() == files
    assert wh.read(MAIN, "t").dtypes == _df(spark, 1).dtypes and wh.read(MAIN, "t").count() == 3
