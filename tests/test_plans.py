"""Plan shape: pruning, pushdown, partial aggregation, no Python in the models, SQL models."""

from __future__ import annotations

from tessera import jobs
from tessera.operators import models, models_sql, spelling
from tessera.plans.staging import MAIN, Warehouse
from tests.helpers import rows_of, same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(spark, d):
    read = spark.read.parquet
    return (
        read(f"{d}/transaction_line_item.parquet"),
        read(f"{d}/product_data.parquet"),
        read(f"{d}/supplier_sku_lookup.parquet"),
    )


def test_supplier_model_prunes_and_pushes_down(spark, sf01):
    lines, products, lookup = _tables(spark, sf01)
    plan = _plan(models.top_selling_suppliers(models.product_totals(lines, products), lookup))
    assert "ReadSchema: struct<customer_product_id:string,line_total:decimal(18,4)>" in plan
    assert "IsNotNull(customer_product_id)" in plan
    assert "partial_sum" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_product_model_groups_without_a_second_shuffle(spark, sf01):
    lines, products, _ = _tables(spark, sf01)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(models.product_totals(lines, products))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # one exchange for the per-key partial sums, one for the product rows; none after the join
    assert plan.count("Exchange hashpartitioning") == 2


def test_top10_is_a_per_task_top_n(spark, sf01):
    lines, products, _ = _tables(spark, sf01)
    assert "TakeOrderedAndProject" in _plan(models.top_products(lines, products, 10))


def test_sql_model_runs_on_stage_tables(spark, sf01, workdir):
    lines, products, lookup = _tables(spark, sf01)
    wh = Warehouse(spark, f"{workdir}/wh", "sqlmodel")
    wh.create_ref(MAIN)
    for name, df in (("transaction_line_item", lines), ("product_data", products), ("supplier_sku_lookup", lookup)):
        wh.replace(MAIN, name, df)
    via_sql = wh.sql(MAIN, models_sql.TOP_SELLING_SUPPLIERS_SQL)
    assert rows_of(via_sql) == rows_of(jobs.top_selling_suppliers(spark, sf01))
    assert same_rows(rows_of(wh.sql(MAIN, models_sql.PRODUCT_TOTALS_SQL)), rows_of(jobs.sum_by_product(spark, sf01)))


def test_spelling_index_is_never_broadcast(spark, sf01):
    lines, products, _ = _tables(spark, sf01)
    plan = _plan(spelling.suggest_keys(lines, products))
    assert "SortMergeJoin [signature" in plan and "BroadcastHashJoin [signature" not in plan
