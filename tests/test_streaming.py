"""Streaming ingest and running totals: files arrive in two rounds with a restart between."""

from __future__ import annotations

import pytest

import glob
import os
import uuid
from decimal import Decimal

from tessera.operators import models
from tessera.plans.staging import MAIN, PublishConflict, Warehouse
from tessera.session import session_settings
from tessera.streaming import lines as streams
from tests.helpers import rows_of, same_rows

HEADER = "transaction_line_item_id,transaction_id,customer_product_id,order_quantity,unit_cost,unit_price,list_price,line_total"

ROUNDS = [
    {
        "a_demo-data-2025-01-01-transaction_line_item.csv": ["1,T1,P1,1.0000,1,1,1,10.0000", "2,T1,P2,2.0000,1,1,1,"],
        "b_demo-data-2025-01-02-transaction_line_item.csv": ["3,T2,P1,1.0000,1,1,1,5.0000"],
        "c_demo-data-2025-01-02-product_data.csv": None,
        "d_demo-data-2025-01-03-transaction_line_item.csv": [],
    },
    {
        "e_demo-data-2025-01-04-transaction_line_item.csv": ["3,T3,P2,1.0000,1,1,1,7.0000", "4,T4,PX,1.0000,1,1,1,1.0000"],
        "f_other.csv": ["x,y"],
    },
]


def _arrive(root: str, files: dict) -> None:
    os.makedirs(root, exist_ok=True)
    for name, rows in files.items():
        with open(f"{root}/{name}", "w", encoding="utf-8") as fh:
            if rows is not None:
                fh.write("\n".join([HEADER] + rows) + "\n")


def _run_rounds(spark, workdir, start, rounds=ROUNDS):
    root = f"{workdir}/zone"
    wh = Warehouse(spark, f"{workdir}/wh", f"s_{uuid.uuid4().hex[:8]}")
    wh.create_ref(MAIN)
    checkpoint = f"{workdir}/checkpoint"
    for files in list(rounds) + [{}]:
        _arrive(root, files)
        stream = streams.line_file_stream(spark, root, files_per_batch=1, mirror=("file:" + root + "/", "s3://z/"))
        query = start(stream, wh, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    return wh


def test_a_row_is_searched_by_pattern_once(spark, workdir):
    os.makedirs(f"{workdir}/zone")
    stream = streams.line_file_stream(spark, f"{workdir}/zone", mirror=(f"file:{workdir}/zone/", "s3://z/"))
    assert stream._jdf.queryExecution().analyzed().toString().count("regexp_") == 1


def test_files_of_any_age_and_in_routed_folders_are_read_once(spark, workdir):
    folder = "b_demo-data-2025-01-02-transaction_line_item.csv"
    rounds = [{"a_demo-data-2025-01-01-transaction_line_item.csv": ["1,T1,P1,1,1,1,1,1"]}, {"late.txt": ["x,y"]}]

    def start(stream, wh, checkpoint):
        if os.path.exists(f"{workdir}/zone/late.txt"):  # second round
            os.makedirs(f"{workdir}/zone/{folder}", exist_ok=True)
            part = f"{workdir}/zone/{folder}/part-0.csv"
            if not os.path.exists(part):
                _arrive(f"{workdir}/zone/{folder}", {"part-0.csv": ["2,T2,P1,1,1,1,1,1"]})
                os.utime(part, (1_000_000_000, 1_000_000_000))
            with open(f"{workdir}/zone/c_demo-data-2025-01-02-product_data.csv", "w", encoding="utf-8") as fh:
                fh.write("customer_product_id,product_name,sku,category_name\nP1,One,K1,c\n")
        return streams.start_line_ingest(stream, wh, MAIN, checkpoint)

    wh = _run_rounds(spark, workdir, start, rounds)
    stored = wh.read(MAIN, "transaction_line_item").select("transaction_line_item_id").collect()
    assert sorted(r[0] for r in stored) == [1, 2]


def test_batches_are_bounded_by_size_not_by_number_of_files(spark, workdir):
    files = {f"{k}_demo-data-2025-01-01-transaction_line_item.csv": [f"{k},T1,P1,1,1,1,1,1"] for k in range(12)}
    _arrive(f"{workdir}/zone", files)
    size = os.path.getsize(f"{workdir}/zone/0_demo-data-2025-01-01-transaction_line_item.csv")
    for name, limit, batches in (("whole", {}, 1), ("cut", {"bytes_per_batch": 5 * size}, 3)):
        wh = Warehouse(spark, f"{workdir}/{name}", f"s_{uuid.uuid4().hex[:8]}")
        wh.create_ref(MAIN)
        stream = streams.line_file_stream(spark, f"{workdir}/zone", **limit)
        streams.start_line_ingest(stream, wh, MAIN, f"{workdir}/{name}-checkpoint").awaitTermination()
        stored = wh.read(MAIN, "transaction_line_item").select("transaction_line_item_id").collect()
        assert sorted(r[0] for r in stored) == list(range(12))
        assert len(glob.glob(f"{workdir}/{name}/*/transaction_line_item/*/batch-*")) == batches


def _products(spark):
    return spark.createDataFrame(
        [("P1", "One", "K1", "c"), ("P2", "Two", "K2", "c"), ("P2", "Two", "K2", "c")],
        "customer_product_id string, product_name string, sku string, category_name string",
    )


def test_ingest_survives_restarts_exactly_once(spark, workdir):
    wh = _run_rounds(spark, workdir, lambda s, wh, cp: streams.start_line_ingest(s, wh, MAIN, cp))
    stored = wh.read(MAIN, "transaction_line_item")
    assert stored.count() == 5
    paths = {r["source_path"] for r in stored.select("source_path").distinct().collect()}
    assert paths == {
        "s3://z/a_demo-data-2025-01-01-transaction_line_item.csv",
        "s3://z/b_demo-data-2025-01-02-transaction_line_item.csv",
        "s3://z/e_demo-data-2025-01-04-transaction_line_item.csv",
    }


@pytest.mark.parametrize("fold_every", [1, 2, 50])
def test_running_product_totals_equal_batch_model(spark, workdir, fold_every):
    products = _products(spark)
    wh = _run_rounds(spark, workdir, lambda s, wh, cp: streams.start_key_totals(s, wh, MAIN, cp, fold_every=fold_every))
    if fold_every == 1:  # one row for each of P1, P2 and PX
        assert wh.read(MAIN, streams.KEY_TOTALS).count() == 3
    got = rows_of(streams.product_revenue(wh, MAIN, products))
    batch_lines = wh.spark.createDataFrame(
        [("P1", Decimal("1"), Decimal("10")), ("P2", Decimal("2"), None), ("P1", Decimal("1"), Decimal("5")),
         ("P2", Decimal("1"), Decimal("7")), ("PX", Decimal("1"), Decimal("1"))],
        "customer_product_id string, order_quantity decimal(18,4), line_total decimal(18,4)",
    )
    want = rows_of(models.product_totals(batch_lines, products))
    assert same_rows(got, want)


def test_running_supplier_totals(spark, workdir):
    products = _products(spark)
    lookup = spark.createDataFrame(
        [("S1", "Acme", "K1", None), ("S2", "Birch", "K2", None), ("S3", "Birch", "K2", None)],
        "supplier_id string, supplier_name string, sku string, sku_supplier_cost decimal(18,4)",
    )
    wh = _run_rounds(spark, workdir, lambda s, wh, cp: streams.start_key_totals(s, wh, MAIN, cp))
    got = dict((r["supplier_name"], r["total_supplier_revenue"]) for r in streams.supplier_revenue(wh, MAIN, products, lookup).collect())
    assert got == {"Acme": Decimal("15"), "Birch": Decimal("28")}


def test_streaming_audit_counts_ids_across_batches(spark, workdir):
    wh = _run_rounds(spark, workdir, lambda s, wh, cp: streams.start_line_audit(s, wh, MAIN, cp))
    got = {r["check_name"]: (r["violations"], r["passed"]) for r in streams.line_audit(wh, MAIN).collect()}
    assert got == {"not_null": (1, False), "unique": (1, False)}


def test_running_orphan_lines_equal_batch_report(spark, workdir):
    products = _products(spark)
    rounds = [
        ROUNDS[0],
        {
            **ROUNDS[1],
            "g_demo-data-2025-01-05-transaction_line_item.csv": [
                "5,T5,,1.0000,1,1,1,2.0000",
                "6,T5,p1,1.0000,1,1,1,",
                "7,T6,PX,1.0000,1,1,1,3.5000",
            ],
        },
    ]
    wh = _run_rounds(spark, workdir, lambda s, wh, cp: streams.start_key_totals(s, wh, MAIN, cp), rounds)
    got = {r["customer_product_id"]: (r["line_count"], r["total_revenue"]) for r in streams.orphan_lines(wh, MAIN, products).collect()}
    assert got == {"PX": (2, Decimal("4.5")), None: (1, Decimal("2")), "p1": (1, None)}
    batch_lines = spark.createDataFrame(
        [(k, Decimal(t) if t else None) for k, t in
         [("P1", "10"), ("P2", None), ("P1", "5"), ("P2", "7"), ("PX", "1"), (None, "2"), ("p1", None), ("PX", "3.5")]],
        "customer_product_id string, line_total decimal(18,4)",
    )
    batch = models.orphan_line_revenue(batch_lines, products)
    assert batch.columns == streams.orphan_lines(wh, MAIN, products).columns
    assert same_rows(rows_of(streams.orphan_lines(wh, MAIN, products)), rows_of(batch))


def test_streams_of_two_refs_and_stages_stay_apart(spark, workdir):
    from pyspark.sql import types as T

    from tessera.plans.staging import Warehouse
    from tessera.streaming.lines import _batch_folder

    schema = T.StructType([T.StructField("id", T.LongType())])
    warehouse = Warehouse(spark, f"{workdir}/warehouse", "apart")

    def add(ref, checkpoint, batch, value):
        folder = warehouse.attach_batches(ref, "lines", _batch_folder("stream", ref, checkpoint), schema)
        warehouse.write_batch(folder, batch, spark.createDataFrame([(value,)], schema))

    def ids(ref):
        spark.catalog.refreshTable(warehouse.qualified(ref, "lines"))
        return sorted(r.id for r in warehouse.read(ref, "lines").collect())

    warehouse.create_ref("main")
    add("main", "a", 0, 1)
    warehouse.open_stage("dev")
    add("main", "a", 1, 2)
    add("dev", "a", 0, 9)
    add("main", "b", 0, 3)  # a new checkpoint keeps what the old one wrote
    assert (ids("main"), ids("dev")) == ([1, 2, 3], [1, 9])
    with pytest.raises(PublishConflict):
        warehouse.publish("dev")
    assert ids("main") == [1, 2, 3]


def test_stages_are_published_under_a_running_stream(spark, workdir):
    """Every streamed row shows exactly once after publishing, going on and restarting."""
    from pyspark.sql import types as T

    from tessera.plans.staging import Warehouse

    schema = T.StructType([T.StructField("id", T.LongType())])
    warehouse = Warehouse(spark, f"{workdir}/warehouse", "live")
    warehouse.create_ref("main")
    zone = f"{workdir}/zone"

    def arrive(*ids):
        spark.createDataFrame([(k,) for k in ids], schema).coalesce(1).write.mode("append").parquet(zone)

    def start():
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(zone)
        return streams.start_line_ingest(rows, warehouse, "main", f"{workdir}/checkpoint", trigger={"processingTime": "0 seconds"})

    def ids(ref="main"):
        return sorted(r.id for r in warehouse.read(ref, "transaction_line_item").collect())

    arrive(1)
    arrive(2)
    query = start()
    query.processAllAvailable()
    warehouse.open_stage("more")
    warehouse.open_stage("less")
    warehouse.append("more", "transaction_line_item", spark.createDataFrame([(100,)], schema))
    arrive(3)
    query.processAllAvailable()
    assert (ids(), ids("more"), ids("less")) == ([1, 2, 3], [1, 2, 100], [1, 2])
    warehouse.publish("more")
    assert ids() == [1, 2, 3, 100]
    arrive(4)
    query.processAllAvailable()
    assert (ids(), ids("more")) == ([1, 2, 3, 4, 100], [1, 2, 3, 100])
    with pytest.raises(PublishConflict):  # main has another load than when this stage was opened
        warehouse.replace("less", "transaction_line_item", spark.createDataFrame([(7,)], schema))
        warehouse.publish("less")
    warehouse.open_stage("fresh")
    warehouse.replace("fresh", "transaction_line_item", spark.createDataFrame([(200,)], schema))
    arrive(5)
    query.processAllAvailable()
    warehouse.publish("fresh")
    assert ids() == [5, 200]
    query.stop()
    arrive(6)
    query = start()
    query.processAllAvailable()
    assert ids() == [5, 6, 200]
    warehouse.replace("main", "transaction_line_item", spark.createDataFrame([(300,)], schema))
    arrive(7)
    query.processAllAvailable()
    query.stop()
    assert ids() == [7, 300]


def test_batch_numbers_as_path_patterns():
    from fnmatch import fnmatch

    from tessera.plans.staging import Batches

    for first, last in [(0, None), (0, 0), (3, 2), (7, 123), (98, 1002), (1999, None), (0, 999)]:
        globs = Batches("f", first, last, True).globs()
        assert globs[0] == "f/start" and len(globs) < 30
        for n in {*range(0, 2100), 10**12 - 1}:
            matches = sum(fnmatch(f"f/batch-{n:012}", glob) for glob in globs)
            assert matches == (first <= n and (last is None or n <= last)), (first, last, n)


def test_running_totals_keep_few_parts_of_state_however_wide_shuffles_are(spark, workdir):
    _arrive(f"{workdir}/zone", ROUNDS[0])
    own = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", *streams.STATE_STORE)}
    default_store = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    session = {"spark.sql.shuffle.partitions": "200", "spark.sql.streaming.stateStore.providerClass": default_store}
    wh = Warehouse(spark, f"{workdir}/wh", f"s_{uuid.uuid4().hex[:8]}")
    wh.create_ref(MAIN)
    for start in (streams.start_key_totals, streams.start_line_audit):
        checkpoint = f"{workdir}/{start.__name__}"
        with session_settings(spark, session):
            start(streams.line_file_stream(spark, f"{workdir}/zone"), wh, MAIN, checkpoint).awaitTermination()
            assert {key: spark.conf.get(key) for key in session} == session
        parts = [name for name in os.listdir(f"{checkpoint}/state/0") if name.isdigit()]
        assert len(parts) == streams.STATE_PARTS
        with open(f"{checkpoint}/offsets/0", encoding="utf-8") as fh:
            assert "RocksDBStateStoreProvider" in fh.read()
    assert {key: spark.conf.get(key) for key in own} == own
    assert {r["customer_product_id"]: r["line_count"] for r in streams.key_totals(wh, MAIN).collect()} == {"P1": 2, "P2": 1}
