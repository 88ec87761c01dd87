"""Landing-zone routing, file selection and CSV scans."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.functions.routing import route
from tessera.sources import landing, landing_sql
from tessera.sources.arrow import arrow_round_trip
from tessera.sources.schemas import FILE_SCHEMAS, LANDING_LISTING, PRODUCT_DATA, TRANSACTION_LINE_ITEM
from tests.helpers import duck, rows_of, same_rows, sql_rows

ROUTES = [
    ("s3://zone/raw/1739_demo-data-2025-02-12-transaction_line_item.csv", "transaction_line_item"),
    ("s3://zone/raw/other_1738.csv", None),
    ("s3://zone/raw/demo-data-2025-02-12-d.csv.bak", "d"),
    ("s3://zone/raw/demo-data-2025-02-12-product_data.v2.csv", "product_data.v2"),
    ("s3://zone/raw/DEMO-DATA-2025-02-12-product_data.csv", None),
    ("s3://zone/raw/demo-data-2025-02-12-product_data.CSV", None),
    ("s3://zone/raw/demo-data-2025-2-12-product_data.csv", None),
    ("s3://zone/raw/demo-data-2025-02-12-.csv", None),
    ("s3://zone/raw/demo-data-2025-02-12-returns.csv", "returns"),
    ("s3://zone/raw/x.parquet", None),
]


def test_route(spark):
    df = spark.createDataFrame([(p,) for p, _ in ROUTES], "path string")
    got = dict(df.select("path", route("path").alias("t")).collect())
    assert got == dict(ROUTES)


def _listing(spark, rows):
    return spark.createDataFrame(rows, LANDING_LISTING)


def _ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour)


def test_rejected_and_latest(spark):
    listing = _listing(
        spark,
        [
            ("s3://z/1_demo-data-2025-01-01-product_data.csv", 10, _ts(1)),
            ("s3://z/2_demo-data-2025-01-01-product_data.csv.bak", 5, _ts(2)),
            ("s3://z/3_demo-data-2025-01-02-product_data.csv", 0, _ts(3)),
            ("s3://z/4_demo-data-2025-01-02-returns.csv", 7, _ts(3)),
            ("s3://z/other.csv", 7, _ts(3)),
            ("s3://z/5_demo-data-2025-01-03-transaction_line_item.csv", 9, _ts(4)),
            ("s3://z/6_demo-data-2025-01-03-transaction_line_item.csv", 9, _ts(4)),
        ],
    )
    rejected = {r["path"]: r["reason"] for r in landing.rejected_landing_files(listing).collect()}
    assert rejected == {
        "s3://z/1_demo-data-2025-01-01-product_data.csv": "superseded",
        "s3://z/3_demo-data-2025-01-02-product_data.csv": "empty",
        "s3://z/4_demo-data-2025-01-02-returns.csv": "unknown_table",
        "s3://z/other.csv": "unrouted",
        "s3://z/5_demo-data-2025-01-03-transaction_line_item.csv": "superseded",
    }
    latest = {r["table_name"]: r["path"] for r in landing.latest_files(listing).collect()}
    assert latest == {
        "product_data": "s3://z/2_demo-data-2025-01-01-product_data.csv.bak",
        "transaction_line_item": "s3://z/6_demo-data-2025-01-03-transaction_line_item.csv",
    }


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.route_files, landing_sql.ROUTE_FILES_SQL),
        (jobs.landing_file_report, landing_sql.LANDING_FILE_REPORT_SQL),
        (jobs.rejected_landing_files, landing_sql.REJECTED_LANDING_FILES_SQL),
    ],
    ids=["route_files", "landing_file_report", "rejected_landing_files"],
)
def test_landing_jobs_match_sql(spark, sf01, job, sql):
    assert same_rows(rows_of(job(spark, sf01)), sql_rows(duck(sf01), sql))


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return "file:" + path


HEADER = "transaction_line_item_id,transaction_id,customer_product_id,order_quantity,unit_cost,unit_price,list_price,line_total\n"


def test_csv_quoting_blanks_unicode_and_nulls(spark, workdir):
    text = (
        HEADER
        + '1,"T, 1","say ""x"", y",1.5000,1,2,3,10.2500\n'
        + "2, T2 ,Ä̈ngström  ,,,,,\n"
    )
    loc = _write(f"{workdir}/zone/demo-data-2025-01-01-transaction_line_item.csv", text)
    rows = landing.read_landing_csv(spark, [("s3://z/a.csv", loc)], TRANSACTION_LINE_ITEM).orderBy("transaction_line_item_id").collect()
    assert rows[0]["transaction_id"] == "T, 1"
    assert rows[0]["customer_product_id"] == 'say "x", y'
    assert rows[0]["line_total"] == Decimal("10.2500")
    assert rows[1]["transaction_id"] == " T2 "
    assert rows[1]["customer_product_id"] == "Ä̈ngström  "
    assert rows[1]["order_quantity"] is None and rows[1]["line_total"] is None
    assert {r["source_path"] for r in rows} == {"s3://z/a.csv"}


def test_csv_swapped_header_fails(spark, workdir):
    swapped = HEADER.replace("transaction_line_item_id,transaction_id", "transaction_id,transaction_line_item_id")
    loc = _write(f"{workdir}/zone/swapped.csv", swapped + "T1,1,P,1,1,1,1,1\n")
    with pytest.raises(Exception):
        landing.read_landing_csv(spark, [("s3://z/s.csv", loc)], TRANSACTION_LINE_ITEM).collect()


def test_csv_bad_decimal_fails(spark, workdir):
    loc = _write(f"{workdir}/zone/bad.csv", HEADER + "1,T,P,oops,1,1,1,1\n")
    with pytest.raises(Exception):
        landing.read_landing_csv(spark, [("s3://z/b.csv", loc)], TRANSACTION_LINE_ITEM).collect()


def test_csv_many_files_keep_their_paths(spark, workdir):
    pairs = []
    for i in range(5):
        loc = _write(f"{workdir}/zone/f{i}.csv", HEADER + f"{i},T,P,1,1,1,1,1\n{i},T,P,1,1,1,1,1\n")
        pairs.append((f"s3://z/f{i}.csv", loc))
    got = landing.read_landing_csv(spark, pairs, TRANSACTION_LINE_ITEM)
    counts = {r["source_path"]: r["count"] for r in got.groupBy("source_path").count().collect()}
    assert counts == {p: 2 for p, _ in pairs}


def test_parquet_scan_and_arrow_round_trip(spark, sf01):
    scanned = jobs.scan_parquet(spark, sf01)
    assert scanned.schema.fieldNames() == PRODUCT_DATA.fieldNames() + ["source_file"]
    lookup = spark.read.parquet(f"{sf01}/supplier_sku_lookup.parquet")
    back = arrow_round_trip(lookup)
    assert back.schema == lookup.schema
    assert same_rows(rows_of(back), rows_of(lookup))
    assert back.exceptAll(lookup).count() == 0 and lookup.exceptAll(back).count() == 0


def test_loadable_files_skip_empty_and_unrouted(spark):
    listing = _listing(
        spark,
        [
            ("s3://z/demo-data-2025-01-01-product_data.csv", 0, _ts(1)),
            ("s3://z/other.csv", 3, _ts(1)),
            ("s3://z/demo-data-2025-01-01-supplier_sku_lookup.csv", 3, _ts(1)),
        ],
    )
    got = [r["table_name"] for r in landing.loadable_files(listing).select("table_name").collect()]
    assert got == ["supplier_sku_lookup"]
    assert landing.loadable_files(listing).where(F.col("location") == F.col("path")).count() == 1


def test_list_zone_feeds_the_loaders(spark, workdir):
    _write(f"{workdir}/lz/a/1_demo-data-2025-01-01-transaction_line_item.csv", HEADER + "1,T,P,1,1,1,1,1\n")
    _write(f"{workdir}/lz/b/2_demo-data-2025-01-02-transaction_line_item.csv", HEADER + "2,T,P,1,1,1,1,2\n3,T,P,1,1,1,1,3\n")
    _write(f"{workdir}/lz/notes.txt", "not a delivery\n")
    listing = landing.list_zone(spark, f"{workdir}/lz")
    assert listing.count() == 3
    files = landing.loadable_files(listing)
    rows = landing.read_landing_csv(spark, files, TRANSACTION_LINE_ITEM)
    assert sorted(r["transaction_line_item_id"] for r in rows.collect()) == [1, 2, 3]
    assert {r["table_name"] for r in landing.latest_files(listing).collect()} == {"transaction_line_item"}


def _vet(spark, workdir, files):
    listing = spark.createDataFrame(
        [(f"s3://zone/{name}", _write(f"{workdir}/vet/{name}", text), table) for name, text, table in files],
        "path string, location string, table_name string",
    )
    report = landing.vet_landing_files(spark, listing, FILE_SCHEMAS)
    return {r["path"].split("/")[-1]: r for r in report.collect()}


def test_vetting_flags_headers_values_and_field_counts(spark, workdir):
    lines_ok = HEADER + "1,T,P,1.5,1,1,1,2.25\n2,T,P,,,,,\n"
    reordered = HEADER.replace("unit_cost,unit_price", "unit_price,unit_cost") + "1,T,P,1,1,1,1,1\n"
    upper = HEADER.upper() + "1,T,P,1,1,1,1,1\n"
    # a padded number, an id with letters, a decimal with grouping commas (accepted),
    # one that overflows decimal(18,4), and a short row
    bad = HEADER + '1,T,P, 1,1,1,1,1\nx9,T,P,1,1,1,1,1\n3,T,P,"1,000.5",1,1,1,1\n4,T,P,99999999999999999999,1,1,1,1\n5,T,P,1\n'
    products = "customer_product_id,product_name,sku,category_name\n" + 'P1,"Anvil, large",K1,tools\n'
    got = _vet(
        spark,
        workdir,
        [
            ("a_demo-data-2025-01-01-transaction_line_item.csv", lines_ok, "transaction_line_item"),
            ("b_demo-data-2025-01-02-transaction_line_item.csv", reordered, "transaction_line_item"),
            ("c_demo-data-2025-01-03-transaction_line_item.csv", upper, "transaction_line_item"),
            ("d_demo-data-2025-01-04-transaction_line_item.csv", bad, "transaction_line_item"),
            ("e_demo-data-2025-01-05-transaction_line_item.csv", HEADER, "transaction_line_item"),
            ("f_demo-data-2025-01-05-product_data.csv", products, "product_data"),
        ],
    )

    def summary(name):
        r = got[name]
        return (r["header_ok"], r["rows"], r["malformed_rows"], r["bad_values"], r["loadable"])

    assert summary("a_demo-data-2025-01-01-transaction_line_item.csv") == (True, 2, 0, 0, True)
    assert summary("b_demo-data-2025-01-02-transaction_line_item.csv") == (False, 1, 0, 0, False)
    # the loader compares header names ignoring case unless the session is case-sensitive
    assert summary("c_demo-data-2025-01-03-transaction_line_item.csv") == (True, 1, 0, 0, True)
    assert summary("d_demo-data-2025-01-04-transaction_line_item.csv") == (True, 5, 1, 3, False)
    assert summary("e_demo-data-2025-01-05-transaction_line_item.csv") == (True, 0, 0, 0, True)
    assert summary("f_demo-data-2025-01-05-product_data.csv") == (True, 1, 0, 0, True)
    assert got["b_demo-data-2025-01-02-transaction_line_item.csv"]["header"].split(",")[4] == "unit_price"
    assert got["a_demo-data-2025-01-01-transaction_line_item.csv"]["table_name"] == "transaction_line_item"


def test_vetting_agrees_with_the_loader(spark, workdir):
    good = HEADER + '1,T,P,"1,000.5",1,1,1,1\n2,T,P,-0.5,,,,-3\n'
    files = [("g_demo-data-2025-01-06-transaction_line_item.csv", good, "transaction_line_item")]
    assert _vet(spark, workdir, files)["g_demo-data-2025-01-06-transaction_line_item.csv"]["loadable"] is True
    rows = landing.read_landing_csv(spark, [("g", "file:" + f"{workdir}/vet/{files[0][0]}")], TRANSACTION_LINE_ITEM)
    assert rows.count() == 2
    bad = HEADER + "1,T,P, 1,1,1,1,1\n"
    files = [("h_demo-data-2025-01-07-transaction_line_item.csv", bad, "transaction_line_item")]
    assert _vet(spark, workdir, files)["h_demo-data-2025-01-07-transaction_line_item.csv"]["loadable"] is False
    with pytest.raises(Exception):
        landing.read_landing_csv(spark, [("h", "file:" + f"{workdir}/vet/{files[0][0]}")], TRANSACTION_LINE_ITEM).collect()


def test_vetting_reads_the_header_of_files_split_across_tasks(spark, workdir):
    body = "".join(f"{i},T{i:08d},P{i % 7},1.0000,2.0000,3.0000,4.0000,{i}.5000\n" for i in range(40000))
    files = [("i_demo-data-2025-01-08-transaction_line_item.csv", HEADER + body, "transaction_line_item")]
    spark.conf.set("spark.sql.files.maxPartitionBytes", 256 * 1024)
    try:
        r = _vet(spark, workdir, files)["i_demo-data-2025-01-08-transaction_line_item.csv"]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (r["header_ok"], r["rows"], r["malformed_rows"], r["bad_values"]) == (True, 40000, 0, 0)
