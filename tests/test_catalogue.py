"""Key suggestions, product history, delivery screening and sourcing, against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.operators import drift, history_sql, restated_sql, shifts_sql, sourcing_sql, spelling, spelling_sql
from tessera.plans import flows
from tessera.plans.staging import MAIN, Warehouse
from tests.helpers import duck, rows_of, same_rows, sql_rows

FILE = "s3://z/{}_demo-data-2025-01-{}-{}.csv"


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.suggest_product_keys, spelling_sql.SUGGESTED_KEYS_SQL),
        (jobs.apportioned_supplier_revenue, sourcing_sql.APPORTIONED_REVENUE_SQL),
        (jobs.sourcing_savings, sourcing_sql.SOURCING_SAVINGS_SQL),
        (jobs.sales_level_shifts, shifts_sql.SALES_LEVEL_SHIFTS_SQL),
        (jobs.restated_monthly_revenue, restated_sql.RESTATED_MONTHLY_REVENUE_SQL),
    ],
)
def test_jobs_match_sql(spark, sf01, job, sql):
    assert same_rows(rows_of(job(spark, sf01)), sql_rows(duck(sf01), sql))


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_of_any_length_equal_brute_force(spark):
    rng = random.Random(3)
    # Made-up keys: short, long and around the length from which keys are indexed by thirds.
    known = {"", "a", "é漢", "AbCd-0000000001"} | {"".join(rng.choices("ab", k=n)) for n in [1, 2, 3, 5, 8, 22, 23, 24, 25, 26, 27, 40] * 3}
    orphans = {"b ", "ABCd-0000000001", "é漢字x"}
    for key in sorted(known):
        for _ in range(3):
            text = list(key)
            for _ in range(rng.randint(1, 3)):
                at = rng.randint(0, len(text))
                text[at : at + rng.randint(0, 1)] = rng.choices("abc", k=rng.randint(0, 1))
            orphans.add("".join(text))
    lines = spark.createDataFrame([(k,) for k in [*orphans, *known, None] * 2], "customer_product_id string")
    products = spark.createDataFrame([(k,) for k in [*known, None] * 2], "customer_product_id string")
    want = {(o, k, n) for o in orphans - known for k in known if (n := _edits(o, k)) <= 2}
    got = [tuple(r) for r in spelling.suggest_keys(lines, products).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_versions_match_sql(spark, sf001, workdir):
    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("transaction_line_item", "product_data", "landing_files")]
    got = flows.revenue_by_version(Warehouse(spark, f"{workdir}/w", "versions"), *tables)
    assert same_rows(rows_of(got), sql_rows(duck(sf001), history_sql.REVENUE_BY_VERSION_SQL))


def test_shifted_deliveries_are_held_back(spark, sf001, workdir):
    """Distances against sorting all earlier values; one delivery's prices are a hundredfold, made up for the test."""
    lines = spark.read.parquet(f"{sf001}/transaction_line_item.parquet")
    listing = spark.read.parquet(f"{sf001}/landing_files.parquet")
    arrived = {r.path: r.modified_at for r in listing.collect()}
    files = sorted({r.source_file for r in lines.select("source_file").distinct().collect()}, key=lambda f: (f in arrived, arrived.get(f), f))
    wrong = files[len(files) // 2]
    price = F.when(F.col("source_file") == wrong, F.col("unit_price") * 100).otherwise(F.col("unit_price"))
    lines = lines.withColumn("unit_price", price.cast("decimal(18,4)"))
    warehouse = Warehouse(spark, f"{workdir}/w", "screened")
    got = {(r.source_path, r.measure): r for r in flows.screen_deliveries(warehouse, lines, listing).collect()}
    table = lines.select("source_file", *[F.col(m).cast("double") for m in drift.MEASURES]).toPandas()
    assert len(got) == len(files) * len(drift.MEASURES)
    for measure in drift.MEASURES:
        earlier = np.zeros(0)
        for file in files:
            values = np.sort(table.loc[table["source_file"] == file, measure].dropna().to_numpy())
            row = got[file, measure]
            assert row.value_count == len(values)
            if len(values) and len(earlier):
                points = np.concatenate([values, earlier])
                shares = [np.searchsorted(x, points, "right") / len(x) for x in (values, earlier)]
                assert abs(row.distance - np.abs(shares[0] - shares[1]).max()) <= 0.02
            else:
                assert row.distance is None and not row.shifted
            earlier = np.sort(np.concatenate([earlier, values]))
    held = {file for (file, _), r in got.items() if r.shifted}
    assert got[wrong, "unit_price"].shifted == (got[wrong, "unit_price"].value_count >= 30)
    published = warehouse.read(MAIN, "transaction_line_item")
    assert published.count() == (~table["source_file"].isin(held)).sum()
