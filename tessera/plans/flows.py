"""The load-and-transform flow: gated loads into ``main`` and models in a sandbox stage.

* :func:`run_models` - both revenue models over a stage's tables, storing
  ``top_selling_suppliers`` there (and optionally ``top_selling_products``).
* :func:`write_audit_publish` - load landing files into a new stage, audit the
  written rows, publish to ``main`` only if every audit passes.
* :func:`interactive_load` - the manual variant: create and import each table,
  run the manual null check, publish.
* :func:`sandbox_transform` - open a stage from ``main`` and run the models there,
  leaving ``main`` untouched.
* :func:`medallion_flow` - the whole flow: gated load, then the sandbox transform.
* :func:`clean_history_flow` - the flow over all deliveries: bad rows are set aside,
  clean tables published, and each sale credited once per supplier.
* :func:`screen_deliveries` - publish order-line deliveries whose numbers look like
  those before them, and keep the others for review.
* :func:`load_lines_once` - store each order line once, whatever arrives again.
* :func:`store_supplier_revenue` and :func:`refresh_supplier_revenue` - keep supplier
  revenue up to date from added and withdrawn rows.

Audits read the stored load folders, not the input files, so what is published
is exactly what was checked. Only audit counts reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.frames import union_all
from tessera.operators import audits, drift, history, maintenance, models, single_load
from tessera.plans import ingest
from tessera.plans.staging import MAIN, Warehouse
from tessera.session import shared_work_dir
from tessera.sources import landing
from tessera.sources.schemas import FILE_SCHEMAS, LINES, LOOKUP, PRODUCTS, TABLE_NAMES


class ModelRunError(RuntimeError):
    """A model failed; the stage keeps its previous stored tables. The cause is chained."""


class AuditFailed(RuntimeError):
    """A load audit failed; nothing was published and the stage is kept for inspection."""

    def __init__(self, message: str, stage: str, report: list[dict]):
        super().__init__(message)
        self.stage = stage
        self.report = report


def new_ref(prefix: str) -> str:
    """A fresh ref name: the prefix plus a random suffix."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def run_models(warehouse: Warehouse, ref: str, store_products: bool = False) -> DataFrame:
    """Run product totals then supplier totals over ``ref``'s tables and store
    ``top_selling_suppliers`` in ``ref``, replacing its earlier contents.

    Returns the stored table read back. Any failure raises
    :class:`ModelRunError` carrying its cause, and the previously stored table
    stays in place because a new load only becomes current after its write
    finished.
    """
    try:
        products = models.product_totals(warehouse.read(ref, LINES), warehouse.read(ref, PRODUCTS))
        if store_products:
            warehouse.replace(ref, "top_selling_products", products)
            products = warehouse.read(ref, "top_selling_products")
        suppliers = models.supplier_totals(products, warehouse.read(ref, LOOKUP))
        warehouse.replace(ref, "top_selling_suppliers", suppliers)
    except Exception as exc:
        raise ModelRunError(f"model run on {ref!r} failed: {exc}") from exc
    return warehouse.read(ref, "top_selling_suppliers")


def key_gate(warehouse: Warehouse, ref: str) -> DataFrame:
    """The default load gate: no null product key in the stored product table."""
    return audits.not_null(warehouse.read(ref, PRODUCTS), PRODUCTS, "customer_product_id")


def full_gate(warehouse: Warehouse, ref: str) -> DataFrame:
    """All three load audits over the stored tables."""
    return audits.audit_report(warehouse.read(ref, PRODUCTS), warehouse.read(ref, LINES))


@dataclass
class LoadResult:
    stage: str
    published: bool
    report: DataFrame


def write_audit_publish(
    warehouse: Warehouse,
    listing: DataFrame,
    stage: str | None = None,
    gate: Callable[[Warehouse, str], DataFrame] = key_gate,
    tables: Sequence[str] = TABLE_NAMES,
    into: str = MAIN,
) -> LoadResult:
    """Load the listed landing files into a new stage, audit, and publish only on success.

    Each table is replaced in the stage by its last loadable file. The gate's
    audits run on the written rows. If every audit passes the stage is published
    to ``into``; otherwise ``into`` is unchanged and the stage stays readable.
    """
    warehouse.create_ref(into)
    stage = stage or new_ref("import")
    warehouse.open_stage(stage, from_ref=into)
    ingest.ingest_landing_files(warehouse, stage, listing, tables)
    report = gate(warehouse, stage)
    rows = [r.asDict() for r in report.collect()]
    passed = all(r["passed"] for r in rows)
    if passed:
        warehouse.publish(stage, into)
    return LoadResult(stage, passed, report.sparkSession.createDataFrame(rows, report.schema))


def interactive_load(
    warehouse: Warehouse, listing: DataFrame, stage: str | None = None, tables: Sequence[str] = TABLE_NAMES
) -> DataFrame:
    """The manual load: in a stage from ``main``, create each table from its last file and
    import that file, run the manual null check (which always reports 0), then publish.

    Returns ``(table_name, rows)`` as ``main`` shows them afterwards.
    """
    spark = warehouse.spark
    warehouse.create_ref(MAIN)
    stage = stage or new_ref("manual")
    warehouse.open_stage(stage, from_ref=MAIN)
    latest = {r["table_name"]: (r["path"], r["location"]) for r in landing.latest_files(listing, tables).collect()}
    for table in tables:
        if table not in latest:
            continue
        schema = ingest.create_table_from_file(warehouse, stage, table, latest[table][1], FILE_SCHEMAS[table])
        ingest.import_files(warehouse, stage, table, [latest[table]], schema)
    manual = audits.count_non_null_among_null(warehouse.read(stage, PRODUCTS)).first()["non_null_keys"]
    if manual != 0:
        raise AuditFailed(f"manual null check found {manual} keys", stage, [])
    warehouse.publish(stage, MAIN)
    parts = [
        warehouse.read(MAIN, t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        for t in tables
        if t in latest
    ]
    return union_all(spark, parts, "table_name string, rows bigint")


def sandbox_transform(warehouse: Warehouse, stage: str | None = None, store_products: bool = True) -> DataFrame:
    """Open a transform stage from ``main``, run both models there and leave it unpublished.

    Returns ``top_selling_suppliers`` read from the new stage, which stays
    readable by name; ``main`` is not changed.
    """
    stage = stage or new_ref("transform")
    warehouse.open_stage(stage, from_ref=MAIN)
    return run_models(warehouse, stage, store_products=store_products)


def medallion_flow(warehouse: Warehouse, listing: DataFrame, gate: Callable[[Warehouse, str], DataFrame] = key_gate) -> DataFrame:
    """Gated load of the landing files into ``main``, then the models in a fresh transform stage.

    Raises :class:`AuditFailed` when the gate fails, leaving ``main`` unchanged.
    Returns the stored supplier totals of the transform stage.
    """
    load = write_audit_publish(warehouse, listing, gate=gate)
    if not load.published:
        failed = [r.asDict() for r in load.report.collect() if not r["passed"]]
        raise AuditFailed(f"load audit failed, nothing published: {failed}", load.stage, failed)
    return sandbox_transform(warehouse)


def clean_history_flow(
    warehouse: Warehouse, lines: DataFrame, products: DataFrame, lookup: DataFrame, file_column: str = "source_file"
) -> DataFrame:
    """Supplier revenue over all deliveries, however often any of them arrived.

    Rows equal in all columns but ``file_column`` count once. Products without a key, and lines
    without revenue or whose id another line also has, go to the tables ``quarantined_products``
    and ``quarantined_lines`` of a stage of their own, with the reason. The clean tables are written to an
    import stage, pass all three load audits there and are published to ``main``. The supplier table
    is stored in a further stage, which stays unpublished, and returned as read back.

    Raises :class:`AuditFailed`, leaving ``main`` unchanged, if an audit fails.
    """
    lines, products, lookup = (df.drop(file_column).distinct() for df in (lines, products, lookup))
    # The steps below read the lines several times; stored, they are made distinct only once.
    path = shared_work_dir(warehouse.spark, "distinct-lines")
    lines.write.parquet(path)
    lines = warehouse.spark.read.parquet(path)
    clean_lines, bad_lines = audits.quarantine_split(lines, need_key=False)
    keyed = F.col(models.KEY).isNotNull()
    warehouse.create_ref(MAIN)
    quarantine = new_ref("quarantine")
    warehouse.create_ref(quarantine)
    warehouse.replace_all(
        quarantine,
        {
            "quarantined_lines": bad_lines,
            "quarantined_products": products.where(~keyed).withColumn("reason", F.lit("null_key")),
        },
    )
    stage = warehouse.open_stage(new_ref("import"), from_ref=MAIN)
    warehouse.replace_all(stage, {LINES: clean_lines, PRODUCTS: products.where(keyed), LOOKUP: lookup})
    failed = [r.asDict() for r in full_gate(warehouse, stage).collect() if not r["passed"]]
    if failed:
        raise AuditFailed(f"load audit failed, nothing published: {failed}", stage, failed)
    warehouse.publish(stage, MAIN)

    transform = warehouse.open_stage(new_ref("transform"), from_ref=MAIN)
    once = models.supplier_totals_once(*(warehouse.read(transform, t) for t in (LINES, PRODUCTS, LOOKUP)))
    warehouse.replace(transform, "top_selling_suppliers", once)
    return warehouse.read(transform, "top_selling_suppliers")


def screen_deliveries(warehouse: Warehouse, lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Publishes the deliveries that have no shifted measure; see :func:`tessera.operators.drift.compare_deliveries`.

    Their lines replace those in ``main``. The others are kept as ``held_back_lines`` of a review
    stage, together with the comparison, ``delivery_comparison``, which is returned as read back.
    """
    warehouse.create_ref(MAIN)
    review = new_ref("review")
    warehouse.create_ref(review)
    warehouse.replace(review, "delivery_comparison", drift.compare_deliveries(lines, listing))
    compared = warehouse.read(review, "delivery_comparison")
    shifted = compared.where("shifted").select("source_path").distinct()
    held_back = F.col("source_file").eqNullSafe(F.col("source_path"))
    warehouse.replace(review, "held_back_lines", lines.join(shifted, held_back, "left_semi"))
    stage = warehouse.open_stage(new_ref("import"), from_ref=MAIN)
    warehouse.replace(stage, LINES, lines.join(shifted, held_back, "left_anti"))
    warehouse.publish(stage, MAIN)
    return compared


def revenue_by_version(warehouse: Warehouse, lines: DataFrame, products: DataFrame, listing: DataFrame) -> DataFrame:
    """Sales credited to the product description of their business date.

    The history of descriptions is stored as ``product_versions`` in ``main``; see :mod:`tessera.operators.history`.
    """
    warehouse.create_ref(MAIN)
    warehouse.replace(MAIN, "product_versions", history.product_versions(products, listing))
    return history.revenue_by_version(lines, warehouse.read(MAIN, "product_versions"))


def load_lines_once(warehouse: Warehouse, lines: DataFrame, listing: DataFrame, ref: str = MAIN) -> DataFrame:
    """Adds the lines of new deliveries to the stored ones, each line once; see :mod:`tessera.operators.single_load`.

    Ids in the stored table are unique. Lines that don't fit it go to ``set_aside_lines``, with their
    ``row_count``. Deliveries may come together or one by one, and one that comes again stores nothing
    new. Returns per delivery how many of its rows were ``stored``, ``repeated`` and ``set_aside``.
    """
    spark = warehouse.spark
    warehouse.create_ref(ref)
    aside = lines.select("source_file", F.struct(*[c for c in lines.columns if c != "source_file"]).alias("line"), F.lit(0).cast("long").alias("row_count"))
    for table, schema in ((LINES, lines.schema), ("set_aside_lines", aside.schema)):
        if not warehouse.has_table(ref, table):
            warehouse.create_empty(ref, table, schema)
    stored, set_aside = warehouse.read(ref, LINES), warehouse.read(ref, "set_aside_lines")
    path = shared_work_dir(spark, "judged-lines")
    single_load.judge_lines(lines, listing, stored, set_aside).write.parquet(path)
    judged = spark.read.parquet(path)
    # The stored lines come first: if the rest breaks off, loading again decides as before.
    warehouse.append(ref, LINES, judged.where("is_first").select("line.*", "source_file").select(lines.columns))
    known = set_aside.select("source_file").distinct()
    warehouse.append(ref, "set_aside_lines", judged.where("NOT is_same").join(known, "source_file", "left_anti").select(aside.columns))
    first = F.col("is_first").cast("long")
    return judged.groupBy(F.col("source_file").alias("source_path")).agg(
        F.sum(first).alias("stored"),
        F.sum(F.when(F.col("is_same"), F.col("row_count") - first).otherwise(0)).alias("repeated"),
        F.sum(F.when(F.col("is_same"), 0).otherwise(F.col("row_count"))).alias("set_aside"),
    )


def _sums_table(table: str) -> str:
    return f"{table}_sums"


def store_supplier_revenue(warehouse: Warehouse, rows: Mapping[str, DataFrame], ref: str = MAIN) -> DataFrame:
    """Stores ``supplier_revenue`` over the rows of the three tables, with the sums that keep it up to date."""
    warehouse.create_ref(ref)
    warehouse.replace_all(ref, {_sums_table(t): maintenance.row_sums(t, rows[t]) for t in maintenance.SUMS})
    sums = {t: warehouse.read(ref, _sums_table(t)) for t in maintenance.SUMS}
    warehouse.replace(ref, "supplier_revenue", maintenance.supplier_sums(sums))
    return warehouse.read(ref, "supplier_revenue")


def refresh_supplier_revenue(
    warehouse: Warehouse, added: Mapping[str, DataFrame], withdrawn: Mapping[str, DataFrame], ref: str = MAIN
) -> DataFrame:
    """Brings ``supplier_revenue`` up to date after rows of the three tables were added or withdrawn.

    Withdrawn rows must have been counted before. The result equals that of a full run; see
    :mod:`tessera.operators.maintenance`. The revenue and its sums change together or not at all.
    """
    spark = warehouse.spark
    before, changes, after, paths = {}, {}, {}, shared_work_dir(spark, "changed-sums")
    for table, (by, sums) in maintenance.SUMS.items():
        parts = [maintenance.row_sums(table, rows[table], sign) for rows, sign in ((added, 1), (withdrawn, -1)) if table in rows]
        before[table] = warehouse.read(ref, _sums_table(table))
        if not parts:
            parts = [before[table].limit(0)]
        changed = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        changed.write.parquet(f"{paths}/{table}")
        changes[table] = spark.read.parquet(f"{paths}/{table}")
        after[table] = maintenance.added_up([before[table], changes[table]], by, sums)
    parts = [warehouse.read(ref, "supplier_revenue"), *maintenance.supplier_changes(before, changes, after)]
    revenue = maintenance.added_up(parts, maintenance.NAME, ["pairs", "revenue"])
    warehouse.replace_all(ref, {"supplier_revenue": revenue, **{_sums_table(t): after[t] for t in after}})
    return warehouse.read(ref, "supplier_revenue")
