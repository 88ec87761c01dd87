"""Structured Streaming over order-line landing files.

New landing files routed to ``transaction_line_item`` are picked up by Spark's
file source, which records every file it has taken in the query's checkpoint.
Each sink writes a micro-batch to a folder named by its batch id, replacing any
earlier attempt, so a query stopped at any point and restarted from the same
checkpoint ends as if every file had been read exactly once.

* :func:`start_line_ingest` appends the rows of each new file to a staged table.
* :func:`start_key_totals` keeps lines, units and revenue per product key up to date.
  :func:`product_revenue`, :func:`supplier_revenue` and :func:`orphan_lines` are read from
  that one table, so no streamed line is ever joined.
* :func:`start_line_audit` keeps the null-revenue and repeated-id audits up to date.

The running totals are streaming aggregations in update mode: state holds one
row per group in the state store, each micro-batch emits only the groups it
changed, and readers take the latest version of each group
(:func:`latest_versions`). One batch costs in proportion to what arrived, not to the
table. Now and then the history is folded to one row per group (:func:`fold_updates`),
so reading it doesn't get slower with every batch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.routing import ROUTE_PATTERN
from tessera.operators import models
from tessera.operators.audits import AUDIT_SCHEMA
from tessera.plans.staging import Warehouse
from tessera.session import RECOMMENDED_CONF, session_settings
from tessera.sources.landing import CSV_OPTIONS
from tessera.sources.schemas import LINES, TRANSACTION_LINE_ITEM

#: A batch takes files of about so many bytes: every batch has a fixed cost, however little it reads,
#: so their number follows the data and not the number of files.
BYTES_PER_BATCH = 256 * 1024**2
#: After so many batches of a running total its history is folded.
FOLD_EVERY = 50
#: Running totals keep their state in so many parts at most. Every batch opens and stores each part,
#: however little has changed, so there are a few per executor and not as many as a large shuffle has.
STATE_PARTS = 24
#: State lies on the executors' disks, as it grows with the data; a batch stores only what it changed.
STATE_STORE = {
    k: v for k, v in RECOMMENDED_CONF.items() if k.startswith("spark.sql.streaming.stateStore.")
}


def line_file_stream(
    spark: SparkSession,
    zone: str,
    table: str = LINES,
    schema: T.StructType = TRANSACTION_LINE_ITEM,
    files_per_batch: int | None = None,
    pattern: str = ROUTE_PATTERN,
    mirror: tuple[str, str] | None = None,
    max_file_age: str = "36500d",
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Rows of landing files under ``zone`` routed to ``table``, as they arrive.

    Files are routed by their whole path, so one may lie in a folder that carries the delivery's
    name. The filter on the path lets Spark leave files of other tables, with other headers,
    unopened.

    Files are taken oldest first, about ``bytes_per_batch`` at a time, or
    ``files_per_batch`` files at a time if that is given; each file's
    header is checked by column name and every value must parse. Empty files
    yield no rows. Rows carry their file as ``source_path``; when ``zone`` is a
    mirror of the listed objects, ``mirror = (location_prefix, path_prefix)``
    turns a file's location back into its listed path.

    Files of any age are taken. Only a smaller ``max_file_age`` leaves out files whose
    time lies that far behind the newest one; it bounds the log of files already taken.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    stream = (
        spark.readStream.format("csv")
        .schema(schema)
        .options(**CSV_OPTIONS)
        .option("recursiveFileLookup", True)
        .option(*limit)
        .option("maxFileAge", max_file_age)
        .option("latestFirst", False)
        .load(zone)
    )
    file_path = F.col("_metadata.file_path")
    if mirror is not None:
        file_path = _listed_path(file_path, *mirror)
    # As in ``route``, but that searches twice, and this is asked of every row.
    routed = F.regexp_extract("source_path", pattern, 1) == F.lit(table)
    return stream.withColumn("source_path", file_path).where(routed)


def _listed_path(file_path: Column, location_prefix: str, path_prefix: str) -> Column:
    """``file_path`` with ``path_prefix`` for ``location_prefix``; local files may have ``file:`` or ``file://`` before it.

    Every row has it, so it compares and cuts, which costs far less than a search by pattern.
    """
    prefix = re.sub("^file:/+", "/", location_prefix)
    listed = file_path
    for start in (prefix, f"file:{prefix}", f"file://{prefix}"):
        cut = F.concat(F.lit(path_prefix), F.substring(file_path, len(start) + 1, 1 << 30))
        listed = F.when(file_path.startswith(start), cut).otherwise(listed)
    return listed


def _run(query, trigger: dict | None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return query.trigger(**trigger).start()


def _batch_folder(kind: str, ref: str, checkpoint: str) -> str:
    """The folder of one query's batches: a query that goes on from its checkpoint finds it again,
    and no other query writes there."""
    return f"{kind}-{ref}-{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}"


def start_line_ingest(
    lines: DataFrame,
    warehouse: Warehouse,
    ref: str,
    checkpoint: str,
    table: str = LINES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append streamed rows to ``table`` in ``ref``, one load per batch.

    Stages that change the table can be published into ``ref`` while the stream runs.
    """
    schema = T.StructType(lines.schema.fields)
    location = warehouse.attach_batches(ref, table, _batch_folder("stream", ref, checkpoint), schema, streamed=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        warehouse.write_batch(location, batch_id, batch)

    return _run(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def latest_versions(history: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The latest emitted version of each group in an update-mode history (``batch_id`` orders)."""
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return history.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def fold_updates(warehouse: Warehouse, ref: str, table: str, keys: Sequence[str]) -> None:
    """Store the update history ``table`` again with only the latest row of each group. Its stream may go on."""

    def folded(history: DataFrame) -> DataFrame:
        return latest_versions(history, keys, [c for c in history.columns if c not in keys]).select(history.columns)

    warehouse.rewrite(ref, table, folded)


def _start_updates(
    updates: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    ref: str,
    table: str,
    checkpoint: str,
    trigger: dict | None,
    fold_every: int,
    state_parts: int,
) -> StreamingQuery:
    spark = updates.sparkSession
    schema = T.StructType(updates.schema.fields + [T.StructField("batch_id", T.LongType())])
    folder = _batch_folder("updates", ref, checkpoint)
    location = warehouse.attach_batches(ref, table, folder, schema, replace=True, streamed=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        warehouse.write_batch(location, batch_id, batch.withColumn("batch_id", F.lit(batch_id).cast("long")))
        if (batch_id + 1) % fold_every == 0:
            fold_updates(warehouse, ref, table, keys)

    query = updates.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    parts = min(state_parts, int(spark.conf.get("spark.sql.shuffle.partitions")))
    with session_settings(spark, STATE_STORE | {"spark.sql.shuffle.partitions": str(parts)}):
        return _run(query, trigger)  # the query keeps the settings that it starts with


KEY_TOTALS = "line_totals_by_key"
KEY_VALUES = ["line_count", "order_quantity", "line_total"]


def start_key_totals(
    lines: DataFrame,
    warehouse: Warehouse,
    ref: str,
    checkpoint: str,
    table: str = KEY_TOTALS,
    trigger: dict | None = None,
    fold_every: int = FOLD_EVERY,
    state_parts: int = STATE_PARTS,
) -> StreamingQuery:
    """Running number of lines, units and revenue per product key (null is one key).

    A key that holds many lines is summed per task first and takes one row of state. State is kept
    in ``state_parts`` parts, or fewer if the session shuffles into fewer; a checkpoint keeps the
    number that it began with.
    """
    totals = lines.groupBy(models.KEY).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("order_quantity").alias("order_quantity"),
        F.sum("line_total").alias("line_total"),
    )
    return _start_updates(totals, [models.KEY], warehouse, ref, table, checkpoint, trigger, fold_every, state_parts)


def key_totals(warehouse: Warehouse, ref: str, table: str = KEY_TOTALS) -> DataFrame:
    """Current totals per product key kept by :func:`start_key_totals`."""
    return latest_versions(warehouse.read(ref, table), [models.KEY], KEY_VALUES)


def product_revenue(warehouse: Warehouse, ref: str, products: DataFrame, table: str = KEY_TOTALS) -> DataFrame:
    """Current product totals: the product model over the lines streamed so far."""
    return models.product_totals(key_totals(warehouse, ref, table), products)


def supplier_revenue(
    warehouse: Warehouse, ref: str, products: DataFrame, lookup: DataFrame, table: str = KEY_TOTALS
) -> DataFrame:
    """Current supplier totals: the supplier model over the lines streamed so far."""
    return models.supplier_totals(product_revenue(warehouse, ref, products, table), lookup)


def orphan_lines(warehouse: Warehouse, ref: str, products: DataFrame, table: str = KEY_TOTALS) -> DataFrame:
    """Lines and revenue so far per product key that matches no product row (null included),
    so that catalogue gaps show before the next model run."""
    known = products.select(models.KEY).where(F.col(models.KEY).isNotNull())
    orphans = key_totals(warehouse, ref, table).join(known, models.KEY, "left_anti")
    return orphans.select(models.KEY, "line_count", F.col("line_total").cast(models.UNITS_TYPE).alias("total_revenue"))


def start_line_audit(
    lines: DataFrame,
    warehouse: Warehouse,
    ref: str,
    checkpoint: str,
    table: str = "line_audit_updates",
    trigger: dict | None = None,
    fold_every: int = FOLD_EVERY,
    state_parts: int = STATE_PARTS,
) -> StreamingQuery:
    """Running order-line audits: rows and null revenues per line id, across all batches and
    restarts. Only ids that matter to an audit (seen twice, or with a null revenue) are
    written, so the history stays small. ``state_parts`` is as for :func:`start_key_totals`.
    Read the audits with :func:`line_audit`."""
    per_id = lines.groupBy("transaction_line_item_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("line_total").isNull()).alias("null_totals")
    )
    notable = per_id.where((F.col("rows") > 1) | (F.col("null_totals") > 0))
    keys = ["transaction_line_item_id"]
    return _start_updates(notable, keys, warehouse, ref, table, checkpoint, trigger, fold_every, state_parts)


def line_audit(warehouse: Warehouse, ref: str, table: str = "line_audit_updates") -> DataFrame:
    """The two order-line audits over everything streamed so far."""
    current = latest_versions(warehouse.read(ref, table), ["transaction_line_item_id"], ["rows", "null_totals"])
    sums = current.agg(
        F.coalesce(F.sum("null_totals"), F.lit(0)).cast("bigint").alias("null_totals"),
        F.count_if(F.col("transaction_line_item_id").isNotNull() & (F.col("rows") > 1)).alias("repeated_ids"),
    )

    def row(check: str, column: str, value: str) -> DataFrame:
        v = F.col(value).cast("bigint")
        return sums.select(
            F.lit(LINES).alias("table_name"),
            F.lit(check).alias("check_name"),
            F.lit(column).alias("column_name"),
            v.alias("violations"),
            (v == 0).alias("passed"),
        )

    out = row("not_null", "line_total", "null_totals").unionByName(
        row("unique", "transaction_line_item_id", "repeated_ids")
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in AUDIT_SCHEMA.fields])
