"""The landing zone: routing objects to tables, choosing what to load, and scanning files.

A landing zone is described by its listing, a DataFrame of ``(path, size_bytes,
modified_at)`` with one row per object. ``path`` is the object's URI as the
listing reports it. An optional ``location`` column gives the URI to read the
object from when it differs (for example a mirror of the zone); rows read from
a file are always reported with its listing ``path``.

Loadable files (``L``): objects routed to one of the known tables, with
``size_bytes > 0``, in arrival order (``modified_at``, then ``path``). A replacing
load keeps only the last file of each table; an appending load takes them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pandas as pd
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.frames import union_all
from tessera.functions.routing import ROUTE_PATTERN, route
from tessera.sources.schemas import TABLE_NAMES

REJECT_REASONS = ("unrouted", "unknown_table", "empty", "superseded")

# Largest file list (paths plus locations, in bytes) joined to scanned rows by broadcast.
MAX_BROADCAST_INDEX_BYTES = 64 * 1024 * 1024


def _location(listing: DataFrame) -> Column:
    return F.col("location") if "location" in listing.columns else F.col("path")


def list_zone(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """The listing of a landing folder: ``(path, size_bytes, modified_at)`` for every file
    under ``root`` whose name matches ``glob``, found by a distributed file listing.

    File contents are not read (only the listing columns are selected). Spark's
    file listing skips zero-byte files, so empty objects do not appear; they
    would be rejected as empty anyway.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return files.select(
        F.col("path"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def route_files(listing: DataFrame, pattern: str = ROUTE_PATTERN) -> DataFrame:
    """``(path, table_name)`` for every listed object; null table when the name does not route."""
    return listing.select("path", route("path", pattern).alias("table_name"))


def landing_file_report(listing: DataFrame, pattern: str = ROUTE_PATTERN) -> DataFrame:
    """Per routed table name (null for unrouted objects): files, empty files, bytes and arrival range."""
    return (
        listing.withColumn("table_name", route("path", pattern))
        .groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
            F.sum("size_bytes").cast("bigint").alias("total_bytes"),
            F.min("modified_at").alias("first_arrival"),
            F.max("modified_at").alias("last_arrival"),
        )
    )


def loadable_files(
    listing: DataFrame, tables: Sequence[str] = TABLE_NAMES, pattern: str = ROUTE_PATTERN
) -> DataFrame:
    """The loadable files ``L``: ``(table_name, path, location, size_bytes, modified_at)``,
    routed to ``tables`` and non-empty. Order them with :func:`arrival_order`."""
    return (
        listing.withColumn("table_name", route("path", pattern))
        .where(F.col("table_name").isin(list(tables)) & (F.col("size_bytes") > 0))
        .select("table_name", "path", _location(listing).alias("location"), "size_bytes", "modified_at")
    )


def arrival_order() -> list[Column]:
    return [F.col("modified_at").asc(), F.col("path").asc()]


def latest_files(
    listing: DataFrame, tables: Sequence[str] = TABLE_NAMES, pattern: str = ROUTE_PATTERN
) -> DataFrame:
    """The last loadable file of each table, ``(table_name, path, location)``.

    An aggregate per table rather than a global sort, so the listing is never
    funnelled through one task.
    """
    arrival = F.struct("modified_at", "path")
    return (
        loadable_files(listing, tables, pattern)
        .groupBy("table_name")
        .agg(
            F.max_by("path", arrival).alias("path"),
            F.max_by("location", arrival).alias("location"),
        )
    )


def rejected_landing_files(
    listing: DataFrame, tables: Sequence[str] = TABLE_NAMES, pattern: str = ROUTE_PATTERN
) -> DataFrame:
    """Every listed object a replacing load skips, with its routed table and the first reason:

    ``unrouted`` (the name does not route), ``unknown_table`` (routes to a table
    not loaded here), ``empty`` (zero bytes) or ``superseded`` (a later loadable
    file exists for the same table). Each table's last loadable file is loaded
    and not listed.

    The latest files form one row per table, a size fixed by ``tables``, so the
    comparison with them is a broadcast join of at most that many rows.
    """
    latest = F.broadcast(
        latest_files(listing, tables, pattern).select(
            F.col("table_name").alias("latest_table"), F.col("path").alias("latest_path")
        )
    )
    routed = listing.select("path", "size_bytes", route("path", pattern).alias("table_name"))
    joined = routed.join(latest, routed["table_name"] == latest["latest_table"], "left")
    reason = (
        F.when(F.col("table_name").isNull(), F.lit("unrouted"))
        .when(~F.col("table_name").isin(list(tables)), F.lit("unknown_table"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .when(F.col("path") != F.col("latest_path"), F.lit("superseded"))
    )
    return joined.select("path", "table_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def file_locations(files: DataFrame) -> list[tuple[str, str]]:
    """``(path, location)`` pairs of a file DataFrame, brought to the driver to plan a scan.

    This is file metadata, the same list Spark's own file index builds on the
    driver; no data rows move.
    """
    loc = _location(files)
    return [(r["path"], r["location"]) for r in files.select("path", loc.alias("location")).distinct().collect()]


# Options of every landing CSV read: headed, comma-separated, quoted with ``"``
# and doubled inner quotes, header checked against the schema by column name,
# failing on any value that does not parse, keeping leading and trailing blanks.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_reader(spark: SparkSession, schema: T.StructType, multi_line: bool = False):
    """A CSV reader for landing files typed by ``schema`` (see ``CSV_OPTIONS``).

    An empty field reads as null. ``multi_line`` allows quoted line breaks at the
    cost of reading each file in one task.
    """
    return spark.read.format("csv").schema(schema).options(**CSV_OPTIONS).option("multiLine", multi_line)


def read_landing_csv(
    spark: SparkSession,
    files: DataFrame | Iterable[tuple[str, str]],
    schema: T.StructType,
    path_column: str = "source_path",
    multi_line: bool = False,
) -> DataFrame:
    """Read landing CSV files into typed rows tagged with their listing path.

    ``files`` is a DataFrame with ``path`` (and optionally ``location``) or an
    iterable of ``(path, location)`` pairs. All files are read by one scan; each
    row's file comes from the hidden ``_metadata.file_path`` column and is mapped
    back to its listing path with a join against the file list. The list is
    already on the driver, so its size is known exactly: it is broadcast when
    under ``MAX_BROADCAST_INDEX_BYTES`` and shuffled otherwise, never shipped
    blind. A row whose file cannot be matched fails the job instead of being
    dropped.
    """
    pairs = file_locations(files) if isinstance(files, DataFrame) else list(files)
    if not pairs:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField(path_column, T.StringType())]))
    locations = sorted({loc for _, loc in pairs})
    rows = csv_reader(spark, schema, multi_line).load(locations).withColumn("_file", F.col("_metadata.file_path"))
    return _with_listing_paths(spark, rows, pairs, path_column).select(*schema.fieldNames(), path_column)


def read_checked_csv(
    spark: SparkSession, locations: Sequence[str], kept: str, schema: T.StructType, checked: Observation
) -> DataFrame:
    """The rows of the file at ``kept``, while the rows of all ``locations`` are checked in the same scan.

    Once the rows are written, ``checked`` holds ``bad_records``: those in any of the files with too
    many or too few fields or a value that does not parse. A wrong header fails the scan.
    """
    rows = (
        spark.read.format("csv")
        .schema(T.StructType([*schema.fields, T.StructField("_malformed", T.StringType())]))
        .options(**{**CSV_OPTIONS, "mode": "PERMISSIVE"})
        .option("columnNameOfCorruptRecord", "_malformed")
        .load(sorted(set(locations)))
        .withColumn("_file", F.col("_metadata.file_path"))
    )
    counted = rows.observe(checked, F.count_if(F.col("_malformed").isNotNull()).alias("bad_records"))
    return counted.where(F.col("_file") == kept).select(*schema.fieldNames())


def _with_listing_paths(spark: SparkSession, rows: DataFrame, pairs: list[tuple[str, str]], path_column: str) -> DataFrame:
    """Add each scanned row's listing path, matched on the ``_file`` it was read from.

    The file list is already on the driver, so its size is known exactly: it is
    broadcast when under ``MAX_BROADCAST_INDEX_BYTES`` and shuffled otherwise. A
    row whose file is not in the list fails the job instead of being dropped.
    """
    index = spark.createDataFrame(
        [(loc, p) for p, loc in pairs],
        T.StructType([T.StructField("_file", T.StringType()), T.StructField(path_column, T.StringType())]),
    )
    index_bytes = sum(len(p.encode()) + len(loc.encode()) + 64 for p, loc in pairs)
    if index_bytes <= MAX_BROADCAST_INDEX_BYTES:
        index = F.broadcast(index)
    listed = F.coalesce(
        F.col(path_column), F.raise_error(F.concat(F.lit("read a file missing from the file list: "), F.col("_file")))
    )
    return rows.join(index, "_file", "left").withColumn(path_column, listed)


def compared_names(spark: SparkSession, names: Iterable[str]) -> list[str]:
    """Column names as headers are compared: exactly, or ignoring case unless
    ``spark.sql.caseSensitive`` is on, which is also the CSV reader's own rule."""
    exact = (spark.conf.get("spark.sql.caseSensitive", "false") or "false").lower() == "true"
    return [n if exact else n.lower() for n in names]


def _value_fails(raw: Column, dtype: T.DataType) -> Column:
    """True when a non-null CSV field would not parse as ``dtype`` under the landing options.

    Mirrors the CSV reader's rules: numbers may not carry surrounding blanks, and
    decimals may use grouping commas. (The reader also accepts non-ASCII digits
    in whole numbers; those are counted as failures here.)
    """
    if isinstance(dtype, T.StringType):
        return F.lit(False)
    text = F.regexp_replace(raw, ",", "") if isinstance(dtype, T.DecimalType) else raw
    padded = raw.rlike(r"^[\s\p{Cntrl}]|[\s\p{Cntrl}]$")
    return raw.isNotNull() & (padded | text.try_cast(dtype).isNull())


def vet_landing_files(
    spark: SparkSession,
    files: DataFrame,
    schemas: Mapping[str, T.StructType],
) -> DataFrame:
    """Check loadable landing files before any table is written.

    ``files`` has ``path``, ``table_name`` (a key of ``schemas``) and optionally
    ``location``. One row per file: ``path``, ``table_name``, ``header_ok`` (the
    first record names the table's columns in order, compared as the loader
    compares them: exactly, or ignoring case unless ``spark.sql.caseSensitive``),
    ``header`` (the first record's fields joined by commas), ``rows`` (records after the header),
    ``malformed_rows`` (records with more or fewer fields than the table has),
    ``bad_values`` (fields that would not parse as their column's type) and
    ``loadable`` (all three checks pass, so a ``FAILFAST`` load would accept it).

    Each table's files are read by one scan with every column as a string and
    the header kept as a record. A file's header is the first record of its split
    at offset 0, found by the lowest row id (row ids rise in reading order within
    a task); the per-file sums run with map-side partial aggregation, and the
    header's own counts are subtracted, so no file is gathered into one task.
    """
    reports = []
    for table, schema in schemas.items():
        pairs = file_locations(files.where(F.col("table_name") == table))
        if not pairs:
            continue
        names = schema.fieldNames()
        as_text = T.StructType(
            [T.StructField(n, T.StringType()) for n in names] + [T.StructField("_malformed", T.StringType())]
        )
        scanned = (
            spark.read.format("csv")
            .schema(as_text)
            .options(**{**CSV_OPTIONS, "header": "false", "mode": "PERMISSIVE"})
            .option("columnNameOfCorruptRecord", "_malformed")
            .load(sorted({loc for _, loc in pairs}))
            .select(
                "*",
                F.col("_metadata.file_path").alias("_file"),
                (F.col("_metadata.file_block_start") == 0).alias("_first_split"),
                F.monotonically_increasing_id().alias("_row_id"),
            )
        )
        bad = sum((_value_fails(F.col(f.name), f.dataType).cast("int") for f in schema.fields), F.lit(0))
        record = scanned.select(
            "_file",
            F.when(F.col("_first_split"), F.col("_row_id")).alias("_header_order"),
            F.array(*[F.col(n) for n in names]).alias("_fields"),
            F.col("_malformed").isNotNull().cast("int").alias("_is_malformed"),
            bad.alias("_bad"),
        )
        per_file = record.groupBy("_file").agg(
            F.count(F.lit(1)).alias("_records"),
            F.sum("_is_malformed").alias("_malformed_records"),
            F.sum("_bad").alias("_bad_values"),
            F.min_by(F.struct("_fields", "_is_malformed", "_bad"), "_header_order").alias("_head"),
        )
        expected = F.array(*[F.lit(n) for n in compared_names(spark, names)])
        header_fields = F.col("_head._fields")
        exact = compared_names(spark, ["A"]) == ["A"]
        compared = header_fields if exact else F.transform(header_fields, lambda v: F.lower(v))
        header_ok = (F.col("_head._is_malformed") == 0) & F.coalesce(compared == expected, F.lit(False))
        report = _with_listing_paths(spark, per_file, pairs, "path").select(
            "path",
            F.lit(table).alias("table_name"),
            header_ok.alias("header_ok"),
            F.array_join(header_fields, ",", "").alias("header"),
            (F.col("_records") - 1).alias("rows"),
            (F.col("_malformed_records") - F.col("_head._is_malformed")).cast("bigint").alias("malformed_rows"),
            (F.col("_bad_values") - F.col("_head._bad")).cast("bigint").alias("bad_values"),
        )
        reports.append(
            report.withColumn(
                "loadable", F.col("header_ok") & (F.col("malformed_rows") == 0) & (F.col("bad_values") == 0)
            )
        )
    return union_all(spark, reports, VETTING_REPORT)


VETTING_REPORT = (
    "path string, table_name string, header_ok boolean, header string, "
    "rows bigint, malformed_rows bigint, bad_values bigint, loadable boolean"
)


def _arrow_type(dtype: T.DataType) -> str:
    """The name Arrow gives the column type of a Parquet file that holds ``dtype``."""
    if isinstance(dtype, T.DecimalType):
        return f"decimal128({dtype.precision}, {dtype.scale})"
    return {"bigint": "int64", "int": "int32"}.get(dtype.simpleString(), dtype.simpleString())


def misfit_parquet_files(spark: SparkSession, files: DataFrame, schema: T.StructType) -> DataFrame:
    """Parquet files ``(path, location)`` whose columns are not exactly those of ``schema``.

    Returns ``path`` and ``columns`` (names with types, as found). Order does not matter; a
    missing or extra column or another type does. Tasks read only the files' footers.
    """
    wanted = {f.name: _arrow_type(f.dataType) for f in schema.fields}

    def misfits(batches):
        for batch in batches:
            found = []
            for path, location in zip(batch["path"], batch["location"]):
                system, name = pafs.FileSystem.from_uri(location)
                columns = [(c.name, str(c.type)) for c in pq.read_schema(name, filesystem=system)]
                if len(columns) != len(wanted) or dict(columns) != wanted:
                    found.append((path, ", ".join(f"{n} {t}" for n, t in columns)))
            yield pd.DataFrame(found, columns=["path", "columns"])

    return files.select("path", _location(files).alias("location")).mapInPandas(misfits, "path string, columns string")


def read_parquet_deliveries(
    spark: SparkSession, files: DataFrame, schema: T.StructType, path_column: str = "source_path"
) -> DataFrame:
    """Rows of Parquet deliveries ``(path, location)``, columns matched by name, tagged with their path."""
    pairs = file_locations(files)
    if not pairs:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField(path_column, T.StringType())]))
    rows = spark.read.schema(schema).parquet(*sorted({loc for _, loc in pairs}))
    rows = rows.withColumn("_file", F.col("_metadata.file_path"))
    return _with_listing_paths(spark, rows, pairs, path_column).select(*schema.fieldNames(), path_column)


def read_landing_parquet(spark: SparkSession, locations: Sequence[str] | str) -> DataFrame:
    """Read Parquet landing objects unchanged: every row and column, types as written."""
    return spark.read.parquet(*([locations] if isinstance(locations, str) else list(locations)))
