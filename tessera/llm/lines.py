"""Lines that many documents share, found over batches of documents and dropped everywhere.

What is known of earlier batches is kept as runs: tables of line hashes with the number of
documents that hold them, bucketed and sorted by hash. A new batch is anti-joined with the
lines that are already known to be common, which needs no shuffle of the runs, and the rest
becomes a run of its own. Runs of one level are merged into one of the next once there are a
few of them, so their number grows with the logarithm of the batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scratch import stored

#: A line found in so many documents is dropped from all of them.
MIN_DOCUMENTS = 10
BATCHES = 4
RUNS_PER_LEVEL = 3

BLANKS = " \t\n\x0b\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """A hash of the line without blanks at its ends and with A-Z lower-cased; null for a blank line."""
    bare = F.translate(F.btrim(line, F.lit(BLANKS)), _CAPITALS, _CAPITALS.lower())
    return F.when(bare != "", F.struct(F.xxhash64(bare).alias("a"), F.hash(bare).alias("b")))


class LineRuns:
    """Counts of documents per line, ``line, documents``, over all batches added so far."""

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS):
        self.spark, self.min_documents = spark, min_documents
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _store(self, counts: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        counts.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line").saveAsTable(name)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)

    def _merged(self, names: list[str]) -> DataFrame:
        # Merge joins, as a union of bucketed tables loses groups when Spark takes it for bucketed too.
        merged = self.spark.table(names[0])
        for name in names[1:]:
            run = self.spark.table(name).withColumnRenamed("documents", "more")
            both = F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))
            merged = merged.join(run, "line", "full").select("line", both.alias("documents"))
        return merged

    def _compact(self) -> None:
        for level, names in enumerate(self.levels):
            if len(names) >= RUNS_PER_LEVEL:
                self._store(self._merged(names), level + 1)
                for name in names:
                    self.spark.sql(f"DROP TABLE {name}")
                names.clear()

    def add(self, counts: DataFrame) -> None:
        """Adds a batch's ``line, documents``; lines already known to be common need no more counting."""
        for names in self.levels:
            for name in names:
                common = self.spark.table(name).where(F.col("documents") >= self.min_documents)
                counts = counts.join(common, "line", "left_anti")
        self._store(counts, 0)
        self._compact()

    def common(self) -> DataFrame:
        """The lines found in at least ``min_documents`` documents."""
        names = [name for level in self.levels for name in level]
        return self._merged(names).where(F.col("documents") >= self.min_documents).select("line")

    def drop(self) -> None:
        """Removes the runs."""
        for names in self.levels:
            for name in names:
                self.spark.sql(f"DROP TABLE {name}")
        self.levels = [[]]


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def common_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Places of common lines: ``doc_id, text_hash, places`` (from 1, ascending) of documents that hold any."""
    spark = documents.sparkSession
    hashed = stored(
        documents.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.transform(split_lines(F.col("text")), line_key).alias("lines"),
        ).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))),
        "lines",
    )
    runs = LineRuns(spark, min_documents)
    for batch in range(batches):
        lines = hashed.where(F.col("batch") == batch).select(F.explode(F.array_distinct("lines")).alias("line"))
        counts = lines.where(F.col("line").isNotNull()).groupBy("line").agg(F.count(F.lit(1)).alias("documents"))
        runs.add(counts)
    common = stored(runs.common(), "common-lines")
    runs.drop()
    placed = hashed.select("doc_id", "text_hash", F.posexplode("lines").alias("place", "line")).where("line IS NOT NULL")
    return (
        placed.join(common, "line", "left_semi")
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set(F.col("place") + 1)).alias("places"))
    )


def without_places(lines: Column, places: Column) -> Column:
    """``lines`` but for those at ``places``: the stretches between them, put together."""
    ends = F.concat(F.array(F.lit(0)), places, F.array(F.size(lines) + 1))
    between = F.transform(
        F.sequence(F.lit(1), F.size(places) + 1),
        lambda k: F.slice(lines, F.get(ends, k - 1) + 1, F.get(ends, k) - F.get(ends, k - 1) - 1),
    )
    return F.flatten(between)


def drop_common_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """``document`` (a struct of the row), ``n_lines, n_dropped, kept``: the text without common lines.

    A text is split at line breaks; null and empty texts are one empty line. Lines are compared
    by :func:`line_key`, and a line counts once for each document, that is for each row. Blank
    lines are never common. A text that loses all its lines is empty.
    """
    found = common_lines(documents, min_documents, batches).alias("found")
    rows = documents.select(F.struct("*").alias("document")).alias("rows")
    text = F.col("rows.document.text")
    joined = rows.join(
        found,
        F.col("rows.document.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64(text) == F.col("found.text_hash")),
        "left",
    )
    lines, places = split_lines(text), F.col("found.places")
    return joined.select(
        "rows.document",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(places), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(places.isNull(), F.coalesce(text, F.lit("")))
        .otherwise(F.array_join(without_places(lines, places), "\n"))
        .alias("kept"),
    )


def without_common_lines(documents: DataFrame) -> DataFrame:
    """The documents with all their columns and their common lines dropped.

    Documents without such lines stay as they are; of the others, ``n_chars``, if there, is
    counted anew.
    """
    changed = F.col("n_dropped") > 0
    new = {"text": F.col("kept"), "n_chars": F.length("kept")}
    columns = []
    for field in documents.schema:
        old = F.col("document").getField(field.name)
        value = F.when(changed, new[field.name].cast(field.dataType)).otherwise(old) if field.name in new else old
        columns.append(value.alias(field.name))
    return drop_common_lines(documents).select(columns)


def line_digests(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_lines`` (before dropping), ``n_dropped, kept_sha256``."""
    return drop_common_lines(documents.select("doc_id", "text")).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def dedup_stored_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every stored document without its common lines."""
    return line_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
