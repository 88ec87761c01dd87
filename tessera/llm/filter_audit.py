"""How document filters interact: what each removes in every order in which they may be applied.

Documents are counted once, by the set of filters that they fail. All subsets of the filters are
then visited so that each differs from the last by one filter. Switching a filter on or off moves
only a counter of active failures in each cell, and the survivors of every subset are kept. What a
filter removes at some step of some order is the difference of two of these states.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.llm.words import Texts, slices, words

#: Filters that look at a document's text alone; see :func:`failed_filters`.
TEXT_FILTERS = "ABCD"
#: What is counted of documents: all, those labelled good, and those labelled toxic.
COUNTS = ["documents", "good", "toxic"]
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)

_CAPITAL, _SIGN = (np.isin(np.arange(256), np.frombuffer(signs, np.uint8)) for signs in (bytes(range(0x41, 0x5B)), b"#$%&*|"))
_FIRST_BYTE = np.arange(256) & 0xC0 != 0x80  # of a character


def failed_filters(texts: Texts) -> np.ndarray:
    """Which of :data:`TEXT_FILTERS` each text fails, the first as bit 0.

    A: under 100 words. B: under 80 distinct words in 100. C: over 10 capitals A-Z in 100
    characters. D: holds one of ``#$%&*|``. Words are runs of characters other than blank and tab
    to carriage return, and differ by case.
    """

    def counted(table: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(table[texts.data]))[texts.offsets])

    found = words(texts)
    ends = np.searchsorted(found.text, np.arange(len(texts.offsets)))
    n_words = np.diff(ends)
    distinct = np.array([len(np.unique(found.hash[a:b])) for a, b in zip(ends, ends[1:])])
    failures = (
        n_words < 100,
        100 * distinct < 80 * n_words,
        100 * counted(_CAPITAL) > 10 * counted(_FIRST_BYTE),
        counted(_SIGN) > 0,
    )
    return sum(failed.astype(np.int32) << k for k, failed in enumerate(failures))


def mark_failures(documents: DataFrame, part: Column) -> DataFrame:
    """``doc_id, part, digest`` (SHA-256 of the text) and ``failed`` of every document; null texts are empty."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed = [failed_filters(texts) for texts in slices(batch.column("text"))]
            failed = pa.array(np.concatenate(failed or [np.zeros(0)]), pa.int32())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], failed], names=[*kept, "failed"])

    kept = ["doc_id", "part", "digest"]
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", part.alias("part"), F.sha2(text, 256).alias("digest"), text.alias("text"))
    return rows.mapInArrow(marked, rows.withColumn("failed", F.lit(0)).select(*kept, "failed").schema)


def failure_counts(marked: DataFrame, labels: DataFrame, n_filters: int) -> DataFrame:
    """Documents per part and set of failed filters: ``part, failed`` and :data:`COUNTS`.

    The bit after those of ``n_filters`` filters stands for a text that a document with a smaller
    ``doc_id`` has too. A text that very many documents share is counted where it lies before it is
    sent anywhere.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    labelled = marked.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    alike = ["digest", "part", "failed", "good", "toxic"]
    with_id = F.col("doc_id").isNotNull()
    by_text = (
        labelled.groupBy("doc_id", *alike)
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy(*alike)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.when(with_id, 0).otherwise(F.col("rows"))).alias("without_id"),
            F.min(F.when(with_id, F.struct("doc_id", "rows"))).alias("first"),
        )
        .withColumn("least", F.min("first.doc_id").over(Window.partitionBy("digest")))
    )
    firsts = F.col("without_id") + F.when(F.col("first.doc_id") == F.col("least"), F.col("first.rows")).otherwise(0)
    split = by_text.withColumn("firsts", firsts).select(
        "part",
        "good",
        "toxic",
        F.inline(
            F.array(
                F.struct(F.col("failed"), F.col("firsts").alias("n")),
                F.struct((F.col("failed") + (1 << n_filters)).alias("failed"), (F.col("rows") - F.col("firsts")).alias("n")),
            )
        ),
    )
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )


def survivors(counts: np.ndarray) -> np.ndarray:
    """What is left by each subset of filters, given what fails exactly each subset.

    Both are indexed by the subset's bits. Subsets are visited in the order of a Gray code.
    """
    cells = np.arange(len(counts))
    failures = np.zeros(len(counts), int)  # active filters that each cell fails
    running, active = counts.sum(axis=0), 0
    left = np.empty_like(counts)
    left[0] = running
    for step in range(1, len(counts)):
        switched = step & -step
        active ^= switched
        hit = (cells & switched) > 0
        if active & switched:
            running = running - counts[hit & (failures == 0)].sum(axis=0)
            failures[hit] += 1
        else:
            failures[hit] -= 1
            running = running + counts[hit & (failures == 0)].sum(axis=0)
        left[active] = running
    return left


def all_orders(names: str, part: str, counts: np.ndarray) -> pd.DataFrame:
    """A part's report rows: every order of the filters, step by step."""
    left = survivors(counts)
    total, everything = left[0], len(left) - 1
    steps = []
    for order in permutations(range(len(names))):
        active = 0
        for step, k in enumerate(order, 1):
            lost = left[active] - left[active | 1 << k]
            active |= 1 << k
            steps.append((
                part, "".join(names[i] for i in order), step, left[active][0], lost[0],
                (total - left[1 << k])[0] - lost[0], (left[everything ^ 1 << k] - left[everything])[0], lost[1], lost[2], names[k],
            ))
    report = pd.DataFrame(steps, columns=[field.split()[0] for field in REPORT.split(", ")])
    return report.assign(shapley=report.groupby("shapley")["removed"].transform("sum"))


def audit_filters(documents: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """What each filter does at each step of every order, per part of the documents.

    The filters are :data:`TEXT_FILTERS` and E, which fails a text that a document with a smaller
    ``doc_id`` has, removed or not. Per part, order and step there are: ``kept`` documents after it,
    those ``removed`` by it, ``redundant`` ones that fail it but were gone before, ``unique_fails``
    that fail no other filter, ``good_lost`` and ``toxic_lost`` of the removed by label, and
    ``shapley``, all that its filter removes over all orders.

    Null texts are empty. Rows with a repeated id count each; equal texts of one id aren't copies of
    each other, nor are texts without an id of any. An id labelled more than once is good, or toxic,
    if any of its labels says so. An empty table gives no rows; other columns are ignored.
    """
    names = TEXT_FILTERS + "E"

    def report(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(names), len(COUNTS)), np.int64)
        table[cells["failed"]] = cells[COUNTS]
        return all_orders(names, key[0], table)

    counts = failure_counts(mark_failures(documents, part), labels, len(TEXT_FILTERS))
    return counts.groupBy("part").applyInPandas(report, REPORT)


def audit_stored_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interaction of the filters on the stored documents, per language (none: empty)."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return audit_filters(documents, labels, F.coalesce("lang", F.lit("")))
