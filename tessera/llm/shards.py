"""Documents dealt into shards of equal length in a uniformly random order.

Every order of all rows is equally likely, although no task sees more than its part of them. How
many rows each source partition sends to each shard is drawn first, from the hypergeometric laws
that a shuffle of the whole table would follow. Each source then deals its rows at random to fill
its numbers, the rows are exchanged, and each shard is put in random order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.llm.scratch import stored

#: Rows are dealt out from at most so many partitions, so the matrix of counts stays small.
MAX_SOURCES = 10_000
#: A row's number holds its partition above this many bits and its place in the partition below.
PLACE_BITS = 33


def drawn(rng: np.random.Generator, wanted: int, others: int, taken: int) -> int:
    """How many of ``taken`` rows are wanted ones when they are drawn from ``wanted + others`` rows.

    Works for any number of rows: the law is summed outwards from its peak, up to where it can't
    be told from zero.
    """
    total = wanted + others
    if not total:
        return 0
    share = wanted / total
    reach = 50 + math.ceil(12 * math.sqrt(taken * share * (1 - share)))
    peak = (taken + 1) * (wanted + 1) // (total + 2)
    counts = np.arange(max(0, taken - others, peak - reach), min(taken, wanted, peak + reach) + 1, dtype=float)
    k = counts[1:]
    steps = np.log((wanted - k + 1) * (taken - k + 1)) - np.log(k * (others - taken + k))
    logs = np.append(0, np.cumsum(steps))
    law = np.cumsum(np.exp(logs - logs.max()))
    return int(counts[min(np.searchsorted(law, rng.random() * law[-1], "right"), len(law) - 1)])


def row_counts(sources: Sequence[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many rows each source sends to each shard, given the sources' sizes.

    Rows of the matrix add up to the sources, columns to shards that differ by one row at most.
    """
    total = sum(sources)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = np.zeros((len(sources), shards), np.int64)
    for row, left in zip(matrix, sources):
        others = sum(room)
        for k in range(shards):
            others -= room[k]
            row[k] = drawn(rng, room[k], others, left)
            left -= int(row[k])
            room[k] -= int(row[k])
    return matrix


def _dealt_shard(number: Column, sources: Sequence[int], matrix: np.ndarray, seed: int) -> Column:
    """The shard of each row. A source's rows get a random order of its shards, the same at every try."""
    matrix_row = {source: k for k, source in enumerate(sources)}
    shards = np.arange(matrix.shape[1], dtype=np.int32)

    @F.pandas_udf("int")
    def dealt(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        current, order = None, None
        for numbers in batches:
            source, place = numbers.to_numpy() >> PLACE_BITS, numbers.to_numpy() & ((1 << PLACE_BITS) - 1)
            out = np.empty(len(source), np.int32)
            for one in np.unique(source).tolist():
                if one != current:
                    rng = np.random.default_rng([seed, 1, one])
                    current, order = one, rng.permutation(np.repeat(shards, matrix[matrix_row[one]]))
                out[source == one] = order[place[source == one]]
            yield pd.Series(out)

    return dealt(number)


def shuffle_into_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """All rows with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    Shards differ by one row at most. The order depends on ``seed`` and on how the rows lie in
    partitions, not on what they hold, so null, equal and very long texts are dealt like all
    others; an empty table gives no rows. Columns that were called ``shard`` or ``slot`` before
    are replaced. The rows are stored first, so a lost executor changes no row's place.
    """
    spark = documents.sparkSession
    rows = documents.drop("shard", "slot").coalesce(MAX_SOURCES)
    numbered = stored(rows.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered-rows")
    sizes = numbered.groupBy(F.shiftright("number", PLACE_BITS).alias("source")).count().orderBy("source").collect()
    matrix = row_counts([r["count"] for r in sizes], shards, np.random.default_rng([seed, 0]))

    # A shard is ordered in parts that are filled at random, so it takes more than one task.
    parts = math.ceil(4 * int(spark.conf.get("spark.sql.shuffle.partitions")) / shards)
    dealt = numbered.select(
        _dealt_shard(F.col("number"), [r["source"] for r in sizes], matrix, seed).alias("shard"),
        F.xxhash64(F.lit(seed), "number").alias("chance"),
        "number",
        "row",
    ).withColumn("part", F.pmod("chance", F.lit(parts)))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = dealt.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin")
    )
    within = Window.partitionBy("shard", "part").orderBy("chance", "number")
    return dealt.join(F.broadcast(begins), ["shard", "part"]).select(
        "row.*", "shard", (F.col("begin") + F.row_number().over(within) - 1).alias("slot")
    )


def shard_stored_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Where every stored document went: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes and 8 more, ``law`` says that shards have equal numbers of
    rows, and ``grown_shard`` is null, as one more shard would deal all rows anew.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), shards).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
